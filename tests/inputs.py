"""Small edge-case inputs. All prices, responses and corrupted files are synthetic test data."""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from barloom.markets import CANADA, CHINA, MARKETS, UNITED_STATES
from barloom.schemas import INPUT_TABLES
from tests.support import make_arrow_table

RUN_DAY = date(2025, 11, 15)
NOON = datetime(2025, 11, 1, 12, tzinfo=UTC)
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

day = date.fromisoformat


def make_bar(
    bar_id: int, ticker: str, date_str: str, close, call_id: int = 1, **overrides
) -> dict:
    values = {
        "bar_id": bar_id,
        "call_id": call_id,
        "ticker": ticker,
        "date": day(date_str),
        "close": close,
    }
    return {
        "country": CANADA,
        "fetched_at": NOON + timedelta(minutes=bar_id),
        **values,
        **overrides,
    }


def make_call(
    call_id: int, ticker: str, error: str | None = None, country: str = CANADA
) -> tuple:
    return call_id, ticker, country, NOON + timedelta(minutes=7 * call_id), error


def make_chart_body(closes: list[tuple[str, float | None]], **overrides) -> str:
    """Build a chart response whose prices all equal the close; ``overrides`` replaces any array."""
    prices = [close for _, close in closes]
    timestamps = [
        int(datetime.fromisoformat(f"{d}T23:30+00:00").timestamp()) for d, _ in closes
    ]
    quote = {
        **dict.fromkeys(("open", "high", "low", "close"), prices),
        "volume": [7] * len(prices),
    }
    quote.update(overrides)
    result = {
        "timestamp": quote.pop("timestamp", timestamps),
        "indicators": {
            "adjclose": [{"adjclose": quote.pop("adjclose", prices)}],
            "quote": [quote],
        },
    }
    return json.dumps({"chart": {"error": None, "result": [result]}})


def payload(
    payload_id: int, ticker: str, body, status=200, country: str = CANADA
) -> tuple:
    return payload_id, ticker, country, NOON, status, body


def make_csv_text(closes: list[tuple[str, object]]) -> str:
    return "".join(
        f"{line}\n"
        for line in [
            HEADER,
            *(f"{date_str},1,2,0.5,{c},{c},7" for date_str, c in closes),
        ]
    )


def write_tree(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(root)


def read_tree(root) -> dict[str, str]:
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): path.read_text(encoding="utf-8") for path in files
    }


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet; any table missing from ``tables`` is written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generate random tables with few keys and many invalid values to force collisions and ties."""

    TICKERS = (
        "A.B",
        "A_B",
        "a.b",
        " A",
        "^Q",
        "007",
        "_U",
        ".D",
        "x/y",
        "股",
        "",
        "ZQV",
        "00990001.SZ",
    )
    COUNTRIES = (CANADA, CANADA, CHINA, UNITED_STATES, "Elsewhere")
    DAYS = (
        "2023-12-31",
        "2024-02-29",
        "2024-10-03",
        "2025-01-15",
        "2025-09-12",
        "2025-09-30",
    )
    LAST_DAYS = ("2025-10-30", "2025-10-31", "2025-10-31", "2025-10-31", "2025-11-20")
    PRICES = (
        1.0,
        1.01,
        10.0,
        10.0,
        10.0,
        10.01,
        2.0000005,
        0.0,
        -3.0,
        None,
        math.nan,
        math.inf,
        1e15,
    )
    CELLS = (
        "10",
        "10.00",
        "1e1",
        " 10 ",
        "10.005",
        "+10.5",
        ".5",
        "-0",
        "",
        "nan",
        "1e999",
        "1d",
        "0x1",
    )
    REPLIES = (
        None,
        "",
        "```SQL\nSELECT ticker, date, close\nFROM stock_data```",
        "　sql query : dialect SELECT `ticker` FROM stock_data -- why\nLIMIT 0",
        "DROP TABLE stock_data",
        "SELECT nothing FROM stock_data",
    )
    TEXTS = (
        None,
        "",
        "x",
        "画出 'A.B' 的图表",
        "TOP '^Q' 前十 'ok' 📈📈",
        "**Top** ten\n{0} %s ***",
        "top TEN",
    )

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.vectors = [[self.random.gauss(0, 1) for _ in range(32)] for _ in range(12)]
        self.vectors += [None, [], [0.0] * 32, [1.0] * 31]
        self.vectors += [
            [1.0] * 31 + [invalid] for invalid in (None, math.nan, -math.inf)
        ]

    def build(self) -> dict[str, list]:
        tables = {name: getattr(self, name)() for name in INPUT_TABLES}
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def symbol_master(self):
        flags = ("yes", "yes", "yes", "yes", "Yes", "yes ", None)
        rows = [(0, CANADA, "yes", None)]
        for row_no in range(1, 50):
            cells = self._several((*self.TICKERS, None, "a b*~"), 8)
            rows.append((row_no, self.pick(self.COUNTRIES), self.pick(flags), cells))
        return rows

    def ticker_list(self):
        return [
            (ticker,) for ticker in (*self.TICKERS, *self.TICKERS[:3], None, "NOBODY")
        ]

    def provider_calls(self):
        errors = (None, None, None, "", "超时")
        return [
            make_call(
                n, self.pick(self.TICKERS), self.pick(errors), self.pick(self.COUNTRIES)
            )
            for n in range(70)
        ]

    def daily_bars(self):
        bars = []
        for call_id in range(70):
            ticker = self.pick(self.TICKERS)
            country = self.pick(self.COUNTRIES)
            for date_str in self._several(
                (*self.DAYS, *self.LAST_DAYS, "1969-12-31"), 9
            ):
                values = {
                    name: self.pick(self.PRICES)
                    for name in ("open", "high", "low", "adj_close")
                }
                values.update(country=country, volume=self.pick((5, 0, -1, None)))
                bars.append(
                    make_bar(
                        len(bars),
                        ticker,
                        date_str,
                        self.pick(self.PRICES),
                        call_id,
                        **values,
                    )
                )
        return bars + self.random.sample(bars, 40)

    def chart_payloads(self):
        def generate_body():
            dates = self._several((*self.DAYS, *self.LAST_DAYS), 6)
            closes = [(date_str, self.pick((10.0, 1.01, None))) for date_str in dates]
            malformed = (
                None,
                "{}",
                "[]",
                make_chart_body(closes) + "x",
                make_chart_body(closes, open=[]),
            )
            return self.pick((make_chart_body(closes),) * 6 + malformed)

        statuses = (200, 200, 200, 200, 404, None)
        return [
            payload(
                n,
                self.pick(self.TICKERS),
                generate_body(),
                self.pick(statuses),
                self.pick(self.COUNTRIES),
            )
            for n in range(120)
        ]

    def stock_data(self):
        dates = [date(2023, 12, 31) + timedelta(days=10 * step) for step in range(68)]
        return [
            {
                "ticker": ticker,
                "date": trade_date,
                "country": self.pick(self.COUNTRIES),
                "close": close,
            }
            for ticker in self.TICKERS
            for trade_date in self.random.sample(dates, 40)
            for close in [self.pick((None, 0, -2, 5, 5, 8, 10))]
        ]

    def bar_files(self):
        headers = (
            HEADER,
            HEADER,
            HEADER,
            "Close,Date,Close,名称",
            "Date,Volume",
            "date,Close",
        )
        files = {
            "csv/TSX/A.CSV": b"Date\n",
            "csv/TSX/sub/A.csv": b"Date\n",
            "csv/TSX/Z.csv": b"",
        }
        for root_dir in ("csv", "new_csv"):
            for _ in range(60):
                header = self.pick(headers)
                lines = [
                    header,
                    *(self._csv_line(header) for _ in range(self.random.randrange(7))),
                ]
                text = self.pick(("\n", "\r\n", "\n\n")).join(lines) + self.pick(
                    ("", "\n")
                )
                path = f"{root_dir}/{self.pick(self.COUNTRIES)}/{self.pick(self.TICKERS)}.csv"
                files[path] = text.encode(
                    self.pick(("utf-8", "utf-8", "utf-8-sig", "gbk", "utf-16"))
                )
        return [(path, NOON, content) for path, content in files.items()]

    def snapshot_rows(self):
        cells = (*self.CELLS, None)
        return [
            (
                self.pick(self.TICKERS),
                self.pick(self.COUNTRIES),
                snapshot,
                line_no,
                self._day_text(),
            )
            + (
                self.pick(("1", "1.0", "2")),
                "2",
                None,
                self.pick(cells),
                "1",
                self.pick(cells),
            )
            for line_no in range(400)
            for snapshot in [self.pick(("old", "old", "new", "new", "other"))]
        ]

    def failure_ledgers(self):
        labels = (
            "\n下载失败数量: ",
            "\n失败下载数量:",
            "下载失败数量: ",
            " 下载失败数量: ",
            "\n",
        )
        counts = ("2", "3", "5 ", "0", "3?", "٣", "9" * 30)
        suffixes = (
            "",
            "",
            " download failed.",
            " is blank.\r",
            " retry over 3 time.",
            "\t\n",
        )

        def generate_section():
            heading = self.pick(MARKETS) + self.pick(labels) + self.pick(counts)
            return "\n".join(
                [
                    heading,
                    *(t + self.pick(suffixes) for t in self._several(self.TICKERS, 5)),
                ]
            )

        file_names = ("failed.txt", "QC_failed.txt", "../odd", "")
        return [
            (
                n,
                self.pick(file_names),
                day(self.pick(self.DAYS)),
                "\n".join(generate_section() for _ in range(n % 5)),
            )
            for n in range(30)
        ]

    def faillist_history(self):
        date_keys = (
            20241105,
            20241231,
            20250101,
            20250215,
            20250230,
            20250401,
            20250501,
            20250601,
            5,
            None,
        )
        tickers = (*self.TICKERS[:5], None)
        return [
            (self.pick(tickers), self.pick(MARKETS), "a", None, self.pick(date_keys))
            for _ in range(200)
        ]

    def rule_docs(self):
        return [
            (n, self.pick(self.TEXTS), self.pick(self.vectors)) for n in range(-5, 35)
        ]

    def user_questions(self):
        return [
            (
                n,
                NOON - timedelta(days=n % 3),
                self.pick(self.TEXTS),
                self.pick(self.vectors),
            )
            + (self.pick(self.REPLIES), self.pick(("trend", "ranking", None)))
            for n in range(80)
        ]

    def _several(self, values, max_count: int) -> list:
        return self.random.choices(values, k=self.random.randint(0, max_count))

    def _day_text(self) -> str:
        date_str = self.pick((*self.DAYS[3:], *self.LAST_DAYS))
        variants = (
            date_str,
            date_str,
            date_str,
            f"{date_str} 00:00:00+08:00",
            date_str.replace("-", ""),
        )
        return self.pick(
            (
                *variants,
                self.pick(
                    (f" {date_str}", f"{date_str}T00", "2025-02-30", "2025-1-5", "")
                ),
            )
        )

    def _csv_line(self, header: str) -> str:
        cells = [
            self._day_text() if name == "Date" else self.pick(self.CELLS)
            for name in header.split(",")
        ]
        return ",".join(cells) + self.pick(("", "", "", "", ",extra"))
