"""Explicit schemas for the input tables, the price table and its view. None are inferred."""

OHLC = ["open", "high", "low", "close"]
PRICES = [*OHLC, "adj_close"]
BAR_VALUES = [*PRICES, "volume"]

PRICE_TYPE = "decimal(18,6)"
PRICE_KEY = ["ticker", "date"]
PRICE_COLUMNS = [*PRICE_KEY, "country", *BAR_VALUES]


def _columns_ddl(names: list[str], data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in names)


PRICE_TABLE = "stock_data"
PRICE_TABLE_SCHEMA = f"ticker string, date date, country string, {_columns_ddl(PRICES, PRICE_TYPE)}, volume bigint"

CHANGE_VIEW = "stock_monthly_change"
CHANGE_VIEW_SCHEMA = (
    "ticker string, month_start_date date, country string, monthly_close double, "
    "prev_monthly_close double, monthly_change_amt double, monthly_change_pct double"
)

BAR_SCHEMA = f"date date, {_columns_ddl(PRICES, 'double')}, volume bigint"

INPUT_TABLES = {
    "symbol_master": "row_no bigint, country string, currently_use string, cells array<string>",
    "ticker_list": "ticker string",
    "provider_calls": (
        "call_id bigint, ticker string, country string, called_at timestamp, error string"
    ),
    "daily_bars": (
        f"bar_id bigint, call_id bigint, ticker string, country string, {BAR_SCHEMA}, "
        "fetched_at timestamp"
    ),
    "chart_payloads": (
        "payload_id bigint, ticker string, country string, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "stock_data": PRICE_TABLE_SCHEMA,
    "bar_files": "path string, modified_at timestamp, content binary",
    "snapshot_rows": (
        "ticker string, country string, snapshot string, line_no int, date_text string, "
        + _columns_ddl(BAR_VALUES, "string")
    ),
    "failure_ledgers": "ledger_id bigint, file_name string, written_on date, content string",
    "faillist_history": "ticker string, country string, attr1 string, attr2 string, logged_on int",
    "rule_docs": "rule_id bigint, text string, embedding array<float>",
    "user_questions": (
        "question_id bigint, asked_at timestamp, question string, embedding array<float>, "
        "completion string, intent string"
    ),
}
