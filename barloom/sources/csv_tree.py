"""Read and write snapshots as CSV trees, one file per series: ``<tree>/<market>/<ticker>.csv``.

Files differ in encoding, column order and column count. Spark's CSV reader maps columns by
position and could read a volume as a price, so files are read as bytes and their columns are
mapped using each file's own header.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_position,
    array_remove,
    array_size,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    is_valid_utf8,
    length,
    lit,
    posexplode_outer,
    regexp_substr,
    replace,
    sequence,
    shiftleft,
    split,
    substr,
    when,
)

from barloom.functions.cells import evaluate_once, parse_bar_columns
from barloom.functions.names import (
    CONTINUATION_MARKER,
    escape_file_name,
    unescape_file_name,
)
from barloom.markets import MARKETS, SERIES_KEY, market_rank
from barloom.schemas import BAR_VALUES
from barloom.sources.scratch import stage
from barloom.sources.text_files import copy_files, list_files_with_contents, write_files

OLD_TREE = "csv"
NEW_TREE = "new_csv"
# Listed in load order: later trees override earlier ones.
TREES = (OLD_TREE, NEW_TREE)

# CSV header name for each bar column, in output order.
HEADERS = {
    "date": "Date",
    "open": "Open",
    "high": "High",
    "low": "Low",
    "close": "Close",
    "adj_close": "Adj Close",
    "volume": "Volume",
}

LINES_PER_BLOCK = 10_000
LONG_FILE_BYTES = 4 << 20

_FILE_COLUMNS = ["path", "tree", *SERIES_KEY, "status", "encoding"]


@dataclass(frozen=True)
class CsvScan:
    """Parsed CSV files: one row per data line, or one with a null ``line_no`` if a file has none.

    A file's ``status`` is ``ignored`` (not a series file), ``failed`` (undecodable, or missing the
    ``Date`` column), ``empty`` (header only) or ``loaded``. A line is valid if its field count
    matches the header and its date parses. Invalid lines have a null ``date`` and keep their raw
    text in ``bad_line``.
    """

    lines: DataFrame

    def staged(self) -> CsvScan:
        """Materialize the scan so that jobs can reuse it without reparsing."""
        return CsvScan(stage(self.lines))

    def tree(self, name: str) -> CsvScan:
        """Filter the scan to the series files in one tree."""
        return CsvScan(self.lines.filter(col("tree") == name))

    def bars(self) -> DataFrame:
        """Return the valid lines as typed bars."""
        valid_lines = self.lines.filter(col("date").isNotNull())
        return valid_lines.select("tree", *SERIES_KEY, "line_no", "date", *BAR_VALUES)

    def manifest(self) -> DataFrame:
        """Return each file's status, encoding and valid and invalid row counts."""
        return self.lines.groupBy(_FILE_COLUMNS).agg(
            count("date").alias("good_rows"),
            (count("line_no") - count("date")).alias("bad_rows"),
        )

    def rejects(self) -> DataFrame:
        """Return the unreadable files and invalid lines excluded from a load."""
        is_failed = col("status") == "failed"
        reason = when(is_failed, "unreadable_file").otherwise("bad_line")
        rejected = self.lines.filter(is_failed | col("bad_line").isNotNull())
        return rejected.select("path", reason.alias("problem"), "line_no", "bad_line")


def locate_files(
    files: DataFrame, markets: Sequence[str] | None = MARKETS
) -> DataFrame:
    """Add ``tree``, ``country`` and ``ticker`` parsed from ``path``; null for non-series files.

    With ``markets=None`` every directory counts as a market. Input that already has a ``tree``
    column is returned unchanged.
    """
    if "tree" in files.columns:
        return files
    market_pattern = "[^/]+" if markets is None else "|".join(map(re.escape, markets))
    path_pattern = rf"\A(?:{'|'.join(TREES)})/(?:{market_pattern})/[^/]+(?=\.csv\z)"
    parts = split(
        regexp_substr(replace("path", lit(CONTINUATION_MARKER)), lit(path_pattern)), "/"
    )
    return files.withColumns(
        {name: get(parts, i) for i, name in enumerate(["tree", *SERIES_KEY])}
    )


def read_trees(
    spark: SparkSession,
    old: str | None = None,
    new: str | None = None,
    markets: Sequence[str] | None = MARKETS,
) -> DataFrame:
    """Read the files under the ``old`` and ``new`` directories as input for ``scan_csv``."""
    trees = [
        list_files_with_contents(spark, folder).withColumn(
            "path", concat(lit(f"{tree}/"), "path")
        )
        for tree, folder in zip(TREES, (old, new))
        if folder is not None
    ]
    if not trees:
        raise ValueError("name the folder of at least one tree")
    return locate_escaped(reduce(DataFrame.unionByName, trees), markets)


def locate_escaped(
    files: DataFrame, markets: Sequence[str] | None = MARKETS
) -> DataFrame:
    """Apply ``locate_files`` to file system paths and unescape the series key columns."""
    keyed_files = locate_files(files, markets)
    return keyed_files.withColumns(
        {name: unescape_file_name(col(name)) for name in SERIES_KEY}
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Add each series file's ``text`` and ``encoding``, trying UTF-8 and falling back to GBK.

    Both are null if decoding fails. Spark has no strict GBK decoder, so the few files that aren't
    UTF-8 are decoded in Python.
    """
    content = when(col("tree").isNotNull(), col("content"))
    as_utf8 = content.cast("string")
    is_utf8 = is_valid_utf8(as_utf8)
    without_bom = when(as_utf8.startswith("\ufeff"), substr(as_utf8, lit(2))).otherwise(
        as_utf8
    )
    as_gbk = arrow_udf(_decode_gbk, "string")(when(~is_utf8, content))
    return locate_files(files).withColumns(
        {
            "text": when(is_utf8, without_bom).otherwise(as_gbk),
            "encoding": when(is_utf8, "utf-8").when(as_gbk.isNotNull(), "gbk"),
        }
    )


def scan_csv(files: DataFrame) -> CsvScan:
    """Parse files given as (``path``, ``content``) rows. Malformed files never fail the job.

    Small files are parsed without a shuffle. Large files are split into blocks of lines and
    repartitioned for parallelism. An optional ``size`` column avoids reading a file to measure it.
    """
    size = col("size") if "size" in files.columns else length("content")
    is_large = coalesce(size, lit(0)) > LONG_FILE_BYTES
    small_files = _parse_headers(files.filter(~is_large)).withColumn(
        "first_line", lit(1)
    )
    return CsvScan(
        _parse_lines(
            small_files.unionByName(
                _split_into_blocks(_parse_headers(files.filter(is_large)))
            )
        )
    )


def load_order(preferred: Column | bool = False) -> Column:
    """Build a numeric sort key that puts scanned bars in load order: by tree, market, then line.

    Within a tree and market, ``preferred`` bars sort last.
    """
    tree_rank = array_position(lit(list(TREES)), col("tree"))
    line_rank = shiftleft(lit(preferred).cast("long"), 31) + col("line_no")
    return shiftleft(tree_rank, 48) + shiftleft(market_rank(), 32) + line_rank


def series_path(*folders: Column, stem: Column) -> Column:
    """Build a series file's relative path, escaping each segment to prevent path traversal."""
    segments = [escape_file_name(name) for name in (*folders, stem)]
    return concat(concat_ws("/", *segments), lit(".csv"))


def write_series(
    bars: DataFrame,
    root: str,
    order: Sequence[str] = ("date",),
    path: Column | None = None,
) -> None:
    """Write each series to ``root/<country>/<ticker>.csv``, leaving other series unchanged.

    Each file has a header and the bar columns present in ``bars``. ``path`` overrides the file name.
    """
    columns = [name for name in HEADERS if name in bars.columns]
    fields = (coalesce(col(name).cast("string"), lit("")) for name in columns)
    if path is None:
        path = series_path(col("country"), stem=col("ticker"))
    sort_columns = list(dict.fromkeys([*order, *columns]))
    header = ",".join(HEADERS[name] for name in columns)
    rows = bars.select(path.alias("path"), *sort_columns)
    write_files(rows, root, sort_columns, concat_ws(",", *fields), header)


def write_unchanged(raw_df: DataFrame, root: str) -> None:
    """Write series to ``root`` unchanged, including malformed lines.

    ``raw_df`` holds either files from ``locate_files``, which are copied byte for byte, or rows of
    string fields with ``line_no`` and ``date_text`` columns.
    """
    if "content" in raw_df.columns:
        relative_path = substr("path", length("tree") + 2)
        copy_files(raw_df.withColumn("path", relative_path), root)
    else:
        write_series(
            raw_df.withColumnRenamed("date_text", "date"), root, order=["line_no"]
        )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Add each file's ``status``, its data ``lines`` and the index of each column in its header."""
    lines = array_remove(split(replace("text", lit("\r\n"), lit("\n")), "\n"), "")
    decoded = (
        decode_files(files)
        .withColumn("lines", lines)
        .withColumn("header", split(get("lines", 0), ","))
    )
    is_readable = coalesce(array_contains("header", HEADERS["date"]), lit(False))
    status = (
        when(col("tree").isNull(), "ignored")
        .when(~is_readable, "failed")
        .when(F.size("lines") == 1, "empty")
        .otherwise("loaded")
    )
    return decoded.withColumns(
        {
            "status": status,
            "encoding": when(is_readable, col("encoding")),
            "lines": when(is_readable, F.slice("lines", 2, F.size("lines"))),
            "width": F.size("header"),
            **{
                f"{name}_at": array_position("header", header_name).cast("int") - 1
                for name, header_name in HEADERS.items()
            },
        }
    )


def _decode_gbk(contents: pa.Array) -> pa.Array:
    def decode(content: bytes | None) -> str | None:
        try:
            return None if content is None else content.decode("gbk")
        except UnicodeDecodeError:
            return None

    return pa.array(map(decode, contents.to_pylist()), pa.string())


def _split_into_blocks(files: DataFrame) -> DataFrame:
    last_line = greatest(array_size("lines"), lit(1))
    block_starts = sequence(lit(1), last_line, lit(LINES_PER_BLOCK))
    blocks = files.withColumn("first_line", explode(block_starts)).withColumn(
        "lines", F.slice("lines", "first_line", LINES_PER_BLOCK)
    )
    return blocks.repartition("path", "first_line")


def _parse_lines(blocks: DataFrame) -> DataFrame:
    def get_field(name: str) -> Column:
        return get("cells", col(f"{name}_at"))

    typed_columns = parse_bar_columns(get_field)
    date = when(F.size("cells") == col("width"), typed_columns["date"])
    return (
        blocks.select("*", posexplode_outer("lines").alias("index", "line"))
        .withColumn("cells", evaluate_once(split("line", ",")))
        .withColumns(
            {**typed_columns, "date": date, "line_no": col("first_line") + col("index")}
        )
        .withColumn("bad_line", when(col("date").isNull(), col("line")))
        .select(*_FILE_COLUMNS, "line_no", *typed_columns, "bad_line")
    )
