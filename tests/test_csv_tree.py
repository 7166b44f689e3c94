"""Tests for reading and writing CSV directory trees. The malformed files are synthetic."""

from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from barloom.queries.expected import expected_sql
from barloom.queries.loading import csv_encoding_fallback
from barloom.sources import csv_tree, text_files
from barloom.sources.csv_tree import decode_files, read_trees, scan_csv, write_series
from tests.inputs import HEADER, make_csv_text, day, read_tree, write_tree
from tests.support import connect_duckdb, make_df, get_query_plan, rows_of, settings

BARS_SCHEMA = "country string, ticker string, date date, close double"

# Maps each path to its content and expected status, encoding, and good and bad row counts.
FILE_CASES = {
    "TSX/007.csv": (
        make_csv_text([("2025-01-31", 1), ("2025-02-30", 2)]),
        "loaded",
        "utf-8",
        1,
        1,
    ),
    "TSX/_HIDDEN.csv": ("﻿Date\r\n\r\n20250131\r\n20250131,x", "loaded", "utf-8", 1, 1),
    "TSX/^Q X%5E.csv": (
        "名称,Date\n股票,2025-01-31\n".encode("gbk"),
        "loaded",
        "gbk",
        1,
        0,
    ),
    "TSX/HEADER.csv": (HEADER, "empty", "utf-8", 0, 0),
    "TSX/ZERO.csv": (b"", "failed", None, 0, 0),
    "TSX/WIDE.csv": (HEADER.encode("utf-16"), "failed", None, 0, 0),
    "TSX/NODATE.csv": ("date,Close\n2025-01-31,1\n", "failed", None, 0, 0),
    "TSX/UPPER.CSV": (HEADER, "ignored", None, 0, 0),
    "TSX/kept/A.csv": (HEADER, "ignored", None, 0, 0),
    "Elsewhere/A.csv": (HEADER, "ignored", None, 0, 0),
    "notes.txt": (b"\xff", "ignored", None, 0, 0),
}


@pytest.fixture
def files(spark, tmp_path):
    root_dir = write_tree(
        tmp_path / "a tree", {name: case[0] for name, case in FILE_CASES.items()}
    )
    return read_trees(spark, old=str(tmp_path / "absent"), new=root_dir)


def test_manifest_lists_every_file_in_directory(files):
    manifest_df = scan_csv(files).manifest().drop("tree", "country", "ticker")
    assert rows_of(manifest_df) == sorted(
        (f"new_csv/{name}", *case[1:]) for name, case in FILE_CASES.items()
    )


def test_preserves_file_stems_and_decoded_text(files):
    assert rows_of(scan_csv(files).bars(), "ticker") == [
        ("007",),
        ("^Q X%5E",),
        ("_HIDDEN",),
    ]
    assert rows_of(decode_files(files).filter("encoding = 'gbk'"), "text") == [
        ("名称,Date\n股票,2025-01-31\n",)
    ]


def test_resolves_columns_from_each_file_header(spark):
    contents = [
        ("csv/TSX/A.csv", b"Date,Open,High,Low,Close,Volume\n2025-01-31,1,2,3,4,5.9\n"),
        ("csv/TSX/B.csv", b"Close,Extra,Close,Date\ncut\n8,x,9,20250228 16:00-05:00\n"),
        ("csv/TSX/UNREADABLE.csv", None),
    ]
    scan = scan_csv(make_df(spark, "path string, content binary", contents))
    assert rows_of(scan.bars().drop("tree", "country")) == [
        ("A", 1, day("2025-01-31"), 1.0, 2.0, 3.0, 4.0, None, 5),
        ("B", 2, day("2025-02-28"), None, None, None, 8.0, None, None),
    ]
    assert rows_of(scan.rejects()) == [
        ("csv/TSX/B.csv", "bad_line", 1, "cut"),
        ("csv/TSX/UNREADABLE.csv", "unreadable_file", None, None),
    ]


@pytest.mark.parametrize("is_long", [False, True])
def test_large_file_preserves_line_numbers_across_partitions(
    spark, monkeypatch, is_long
):
    monkeypatch.setattr(csv_tree, "LINES_PER_BLOCK", 10)
    padding = " " * (csv_tree.LONG_FILE_BYTES // 200) if is_long else ""
    content = make_csv_text([(f"20250131{padding}", i) for i in range(1, 202)]).encode()
    files_df = make_df(
        spark, "path string, content binary", [("csv/TSX/LONG.csv", content)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        bars = rows_of(
            scan_csv(files_df).bars().select("line_no", "close", spark_partition_id())
        )
    assert [bar[:2] for bar in bars] == [(i, i) for i in range(1, 202)]
    assert (len({partition_id for *_, partition_id in bars}) > 1) == is_long


def test_write_overwrites_only_series_present_in_input(spark, out):
    january = day("2025-01-31")
    february = day("2025-02-28")
    write_series(
        make_df(
            spark,
            BARS_SCHEMA,
            [("TSX", "A.TO", january, 1.0), ("TSX", "B", january, 2.0)],
        ),
        out,
    )
    write_series(
        make_df(
            spark,
            BARS_SCHEMA,
            [("TSX", "B", february, None), ("TSX", "B", january, 3.5)],
        ),
        out,
    )
    assert read_tree(out) == {
        "TSX/A.TO.csv": "Date,Close\n2025-01-31,1.0\n",
        "TSX/B.csv": "Date,Close\n2025-01-31,3.5\n2025-02-28,\n",
    }


def test_edge_case_names_and_numbers_round_trip_without_path_traversal(
    spark, tmp_path, out
):
    tickers = ["007", "../../up", "", ".", "a:b", "%2F", "股" * 200, " A "]
    closes = [0.1 + 0.2, 1e-300, -1.5e300, 2.0**53]
    rows = [
        (c, t, day("2025-01-31"), x)
        for c in ("TSX", "..")
        for t in tickers
        for x in closes
    ]
    write_series(make_df(spark, BARS_SCHEMA, rows), out)
    round_trip_df = scan_csv(read_trees(spark, new=out, markets=None)).bars()
    assert rows_of(round_trip_df, "country", "ticker", "date", "close") == sorted(rows)
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_multi_partition_series_is_written_to_single_sorted_file(spark, out):
    bars_df = spark.range(5000).selectExpr(
        "'TSX' AS country", "'HOT' AS ticker", "id AS volume"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_series(bars_df.repartition(5), out, order=["volume"])
    assert read_tree(out) == {
        "TSX/HOT.csv": "".join(f"{n}\n" for n in ["Volume", *range(5000)])
    }


def test_failed_write_leaves_existing_files_unchanged(spark, out):
    original_files = {"a.txt": "old\n", "b.txt": "old\n"}
    write_tree(Path(out), original_files)
    df = make_df(spark, "path string, at int", [("a.txt", 1), ("b.txt", 2)])
    line_expr = when(col("at") == 1, "new").otherwise(
        raise_error("stopped for the test")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        text_files.write_files(df, out, ["at"], line_expr)
    assert read_tree(out) == original_files


def test_file_commit_is_idempotent_on_task_retry(tmp_path, out):
    staging_dir = write_tree(
        tmp_path / "drafts", {"0": "h\n1\n", "1": "h\n2\n", "2": "h\n3\n"}
    )
    part_files = [[f"{staging_dir}/0"], [f"{staging_dir}/1", f"{staging_dir}/2"]]
    batch = pa.record_batch({"path": ["m/a", "m/b"], "pieces": part_files})
    for _ in range(2):
        list(text_files._commit_files(f"file:{out}", 2, iter([batch])))
    assert read_tree(out) == {"m/a": "h\n1\n", "m/b": "h\n2\n3\n"}


def test_encodings_and_lengths_match_python_codecs(spark, data_dir):
    def detect_encoding_and_length(content):
        for encoding, codec in (("utf-8", "utf-8-sig"), ("gbk", "gbk")):
            with suppress(UnicodeDecodeError):
                return encoding, len(content.decode(codec))
        return None, None

    series_sql = f"SELECT path, content FROM bar_files SEMI JOIN ({expected_sql('series_files')})"
    files = connect_duckdb(data_dir).sql(f"{series_sql} USING (path)").fetchall()
    expected = sorted(
        (path, *detect_encoding_and_length(content)) for path, content in files
    )
    assert {encoding for _, encoding, _ in expected} == {"utf-8", "gbk", None}
    assert rows_of(csv_encoding_fallback(spark, data_dir)) == expected


def test_ticker_filter_is_pushed_down_below_file_reader(spark, tmp_path):
    files_df = read_trees(
        spark, new=write_tree(tmp_path, {"TSX/A.csv": "a", "TSX/B.csv": "b"})
    )
    filtered_df = files_df.filter("ticker = 'A'")
    above_reader, _, below_reader = get_query_plan(filtered_df).partition(
        "ArrowEvalPython"
    )
    assert "Filter" in below_reader and "Filter" not in above_reader
    assert rows_of(filtered_df, "content") == [(b"a",)]
