import gzip
import hashlib
from collections import Counter
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PythonException

from barloom.llm import queries
from barloom.llm.tables import CORPUS_TABLES
from barloom.llm.warc import WarcLayout, read_warc, write_warc
from barloom.llm.warc_format import decode_records
from tests.llm.support import generate_text, read_table_rows, with_conflicting_columns
from tests.support import make_df, rows_of, stop_before_commit

SMALL_FILE_LAYOUT = WarcLayout(file_bytes=8_000, min_shards=4)


def make_pages_df(spark, rows):
    return make_df(spark, CORPUS_TABLES["pages"], rows)


def generate_page_rows(count):
    rng = Random(0)
    hosts = ["hot" if n % 3 else f"host{n}" for n in range(count)]
    bodies = [generate_text(rng, 60) for _ in range(count // 2)]
    return [
        (n, f"http://{host}.example.com/", rng.choice(bodies))
        for n, host in enumerate(hosts)
    ]


def list_archives(output_dir):
    return sorted(Path(output_dir, "archives").glob("*.warc.gz"))


def test_writes_deterministic_sorted_size_limited_archives_with_manifest(
    spark, tmp_path
):
    rows = generate_page_rows(300)
    manifest = rows_of(
        write_warc(make_pages_df(spark, rows), str(tmp_path / "a"), SMALL_FILE_LAYOUT)
    )
    write_warc(
        make_pages_df(spark, rows[::-1]).repartition(5),
        str(tmp_path / "b"),
        SMALL_FILE_LAYOUT,
    )
    first_run, second_run = (
        {f.name: f.read_bytes() for f in list_archives(tmp_path / run)} for run in "ab"
    )
    assert first_run == second_run
    assert sorted(path.name for path in (tmp_path / "a").iterdir()) == [
        "archives",
        "manifest",
    ]

    records, records_per_shard = [], Counter()
    for path, (name, count, size, digest) in zip(
        list_archives(tmp_path / "a"), manifest, strict=True
    ):
        with path.open("rb") as file:
            file_records = list(decode_records(file))
        assert (path.name, len(file_records), len(first_run[name])) == (
            name,
            count,
            size,
        )
        assert hashlib.sha256(first_run[name]).hexdigest() == digest and size < 9_000
        records += file_records
        records_per_shard[name[:5]] += count
    assert (
        len(manifest) > len(records_per_shard) == 4
        and max(records_per_shard.values()) < 130
    )
    assert [(r.url, r.page_id) for r in records] == sorted(
        (url, n) for n, url, _ in rows
    )


def test_edge_case_rows_round_trip(spark, out):
    body = "é" * 50
    short_body = "x" * 99
    long_body = "\r\n\r\nWARC/1.1\r\n" * 2_000_000
    rows = [
        (5, "http://a/", body),
        (5, "http://a/", body),
        (-2, "http://z/ é\r\nX: y", body),
    ]
    rows += [
        (-2, "http://z/ é\r\nX: y", body),
        (None, "http://n/", body),
        (6, None, short_body),
    ]
    rows += [(7, "", short_body), (8, "http://e/", None), (9, "http://l/", long_body)]
    write_warc(with_conflicting_columns(make_pages_df(spark, rows)), out)
    records_df = read_warc(spark, out)
    assert rows_of(
        records_df, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "http://n/", "response", None, 100),
        *[(-2, "http://z/%20%C3%A9%0D%0AX:%20y", "response", None, 100)] * 2,
        *[(5, "http://a/", "revisit", -2, 100)] * 2,
        (6, None, "response", None, 99),
        (7, None, "response", None, 99),
        (8, "http://e/", "response", None, 0),
        (9, "http://l/", "response", None, len(long_body)),
    ]
    payloads = dict(records_df.select("record_id", "payload").collect())
    assert len(payloads) == len(rows)
    assert set(payloads.values()) == {
        None,
        b"",
        body.encode(),
        short_body.encode(),
        long_body.encode(),
    }


def test_interrupted_write_preserves_previous_archive_and_read_detects_corruption(
    spark, out
):
    write_warc(make_pages_df(spark, generate_page_rows(4)), out)
    [archive_path] = list_archives(out)
    with stop_before_commit("manifest"):
        write_warc(make_pages_df(spark, generate_page_rows(10)), out)
    assert read_warc(spark, out).count() == 4
    # Deliberately corrupt the archive so that digest validation fails.
    records = gzip.decompress(archive_path.read_bytes())
    archive_path.write_bytes(gzip.compress(records.replace(b"200 OK", b"200 ok")))
    with pytest.raises(PythonException, match="WARC-Block-Digest"):
        read_warc(spark, out).collect()


def test_warc_archive_query_round_trips_all_pages(spark, data_dir):
    expected, first_id_by_payload = [], {}
    for page in sorted(
        read_table_rows(data_dir, "pages"), key=lambda page: page["page_id"]
    ):
        page_id = page["page_id"]
        payload = page["html"].encode()
        original_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha256(payload).hexdigest(), *dedup_fields)
        )
    assert rows_of(queries.warc_archive(spark, data_dir).drop("file")) == expected
