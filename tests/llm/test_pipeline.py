import inspect
from functools import partial
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from barloom.llm import queries
from barloom.llm.tables import CORPUS_TABLES, load_corpus_table
from barloom.session import run_concurrently
from barloom.sources.scratch import settle
from barloom.sources.tables import table_path
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_arrow_table

JOBS = {"pipeline": corpus_pipeline.run} | {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def write_tables(input_dir, **rows_by_table):
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            table_path(input_dir, name),
        )
    return str(input_dir)


def run_jobs_and_count_rows(spark, input_dir):
    """Return each job's row count. Jobs run concurrently, since each leaves most cores idle."""

    def count_rows(job):
        return job(spark, input_dir).toArrow().num_rows

    return dict(
        zip(
            JOBS,
            run_concurrently(
                spark, *(partial(count_rows, job) for job in JOBS.values())
            ),
        )
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    footer = "\n".join(generate_text(rng, 6) for _ in range(3))
    long_text = generate_text(rng, 20_000)
    item = generate_text(rng, 30)
    body = generate_text(rng, 20)
    texts = {n: generate_text(rng, 20) for n in range(100, 500)}
    texts |= {
        1: None,
        2: "",
        3: body.replace(" ", "## "),
        4: generate_text(rng, 20).replace(" ", "$$ "),
    }
    texts |= {
        5: f"{generate_text(rng, 20)}\n{footer}",
        6: f"{body}\n{footer}",
        7: footer,
    }
    texts |= {
        8: long_text,
        9: f"{long_text} end",
        10: f"{generate_text(rng, 20)} {item}",
        None: generate_text(rng, 20),
    }
    rows = [
        (n, text, None, None, text and len(text) or None) for n, text in texts.items()
    ]
    labels = [(3, 0, 0), *((n, 1, None) for n in range(100, 500))]
    input_dir = write_tables(
        tmp_path, documents=rows + rows[:1], labels=labels, benchmark=[(0, item)]
    )

    docs, remaining_ids, dropped_by_stage = (
        load_corpus_table(spark, input_dir, "documents"),
        set(texts),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = settle(stage(spark, with_conflicting_columns(docs), input_dir))
        assert docs.dtypes == load_corpus_table(spark, input_dir, "documents").dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        dropped_by_stage[name], remaining_ids = remaining_ids - set(rows_by_id), set(
            rows_by_id
        )
    assert dropped_by_stage == {
        "quality_rules": {1, 2, 3, 4},
        "line_dedup": {7},
        "simhash_near_dedup": {9},
        "decontamination": {10},
    }
    assert (rows_by_id[6].text, rows_by_id[6].n_chars) == (body, len(body))
    assert docs.count() == len(remaining_ids)
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, input_dir).collect()
    } == remaining_ids


def test_all_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    assert run_jobs_and_count_rows(spark, write_tables(tmp_path)) == dict.fromkeys(
        JOBS, 0
    )


def test_all_jobs_tolerate_invalid_utf8(spark, tmp_path):
    # The trailing bytes are intentionally invalid UTF-8.
    invalid_utf8 = pa.array(
        [generate_text(Random(0), 60).encode() + b" \xff\xc3"]
    ).view(pa.string())
    input_dir = write_tables(tmp_path, benchmark=[(0, generate_text(Random(1), 30))])
    for name, column in (("documents", "text"), ("pages", "html")):
        table = make_arrow_table(CORPUS_TABLES[name], [(1, "x", "en")])
        table = table.set_column(table.column_names.index(column), column, invalid_utf8)
        pq.write_table(table, table_path(input_dir, name))
    assert run_jobs_and_count_rows(spark, input_dir) == dict.fromkeys(JOBS, 1)
