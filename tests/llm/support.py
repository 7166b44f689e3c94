"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barloom.sources.tables import table_path
from tests.support import make_df

DOCS_SCHEMA = "doc_id long, text string"

# Intermediate column names used by the operators, plus one name that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "text_key",
        "key",
        "start",
        "end",
        "cuts",
        "run",
        "n_rows",
        "bucket",
        "root",
        "found",
    ),
    *(
        "total",
        "stratum",
        "levels",
        "tokens",
        "digest",
        "payload",
        "shard",
        "_hot",
        "_rank",
        "a.b",
    ),
)


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build a documents DataFrame from (id, text) tuples or plain texts, numbered from 0."""
    keyed_rows = [
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    ]
    return make_df(spark, DOCS_SCHEMA, keyed_rows).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def are_conflicting_columns_preserved(rows) -> bool:
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def generate_words(rng: Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]


def generate_text(rng: Random, n_words: int) -> str:
    return " ".join(generate_words(rng, n_words))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()
