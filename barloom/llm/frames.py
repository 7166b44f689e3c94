"""Join per-document findings back to the input rows, preserving all other columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, xxhash64

from barloom.operators.keyed import null_safe_join

# Composite join key for input rows. Rows with the same key are duplicates and get the same result.
ROW_KEY = ("doc_id", "text_key")


def row_key_columns() -> list[Column]:
    """Return the expressions for a document's ``ROW_KEY`` columns."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_key"),
    ]


def apply_findings(
    docs: DataFrame, findings: DataFrame, **columns: Column
) -> DataFrame:
    """Left-join ``findings`` and return ``docs`` with ``columns`` added or replaced.

    ``findings`` must have at most one row per ``ROW_KEY``. The expressions can reference its
    columns, which are null for unmatched documents, and the original row as the struct ``doc``.
    """
    keyed_docs = docs.select(*row_key_columns(), struct("*").alias("doc"))
    doc = col("doc")
    for name, value in columns.items():
        doc = doc.withField(name, value)
    joined = null_safe_join(keyed_docs, findings, ROW_KEY, "left")
    return joined.select(doc.alias("doc")).select("doc.*")
