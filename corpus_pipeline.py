"""Build training batches from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, data_dir), where ``data_dir`` holds the labels and the benchmark.
Every stage except the last returns the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from barloom.llm.decontamination import drop_contaminated
from barloom.llm.expressions import WORD_PATTERN
from barloom.llm.line_dedup import remove_repeated_runs
from barloom.llm.packing import plan_batches
from barloom.llm.quality import drop_low_quality
from barloom.llm.simhash import drop_near_duplicates
from barloom.llm.tables import load_corpus_table
from barloom.llm.tokens import Tokenizer
from barloom.sources.scratch import workspace

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop low-quality documents, including null or empty texts. Duplicates get the same result."""
    return drop_low_quality(
        docs.select(COLUMNS), load_corpus_table(spark, data_dir, "labels")
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate lines, keeping first occurrences, and drop documents that lose all their words.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    """
    deduped_df = remove_repeated_runs(docs.select(COLUMNS))
    is_unchanged = col("n_lines_removed") == 0
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    filtered_df = deduped_df.filter(is_unchanged | col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(COLUMNS)


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(COLUMNS), shingle_words=3, radius=2)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(COLUMNS), load_corpus_table(spark, data_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all tokens into training batches. A null or empty text yields one end-of-text token."""
    return plan_batches(docs, Tokenizer(spark))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, writing each output to Parquet, even if empty."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with workspace(spark) as materialize:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
