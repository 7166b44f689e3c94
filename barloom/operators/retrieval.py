"""Retrieve the rules or previously answered questions most similar to a question."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    log,
    shiftleft,
    sqrt,
    struct,
    transform,
    when,
)

from barloom.functions.language import bigrams
from barloom.functions.vectors import DIMENSIONS, is_valid_embedding
from barloom.operators.approx_neighbours import approx_search
from barloom.operators.neighbours import ExactIndex
from barloom.operators.similarity import SparseMetric
from barloom.sources.scratch import stage

RULES_PER_QUESTION = 3


class RuleRetriever:
    """Exact nearest-neighbour retrieval over rules with non-null text and a valid embedding."""

    def __init__(
        self,
        rules: DataFrame,
        k: int = RULES_PER_QUESTION,
        dimensions: int = DIMENSIONS,
        **index_options,
    ):
        self.rules = rules
        self.k = k
        self._dimensions = dimensions
        self._index = ExactIndex(_rule_vectors(rules, dimensions), **index_options)

    def retrieve(self, questions: DataFrame) -> DataFrame:
        """Return one row per question and retrieved rule: question_id, rank, rule_id and score."""
        queries = _select_valid_vectors(
            questions, "question_id", "query_id", self._dimensions
        )
        return _as_rule_hits(self._index.search(queries, self.k))

    def attach(self, questions: DataFrame) -> DataFrame:
        """Add ``rule_ids`` in rank order; it is empty for questions without a valid embedding."""
        embedding = col("embedding")
        vector = when(is_valid_embedding(embedding, self._dimensions), embedding)
        with_neighbours = self._index.attach(questions, "question_id", vector, self.k)
        return with_neighbours.withColumn("rule_ids", col("neighbours.id")).drop(
            "neighbours"
        )


def approx_rules(
    questions: DataFrame,
    rules: DataFrame,
    k: int = RULES_PER_QUESTION,
    dimensions: int = DIMENSIONS,
    **index_options,
) -> DataFrame:
    """Like ``RuleRetriever.retrieve``, but uses ``approx_search`` with ``index_options``."""
    queries = _select_valid_vectors(questions, "question_id", "query_id", dimensions)
    corpus = _rule_vectors(rules, dimensions)
    return _as_rule_hits(approx_search(queries, corpus, k, **index_options))


def find_similar_answered(
    questions: DataFrame, dimensions: int = DIMENSIONS, **index_options
) -> DataFrame:
    """Find the approximate nearest answered question for each one with a null ``completion``."""
    is_answered = col("completion").isNotNull()
    queries = _select_valid_vectors(
        questions.filter(~is_answered), "question_id", "query_id", dimensions
    )
    examples = _select_valid_vectors(
        questions.filter(is_answered), "question_id", "id", dimensions
    )
    return approx_search(queries, examples, k=1, **index_options).select(
        col("query_id").alias("question_id"), col("id").alias("match_id"), "score"
    )


def lexical_rules(
    questions: DataFrame, rules: DataFrame, k: int = RULES_PER_QUESTION, **index_options
) -> DataFrame:
    """Retrieve rules by exact TF-IDF search over character bigrams, with IDF fitted on the rules.

    Common bigrams occur in nearly every document, so joining questions to rules on terms would
    approach a cross join. Instead, each document is encoded as one sparse vector for
    ``ExactIndex``.
    """
    corpus = rules.filter(col("text").isNotNull())
    idf = 1 + log((1 + corpus.count()) / (1 + col("count")))
    vocabulary = stage(
        corpus.select(explode(array_distinct(bigrams(col("text")))).alias("pair"))
        .groupBy(_encode_bigram(col("pair")).alias("term"))
        .count()
        .select("term", idf.alias("rarity"))
    )
    rule_vectors = stage(
        _term_vectors(corpus, "rule_id", "text", vocabulary).toDF("id", "vector")
    )
    queries = _term_vectors(questions, "question_id", "question", vocabulary)
    index = ExactIndex(rule_vectors, SparseMetric, **index_options)
    return _as_rule_hits(index.search(queries.toDF("query_id", "vector"), k))


def _encode_bigram(bigram: Column) -> Column:
    """Pack a bigram's two 21-bit code points into a collision-free term ID."""
    return shiftleft(F.ascii(bigram).cast("long"), 21) + F.ascii(bigram.substr(2, 1))


def _term_vectors(
    df: DataFrame, key: str, text_column: str, vocabulary: DataFrame
) -> DataFrame:
    """Build an L2-normalized TF-IDF vector per document, ignoring out-of-vocabulary terms.

    Documents are repartitioned by key before the explode. Both aggregations group within a
    document, so they reuse that partitioning. Spark broadcasts the staged vocabulary if it is
    small enough; otherwise adaptive query execution splits partitions skewed by common terms.
    """
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles())
    )
    weights = (
        df.select(key, text_column)
        .repartition(num_partitions, key)
        .select(key, explode(bigrams(col(text_column))).alias("pair"))
        .groupBy(key, _encode_bigram(col("pair")).alias("term"))
        .count()
        .join(vocabulary, "term")
        .withColumn("weight", col("count") * col("rarity"))
    )
    documents = weights.groupBy(key).agg(
        collect_list(struct("term", "weight")).alias("entries"),
        sqrt(F.sum(col("weight") ** 2)).alias("length"),
    )
    normalized = transform(
        "entries",
        lambda entry: entry.withField("weight", entry["weight"] / col("length")),
    )
    return documents.select(key, normalized)


def _select_valid_vectors(
    df: DataFrame, key: str, key_alias: str, dimensions: int
) -> DataFrame:
    valid_df = df.filter(is_valid_embedding(col("embedding"), dimensions))
    return valid_df.select(col(key).alias(key_alias), col("embedding").alias("vector"))


def _rule_vectors(rules: DataFrame, dimensions: int) -> DataFrame:
    return _select_valid_vectors(
        rules.filter(col("text").isNotNull()), "rule_id", "id", dimensions
    )


def _as_rule_hits(hits: DataFrame) -> DataFrame:
    return hits.withColumnsRenamed({"query_id": "question_id", "id": "rule_id"})
