"""Build and read the persisted index of rule embeddings."""

from __future__ import annotations

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from barloom.operators.keyed import salted_join
from barloom.sources.models import Embedder, embed_texts
from barloom.sources.scratch import stage
from barloom.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)


def build_rule_index(rules: DataFrame, embedder: Embedder, path: str) -> DataFrame:
    """Write and return (rule_id, text, text_sha256, embedding) for each rule with non-empty text.

    Each distinct text is embedded once, and only if the index at ``path`` has no vector for it
    from the same model. An unreadable index is rebuilt. If some texts fail to embed, the successful
    embeddings are persisted before raising, so the next run only retries the failures.
    """
    index = VersionedTable(rules.sparkSession, path)
    corpus = rules.filter(col("text") != "").select(
        "rule_id", "text", sha2("text", 256).alias("text_sha256")
    )
    texts = corpus.select("text_sha256", "text").distinct()
    cached_vectors = _reusable_vectors(index, embedder)
    if cached_vectors is not None:
        texts = texts.join(cached_vectors, "text_sha256", "anti")
    embedded = stage(embed_texts(texts, "text", embedder).drop("text"))
    vectors = embedded.drop("embedding_error")
    if cached_vectors is not None:
        vectors = vectors.unionByName(cached_vectors)

    indexed = salted_join(
        corpus, vectors, ["text_sha256"], "inner", spread_by=["rule_id"]
    )
    index.write(
        indexed.select(*corpus.columns, "embedding"),
        marks={"model": _embedder_id(embedder)},
    )
    failure = embedded.select("embedding_error").dropna().first()
    if failure:
        raise RuntimeError(f"some rules could not be embedded, such as: {failure[0]}")
    return index.read()


def read_rule_index(spark: SparkSession, path: str, embedder: Embedder) -> DataFrame:
    """Read the index, raising ``ValueError`` if it was not built with ``embedder``."""
    index = VersionedTable(spark, path)
    rules = index.read()
    if index.mark("model") != _embedder_id(embedder):
        raise ValueError(f"the index at {path} was built with {index.mark('model')}")
    return rules


def _embedder_id(embedder: Embedder) -> str:
    return f"{embedder.name}/{embedder.dimensions}"


def _reusable_vectors(index: VersionedTable, embedder: Embedder) -> DataFrame | None:
    """Return this model's stored vectors. Staging reads every file, so corruption surfaces here."""
    try:
        if index.mark("model") != _embedder_id(embedder):
            return None
        vectors = index.read().select("text_sha256", "embedding").dropna()
        return stage(vectors.dropDuplicates(["text_sha256"]))
    except (PySparkException, Py4JJavaError, ValueError, TypeError) as error:
        _log.warning(
            "Rebuilding the unreadable index at %s (%s)",
            index.path,
            type(error).__name__,
        )
        index.start_over()
        return None
