"""Language identification using hyperdimensional profiles.

A language's prototype is the sum of its text vectors. Addition is order-independent, so each task
computes partial sums and one small shuffle combines them. Training uses every labelled text, and
its result doesn't depend on partitioning. Prediction selects the prototype with the highest cosine
similarity and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from barloom.llm.expressions import text_or_empty
from barloom.llm.hypervectors import bundle_trigrams, iter_text_slices

DIMENSIONS = 4_096
MAX_LANGUAGES = 1_000
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguagePrototypes:
    """The learned ``languages`` in alphabetical order, and a unit vector for each."""

    languages: list[str]
    vectors: np.ndarray

    def nearest(self, texts: list[str]) -> Iterator[tuple[str, float]]:
        """Yield each text's nearest language and its cosine similarity, clamped to [0, 1]."""
        for chunk in iter_text_slices(texts):
            batch = texts[chunk]
            profiles = bundle_trigrams(
                batch, np.arange(len(batch)), self.vectors.shape[1]
            )
            for dot_products, norm in zip(
                profiles @ self.vectors.T, np.linalg.norm(profiles, axis=1)
            ):
                if norm and self.languages:
                    best_idx = dot_products.argmax()
                    yield self.languages[best_idx], min(
                        max(dot_products[best_idx] / norm, 0.0), 1.0
                    )
                else:
                    yield UNDETERMINED, 0.0


def fit_prototypes(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguagePrototypes:
    """Fit prototypes on the ``text`` and ``lang`` of every row, including duplicates.

    Rows with a null in either column, or with no letters, are ignored. More than ``MAX_LANGUAGES``
    labels raises ``ValueError``, which bounds the data collected to the driver and sent to tasks.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    examples = labelled_docs.select(
        col("lang").cast("string"), text_or_empty().alias("text")
    )
    if labelled_docs.select("lang").dropna().distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    partial_sums = examples.dropna(subset="lang").mapInArrow(
        partial(_sum_vectors_by_language, dimensions), "lang string, sums array<long>"
    )
    components = partial_sums.select("lang", posexplode("sums").alias("place", "value"))
    sums = (
        components.groupBy("lang", "place").agg(F.sum("value").alias("value")).toArrow()
    )
    sums = sums.sort_by([("lang", "ascending"), ("place", "ascending")])
    vectors = sums["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return LanguagePrototypes(sums["lang"].unique().to_pylist(), unit_vectors)


def identify_languages(docs: DataFrame, prototypes: LanguagePrototypes) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on each document's full text.

    The result is ``und`` with score 0 if the text is null or has no letters, or if there are no
    prototypes. Ties are broken alphabetically. All rows are preserved, and empty input returns an
    empty DataFrame.
    """
    prediction_type = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.array(list(prototypes.nearest(texts.to_pylist())), prediction_type)

    predictions = docs.withColumn("lang_pred", identify(text_or_empty()))
    return predictions.withColumns(
        {name: col("lang_pred")[name] for name in prediction_type.names}
    )


def _sum_vectors_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        texts = batch["text"].to_pylist()
        for chunk in iter_text_slices(texts):
            labels = batch["lang"][chunk].dictionary_encode()
            vectors = bundle_trigrams(
                texts[chunk], labels.indices.to_numpy().astype(np.int64), dimensions
            )
            for lang, vector in zip(
                labels.dictionary.to_pylist(), vectors.astype(np.int64)
            ):
                sums[lang] = sums.get(lang, 0) + vector
    for lang, vector in sums.items():
        if vector.any():
            yield pa.record_batch({"lang": [lang], "sums": [vector]})
