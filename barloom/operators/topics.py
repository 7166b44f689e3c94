"""Cluster questions into topics by their embeddings."""

from __future__ import annotations

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, broadcast, col, lit, sqrt, zip_with

from barloom.functions.vectors import DIMENSIONS, is_valid_embedding
from barloom.session import run_concurrently
from barloom.sources.scratch import checkpointed

ROWS_PER_PARTITION = 25_000


def cluster_questions(
    questions: DataFrame, k: int = 20, restarts: int = 3, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Return the ``cluster`` and centroid ``distance`` of each question with a valid embedding.

    Runs k-means on all L2-normalized embeddings with several seeds and keeps the lowest-cost
    model. Rows are first repartitioned and sorted by id, so clusters don't depend on input layout.
    """
    valid_df = questions.filter(is_valid_embedding(col("embedding"), dimensions))
    row_count = valid_df.count()
    if not row_count:
        return valid_df.select(
            "question_id", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    repartitioned = (
        valid_df.repartition(math.ceil(row_count / ROWS_PER_PARTITION), "question_id")
        .sortWithinPartitions("question_id")
        .select("question_id", array_to_vector("embedding").alias("raw"))
    )
    normalized = Normalizer(inputCol="raw", outputCol="features").transform(
        repartitioned
    )
    points = checkpointed(normalized.drop("raw"))

    estimators = (
        KMeans(k=k, seed=seed, maxIter=50, predictionCol="cluster")
        for seed in range(restarts)
    )
    models = run_concurrently(
        questions.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
    )
    clustered = min(
        models, key=lambda model: round(model.summary.trainingCost, 6)
    ).transform(points)

    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    centroids = broadcast(clustered.groupBy("cluster").agg(centroid))
    squared_diffs = zip_with(
        vector_to_array("features"), "centre", lambda x, y: (x - y) * (x - y)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        "question_id", "cluster", distance.alias("distance")
    )
