"""Train an intent classifier on manually labelled questions and predict question intents."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    transform,
    when,
)

from barloom.functions.language import bigrams
from barloom.functions.vectors import is_valid_embedding
from barloom.sources.filesystem import unique_path
from barloom.sources.versioned import VersionedTable

HASHED_FEATURES = 1 << 15


def fit_intent_model(train_df: DataFrame) -> PipelineModel:
    """Fit naive Bayes on (``question``, ``embedding``, ``intent``) in a single aggregation.

    The features are the text's character bigrams and the signs of the embedding's elements, so a
    question can be classified from either one alone.
    """
    label_indexer = StringIndexer(inputCol="intent", outputCol="label").fit(train_df)
    stages = [
        HashingTF(
            inputCol="terms",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol=""),
        IndexToString(
            inputCol="prediction",
            outputCol="predicted_intent",
            labels=label_indexer.labels,
        ),
    ]
    return Pipeline(stages=stages).fit(_with_terms(label_indexer.transform(train_df)))


def predict_intents(model: PipelineModel, questions: DataFrame) -> DataFrame:
    """Add ``predicted_intent``. Rows with neither text nor embedding get the majority class."""
    return model.transform(_with_terms(questions)).select(
        *questions.columns, "predicted_intent"
    )


def learn_intents(
    questions: DataFrame, train_before: datetime, output_dir: str
) -> DataFrame:
    """Train on the labelled questions asked before ``train_before``, and classify all questions.

    Later labelled questions are held out as the ``test`` split. The model and the
    ``predictions`` are saved under ``output_dir``.
    """
    split = (
        when(col("intent").isNull(), "unlabelled")
        .when(col("asked_at") < train_before, "train")
        .otherwise("test")
    )
    questions = questions.withColumn("split", split)
    train_df = questions.filter(col("split") == "train")
    metadata = {}
    if train_df.isEmpty():
        predictions = questions.withColumn("predicted_intent", lit(None).cast("string"))
    else:
        model = fit_intent_model(train_df)
        metadata["model"] = unique_path("models", "intent")
        model.save(f"{output_dir}/{metadata['model']}")
        predictions = predict_intents(model, questions)
    table = VersionedTable(questions.sparkSession, f"{output_dir}/predictions")
    table.write(
        predictions.select("question_id", "split", "predicted_intent"), marks=metadata
    )
    return table.read()


def load_intent_model(spark: SparkSession, output_dir: str) -> PipelineModel:
    """Load the model that ``learn_intents`` last saved under ``output_dir``."""
    model_path = VersionedTable(spark, f"{output_dir}/predictions").mark("model")
    if model_path is None:
        raise FileNotFoundError(f"no intent model under {output_dir}")
    return PipelineModel.load(f"{output_dir}/{model_path}")


def _with_terms(questions: DataFrame) -> DataFrame:
    embedding = col("embedding")
    sign_terms = transform(
        embedding, lambda value, index: concat_ws(":", index, value > 0)
    )
    term_arrays = (
        bigrams(col("question")),
        when(is_valid_embedding(embedding), sign_terms),
    )
    return questions.withColumn(
        "terms", concat(*(coalesce(terms, array()) for terms in term_arrays))
    )
