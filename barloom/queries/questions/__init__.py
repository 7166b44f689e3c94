"""Queries that answer natural-language questions using retrieval, a chat model and SQL."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from barloom.operators import charts, monthly, prompts, retrieval
from barloom.operators.retrieval import RULES_PER_QUESTION, RuleRetriever
from barloom.operators.topics import cluster_questions
from barloom.plans.intents import learn_intents
from barloom.plans.rule_index import build_rule_index
from barloom.plans.statements import SqlSandbox, validate_statements, stage_statements
from barloom.queries import common
from barloom.queries.common import RUN_DAY
from barloom.schemas import CHANGE_VIEW, PRICE_TABLE
from barloom.sources import models
from barloom.sources.models import ChatModel, Embedder, LiveChat, RecordedChat
from barloom.sources.scratch import scratch_folder
from barloom.sources.stand_ins import CODE_POINT_EMBEDDER, digest_reply
from barloom.sources.tables import load_table

MONTH_END_REPORT_QUERY = """
SELECT d.ticker, d.date, d.close, m.monthly_change_pct
FROM (
    SELECT ticker, max(date) AS date, max_by(close, date) AS close
    FROM stock_data
    GROUP BY ticker, trunc(date, 'month')
) d
JOIN stock_monthly_change m ON m.ticker = d.ticker AND m.month_start_date = trunc(d.date, 'month')
"""


def embed_texts(
    spark: SparkSession, data_dir: str, embedder: Embedder = CODE_POINT_EMBEDDER
) -> DataFrame:
    """Compute an embedding vector for each question."""
    embedded = models.embed_texts(
        _load_questions(spark, data_dir), "question", embedder
    )
    return embedded.select("question_id", "embedding")


def rule_index_build(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    embedder: Embedder = CODE_POINT_EMBEDDER,
) -> DataFrame:
    """Embed the rule corpus and store it as an index that later runs reuse."""
    output = common.resolve_output_folder(spark, output, "rules")
    return build_rule_index(_load_rules(spark, data_dir), embedder, f"{output}/index")


def retrieve_top_k(
    spark: SparkSession, data_dir: str, k: int = RULES_PER_QUESTION
) -> DataFrame:
    """Retrieve the top ``k`` rules for each question by exact cosine similarity."""
    return RuleRetriever(_load_rules(spark, data_dir), k).retrieve(
        _load_questions(spark, data_dir)
    )


def approx_rule_retrieval(
    spark: SparkSession, data_dir: str, k: int = RULES_PER_QUESTION
) -> DataFrame:
    """Retrieve each question's approximate nearest rules without an exhaustive corpus search."""
    return retrieval.approx_rules(
        _load_questions(spark, data_dir), _load_rules(spark, data_dir), k
    )


def lexical_rule_retrieval(
    spark: SparkSession, data_dir: str, k: int = RULES_PER_QUESTION
) -> DataFrame:
    """Retrieve each question's top rules by lexical similarity, without an embedding service."""
    return retrieval.lexical_rules(
        _load_questions(spark, data_dir), _load_rules(spark, data_dir), k
    )


def similar_question_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unanswered questions to very similar answered ones, to use their SQL as examples."""
    return retrieval.find_similar_answered(_load_questions(spark, data_dir))


def rag_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each question's retrieved rules as a bulleted list for its prompt context."""
    retriever = RuleRetriever(_load_rules(spark, data_dir))
    context_df = prompts.with_context(_load_questions(spark, data_dir), retriever)
    return context_df.select("question_id", "context")


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the context and full prompt for each non-empty question."""
    questions = _load_questions(spark, data_dir).filter(col("question") != "")
    instructions = prompts.build_instructions(_load_prices(spark, data_dir))
    prompts_df = prompts.with_prompt(
        questions, RuleRetriever(_load_rules(spark, data_dir)), instructions
    )
    return prompts_df.select("question_id", "context", "prompt")


def sql_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each generated statement is safe to run on the price table and its view."""
    statements = stage_statements(
        _load_questions(spark, data_dir).select("question_id", "completion")
    )
    return validate_statements(statements).select("question_id", "allowed")


def run_sql(
    spark: SparkSession, data_dir: str, sql: str = MONTH_END_REPORT_QUERY
) -> DataFrame:
    """Run a read-only query; the default returns each month-end close and its monthly change."""
    return SqlSandbox(_load_prices(spark, data_dir)).query(sql)


def chart_series(
    spark: SparkSession, data_dir: str, year: int = RUN_DAY.year
) -> DataFrame:
    """Reshape one year of monthly changes for all tickers into line chart series."""
    changes = monthly.slice_series(
        monthly.monthly_change(_load_prices(spark, data_dir)), year=year
    )
    return charts.build_chart_series(changes)


def question_intent_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_before: date = RUN_DAY.replace(day=1),
) -> DataFrame:
    """Train a classifier on the labelled questions to predict each question's intent."""
    output = common.resolve_output_folder(spark, output, "intents")
    cutoff = datetime.combine(train_before, time.min, UTC)
    return learn_intents(_load_questions(spark, data_dir), cutoff, output)


def question_clusters(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster the questions by topic to show what the rule corpus must cover."""
    return cluster_questions(_load_questions(spark, data_dir), k)


def _load_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "user_questions")


def _load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "rule_docs")


def _load_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "stock_data")
