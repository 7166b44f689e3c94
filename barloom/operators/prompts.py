"""Build chat model prompts from questions and their retrieved rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    nullif,
    octet_length,
    replace,
    struct,
)

from barloom.markets import MARKETS
from barloom.operators.keyed import salted_join
from barloom.operators.monthly import monthly_change
from barloom.operators.retrieval import RuleRetriever
from barloom.schemas import CHANGE_VIEW, PRICE_TABLE
from barloom.sources.scratch import stage

# The context heading ("context retrieved by RAG") and the prefix for each rule line.
CONTEXT_HEADING = "RAG 检索到的上下文:"
RULE_BULLET = "\n- RAG Rule: "

BROADCAST_RULE_BYTES = 32 << 20

_TASK = "Write a single Spark SQL query that answers the question at the end."
_CONVENTIONS = (
    f"{PRICE_TABLE} has a price bar per ticker and date. {CHANGE_VIEW} has a row per ticker and "
    "month, for anything about monthly closes and changes. The market is in country. Write column "
    "names in lower case, without quotes. Include the ticker and the date in the result. Sort by "
    "date descending to get the latest rows. Reply with that one SQL query and nothing else, and "
    "never change any data."
)

# Default corpus for teams that have not written their own rules.
STARTER_RULES = (
    f"Daily prices and volumes (每日收盘价, 成交量) are in `{PRICE_TABLE}`; the view has none.",
    f"Monthly changes (月度涨跌幅) are in `{CHANGE_VIEW}`; `monthly_change_pct` is in percent.",
    f"A market (市场) is one of {', '.join(map(repr, MARKETS))}, in column `country`.",
    "`month_start_date` is the first of its month: `month_start_date = DATE '2025-10-01'`.",
    "Select a year (年份) as a range: `date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'`.",
    "Select a month of any year (月份) with `month(date) = 10`.",
    "For a ranking or the top N (排名, 前十) drop nulls, then `ORDER BY value DESC, ticker LIMIT N`.",
    "For the highest value (最高) sort descending and take `LIMIT 1`, keeping ticker and date.",
    "For one ticker's latest N months (最近) use `ORDER BY month_start_date DESC LIMIT N`.",
    "To compare the latest N months of several tickers (对比), keep the rows with "
    "`row_number() OVER (PARTITION BY ticker ORDER BY month_start_date DESC)` of at most N.",
    "Join (关联) table `d` and view `m` with "
    "`d.ticker = m.ticker AND trunc(d.date, 'month') = m.month_start_date`.",
    "For each month's last trading day and close (月末收盘价) select `max(date)` and "
    "`max_by(close, date)`, grouped by `ticker, trunc(date, 'month')`.",
    "Double quotes make a string, not a column name. Cast with `CAST(x AS STRING)`.",
)


def starter_rules(spark: SparkSession) -> DataFrame:
    """Return ``STARTER_RULES`` as a DataFrame of (``rule_id``, ``text``)."""
    return spark.createDataFrame(
        list(enumerate(STARTER_RULES, 1)), "rule_id bigint, text string"
    )


def schema_text(name: str, df: DataFrame) -> str:
    """Format the actual schema of the price table or its view for use in a prompt."""
    columns = ", ".join(
        f"{column.lower()} {dtype.lower()}" for column, dtype in df.dtypes
    )
    return f"The {'view' if name == CHANGE_VIEW else 'table'} {name} ({columns})"


def describe_columns(name: str, df: DataFrame) -> DataFrame:
    """Return one row per column of the price table or its view, each with the ``schema_text``."""
    column_structs = [
        struct(*(lit(text.lower()) for text in column)) for column in df.dtypes
    ]
    return df.sparkSession.range(1).select(
        lit(name).alias("object_name"),
        inline(array(*column_structs)).alias("column_name", "column_type"),
        lit(schema_text(name, df)).alias("schema_text"),
    )


def build_instructions(prices: DataFrame) -> str:
    """Build the instructions that prefix every prompt for this price table."""
    table = schema_text(PRICE_TABLE, prices)
    view = schema_text(CHANGE_VIEW, monthly_change(prices))
    return f"{_TASK}\n\nYou can read:\n- {table}\n- {view}\n\n{_CONVENTIONS}\n\n"


def question_prompt(question: Column) -> Column:
    """Build the prompt suffix, which is also the full prompt for a model that needs no rules."""
    return concat(lit("Question: "), question, lit("\nSQL Query:"))


def with_context(
    questions: DataFrame,
    retriever: RuleRetriever,
    broadcast_bytes: int = BROADCAST_RULE_BYTES,
) -> DataFrame:
    """Add ``rule_ids`` and ``context`` (the heading, then each rule with bold markers removed).

    Uses one join per rank instead of exploding and regrouping, so questions are never shuffled
    when the rules fit within ``broadcast_bytes``. Otherwise the joins are salted to handle skew
    from frequently retrieved rules and from questions with no rules.
    """
    line = concat(lit(RULE_BULLET), replace(col("text"), lit("**")))
    can_broadcast = (
        retriever.rules.agg(F.sum(octet_length(line))).first()[0] or 0
    ) <= broadcast_bytes
    retrieved = (
        retriever.attach(questions)
        if can_broadcast
        else stage(retriever.attach(questions))
    )
    df = retrieved
    rule_columns = [f"_rule_{rank}" for rank in range(retriever.k)]
    for rank, rule_column in enumerate(rule_columns):
        rule_id = get("rule_ids", rank).alias("_rule_id")
        rule_lines = retriever.rules.select("rule_id", line).toDF(
            "_rule_id", rule_column
        )
        keyed_df = df.select("*", rule_id)
        join_keys_df = retrieved.select(rule_id)
        if can_broadcast:
            df = keyed_df.join(broadcast(rule_lines), "_rule_id", "left")
        else:
            df = salted_join(
                keyed_df,
                rule_lines,
                ["_rule_id"],
                "left",
                ["question_id"],
                join_keys_df,
            )
        df = df.drop("_rule_id")
    return df.withColumn(
        "context", concat_ws("", lit(CONTEXT_HEADING), *rule_columns)
    ).drop(*rule_columns)


def with_prompt(
    questions: DataFrame, retriever: RuleRetriever, instructions: str
) -> DataFrame:
    """Add the context and ``prompt``, which is null for a null or empty question.

    Strings are concatenated rather than formatted, so placeholders in them are not interpreted.
    """
    question = nullif(col("question"), lit(""))
    prompt = concat(
        lit(instructions), "context", lit("\n\n"), question_prompt(question)
    )
    return with_context(questions, retriever).withColumn("prompt", prompt)
