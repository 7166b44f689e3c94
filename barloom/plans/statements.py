"""Validate and execute model-generated SQL.

Only the Spark driver can parse and plan SQL, so this is the only place where text is collected
from a DataFrame. Statements are deduplicated and processed in bounded batches. Each runs as a
regular distributed query that writes its results directly to storage.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from functools import cache, partial, reduce
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, sha2, when

from barloom.functions.language import clean_sql
from barloom.operators.guard import is_ordered, refusal
from barloom.operators.keyed import salted_join
from barloom.operators.monthly import monthly_change
from barloom.operators.results import as_cells
from barloom.schemas import CHANGE_VIEW, PRICE_TABLE
from barloom.session import run_concurrently, time_limit
from barloom.sources.filesystem import make_folder
from barloom.sources.scratch import stage

STATEMENTS_PER_GROUP = 1000
# With at least this many statements on the monthly view, materializing it beats recomputing it.
SHARED_VIEW_THRESHOLD = 4
RESULT_SCHEMA = (
    "row_no bigint, columns array<string>, cells array<string>, statement_id string"
)

# Untrusted SQL must not read files by path or expand environment variables.
_LOCKED_SETTINGS = {
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
}
_OUTCOME_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["statement_id", "status", "error"], pa.string()),
        **dict.fromkeys(["column_names", "column_types"], pa.list_(pa.string())),
    }
)


class RejectedStatementError(ValueError):
    """Raised when SQL is not a single read-only query over the price table and its view."""


class SqlSandbox:
    """An isolated Spark session that registers only the price table and its view."""

    def __init__(self, prices: DataFrame, monthly: DataFrame | None = None):
        self._caller = prices.sparkSession
        self._session = self._caller.newSession()
        for name, value in {**self._caller.conf.getAll, **_LOCKED_SETTINGS}.items():
            if self._caller.conf.isModifiable(name):
                self._session.conf.set(name, value)
        monthly = monthly_change(prices) if monthly is None else monthly
        _transfer_to_session(prices, self._session).createTempView(PRICE_TABLE)
        _transfer_to_session(monthly, self._session).createTempView(CHANGE_VIEW)

    def query(self, sql: str) -> DataFrame:
        """Return the query result. Unsafe SQL raises ``RejectedStatementError`` before planning."""
        reason = refusal(self._session, sql)
        if reason:
            raise RejectedStatementError(reason)
        return _transfer_to_session(self._session.sql(sql), self._caller)


def stage_statements(replies: DataFrame) -> DataFrame:
    """Replace ``completion`` with the cleaned ``sql_text`` and its hash, ``statement_id``."""
    cleaned = replies.withColumn("sql_text", clean_sql(col("completion"))).drop(
        "completion"
    )
    return stage(cleaned.withColumn("statement_id", sha2("sql_text", 256)))


def validate_statements(replies: DataFrame) -> DataFrame:
    """Add ``allowed`` and the rejection reason, ``error``, to rows from ``stage_statements``."""
    spark = replies.sparkSession

    def validate_batch(statements: Sequence[str]) -> list[dict]:
        return [
            {"error": reason} for reason in _get_rejection_reasons(spark, statements)
        ]

    outcomes = _for_each_group(replies, validate_batch).select("statement_id", "error")
    validated = salted_join(
        replies, outcomes, ["statement_id"], "inner", spread_by=["question_id"]
    )
    return validated.withColumn("allowed", col("error").isNull())


def run_statements(
    replies: DataFrame, prices: DataFrame, folder: str, max_seconds: float | None = None
) -> DataFrame:
    """Run each distinct statement in ``replies`` and write its results to the new ``folder``.

    Returns (statement_id, status, error, column_names, column_types, row_count); ``status`` is
    ``refused``, ``error``, ``empty`` or ``rows``. A failed statement doesn't affect the others.
    There is no timeout unless ``max_seconds`` is set; statements that exceed it report ``error``.
    """
    spark = prices.sparkSession
    make_folder(spark, folder)

    @cache
    def get_sandbox(materialize_view: bool) -> SqlSandbox:
        return SqlSandbox(
            prices, stage(monthly_change(prices)) if materialize_view else None
        )

    def run_statement(sandbox: SqlSandbox, sql: str) -> dict:
        try:
            with (
                nullcontext() if max_seconds is None else time_limit(spark, max_seconds)
            ):
                result = sandbox.query(sql)
                partition_path = (
                    f"{folder}/statement_id={hashlib.sha256(sql.encode()).hexdigest()}"
                )
                as_cells(result, is_ordered(spark, sql)).write.parquet(partition_path)
        except (PySparkException, Py4JJavaError) as error:
            return {"status": "error", "error": _first_line(error)}
        return {
            "column_names": result.columns,
            "column_types": [dtype for _, dtype in result.dtypes],
        }

    def run_batch(statements: Sequence[str]) -> list[dict]:
        reasons = dict(zip(statements, _get_rejection_reasons(spark, statements)))
        allowed = [sql for sql in statements if reasons[sql] is None]
        sandbox = get_sandbox(
            sum(CHANGE_VIEW in sql.lower() for sql in allowed) >= SHARED_VIEW_THRESHOLD
        )
        results = dict(
            zip(
                allowed,
                run_concurrently(
                    spark, *(partial(run_statement, sandbox, sql) for sql in allowed)
                ),
            )
        )
        return [
            results.get(sql, {"status": "refused", "error": reasons[sql]})
            for sql in statements
        ]

    outcomes = _for_each_group(replies, run_batch)
    row_counts = (
        read_results(prices.sparkSession, folder).groupBy("statement_id").count()
    )
    succeeded = col("status").isNull()
    count = col("count")
    return outcomes.join(row_counts, "statement_id", "left").select(
        "statement_id",
        coalesce("status", when(count > 0, "rows").otherwise("empty")).alias("status"),
        *("error", "column_names", "column_types"),
        when(succeeded, coalesce(count, lit(0))).alias("row_count"),
    )


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read the results written by ``run_statements``, partitioned by ``statement_id``."""
    return spark.read.schema(RESULT_SCHEMA).parquet(folder)


def _transfer_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Bind the resolved plan of ``df`` to ``session`` via a short-lived global temp view."""
    view_name = f"barloom_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def _get_rejection_reasons(
    spark: SparkSession, statements: Sequence[str]
) -> list[str | None]:
    return run_concurrently(
        spark, *(partial(refusal, spark, sql) for sql in statements)
    )


def _for_each_group(
    replies: DataFrame, process_batch: Callable[[list[str]], list[dict]]
) -> DataFrame:
    spark = replies.sparkSession
    statements = replies.select("statement_id", "sql_text").dropna().distinct()
    outcomes = []
    for batch in batched(statements.toLocalIterator(), STATEMENTS_PER_GROUP):
        results = process_batch([statement.sql_text for statement in batch])
        rows = [
            {"statement_id": row.statement_id, **result}
            for row, result in zip(batch, results)
        ]
        batch_df = spark.createDataFrame(pa.Table.from_pylist(rows, _OUTCOME_SCHEMA))
        outcomes.append(
            stage(batch_df) if len(batch) == STATEMENTS_PER_GROUP else batch_df
        )
    return reduce(
        DataFrame.unionByName,
        outcomes or [spark.createDataFrame(_OUTCOME_SCHEMA.empty_table())],
    )


def _first_line(error: Exception) -> str:
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
