"""Tests for validating untrusted SQL. The malicious statements are synthetic and never executed."""

import pytest
from barloom.operators.monthly import month_end_close_with_change
from barloom.plans.statements import RejectedStatementError, SqlSandbox
from tests.inputs import EdgeCaseTableGenerator
from tests.support import make_df, rows_of

ALLOWED_QUERIES = [
    "SELECT 1",
    "select Ticker from STOCK_DATA;",
    "-- DROP TABLE x;\nSELECT * FROM stock_monthly_change; /* done; */",
    "SELECT 'x; DROP TABLE secrets', '${env:HOME}', 'reflect' FROM stock_data",
    "SELECT no_such_column FROM stock_data",
    "WITH a AS (SELECT * FROM stock_data), B AS (SELECT * FROM A) SELECT (SELECT 1 FROM b) FROM a",
    "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT * FROM n",
    "(SELECT ticker FROM stock_data) EXCEPT (SELECT ticker FROM stock_monthly_change)",
    "SELECT rank() OVER w, (SELECT 1 FROM stock_data) FROM stock_data WINDOW w AS (ORDER BY date)",
    "SELECT * FROM range(3) JOIN VALUES (1) v(id) USING (id)",
    "TABLE stock_data",
]

REJECTED_QUERIES = [
    "",
    ";",
    "Sorry, these tables cannot answer that.",
    "SELECT (close FROM stock_data",
    "SELECT 1; SELECT 2",
    "SELECT * FROM stock_data; s",
    "DROP TABLE stock_data",
    "SET spark.sql.ansi.enabled = false",
    "SHOW TABLES",
    "EXPLAIN SELECT 1",
    "CACHE TABLE t AS SELECT 1",
    "EXECUTE IMMEDIATE 'SELECT 1'",
    "BEGIN SELECT 1; END",
    "WITH x AS (SELECT * FROM stock_data) INSERT INTO stock_data SELECT * FROM x",
    "FROM stock_data --;\nINSERT OVERWRITE DIRECTORY '/nowhere' USING csv SELECT *",
    "SELECT * FROM secrets",
    "SELECT * FROM other.stock_data",
    "SELECT * FROM parquet.`/nowhere`",
    "WITH `text, /nowhere` AS (SELECT 1) SELECT * FROM text.`/nowhere`",
    "SELECT * FROM stock_data WHERE EXISTS (SELECT 1 FROM secrets)",
    "SELECT count(*) FILTER (WHERE ticker IN (SELECT * FROM secrets)) FROM stock_data",
    "SELECT * FROM stock_data ORDER BY (SELECT 1 FROM secrets)",
    "SELECT * FROM stock_data, LATERAL (SELECT * FROM secrets)",
    "SELECT 1 FROM stock_data GROUP BY GROUPING SETS (((SELECT 1 FROM secrets)))",
    "SELECT * FROM explode((SELECT collect_list(x) FROM secrets))",
    "VALUES ((SELECT 1 FROM secrets))",
    "WITH unused AS (SELECT * FROM secrets) SELECT 1",
    "WITH secrets AS (SELECT * FROM secrets) SELECT * FROM secrets",
    "WITH a AS (SELECT * FROM secrets), secrets AS (SELECT 1) SELECT * FROM a",
    "SELECT * FROM (WITH secrets AS (SELECT 1) SELECT * FROM secrets) JOIN secrets",
    "SELECT sum(close) OVER w FROM stock_data WINDOW w AS (ORDER BY (SELECT 1 FROM secrets))",
    "SELECT sum(close) OVER w FROM stock_data WINDOW w AS (ORDER BY reflect('a', 'b'))",
    "SELECT * FROM IDENTIFIER('sec' || 'rets')",
    "SELECT IDENTIFIER('ref' || 'lect')('a', 'b')",
    "SELECT Java_Method('java.lang.System', 'getenv')",
    "SELECT TRANSFORM (ticker) USING 'cat' FROM stock_data",
    "SELECT * FROM python_worker_logs()",
    pytest.param(
        "SELECT " + "(" * 3000 + "1" + ")" * 3000 + " FROM secrets", id="too deep"
    ),
]


def test_sandbox_is_isolated_from_caller_session(spark):
    prices_df = make_df(
        spark, "stock_data", EdgeCaseTableGenerator(seed=1).stock_data()
    )
    sandbox = SqlSandbox(prices_df)
    assert rows_of(
        sandbox.query("SELECT count(*), '${env:HOME}' FROM stock_data;")
    ) == [(prices_df.count(), "${env:HOME}")]
    with pytest.raises(RejectedStatementError, match="it reads secrets"):
        sandbox.query("SELECT * FROM secrets")
    assert not spark.catalog.tableExists("stock_data")
    assert spark.catalog.listTables("global_temp") == []
    assert spark.conf.get("spark.sql.runSQLOnFiles") == "true"


def test_sandbox_runs_generated_sql_with_postgres_syntax(spark):
    prices_df = make_df(
        spark, "stock_data", EdgeCaseTableGenerator(seed=1).stock_data()
    )
    result_df = SqlSandbox(prices_df).query(
        """SELECT Ticker, Date, Close, Monthly_Change_Pct
           FROM stock_data bar JOIN stock_monthly_change USING (ticker)
           WHERE month_start_date = date_trunc('month', date)
             AND month_start_date >= '2024-01-01'::timestamp AND extract(year FROM date) < 2025
             AND date IN (SELECT max(date) FROM stock_data other
                          WHERE other.ticker = bar.ticker GROUP BY date_trunc('month', date))"""
    )
    assert (
        rows_of(result_df)
        == rows_of(month_end_close_with_change(prices_df, 2024))
        != []
    )
