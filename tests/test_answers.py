"""Tests for question answering and charts, using fake questions, replies and a dummy API key."""

import hashlib
import io
import json
import urllib.request
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from barloom.operators.monthly import PCT
from barloom.operators.prompts import (
    CONTEXT_HEADING,
    build_instructions,
    starter_rules,
    with_context,
    with_prompt,
)
from barloom.operators.retrieval import RuleRetriever
from barloom.plans.rule_index import build_rule_index, read_rule_index
from barloom.queries import questions as queries
from barloom.schemas import CHANGE_VIEW_SCHEMA, PRICE_COLUMNS
from barloom.sources.models import Embedder, hosted_chat, hosted_embedder
from barloom.sources.stand_ins import CODE_POINT_EMBEDDER
from tests.inputs import NOON, day
from tests.support import (
    make_call_log,
    make_df,
    rows_of,
)

RULES_SCHEMA = "rule_id bigint, text string"


@pytest.fixture
def prices(spark):
    closes_by_ticker = {"A": (10, 15), "B": (20, 10)}
    rows = [
        {"ticker": ticker, "country": "TSX", "date": day(date_str), "close": close}
        for ticker, closes in closes_by_ticker.items()
        for date_str, close in zip(("2025-09-30", "2025-10-31"), closes)
    ]
    return make_df(spark, "stock_data", rows)


def make_counting_embedder(record_call, name="made-up"):
    def embed(texts):
        if "poison" in texts:
            raise ValueError("cannot embed this")
        for text in texts:
            record_call(text)
        return [[len(text), 1.0] for text in texts]

    return Embedder(name, 2, embed)


def test_prompt_contains_schemas_context_and_question_verbatim(spark, prices):
    vector = [1.0] * 32
    rules_df = make_df(
        spark, "rule_docs", [(2, "a\n{0} 100%", vector), (1, "***b** %s", vector)]
    )
    question = "what's {context} %d?"
    questions_df = make_df(
        spark, "user_questions", [(1, NOON, question, vector), (2, NOON, "", None)]
    )
    prompt_prefix = build_instructions(prices.selectExpr("*", "0D AS Dividends"))
    prompts_df = with_prompt(questions_df, RuleRetriever(rules_df), prompt_prefix)
    prompt_rows = rows_of(prompts_df, "question_id", "context", "prompt")

    (_, context, prompt), empty_question_row = prompt_rows
    assert context == f"{CONTEXT_HEADING}\n- RAG Rule: *b %s\n- RAG Rule: a\n{{0}} 100%"
    instructions, _, prompt_suffix = prompt.partition(context)
    assert all(
        name in instructions
        for name in (*PRICE_COLUMNS, CHANGE_VIEW_SCHEMA, "stock_data")
    )
    assert "volume bigint, dividends double)" in instructions
    assert prompt_suffix == f"\n\nQuestion: {question}\nSQL Query:"
    assert empty_question_row == (2, CONTEXT_HEADING, None)
    joined_df = with_context(questions_df, RuleRetriever(rules_df), broadcast_bytes=0)
    assert rows_of(joined_df, "question_id", "context") == [
        row[:2] for row in prompt_rows
    ]


def test_index_embeds_only_new_texts_unless_model_changes(spark, tmp_path, out):
    record_call, get_call_counts = make_call_log(tmp_path / "calls")
    initial_df = make_df(
        spark, RULES_SCHEMA, [(1, "a"), (2, "a"), (3, "bb"), (4, ""), (5, None)]
    )
    updated_df = make_df(spark, RULES_SCHEMA, [(1, "a"), (3, "ccc")])
    build_rule_index(initial_df, make_counting_embedder(record_call), out)
    index_df = build_rule_index(updated_df, make_counting_embedder(record_call), out)
    assert rows_of(index_df, "rule_id", "embedding") == [
        (1, [1.0, 1.0]),
        (3, [3.0, 1.0]),
    ]
    assert get_call_counts() == {"a": 1, "bb": 1, "ccc": 1}

    with pytest.raises(ValueError, match="was built with made-up"):
        read_rule_index(spark, out, CODE_POINT_EMBEDDER)
    build_rule_index(updated_df, make_counting_embedder(record_call, "another"), out)
    assert get_call_counts() == {"a": 2, "bb": 1, "ccc": 2}


@pytest.mark.parametrize("damaged", ["*.parquet", "*.json"])
def test_corrupt_index_is_rebuilt(spark, out, damaged):
    expected = rows_of(build_rule_index(starter_rules(spark), CODE_POINT_EMBEDDER, out))
    for path in Path(out).rglob(damaged):
        path.write_bytes(b"damaged for the test")
    assert (
        rows_of(build_rule_index(starter_rules(spark), CODE_POINT_EMBEDDER, out))
        == expected
    )


def test_embedding_failure_raises_and_persists_successful_embeddings(
    spark, tmp_path, out
):
    record_call, get_call_counts = make_call_log(tmp_path / "calls")
    with pytest.raises(RuntimeError, match="cannot embed this"):
        build_rule_index(
            make_df(spark, RULES_SCHEMA, [(1, "a"), (2, "poison")]),
            make_counting_embedder(record_call),
            out,
        )
    build_rule_index(
        make_df(spark, RULES_SCHEMA, [(1, "a")]),
        make_counting_embedder(record_call),
        out,
    )
    assert get_call_counts() == {"a": 1}


def reference_chart(rows, ranking_requested):
    """Return (kind, series, x, y) chart points for result rows keyed by lowercase column name."""
    columns = list(rows[0])
    date_columns = [name for name in columns if name in ("date", "month_start_date")]
    if ranking_requested and {"ticker", PCT} <= set(columns):
        kind, x, y_candidates = "ranking", "ticker", [PCT]
    elif date_columns and len({row.get("ticker") for row in rows}) > 1:
        close_columns = [name for name in columns if "close" in name]
        kind, x, y_candidates = (
            "multi_line",
            date_columns[0],
            [PCT] if PCT in columns else close_columns,
        )
    elif date_columns:
        kind, x, y_candidates = (
            "line",
            date_columns[0],
            [c for c in columns if c not in (*date_columns, "ticker")],
        )
    else:
        kind, x, y_candidates = "bar", columns[0], columns[1:]
    return [
        (
            kind,
            row["ticker"] if kind == "multi_line" else None,
            str(row[x]),
            float(row[y]),
        )
        for y in y_candidates[:1]
        for row in rows
        if row[y] is not None
    ]


def test_hosted_models_use_openai_compatible_api(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(
            (
                request.full_url,
                request.get_header("Authorization"),
                json.loads(request.data),
            )
        )
        vectors = [{"index": 1, "embedding": [2.0]}, {"index": 0, "embedding": [1.0]}]
        response = {"data": vectors, "choices": [{"message": {"content": "SELECT 1"}}]}
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    monkeypatch.setenv("MODEL_KEY", "made-up")
    base_url = "https://models.invalid/v1"
    assert hosted_embedder(base_url, "small", 1, "MODEL_KEY").embed(["a", "b"]) == [
        [1.0],
        [2.0],
    ]
    assert hosted_chat(base_url, "large", "MODEL_KEY").reply("why?") == "SELECT 1"
    assert sent_requests[0] == (
        f"{base_url}/embeddings",
        "Bearer made-up",
        {"model": "small", "input": ["a", "b"]},
    )
    assert (
        sent_requests[1][0] == f"{base_url}/chat/completions"
        and sent_requests[1][2]["temperature"] == 0
    )
