"""Embedding and chat models that the user supplies. A model's failure is a value, not a stop."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, nullif, when

from barloom.sources.services import call_per_row, format_error, post_json


@dataclass(frozen=True)
class Embedder:
    """An embedding model: ``embed`` turns up to ``batch_size`` texts into one vector each.

    ``name`` is stored with an index, so that vectors of different models are never mixed.
    """

    name: str
    dimensions: int
    embed: Callable[[list[str]], Sequence[Sequence[float]]]
    batch_size: int = 16


def embed_texts(rows: DataFrame, text_column: str, embedder: Embedder) -> DataFrame:
    """Set ``embedding`` and ``embedding_error``; both are null for a null or empty text."""
    embed = arrow_udf(
        lambda texts: _embed_array(embedder, texts),
        "struct<vector: array<float>, error: string>",
    ).asNondeterministic()
    embedded = rows.withColumn("_embedded", embed(nullif(col(text_column), lit(""))))
    return embedded.withColumns(
        {
            "embedding": col("_embedded.vector"),
            "embedding_error": col("_embedded.error"),
        }
    ).drop("_embedded")


class ChatModel(Protocol):
    """Anything that can answer a table of prompts."""

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add ``completion`` and ``error`` to rows of (``question_id``, ``prompt``)."""


@dataclass(frozen=True)
class LiveChat:
    """Calls ``reply(prompt)`` on the executors, at most ``connections`` at a time if set."""

    reply: Callable[[str], str]
    connections: int | None = None
    pause: float = 0.0

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add ``completion`` and ``error``. A null prompt isn't sent."""
        if self.connections:
            prompts = prompts.repartition(self.connections, "question_id")
        call = partial(_chat_reply, self.reply)
        return call_per_row(
            prompts, "prompt", call, "completion string, error string", self.pause
        )


@dataclass(frozen=True)
class RecordedChat:
    """Replays the ``completion`` that is on record for each ``question_id``."""

    replies: DataFrame

    def complete(self, prompts: DataFrame) -> DataFrame:
        """Add ``completion``, and an ``error`` where there is none."""
        recorded = self.replies.select("question_id", "completion")
        error = when(col("completion").isNull(), "no reply on record")
        return prompts.join(recorded, "question_id", "left").withColumn("error", error)


def hosted_embedder(
    base_url: str, model: str, dimensions: int, key_variable: str
) -> Embedder:
    """An embedder behind an ``/embeddings`` endpoint of the widely used JSON form.

    Each executor reads the API key from the environment variable ``key_variable``, so the key
    never becomes part of a task or a plan.
    """

    def embed(texts: list[str]) -> list[list[float]]:
        request = {"model": model, "input": texts}
        reply = post_json(
            f"{base_url.rstrip('/')}/embeddings", request, os.getenv(key_variable)
        )
        return [
            item["embedding"]
            for item in sorted(reply["data"], key=lambda item: item["index"])
        ]

    return Embedder(model, dimensions, embed)


def hosted_chat(
    base_url: str, model: str, key_variable: str, connections: int = 8
) -> LiveChat:
    """A chat model behind a ``/chat/completions`` endpoint, asked at temperature 0."""

    def reply(prompt: str) -> str:
        messages = [{"role": "user", "content": prompt}]
        request = {"model": model, "temperature": 0, "messages": messages}
        url = f"{base_url.rstrip('/')}/chat/completions"
        return post_json(url, request, os.getenv(key_variable))["choices"][0][
            "message"
        ]["content"]

    return LiveChat(reply, connections)


def _chat_reply(reply: Callable[[str], str], prompt: str | None) -> dict:
    if prompt is None:
        return {"error": "there is no question"}
    try:
        completion = reply(prompt)
        if not isinstance(completion, str):
            raise TypeError(f"the model returned {type(completion).__name__}, not text")
        return {"completion": completion.encode(errors="replace").decode()}
    except Exception as error:
        return {"error": format_error(error)}


def _embed_array(embedder: Embedder, texts: pa.Array) -> pa.Array:
    """Embed each distinct text of a batch once."""
    encoded = texts.dictionary_encode()
    distinct = encoded.dictionary.to_pylist()
    results = []
    for start in range(0, len(distinct), embedder.batch_size):
        results += _embed_batch(embedder, distinct[start : start + embedder.batch_size])
    result_type = pa.struct({"vector": pa.list_(pa.float32()), "error": pa.string()})
    return pa.array(results, result_type).take(encoded.indices)


def _embed_batch(embedder: Embedder, texts: list[str]) -> list[tuple]:
    """A (vector, error) per text. A failed batch is retried singly to spare the innocent texts."""
    try:
        vectors = embedder.embed(texts)
        if [len(vector) for vector in vectors] != [embedder.dimensions] * len(texts):
            raise ValueError(
                f"expected a vector of {embedder.dimensions} numbers per text"
            )
        return [(vector, None) for vector in vectors]
    except Exception as error:
        if len(texts) == 1:
            return [(None, format_error(error))]
        return [result for text in texts for result in _embed_batch(embedder, [text])]
