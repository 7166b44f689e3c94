"""Token ids and counts from a byte-level BPE vocabulary in a ``.tiktoken`` rank file."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from barloom.sources import filesystem

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Pre-tokenization regex that splits text before the byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Encode texts in chunks because the regex stack grows with long runs of one character class.
CHUNK_CHARS = 100_000


class Tokenizer:
    """A BPE tokenizer shipped in the task closure, so executors don't need the vocabulary file.

    ``path`` defaults to the multilingual vocabulary in the local directory ``$TOKENIZER_DIR``. The
    ``end_of_text`` token is appended to every text, including null and empty ones.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None:
            path = f"file:{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{DEFAULT_VOCABULARY}"
        lines = map(str.split, filesystem.read_text(spark, path).splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_of_text = max(self._ranks.values()) + 1

    def ids(self, text: Column) -> Column:
        """Encode ``text`` as an array of token ids."""
        return self._encoded(text, lambda ids: ids, "array<int>", pa.list_(pa.int32()))

    def count(self, text: Column) -> Column:
        """Count the tokens in ``text``."""
        return self._encoded(text, len, "long", pa.int64())

    def _encoded(
        self,
        text: Column,
        postprocess: Callable,
        return_type: str,
        arrow_type: pa.DataType,
    ) -> Column:
        @arrow_udf(return_type)
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = tiktoken.Encoding(
                "corpus",
                pat_str=SPLIT_PATTERN,
                mergeable_ranks=self._ranks,
                special_tokens={},
            )

            def tokenize(document: str) -> list[int]:
                token_ids: list[int] = []
                for chunk in _split_into_chunks(document):
                    token_ids += encoding.encode_ordinary(chunk)
                token_ids.append(self.end_of_text)
                return token_ids

            for texts in batches:
                yield pa.array(
                    [postprocess(tokenize(value.as_py() or "")) for value in texts],
                    arrow_type,
                )

        return encode(make_valid_utf8(text))


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split text into chunks at word boundaries, which leaves its tokenization unchanged.

    A chunk with no word boundary is cut at ``CHUNK_CHARS``, which may change the tokens.
    """
    start = 0
    while len(text) - start > CHUNK_CHARS:
        chunk = text[start : start + CHUNK_CHARS]
        chunk = chunk[: max(chunk.rfind(" "), chunk.rfind("\n"), 0)].rstrip() or chunk
        yield chunk
        start += len(chunk)
    yield text[start:]
