"""Deterministic stub models for dry runs of the question jobs without an external service."""

from __future__ import annotations

import hashlib

import numpy as np

from barloom.functions.vectors import DIMENSIONS
from barloom.sources.models import Embedder

MAX_PROMPT_LENGTH = 2000


def _code_point_histograms(texts: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4")
    text_indices = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    bin_indices = text_indices * DIMENSIONS + code_points % DIMENSIONS
    counts = np.bincount(bin_indices, minlength=len(texts) * DIMENSIONS).reshape(
        -1, DIMENSIONS
    )
    return (counts / np.linalg.norm(counts, axis=1, keepdims=True)).astype(np.float32)


# Embeds text as an L2-normalized histogram of its code points modulo 32.
CODE_POINT_EMBEDDER = Embedder(
    "code-points-32", DIMENSIONS, _code_point_histograms, batch_size=2048
)


def digest_reply(prompt: str) -> str:
    """Return a query selecting the prompt's SHA-256. Raises on long prompts, like a real model."""
    if len(prompt) > MAX_PROMPT_LENGTH:
        raise ValueError(f"the prompt is longer than {MAX_PROMPT_LENGTH} characters")
    return f"SELECT '{hashlib.sha256(prompt.encode()).hexdigest()}'"
