"""Validation for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    greatest,
    lit,
    size,
)

DIMENSIONS = 32


def is_valid_embedding(embedding: Column, dimensions: int = DIMENSIONS) -> Column:
    """Check that a vector has exactly ``dimensions`` finite, non-null elements, not all zero."""
    max_abs = greatest(array_max(embedding), -array_min(embedding))
    # array_contains returns null when there is no match and the array contains a null element.
    has_no_nan_or_null = ~array_contains(embedding, lit(math.nan).cast("float"))
    is_valid = (
        (size(embedding) == dimensions)
        & has_no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    return coalesce(is_valid, lit(False))
