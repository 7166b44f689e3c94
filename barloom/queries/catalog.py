"""Registry of all named queries, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barloom.queries import (
    analytics,
    downloads,
    loading,
    quality,
    questions,
    recovery,
    resampling,
    streams,
    symbols,
)

AREAS = (
    symbols,
    downloads,
    recovery,
    loading,
    resampling,
    quality,
    analytics,
    questions,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in AREAS
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
