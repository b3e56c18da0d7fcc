"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from postlens.queries import (
    cleaning,
    clusters,
    corpus,
    embeddings,
    energy,
    explorer,
    feeds,
    runs,
    scores,
    streams,
    upkeep,
)

_MODULES = (
    feeds,
    cleaning,
    embeddings,
    clusters,
    scores,
    runs,
    upkeep,
    explorer,
    corpus,
    energy,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions by name, in pipeline order."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and inspect.getmodule(value) is module
        and not name.startswith("_")
    }
