"""Shared helpers for building column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

P = ParamSpec("P")


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def built_once(builder: Callable[P, Column]) -> Callable[P, Column]:
    """Memoize ``builder`` per SparkContext for calls with only positional string or integer arguments.

    Each expression node costs several JVM calls, so on a small table rebuilding the cleaning rules takes as long
    as running them. Expressions are immutable and hold no data, so sharing them is safe.
    """
    cached_builder = lru_cache(maxsize=256)(
        lambda _context, *builder_args: builder(*builder_args)
    )

    @wraps(builder)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> Column:
        if kwargs or not all(isinstance(arg, str | int) for arg in args):
            return builder(*args, **kwargs)
        return cached_builder(SparkContext.getOrCreate(), *args)

    return wrapper
