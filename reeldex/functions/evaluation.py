"""Helpers that avoid rebuilding or re-evaluating expensive column expressions."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, no matter how often ``body`` references it.

    Spark re-evaluates an expression for every element when it appears inside an array lambda,
    which would make processing a long text quadratic.
    """
    return transform(array(value), body)[0]


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` so that downstream filters cannot be pushed down through it.

    Spark would otherwise inline the whole expression into the filter, and might push that copy
    ahead of a ``distinct``.
    """
    return explode(array(value))


@lru_cache(maxsize=64)
def built_once(function: Callable[..., Column], *columns: str) -> Column:
    """Apply ``function`` to the named columns and cache the resulting expression.

    Building a large expression takes thousands of JVM calls, which a service would otherwise
    repeat for every batch and request. Expressions hold no data, so they are safe to cache.
    """
    return function(*map(col, columns))
