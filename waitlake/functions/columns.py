"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def or_zero(name: str) -> Column:
    """Replace nulls with 0, typically in a count column after an outer join."""
    return F.coalesce(name, F.lit(0)).alias(name)


def force_column_read(*columns: Column | str) -> Column:
    """Return an always-true predicate that forces a scan to read ``columns``, exposing any corruption in them."""
    return F.xxhash64(*columns) >= -(2**63)


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap ``column`` in a generator to block predicate pushdown without changing its value.

    Spark inlines a column's expression into each filter it pushes down, but stops at a generator. Use this
    to avoid recomputing an expensive column in downstream filters.
    """
    return F.explode(F.array(column))
