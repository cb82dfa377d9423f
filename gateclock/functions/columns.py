"""General helpers for building column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

T = TypeVar("T")

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)


def any_null(names: Iterable[str]) -> Column:
    """Return true where at least one of the columns is null."""
    return any_of(map(F.isnull, names))


def added(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Build a CASE WHEN that returns the label of the first true condition. Null conditions count as false."""
    (label, condition), *remaining = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Memoize the expressions returned by `build`, keyed on its hashable arguments, per Spark application.

    Every column operation is a call into the JVM. For the wide projections that nearly all jobs start with,
    these calls add up to about a second. Only expressions are cached, never data.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
