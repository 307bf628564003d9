"""Null-safe predicates and conditional aggregates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column


def is_true(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*columns: ColumnOrName) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return all_of(as_column(column).isNotNull() for column in columns)


def not_in(column: ColumnOrName, values: Iterable) -> Column:
    """Check that the value is not in ``values``. Unlike SQL ``NOT IN``, this is true for null."""
    return ~is_true(as_column(column).isin(list(values)))


def share(condition: Column) -> Column:
    """Aggregate: return the fraction of rows matching ``condition``, or null for empty input."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def all_rows_match(condition: Column) -> Column:
    """Aggregate: check that all rows match ``condition``. Unlike ``bool_and``, null is false."""
    return F.bool_and(is_true(condition))
