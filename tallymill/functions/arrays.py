"""Expressions on array columns that hold a matrix row or a vector chunk."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.predicates import all_of, is_true


def contains_all(cells: ColumnOrName, query_rows: Iterable[Iterable]) -> Column:
    """Check that the array contains all values in ``query_rows``, ignoring order and duplicates."""
    required_values = sorted({value for row in query_rows for value in row})
    return is_true(all_of(F.array_contains(cells, value) for value in required_values))


def is_not_constant(cells: ColumnOrName) -> Column:
    """Check whether the array contains at least two distinct non-null values."""
    return is_true(F.array_min(cells) != F.array_max(cells))


def replace_value(cells: ColumnOrName, old: Column, new: Column | float) -> Column:
    """Replace every occurrence of ``old`` in the array with ``new``."""
    return F.transform(cells, lambda cell: F.when(cell == old, new).otherwise(cell))


def element_at_index(cells: ColumnOrName, index: ColumnOrName) -> Column:
    """Return the element at a zero-based 64-bit index, or null if it is out of bounds."""
    return F.get(cells, as_column(index).try_cast("int"))


def values_after(cells: ColumnOrName, marker: float) -> Column:
    """Return the elements that immediately follow an occurrence of ``marker``."""
    return F.filter(cells, lambda _, index: F.get(cells, index - 1) == marker)


def run_start_indexes(cells: ColumnOrName) -> Column:
    """Return the zero-based start index of each run of equal elements, using null-safe equality."""

    def index_if_run_start(cell: Column, index: Column) -> Column:
        return F.when(
            (index == 0) | ~cell.eqNullSafe(F.get(cells, index - 1)), index
        ).otherwise(-1)

    return F.array_remove(F.transform(cells, index_if_run_start), -1)
