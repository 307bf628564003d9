"""Expressions for parsing, validating and binning numbers."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse one to nine ASCII digits as an int, returning null for any other input."""
    text = as_column(text)
    return F.when(text.rlike(r"\A[0-9]{1,9}\z"), text.try_cast("int"))


def is_finite(number: ColumnOrName) -> Column:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    number = as_column(number)
    return (number > -math.inf) & (number < math.inf)


def floor_divide(number: ColumnOrName, divisor: int) -> Column:
    """Floor-divide using integer arithmetic, so the result stays exact beyond 2**53."""
    number = as_column(number)
    return F.call_function("div", number, F.lit(divisor)) - (number % divisor < 0).cast(
        "long"
    )


def negate_between(number: ColumnOrName, low: float, high: float) -> Column:
    """Negate values strictly between ``low`` and ``high``."""
    number = as_column(number)
    return F.when((number > low) & (number < high), -number).otherwise(number)


def bin_label(
    number: ColumnOrName, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the bin containing the value, or null if it is out of range.

    Bins are right-inclusive, and the first bin also includes its lower edge.
    """
    if not labels or len(edges) != len(labels) + 1:
        raise ValueError("Give at least one label, and one more edge than labels.")
    if any(low >= high for low, high in pairwise(edges)):
        raise ValueError("Edges must rise.")
    number = as_column(number)
    result = F.when(number < edges[0], F.lit(None))
    for upper, label in zip(edges[1:], labels):
        result = result.when(number <= upper, label)
    return result
