"""Running aggregates, lead values and row numbers over ordered groups of any size.

A regular window function processes an entire group in one task. To avoid that, each group is
first split into slices of bounded size. Window functions run within each slice, and values that
cross slice boundaries come from a summary with one row per slice.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.numbers import floor_divide
from tallymill.workspace import materialize

SLICE_COLUMN = "_slice"
ORDER_COLUMN = "_place"

SLICE_ROWS = 8192

# Fall back to range slicing when the mean gap between positions exceeds this threshold.
MAX_MEAN_GAP = 8


@dataclass(frozen=True)
class Series:
    """Ordered groups of rows, split into slices.

    ``rows`` has two helper columns. ``ORDER_COLUMN`` is an integer that increases within each
    group. ``SLICE_COLUMN`` is a struct of the grouping keys and the slice index. The struct itself
    is never null, so it works as a join key even for groups with null keys.
    """

    rows: DataFrame
    keys: Sequence[str]

    def where(self, condition: Column) -> "Series":
        """Filter rows by ``condition``, preserving their slice assignments."""
        return Series(self.rows.where(condition), self.keys)

    def within_slice(self) -> WindowSpec:
        """Return an ordered window partitioned by slice."""
        return Window.partitionBy(SLICE_COLUMN).orderBy(ORDER_COLUMN)

    def across_slices(self) -> WindowSpec:
        """Return a window over each group's slices, for a summary with one row per slice."""
        return Window.partitionBy(self.group()).orderBy(F.col(SLICE_COLUMN)["_number"])

    def group(self) -> Column:
        """Return the slice's grouping keys as a struct."""
        return F.struct(*self.slice_keys())

    def slice_keys(self) -> list[Column]:
        """Extract the grouping keys, for DataFrames that only have them in ``SLICE_COLUMN``."""
        return [F.col(SLICE_COLUMN)[key].alias(key) for key in self.keys]


def slice_by_position(
    df: DataFrame,
    keys: Sequence[str],
    position_column: str,
    slice_rows: int = SLICE_ROWS,
) -> Series:
    """Slice groups by bucketing an integer column that is unique per group, without a scan."""
    slice_index = floor_divide(position_column, slice_rows).alias("_number")
    return Series(
        df.withColumns(
            {
                SLICE_COLUMN: F.struct(*keys, slice_index),
                ORDER_COLUMN: F.col(position_column),
            }
        ),
        keys,
    )


def slice_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int | None = None,
) -> Series:
    """Slice groups by any sort key that is unique within a group.

    Range partitioning spreads large groups over many partitions. Its boundaries are sampled, so
    the sorted rows are materialized: all downstream stages, including retries, must see the same
    slices. The default slice size grows with the square root of the row count, which keeps the
    slices and the per-slice summary similarly small.
    """
    sort_columns = [*keys, *order_by]
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    materialized_df = materialize(
        sorted_df.withColumn(ORDER_COLUMN, F.monotonically_increasing_id()), "sorted"
    )
    if slice_rows is None:
        slice_rows = max(SLICE_ROWS, math.isqrt(materialized_df.count()))
    return slice_by_position(materialized_df, keys, ORDER_COLUMN, slice_rows)


def slice_numbered(df: DataFrame, keys: Sequence[str], position_column: str) -> Series:
    """Slice by position to avoid a sort, after checking that the positions are dense enough.

    Sparse positions would produce one slice per row, so they fall back to range slicing.
    """
    row_count, min_pos, max_pos = df.agg(
        F.count("*"), F.min(position_column), F.max(position_column)
    ).first()
    if row_count and max_pos - min_pos > row_count * MAX_MEAN_GAP:
        return slice_by_range(df, keys, [position_column])
    return slice_by_position(df, keys, position_column)


def _with_running_aggregate(
    series: Series,
    output_column: str,
    value: ColumnOrName,
    aggregate: Callable[[ColumnOrName], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    preceding_slices = series.across_slices().rowsBetween(Window.unboundedPreceding, -1)
    prefix_agg_df = (
        series.rows.groupBy(SLICE_COLUMN)
        .agg(aggregate(value).alias("_total"))
        .select(
            SLICE_COLUMN, aggregate("_total").over(preceding_slices).alias("_carried")
        )
        .where(F.col("_carried").isNotNull())
    )
    running_window = series.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    return (
        series.rows.withColumn(output_column, aggregate(value).over(running_window))
        .join(prefix_agg_df, SLICE_COLUMN, "left")
        .withColumn(output_column, combine(F.col(output_column), F.col("_carried")))
        .drop(SLICE_COLUMN, ORDER_COLUMN, "_carried")
    )


def with_running_sum(
    series: Series, output_column: str, value: ColumnOrName
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row."""
    return _with_running_aggregate(
        series, output_column, value, F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def with_running_max(
    series: Series, output_column: str, value: ColumnOrName
) -> DataFrame:
    """Add the running maximum of ``value`` within each group, including the current row."""
    return _with_running_aggregate(series, output_column, value, F.max, F.greatest)


def with_row_number(series: Series, output_column: str, start: int = 0) -> DataFrame:
    """Add consecutive 64-bit row numbers within each group, beginning at ``start``."""
    return with_running_sum(series, output_column, F.lit(1)).withColumn(
        output_column, F.col(output_column) + (start - 1)
    )


def with_next(series: Series, output_column: str, value: ColumnOrName) -> DataFrame:
    """Add the next row's ``value`` within each group (``lead``), or null for the last row."""
    value_struct = F.struct(as_column(value).alias("value"))
    next_slice_df = (
        series.rows.groupBy(SLICE_COLUMN)
        .agg(F.min_by(value_struct, ORDER_COLUMN).alias("_first"))
        .select(
            SLICE_COLUMN,
            F.lead("_first").over(series.across_slices()).alias("_following"),
        )
        .where(F.col("_following").isNotNull())
    )
    return (
        series.rows.withColumn(
            output_column, F.lead(value_struct).over(series.within_slice())
        )
        .join(next_slice_df, SLICE_COLUMN, "left")
        .withColumn(output_column, F.coalesce(output_column, "_following")["value"])
        .drop(SLICE_COLUMN, ORDER_COLUMN, "_following")
    )
