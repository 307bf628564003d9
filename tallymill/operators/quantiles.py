"""Exact order statistics for groups of any size.

Spark's ``percentile`` keeps all of a group's distinct values in one task's memory. Here equal
values are counted first and the counts are ranked as a sliced series, so memory stays bounded.
Values must be finite or null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.functions.numbers import floor_divide
from tallymill.operators.sequences import expand_range
from tallymill.operators.series import SLICE_COLUMN, Series, slice_by_range

QUARTILES = (25, 50, 75)


def count_sorted_values(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    weight: ColumnOrName | None = None,
    slice_rows: int | None = None,
) -> Series:
    """Return each distinct ``value`` per group, sorted, with its count or weight in ``rows``."""
    counts = df.groupBy(*keys, F.col(column).alias("value")).agg(
        F.sum(F.lit(1) if weight is None else weight).alias("rows")
    )
    return slice_by_range(counts, keys, ["value"], slice_rows)


def cumulative_weights(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    weight: ColumnOrName | None = None,
    slice_rows: int | None = None,
) -> DataFrame:
    """Compute the exact distribution of ``column`` in each group; see ``accumulate_weights``."""
    return accumulate_weights(count_sorted_values(df, keys, column, weight, slice_rows))


def accumulate_weights(series: Series) -> DataFrame:
    """Compute each group's cumulative distribution from the output of ``count_sorted_values``.

    Returns one row per distinct ``value``, with its ``weight`` and the cumulative weight of all
    lower values in ``below``. ``total`` and ``mean`` describe the whole group. Nulls get a separate
    row with zero weight and their count in ``missing``.
    """
    value, keys = F.col("value"), series.keys
    df = series.rows.withColumn(
        "weight", F.when(value.isNull(), 0).otherwise(F.col("rows"))
    )

    slices_window = series.across_slices()
    preceding_window = slices_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = slices_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weighted_sum = F.sum(value.cast("double") * F.col("weight"))
    slice_totals = (
        df.groupBy(SLICE_COLUMN)
        .agg(F.sum("weight").alias("weight"), weighted_sum.alias("mass"))
        .select(
            SLICE_COLUMN,
            F.coalesce(F.sum("weight").over(preceding_window), F.lit(0)).alias(
                "carried"
            ),
            F.sum("weight").over(group_window).alias("total"),
            F.sum("mass").over(group_window).alias("mass"),
        )
    )
    running_window = series.within_slice().rowsBetween(Window.unboundedPreceding, 0)
    return (
        df.withColumn("so_far", F.sum("weight").over(running_window))
        .join(slice_totals, SLICE_COLUMN)
        .select(
            *keys,
            "value",
            "weight",
            (F.col("carried") + F.col("so_far") - F.col("weight")).alias("below"),
            "total",
            F.try_divide("mass", "total").alias("mean"),
            (F.col("rows") - F.col("weight")).alias("missing"),
        )
    )


def _percentile(percent: Column) -> Column:
    """Aggregate over ``cumulative_weights``: interpolate at position (n - 1) * percent / 100."""
    scaled_position = (F.col("total") - 1) * percent

    def get_value_at(position: Column) -> Column:
        covers_position = (position - F.col("below")).between(0, F.col("weight") - 1)
        return F.max(F.when(covers_position, F.col("value").cast("double")))

    low = get_value_at(floor_divide(scaled_position, 100))
    high = get_value_at(floor_divide(scaled_position + 99, 100))
    return F.least(high, low + (high - low) * (F.max(scaled_position % 100) / 100))


def percentiles(
    distribution: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return the keys, ``percentile`` and interpolated ``value`` from ``cumulative_weights``.

    Percents must be integers, which keeps positions exact. All-null groups produce no rows.
    """
    if any(percent not in range(101) for percent in percents):
        raise ValueError("Percents are whole numbers from 0 to 100.")
    percent = F.col("percentile")
    # With positions scaled by 100, percentiles are ``spacing`` apart, and a value contributes to
    # those from ``first`` to ``last``. Most values contribute to none and are filtered out early.
    spacing = F.col("total") - 1
    first = F.col("below") * 100 - 99
    last = (F.col("below") + F.col("weight")) * 100 - 1
    is_candidate = last % F.greatest(spacing, F.lit(1)) <= last - first
    return (
        distribution.where(F.col("value").isNotNull() & is_candidate)
        .withColumn("percentile", F.explode(F.lit([int(p) for p in percents])))
        .where((spacing * percent).between(first, last))
        .groupBy(*keys, "percentile")
        .agg(_percentile(percent).alias("value"))
    )


def describe(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute summary statistics for each group in one pass over ``df``.

    Returns the keys, ``missing`` (nulls), ``count`` (non-nulls), ``mean``, the sample standard
    deviation ``std``, ``min``, the exact quartiles ``p25``, ``p50`` and ``p75``, and ``max``.
    """
    sum_of_squares = F.sum(F.col("weight") * F.pow(F.col("value") - F.col("mean"), 2))
    return (
        cumulative_weights(df, keys, column)
        .groupBy(*keys)
        .agg(
            F.coalesce(F.sum("missing"), F.lit(0)).alias("missing"),
            F.coalesce(F.sum("weight"), F.lit(0)).alias("count"),
            F.max("mean").alias("mean"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum("weight") - 1)).alias("std"),
            F.min("value").alias("min"),
            *(
                _percentile(F.lit(percent)).alias(f"p{percent}")
                for percent in QUARTILES
            ),
            F.max("value").alias("max"),
        )
    )


def weighted_median(
    df: DataFrame, keys: Sequence[str], column: str, weight: str, output_column: str
) -> DataFrame:
    """Return each group's lowest value whose cumulative weight is at least half of the total.

    Rows without both a value and a positive weight are ignored; a group of only those gets null.
    """
    masked_df = df.withColumn("_weighed", F.when(F.col(weight) > 0, F.col(column)))
    reaches_half = (F.col("below") + F.col("weight")) * 2 >= F.col("total")
    return (
        cumulative_weights(masked_df, keys, "_weighed", weight)
        .groupBy(*keys)
        .agg(F.min(F.when(reaches_half, F.col("value"))).alias(output_column))
    )


def sorted_positions(df: DataFrame, column: str) -> DataFrame:
    """Return every non-null ``value`` with its zero-based ``position`` in ascending order.

    Duplicates are aggregated into counts and expanded last, so frequent values cause no skew.
    """
    distribution = cumulative_weights(df.where(F.col(column).isNotNull()), [], column)
    first = F.col("below")
    last = F.col("below") + F.col("weight") - 1
    runs = distribution.select("value", "below", "weight")
    return expand_range(runs, "position", first, last).select("position", "value")
