"""Multiset comparison of two DataFrames: duplicates count and row order is ignored."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_difference(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the values whose counts differ, with those counts as ``in_left`` and ``in_right``.

    The comparison is null-safe. Both sides are counted in one aggregation to avoid a join.
    """
    combined_df = left.select(*columns, F.lit(True).alias("_left")).unionByName(
        right.select(*columns, F.lit(False).alias("_left"))
    )
    return (
        combined_df.groupBy(*columns)
        .agg(
            F.count_if("_left").alias("in_left"),
            F.count_if(~F.col("_left")).alias("in_right"),
        )
        .where(F.col("in_left") != F.col("in_right"))
    )


def multiset_equal(
    left: DataFrame, right: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return a single row with an ``equal`` flag and the number of ``differing_values``."""
    return multiset_difference(left, right, columns).agg(
        (F.count("*") == 0).alias("equal"), F.count("*").alias("differing_values")
    )
