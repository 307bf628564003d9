"""Approximate aggregates from mergeable sketches: one pass, fixed memory, no raw-row shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.session import get_shuffle_partitions

# Number of tasks in the intermediate merge, so that no single task receives every sketch.
MERGE_TASKS = 64


def approximate_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    rank_error: float,
) -> DataFrame:
    """Return an array of percentile ``estimates`` and exact ``count``, ``min``, ``max`` per group.

    Each estimate is a value from the group, with a rank error of at most ``rank_error * count``.
    """
    accuracy = math.ceil(4 / rank_error)
    fractions = [percent / 100 for percent in percents]
    # A single task merges each group's sketches, so cap their number by cluster size rather than
    # letting it grow with the data.
    spark = df.sparkSession
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    grouped = df.coalesce(num_partitions).groupBy(*keys)
    return grouped.agg(
        F.count(column).alias("count"),
        F.min(column).alias("min"),
        F.percentile_approx(column, fractions, accuracy).alias("estimates"),
        F.max(column).alias("max"),
    )


def frequent_values(
    df: DataFrame, column: str, min_share: float, tolerance: float
) -> DataFrame:
    """Return values found in at least ``min_share`` of non-null rows, with ``estimated_count``.

    The count error is at most ``tolerance`` times the row count. Values whose share is below
    ``min_share - tolerance`` are never returned.
    """
    if not 0 < tolerance < min_share:
        raise ValueError(
            "The tolerance must be positive and below the share that is asked for."
        )
    # With m counters, the error is at most 3.5 / m of the row count. Target half the tolerance.
    num_counters = math.ceil(7 / tolerance)
    threshold = min_share - tolerance / 2
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col(column), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_k = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(math.ceil(2 / threshold))
    )
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.spark_partition_id() % MERGE_TASKS)
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
        # Merging zero sketches fails, so group by a constant: empty input then yields no groups.
        .groupBy(F.lit("all"))
        .agg(F.sum("rows").alias("rows"), top_k.alias("leaders"))
        .select("rows", F.inline("leaders"))
        .where(F.col("count") >= F.col("rows") * threshold)
        .select(F.col("item").alias(column), F.col("count").alias("estimated_count"))
    )
