"""Distribution statistics over the finite numbers in a DataFrame's ``value`` column."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import is_finite
from tallymill.operators.quantiles import (
    accumulate_weights,
    count_sorted_values,
    cumulative_weights,
    percentiles,
    sorted_positions,
)
from tallymill.operators.sketches import approximate_percentiles
from tallymill.sources.numeric_text import read_numbers

BENCHMARK = 60.0
PERCENTILES = range(101)


def filter_finite_values(df: DataFrame) -> DataFrame:
    """Select the ``value`` column, dropping nulls, NaNs and infinities."""
    return df.where(is_finite("value")).select("value")


def sort_with_position(df: DataFrame) -> DataFrame:
    """Return each finite value with its position in ascending sort order."""
    return sorted_positions(filter_finite_values(df), "value")


def percentile_grid(df: DataFrame) -> DataFrame:
    """Return exact, interpolated percentiles 0 to 100."""
    return percentiles(
        cumulative_weights(filter_finite_values(df), [], "value"), [], PERCENTILES
    )


def estimated_percentile_grid(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate percentiles 0 to 100 in one pass without sorting. The min and max are exact."""
    summary_df = approximate_percentiles(
        filter_finite_values(df), [], "value", PERCENTILES[1:-1], rank_error
    )
    percentile_values = F.concat(F.array("min"), "estimates", F.array("max"))
    return summary_df.select(
        F.posexplode(percentile_values).alias("percentile", "value")
    )


def compare_to_benchmark(df: DataFrame, benchmark: float = BENCHMARK) -> DataFrame:
    """Return one row of statistics comparing the sample to ``benchmark``, in one pass over it.

    ``mean_excess`` is the mean minus the benchmark, ``first_percentile`` is the lowest integer
    percentile above the benchmark, and ``share_above`` is the fraction of values above it.
    ``std`` is the population standard deviation.
    """
    value_counts = count_sorted_values(filter_finite_values(df), [], "value")
    value = F.col("value")
    percentile = F.col("percentile")

    def weighted_mean(expr: Column) -> Column:
        return F.sum(expr * F.col("rows")) / F.sum("rows")

    mean = F.lit(value_counts.rows.agg(weighted_mean(value)).first()[0])
    moments_df = value_counts.rows.agg(
        F.struct(
            (mean - benchmark).alias("mean_excess"),
            weighted_mean((value > benchmark).cast("int")).alias("share_above"),
            F.sqrt(weighted_mean(F.pow(value - mean, 2))).alias("std"),
        )
    )
    percentile_stats_df = percentiles(
        accumulate_weights(value_counts), [], PERCENTILES
    ).agg(
        F.max(F.when(percentile == 50, value)).alias("median"),
        F.min(F.when(value > benchmark, percentile)).alias("first_percentile"),
    )
    return percentile_stats_df.withColumn("moments", moments_df.scalar()).select(
        "moments.mean_excess",
        "median",
        "first_percentile",
        "moments.share_above",
        "moments.std",
    )


def profile_numeric_text(
    spark: SparkSession,
    path: str,
    benchmark: float = BENCHMARK,
    long_lines: bool = False,
) -> DataFrame:
    """Run ``compare_to_benchmark`` on a sample read from files of comma-separated numbers."""
    return compare_to_benchmark(
        read_numbers(spark, path, long_lines=long_lines), benchmark
    )
