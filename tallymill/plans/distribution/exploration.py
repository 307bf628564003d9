"""Exploratory statistics and transformations of ``events`` values, overall and per event type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import is_finite, negate_between
from tallymill.functions.predicates import share
from tallymill.operators.quantiles import cumulative_weights, describe, percentiles
from tallymill.operators.ranking import is_at_max
from tallymill.plans.distribution.profile import BENCHMARK, PERCENTILES
from tallymill.plans.distribution.queries import read_sample
from tallymill.plans.matrices.queries import NEGATION_BOUNDS
from tallymill.sources.tables import read_table

BY_TYPE = ["event_type"]


def _read_finite_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "events").where(is_finite("value"))


def mean_excess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample mean minus the benchmark."""
    return read_sample(spark, data_dir).agg(
        (F.avg("value") - BENCHMARK).alias("mean_excess")
    )


def share_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of values above the benchmark."""
    return read_sample(spark, data_dir).agg(
        share(F.col("value") > BENCHMARK).alias("share_above")
    )


def spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the population standard deviation."""
    return read_sample(spark, data_dir).agg(F.stddev_pop("value").alias("std"))


def median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median."""
    cumulative_counts = cumulative_weights(read_sample(spark, data_dir), [], "value")
    return percentiles(cumulative_counts, [], [50]).agg(F.max("value").alias("median"))


def summary_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles per event type."""
    return describe(_read_finite_events(spark, data_dir), BY_TYPE, "value").drop(
        "missing"
    )


def percentiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles 0 to 100 per event type."""
    cumulative_counts = cumulative_weights(
        _read_finite_events(spark, data_dir), BY_TYPE, "value"
    )
    return percentiles(cumulative_counts, BY_TYPE, PERCENTILES)


def first_percentile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest integer percentile above the benchmark per event type, or null if none."""
    percentile_above = F.when(F.col("value") > BENCHMARK, F.col("percentile"))
    grouped = percentiles_by_type(spark, data_dir).groupBy(*BY_TYPE)
    return grouped.agg(F.min(percentile_above).alias("first_percentile"))


def negated_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample with values strictly between 3 and 8 negated."""
    negated = negate_between("value", *NEGATION_BOUNDS).alias("value")
    return _read_finite_events(spark, data_dir).select("event_id", negated)


def max_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace every occurrence of the sample maximum with zero."""
    events_df = _read_finite_events(spark, data_dir)
    value = F.when(is_at_max(events_df, "value"), 0.0).otherwise(F.col("value"))
    return events_df.select("event_id", value.alias("value"))
