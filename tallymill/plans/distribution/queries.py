"""Distribution queries over the ``value`` column of the ``events`` Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.distribution import profile
from tallymill.sources.tables import read_table


def read_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finite values from the ``events`` table."""
    return profile.filter_finite_values(read_table(spark, data_dir, "events"))


def sorted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample value with its position in ascending sort order."""
    return profile.sort_with_position(read_sample(spark, data_dir))


def percentile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact percentiles 0 to 100."""
    return profile.percentile_grid(read_sample(spark, data_dir))


def estimated_percentile_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles 0 to 100, with rank error at most 0.1% of the sample size."""
    return profile.estimated_percentile_grid(read_sample(spark, data_dir))
