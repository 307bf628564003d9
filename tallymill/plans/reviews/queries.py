"""Review report queries over the ``app_reviews`` Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.plans.reviews import complaints, reports
from tallymill.plans.reviews.cleaning import to_documents, clean_reviews
from tallymill.sources.tables import read_table


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw review export."""
    return read_table(spark, data_dir, "app_reviews")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviews as cleaned, typed documents."""
    return to_documents(clean_reviews(read_raw(spark, data_dir)))


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent cleaned comments."""
    return reports.top_comments(read_documents(spark, data_dir))


def frequent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned comments that occur in at least 0.5% of reviews, with approximate counts."""
    return reports.frequent_comments(read_documents(spark, data_dir))


def short_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned reviews whose comment is shorter than five characters."""
    return reports.short_comments(read_documents(spark, data_dir))


def daily_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score per day."""
    return reports.daily_score(read_documents(spark, data_dir))


def complaint_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each review is a complaint."""
    return complaints.complaint_probabilities(read_raw(spark, data_dir)).rows
