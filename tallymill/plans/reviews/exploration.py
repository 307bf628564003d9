"""Individual cleaning steps and sinks, for inspecting how each one affects the reviews."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import parse_whole_number
from tallymill.functions.text import strip_symbols, trim_or_placeholder
from tallymill.functions.times import DAY, parse_timestamp, window_start
from tallymill.plans.reviews.cleaning import (
    TIME_COLUMN,
    apply_if_present,
    sort_by_time,
    fill_missing_values,
)
from tallymill.plans.reviews.queries import read_documents, read_raw
from tallymill.sources.csv_files import read_csv, write_csv
from tallymill.sources.json_files import DocumentCollection
from tallymill.workspace import new_scratch_path


def _select_review_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return read_raw(spark, data_dir).withColumns(columns).select("review_id", *columns)


def filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reviews with missing values replaced by a placeholder."""
    return fill_missing_values(read_raw(spark, data_dir))


def typed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw reviews' numeric columns and timestamp column (``posted_at`` or ``at``)."""
    timestamp_parsers = dict.fromkeys((TIME_COLUMN, "at"), parse_timestamp)
    number_parsers = dict.fromkeys(("score", "thumbs_up"), parse_whole_number)
    return apply_if_present(
        read_raw(spark, data_dir), timestamp_parsers | number_parsers
    )


def stripped_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text with emoji and other symbols removed."""
    return _select_review_columns(spark, data_dir, content=strip_symbols("content"))


def trimmed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text with whitespace trimmed, or the placeholder if it is blank."""
    return _select_review_columns(
        spark, data_dir, content=trim_or_placeholder("content")
    )


def text_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length of each review's raw text in code points."""
    return _select_review_columns(spark, data_dir, code_points=F.length("content"))


def posting_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's posting timestamp, or null if it cannot be parsed."""
    return _select_review_columns(
        spark, data_dir, posted_at=parse_timestamp(TIME_COLUMN)
    )


def posting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's posting timestamp truncated to the UTC day."""
    return _select_review_columns(
        spark, data_dir, date=window_start(parse_timestamp(TIME_COLUMN), DAY)
    )


def in_posting_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw reviews sorted by timestamp, with unparseable timestamps last."""
    return sort_by_time(read_raw(spark, data_dir))


def score_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score per app version."""
    per_version = read_documents(spark, data_dir).groupBy("app_version")
    return per_version.agg(F.avg("score").alias("average_score"))


def exported_as_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the filled reviews to a new CSV directory and read them back."""
    reviews = filled(spark, data_dir)
    output_dir = new_scratch_path(spark, "reviews_csv")
    write_csv(reviews, output_dir)
    return read_csv(spark, output_dir, reviews.schema)


def exported_as_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned reviews to a new collection and read them back."""
    documents = read_documents(spark, data_dir)
    collection = DocumentCollection(new_scratch_path(spark, "review_documents"))
    collection.replace(documents)
    return collection.read(spark, documents.schema)
