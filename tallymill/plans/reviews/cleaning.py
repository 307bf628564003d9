"""Cleaning raw reviews. Each step applies only if its column exists; other columns pass through."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions import named
from tallymill.functions.numbers import parse_whole_number
from tallymill.functions.text import (
    NULL_MARKERS,
    PLACEHOLDER,
    fill_missing,
    is_missing,
    strip_symbols,
    trim_or_placeholder,
)
from tallymill.functions.times import parse_timestamp
from tallymill.sources.csv_files import string_schema

# Columns of the standard export, all strings. Some exports name the timestamp column ``at``.
REVIEW_COLUMNS = (
    "review_id",
    "user_name",
    "content",
    "score",
    "thumbs_up",
    "app_version",
    "posted_at",
    "reply_content",
)
REVIEW_SCHEMA = string_schema(REVIEW_COLUMNS)
TIME_COLUMN = "posted_at"


def apply_if_present(
    df: DataFrame, transforms: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Apply each transform to its column, skipping columns that are not in ``df``."""
    return df.withColumns(
        {
            name: transforms[name](named(name))
            for name in transforms
            if name in df.columns
        }
    )


def fill_missing_values(
    df: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Cast every column to string and replace missing values with a placeholder."""
    filled_columns = (
        fill_missing(named(name).cast("string"), null_markers) for name in df.columns
    )
    return df.select(*filled_columns).toDF(*df.columns)


def sort_by_time(raw_reviews: DataFrame, time_column: str = TIME_COLUMN) -> DataFrame:
    """Sort rows read directly from files by timestamp, with unparseable timestamps last.

    Ties keep their source order, which also lets them be split across partitions.
    """
    if time_column not in raw_reviews.columns:
        return raw_reviews
    sort_keys = {
        "_time": parse_timestamp(time_column),
        "_place": F.monotonically_increasing_id(),
    }
    return (
        raw_reviews.withColumns(sort_keys)
        .orderBy(F.asc_nulls_last("_time"), "_place")
        .drop(*sort_keys)
    )


def clean_reviews(
    reviews: DataFrame,
    time_column: str = TIME_COLUMN,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Fill missing values, parse timestamps and strip symbols from the text. Keeps all rows."""
    transforms = {
        time_column: parse_timestamp,
        "content": lambda text: trim_or_placeholder(strip_symbols(text)),
    }
    return apply_if_present(fill_missing_values(reviews, null_markers), transforms)


def to_documents(cleaned_reviews: DataFrame) -> DataFrame:
    """Parse the score of cleaned reviews as an integer, or null if it is invalid."""
    return apply_if_present(cleaned_reviews, {"score": parse_whole_number})


def missing_value_report(
    raw_reviews: DataFrame,
    documents: DataFrame,
    null_markers: Sequence[str] = NULL_MARKERS,
) -> DataFrame:
    """Count missing values per ``column_name`` before (``filled``) and after (``absent``) cleaning.

    ``absent`` includes values that failed to parse or were left empty by cleaning.
    """

    def count_per_column(
        df: DataFrame, alias: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        counts = F.array(
            *(F.count_if(predicate(named(name).cast("string"))) for name in df.columns)
        )
        counts_by_name = df.agg(
            F.map_from_arrays(F.lit(df.columns), counts).alias("counts")
        )
        return counts_by_name.select(F.explode("counts").alias("column_name", alias))

    filled_counts = count_per_column(
        raw_reviews, "filled", lambda text: is_missing(text, null_markers)
    )
    absent_counts = count_per_column(
        documents, "absent", lambda text: is_missing(text, [PLACEHOLDER])
    )
    return filled_counts.join(absent_counts, "column_name")
