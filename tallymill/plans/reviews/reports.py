"""Reports on review documents. The missing-text placeholder is treated as a regular comment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.times import DAY, window_start
from tallymill.operators.ranking import top_k
from tallymill.operators.sketches import frequent_values
from tallymill.plans.reviews.cleaning import TIME_COLUMN


def top_comments(documents: DataFrame, limit: int = 5) -> DataFrame:
    """Return the most frequent comments (``_id``) with their exact ``count``."""
    return top_k(
        documents.groupBy(F.col("content").alias("_id")).count(), limit, "count", "_id"
    )


def frequent_comments(
    documents: DataFrame, min_support: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate which comments occur in at least ``min_support`` of reviews; no text is shuffled."""
    return frequent_values(documents, "content", min_support, tolerance)


def short_comments(documents: DataFrame, shorter_than: int = 5) -> DataFrame:
    """Return full review rows whose comment has fewer than ``shorter_than`` code points."""
    return documents.where(F.length("content") < shorter_than)


def daily_score(documents: DataFrame, time_column: str = TIME_COLUMN) -> DataFrame:
    """Return the average score per UTC day in date order; null timestamps form the first group."""
    return (
        documents.groupBy(window_start(time_column, DAY).alias("date"))
        .agg(F.avg("score").alias("average_score"))
        .orderBy("date")
    )
