"""Top-k selection and ranking by a measure, with and without ties."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, k: int, measure: str, tiebreaker: str, lowest: bool = False
) -> DataFrame:
    """Return the ``k`` rows with the highest (or lowest) measure, sorted with nulls last.

    Ties go to the lower ``tiebreaker``. Spark keeps ``k`` rows per task, avoiding a global sort.
    """
    sort_order = F.asc_nulls_last(measure) if lowest else F.desc_nulls_last(measure)
    return df.orderBy(sort_order, F.asc_nulls_last(tiebreaker)).limit(k)


def top_ranks(
    df: DataFrame, max_rank: int, measure: str, rank_column: str
) -> DataFrame:
    """Return all rows whose measure is among the top ``max_rank`` values, with their dense rank.

    Only those distinct values are collected, so any number of rows may tie. Nulls are excluded.
    """
    top_values = (
        df.select(F.col(measure).alias("_level"))
        .where(F.col("_level").isNotNull())
        .distinct()
        .orderBy(F.desc("_level"))
        .limit(max_rank)
        .agg(F.sort_array(F.collect_list("_level"), asc=False))
    )
    rank = F.array_position(top_values.scalar(), F.col(measure)).cast("int")
    return df.withColumn(rank_column, rank).where(F.col(rank_column) > 0)


def top_ranks_per_group(
    df: DataFrame, keys: Sequence[str], max_rank: int, measure: str, rank_column: str
) -> DataFrame:
    """Return rows with a dense rank up to ``max_rank`` within each group of an aggregated table.

    Spark applies the rank limit map-side, so only candidate rows are shuffled.
    """
    rank = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.desc(measure)))
    return (
        df.where(F.col(measure).isNotNull())
        .withColumn(rank_column, rank)
        .where(F.col(rank_column) <= max_rank)
    )


def is_at_max(df: DataFrame, column: str) -> Column:
    """Return a predicate matching rows of ``df`` with the maximum value of ``column``."""
    return F.col(column) == df.agg(F.max(column)).scalar()


def rows_at_max(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the maximum value of ``column``."""
    return df.where(is_at_max(df, column))
