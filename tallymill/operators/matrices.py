"""Operators on matrices stored as one DataFrame row per matrix row.

The columns are ``matrix_id``, ``row_pos`` (zero-based, unique per matrix, gaps allowed) and the
array ``cells``; all are non-null. A matrix may have far more rows than fit in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.arrays import element_at_index, replace_value
from tallymill.functions.numbers import negate_between
from tallymill.operators.joins import lookup_join
from tallymill.operators.sequences import max_after_marker, run_lengths
from tallymill.operators.series import (
    Series,
    slice_by_range,
    slice_numbered,
    with_next,
    with_row_number,
)


def _to_row_major_series(matrices: DataFrame) -> Series:
    return slice_numbered(matrices, ["matrix_id"], "row_pos")


def negate_in_range(matrices: DataFrame, low: float, high: float) -> DataFrame:
    """Negate all values strictly between the bounds."""
    return matrices.withColumn(
        "cells", F.transform("cells", lambda cell: negate_between(cell, low, high))
    )


def replace_max(matrices: DataFrame, replacement: float = 0) -> DataFrame:
    """Replace every occurrence of each matrix's maximum."""
    maxima = matrices.groupBy("matrix_id").agg(
        F.max(F.array_max("cells")).alias("_max")
    )
    return (
        lookup_join(matrices, maxima, "matrix_id")
        .withColumn("cells", replace_value("cells", F.col("_max"), replacement))
        .drop("_max")
    )


def row_cartesian_product(
    matrices: DataFrame, x_row: int = 0, y_row: int = 1
) -> DataFrame:
    """Return the Cartesian product (``x``, ``y``) of two rows per matrix, numbered ``x``-major.

    The two rows are joined one-to-one and then exploded, so the pairs are never shuffled.
    """

    def select_row(position: int, alias: str) -> DataFrame:
        row_df = matrices.where(F.col("row_pos") == position)
        return row_df.select("matrix_id", F.col("cells").alias(alias))

    pair_pos = F.col("i").cast("long") * F.size("ys") + F.col("j")
    return (
        select_row(x_row, "xs")
        .join(select_row(y_row, "ys"), "matrix_id")
        .select("matrix_id", "ys", F.posexplode("xs").alias("i", "x"))
        .select("*", F.posexplode("ys").alias("j", "y"))
        .select("matrix_id", pair_pos.alias("pair_pos"), "x", "y")
    )


def distinct_rows(matrices: DataFrame) -> DataFrame:
    """Deduplicate each matrix's rows and renumber them in lexicographic order."""
    distinct_df = matrices.select("matrix_id", "cells").distinct()
    series = slice_by_range(distinct_df, ["matrix_id"], ["cells"])
    return with_row_number(series, "row_pos").select("matrix_id", "row_pos", "cells")


def diagonal_product(matrices: DataFrame) -> DataFrame:
    """Return the count (``factors``) and ``product`` of each matrix's non-zero diagonal elements.

    An empty product is 1. The product is a double to avoid integer overflow, exact up to 2**53.
    """
    diagonal = element_at_index("cells", "row_pos")
    factor = F.when(diagonal != 0, diagonal)
    return matrices.groupBy("matrix_id").agg(
        F.count(factor).alias("factors"),
        F.coalesce(F.product(factor), F.lit(1.0)).alias("product"),
    )


def same_values_as_next_row(matrices: DataFrame) -> DataFrame:
    """For each row but the last, return whether it equals the next as a multiset (``same``)."""
    series = _to_row_major_series(matrices.withColumn("cells", F.sort_array("cells")))
    return (
        with_next(series, "next_cells", "cells")
        .where(F.col("next_cells").isNotNull())
        .select(
            "matrix_id",
            "row_pos",
            (F.col("cells") == F.col("next_cells")).alias("same"),
        )
    )


def max_after_zero(matrices: DataFrame) -> DataFrame:
    """Return each matrix's largest value that immediately follows a zero in row-major order."""
    return max_after_marker(
        _to_row_major_series(matrices), "cells", "max_after_zero", marker=0
    )


def run_length_encode(matrices: DataFrame) -> DataFrame:
    """Run-length encode each matrix in row-major order: ``run_pos``, ``value``, ``run_length``."""
    return run_lengths(_to_row_major_series(matrices), "cells")
