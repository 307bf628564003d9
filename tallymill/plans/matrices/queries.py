"""Queries that apply the matrix operators to the ``matrix_rows`` Parquet table."""

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.arrays import contains_all, is_not_constant
from tallymill.operators import matrices
from tallymill.sources.tables import read_table

NEGATION_BOUNDS = (3, 8)
SEARCH_VALUES = ((0, 1), (3, 1))


def read_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the matrix table, with columns ``matrix_id``, ``row_pos`` and ``cells``."""
    return read_table(spark, data_dir, "matrix_rows")


def negated_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negate the matrix values that are strictly between 3 and 8."""
    return matrices.negate_in_range(read_matrices(spark, data_dir), *NEGATION_BOUNDS)


def max_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each matrix's maximum value with zero."""
    return matrices.replace_max(read_matrices(spark, data_dir))


def first_rows_cartesian_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Cartesian product of each matrix's first two rows."""
    return matrices.row_cartesian_product(read_matrices(spark, data_dir))


def rows_containing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows that contain every element of ``SEARCH_VALUES``."""
    return read_matrices(spark, data_dir).where(contains_all("cells", SEARCH_VALUES))


def non_constant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with at least two distinct values."""
    return read_matrices(spark, data_dir).where(is_not_constant("cells"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matrix's distinct rows in lexicographic order."""
    return matrices.distinct_rows(read_matrices(spark, data_dir))


def diagonal_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the product of each matrix's non-zero diagonal values."""
    return matrices.diagonal_product(read_matrices(spark, data_dir))


def same_values_as_next_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each row is a permutation of the next row."""
    return matrices.same_values_as_next_row(read_matrices(spark, data_dir))


def max_after_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest value that directly follows a zero in each matrix, in row-major order."""
    return matrices.max_after_zero(read_matrices(spark, data_dir))


def run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode each matrix in row-major order."""
    return matrices.run_length_encode(read_matrices(spark, data_dir))
