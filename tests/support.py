"""Helpers for comparing Spark results against DuckDB results and expected rows."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_df(
    spark: SparkSession, schema: str | StructType, records: Iterable
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing fields are null; timestamps are UTC."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order as tuples, with timestamps as naive UTC datetimes."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = [
        map(strip_timezone, column.to_pylist()) for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def values(df: DataFrame) -> list:
    """Collect the values of a single-column DataFrame, preserving order."""
    return [value for (value,) in rows(df)]


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if value is None:
        return (0,)
    return 1, float(f"{value:.7g}") if isinstance(value, float) else value


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    df: DataFrame, expected: Iterable[tuple], ordered: bool = False
) -> None:
    """Assert that the rows match, including duplicates, with a tolerance for floats."""
    actual, expected = rows(df), [tuple(row) for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_approx_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


@cache
def database_of(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a cached DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def run_duckdb_query(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return its rows."""
    return database_of(data_dir).sql(query).fetchall()


def assert_matches_sql(
    df: DataFrame, data_dir: str, query: str, ordered: bool = False
) -> None:
    """Assert that the column names and rows match the DuckDB query result."""
    expected = database_of(data_dir).sql(query)
    assert df.columns == expected.columns, f"{df.columns} != {expected.columns}"
    assert_rows(df, expected.fetchall(), ordered)


def evaluate(spark: SparkSession, column_fn, input_type: str, inputs: Iterable) -> list:
    """Apply a column function to each input and return the results."""
    return values(
        make_df(spark, f"x {input_type}", ((x,) for x in inputs)).select(column_fn("x"))
    )


def physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without running the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return physical_plan(df).rsplit("\n+- == Initial Plan ==")[0]


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(values(df.select(F.spark_partition_id())))
    return max(partition_sizes.values()) / partition_sizes.total()


def write_csv_file(path: Path, columns: Sequence[str], records: Iterable[dict]) -> str:
    """Write a CSV file with the standard library `csv` module and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns)
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def list_data_files(directory: Path) -> list[Path]:
    """Recursively list the Spark part files under `directory`, sorted by path."""
    return sorted(directory.rglob("part-*"))


def roc_area(labeled_scores: Sequence[tuple[bool, float]]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as half."""
    positives = [score for label, score in labeled_scores if label]
    negatives = [score for label, score in labeled_scores if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
