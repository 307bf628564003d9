"""Read and write named tables in a Parquet directory or the Spark catalog."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import union_all
from tallymill.workspace import run_concurrently


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path under ``data_dir``, which may be a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a session-scoped temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's ``name`` and ``row_count`` in a single query."""
    return union_all(
        df.agg(F.lit(name).alias("name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def write_results(
    spark: SparkSession, results: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Concurrently overwrite one Parquet directory per result and return the written data."""

    def write_result(name: str) -> DataFrame:
        results[name].write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.schema(results[name].schema).parquet(f"{folder}/{name}")

    return dict(
        zip(
            results,
            run_concurrently(spark, (partial(write_result, name) for name in results)),
        )
    )


def ensure_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    """Create the namespace if it does not exist. ``location`` defaults to the warehouse."""
    statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER({namespace})"
    if location is None:
        spark.sql(statement, namespace=namespace)
    else:
        spark.sql(
            statement + " LOCATION {location}", namespace=namespace, location=location
        )


def _create_overwrite_writer(df: DataFrame, name: str) -> DataFrameWriter:
    """Create a Parquet writer that overwrites ``namespace.table``.

    The path is set explicitly because a catalog without a metastore does not persist its tables,
    and Spark will not create a managed table over the files left by a previous run.
    """
    namespace, table = name.rsplit(".", 1)
    location = df.sparkSession.catalog.getDatabase(namespace).locationUri
    return (
        df.write.mode("overwrite")
        .format("parquet")
        .option("path", f"{location}/{table}")
    )


def replace_table(df: DataFrame, name: str) -> None:
    """Create ``namespace.table``, or overwrite its schema and data."""
    _create_overwrite_writer(df, name).saveAsTable(name)


def replace_sorted_table(df: DataFrame, name: str, order: Sequence[str]) -> None:
    """Overwrite a table with files that are range-partitioned and sorted by ``order``.

    This enables data skipping for filters on the leading columns, much like an index. End
    ``order`` with a unique column so that a skewed value can span multiple files.
    """
    replace_table(df.repartitionByRange(*order).sortWithinPartitions(*order), name)


def replace_bucketed_table(
    df: DataFrame, name: str, order: Sequence[str], buckets: int
) -> None:
    """Overwrite a table, bucketing by the first ``order`` column and sorting by all of them.

    Identically bucketed tables join on that column without a shuffle. Each task writes an equal
    share of consecutive buckets. End ``order`` with a unique column so that a skewed bucket can be
    split across tasks.
    """
    bucket_id = F.pmod(F.hash(order[0]), buckets)
    writer = _create_overwrite_writer(
        df.repartitionByRange(buckets, bucket_id, *order), name
    )
    writer.bucketBy(buckets, order[0]).sortBy(*order).saveAsTable(name)
