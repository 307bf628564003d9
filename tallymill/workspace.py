"""Store intermediate data on shared storage, where it survives executor loss, or on local disks."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallymill.session import get_shuffle_partitions

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where it is unset, a session on one machine gets a temporary folder. A cluster is refused,
    because its executors could not see each other's files.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallymill-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Return ``prefix`` with a random suffix, usable as a directory, table or namespace name."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the checkpoint root.

    Paths are grouped by application ID and can be deleted once the application has finished.
    """
    return f"{get_checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{unique_name(label)}"


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame that reads it back.

    This truncates the lineage and pins nondeterministic values that could change on a task retry.
    Parquet is used instead of ``checkpoint()`` so that downstream steps get column pruning and
    Spark plans joins from accurate size statistics.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark, label)
    df.write.parquet(scratch_path)
    return spark.read.schema(df.schema).parquet(scratch_path)


def materialize_bucketed(df: DataFrame, key: str, label: str = "step") -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle.

    Each task writes one file per bucket it has rows for, so this suits a small number of large rows.
    """
    spark = df.sparkSession
    table_name = unique_name(label)
    writer = df.write.bucketBy(get_shuffle_partitions(spark), key)
    writer.saveAsTable(table_name, "parquet", path=new_scratch_path(spark, label))
    bucketed_df = spark.table(table_name)
    # The DataFrame already has the bucket spec, and dropping an external table keeps its files.
    spark.sql("DROP TABLE IDENTIFIER({name})", name=table_name)
    return bucketed_df


@contextmanager
def kept_on_disk(df: DataFrame) -> Iterator[None]:
    """Persist ``df`` so that all actions in the block see the same partitions and row order.

    Rows are cached on the executors' disks, so they do not need to fit in memory. Partitions on a
    lost executor are recomputed.
    """
    df.persist(StorageLevel.DISK_ONLY)
    try:
        # Populate the cache eagerly, or concurrent actions would each compute the rows.
        df.select().write.format("noop").mode("append").save()
        yield
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Results are returned in input order. Any failure is raised after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
