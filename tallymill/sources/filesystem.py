"""Hadoop file system helpers for existence checks, sizes, markers and manifests.

These handle metadata only; data always goes through Spark's readers and writers.
"""

import uuid

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_success_marker(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker Spark adds after a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString().rstrip("/")


def require_source_outside_target(
    spark: SparkSession, source: str, target: str
) -> None:
    """Raise ``ValueError`` if replacing the folder ``target`` would destroy ``source``."""
    if f"{qualify_path(spark, source)}/".startswith(f"{qualify_path(spark, target)}/"):
        raise ValueError(f"Replacing {target} would destroy the input {source}.")


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def find_last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last glob match in sort order, or ``None`` if nothing matches."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    _, temp_path = get_fs_and_path(
        spark, f"{hadoop_path.getParent()}/.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
