"""Validate that a source exists and is non-empty before a job starts."""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.joins import union_all

logger = logging.getLogger(__name__)

# Error class for unreadable files, used by both Spark and this package's reader checks.
READ_ERROR_CLASS = "FAILED_READ_FILE"


class SourceError(OSError):
    """A job's input is missing, empty or unreadable."""


@dataclass(frozen=True)
class SourceStatus:
    """Existence and size of a source, given as a file, folder or glob pattern."""

    path: str
    found: bool
    size_bytes: int

    @property
    def proceeds(self) -> bool:
        """Whether the source has data to process."""
        return self.size_bytes > 0

    def __str__(self) -> str:
        if not self.found:
            return f"Source {self.path} does not exist."
        return f"Source {self.path} has {self.size_bytes or 'no'} bytes."


def inspect_source(spark: SparkSession, path: str) -> SourceStatus:
    """Log and return the status of the data files at ``path`` without opening them."""
    try:
        files = spark.read.format("binaryFile").load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        status = SourceStatus(path, False, 0)
    else:
        # The file index already has the sizes, so no Spark job is needed.
        file_index = files._jdf.queryExecution().analyzed().relation().location()
        status = SourceStatus(path, True, file_index.sizeInBytes())
    logger.log(logging.INFO if status.proceeds else logging.ERROR, "%s", status)
    return status


def require_source(spark: SparkSession, path: str) -> None:
    """Raise ``SourceError`` unless ``path`` exists and is non-empty."""
    status = inspect_source(spark, path)
    if not status.proceeds:
        raise SourceError(str(status))


@contextmanager
def reporting_unreadable(
    path: str, likely_cause: str = "a malformed record"
) -> Iterator[None]:
    """Log Spark file read failures and re-raise them as ``SourceError``."""
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if READ_ERROR_CLASS not in str(error):
            raise
        logger.error("Source %s cannot be read.", path)
        raise SourceError(
            f"Source {path} cannot be read; look for {likely_cause}."
        ) from error


def check_sources(
    spark: SparkSession, paths: Mapping[str, str], reader: Callable[[str], DataFrame]
) -> DataFrame:
    """Report ``found``, ``proceeds`` and, if non-empty, ``row_count`` for each ``source``."""

    def build_status_row(name: str, path: str) -> DataFrame:
        status = inspect_source(spark, path)
        row_count = F.lit(None).cast("long")
        if status.proceeds:
            row_count = reader(path).agg(F.count("*")).scalar()
        return spark.range(1, numPartitions=1).select(
            F.lit(name).alias("source"),
            F.lit(status.found).alias("found"),
            F.lit(status.proceeds).alias("proceeds"),
            row_count.alias("row_count"),
        )

    return union_all(build_status_row(name, path) for name, path in paths.items())
