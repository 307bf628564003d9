"""Shared streaming utilities: file sources, triggers, checkpoints and idempotent merges."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from tallymill.session import temporary_settings
from tallymill.sources import csv_files
from tallymill.sources.merge_table import MergeTable

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 1000
CORRUPT_RECORD = "damage"

# Each job stores its tables next to its checkpoint, so one source name identifies its batches.
STREAM = "stream"

# Serialize job startup so that one job's state settings cannot leak into another.
_START_LOCK = threading.Lock()


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    file_format: str = "csv",
    files_per_batch: int = FILES_PER_BATCH,
    is_damaged: Column | bool = False,
    **options,
) -> DataFrame:
    """Stream the files that arrive under ``input_dir``, oldest first, in bounded micro-batches.

    Files must appear atomically, e.g. via a rename. CSV files must have a header and are read by
    position. CSV rows get an extra ``CORRUPT_RECORD`` column with the ``raw`` text and source
    ``file`` of any record that violates the schema or matches ``is_damaged``. ``StreamJob``
    quarantines those records.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    )
    if file_format != "csv":
        return reader.load(input_dir, file_format, schema, **options)
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
    }
    reader = reader.options(
        **{**csv_files.READ_OPTIONS, **permissive_options, **options}
    )
    records_df = reader.csv(
        input_dir, StructType([*fields]).add(CORRUPT_RECORD, "string")
    )
    corrupt_record = F.struct(
        F.col(CORRUPT_RECORD).alias("raw"), F.col("_metadata.file_path").alias("file")
    )
    return records_df.withColumn(
        CORRUPT_RECORD,
        F.when(F.col(CORRUPT_RECORD).isNotNull() | is_damaged, corrupt_record),
    )


def merge_into(stream: DataFrame, table: MergeTable) -> DataStreamWriter:
    """Return a writer that merges each micro-batch into ``table`` exactly once."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.merge(batch_df, STREAM, batch_id):
            # Upstream stateful operators commit only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()

    return stream.writeStream.outputMode("update").foreachBatch(merge_batch)


def damaged_records(report: StreamingQueryProgress) -> int:
    """Return the number of corrupt records observed in a micro-batch."""
    metrics = report.observedMetrics.get(CORRUPT_RECORD)
    return metrics["records"] if metrics else 0


class StreamJob(ABC):
    """Base class for jobs that store all state in ``folder`` and resume from their checkpoint."""

    # Spark settings for the job's state store, captured when the query starts.
    state_settings: ClassVar[Mapping[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.damaged = f"{folder}/damaged"

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and return a writer for its sink."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, e.g. '1 minute'.

        Without an interval, only the currently available data is processed. Corrupt records are
        counted and filtered out; ``follow`` and ``catch_up`` also store them.
        """
        if CORRUPT_RECORD in stream.columns:
            observed_df = stream.observe(
                CORRUPT_RECORD, F.count(CORRUPT_RECORD).alias("records")
            )
            stream = observed_df.where(F.col(CORRUPT_RECORD).isNull()).drop(
                CORRUPT_RECORD
            )
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(stream).trigger(**trigger)
        with _START_LOCK, temporary_settings(stream.sparkSession, self.state_settings):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def follow(
        self, stream: DataFrame, every: str | None
    ) -> Iterator[StreamingQueryProgress]:
        """Start the job and yield each micro-batch's progress report as it completes."""
        query = self.start(stream, every)
        last_batch_id, terminated = -1, False
        try:
            # Spark retains only recent progress reports, so poll while the query runs.
            while not terminated:
                terminated = query.awaitTermination(5)
                for report in query.recentProgress:
                    if (
                        report.batchId > last_batch_id
                        and "addBatch" in report.durationMs
                    ):
                        last_batch_id = report.batchId
                        if damaged_records(report):
                            self.store_damaged(stream)
                        yield report
        finally:
            query.stop()

    def catch_up(self, stream: DataFrame) -> list[StreamingQueryProgress]:
        """Process all available data, then stop and return each micro-batch's progress report."""
        return list(self.follow(stream, every=None))

    def store_damaged(self, stream: DataFrame) -> None:
        """Append any corrupt records not yet stored to the ``damaged`` Parquet table.

        This rereads the source files, so ``follow`` calls it only when a batch has corrupt records.
        Call it once after a crash, which may have occurred between a batch and its progress report.
        """
        writer = stream.where(F.col(CORRUPT_RECORD).isNotNull()).writeStream.trigger(
            availableNow=True
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/damaged_checkpoint"
        )
        writer.start(self.damaged, "parquet").awaitTermination()
        logger.warning("Damaged records were set aside in %s.", self.damaged)
