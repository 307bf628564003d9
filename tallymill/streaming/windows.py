"""Count errors per minute with a stateful aggregation, using a watermark to bound the state."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.times import epoch_day
from tallymill.plans.logs.records import EVENT_TIME_COLUMN, errors_with_event_time
from tallymill.plans.logs.rules import THRESHOLD, with_alert_flag
from tallymill.sources.merge_table import MergeTable
from tallymill.streaming.base import STREAM, StreamJob, merge_into

logger = logging.getLogger(__name__)

_COUNTS_SCHEMA = "window_start timestamp, errors long"

# After partial aggregation, the state store receives only one small row per minute and task.
_SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "4"}


def _count_errors_per_minute(errors_df: DataFrame, wait: str) -> DataFrame:
    return (
        errors_df.select(EVENT_TIME_COLUMN)
        .withWatermark(EVENT_TIME_COLUMN, wait)
        .groupBy(F.window(EVENT_TIME_COLUMN, "1 minute"))
        .agg(F.count("*").alias("errors"))
        .select(F.col("window.start").alias("window_start"), "errors")
    )


class FinalizedMinuteCounts(StreamJob):
    """Append each minute's error count once, when the watermark passes the end of its window.

    ``wait`` is the watermark delay, and only errors advance the watermark. The default suits logs
    ordered by event time: only the latest minute is kept in state.
    """

    state_settings = _SMALL_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str, wait: str = "0 seconds"):
        super().__init__(spark, folder)
        self._wait = wait
        self._output = f"{folder}/minutes"

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = _count_errors_per_minute(
            errors_with_event_time(stream), self._wait
        ).writeStream.outputMode("append")
        return writer.format("parquet").option("path", self._output)

    def read(self, threshold: int = THRESHOLD) -> DataFrame:
        """Return ``window_start``, ``errors`` and ``alert`` for each finalized window."""
        finalized_df = self.spark.read.schema(_COUNTS_SCHEMA).parquet(self._output)
        return with_alert_flag(finalized_df, threshold)


class LiveMinuteCounts(StreamJob):
    """Upsert per-minute error counts, accepting late errors up to ``wait`` after a window ends."""

    state_settings = _SMALL_STATE_CONF

    def __init__(self, spark: SparkSession, folder: str, wait: str = "10 minutes"):
        super().__init__(spark, folder)
        self._wait = wait
        # Update mode emits each window's running total, so the maximum is the latest value.
        self._minutes = MergeTable(
            spark,
            f"{folder}/minutes",
            _COUNTS_SCHEMA,
            keys=["window_start"],
            combine=[F.max("errors").alias("errors")],
            partition=epoch_day("window_start"),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        errors_df = (
            errors_with_event_time(stream)
            .select(EVENT_TIME_COLUMN)
            .observe("arrived", F.count("*").alias("errors"))
        )
        return merge_into(
            _count_errors_per_minute(errors_df, self._wait), self._minutes
        )

    def catch_up_counting_drops(self, stream: DataFrame) -> int:
        """Process all available data, then log and return the number of errors dropped as late.

        Spark's built-in metric counts late windows, not the individual errors in them.
        """
        last_batch_id = self._minutes.last_batch(STREAM)
        prior_count = self._counted()
        input_count = sum(
            report.observedMetrics["arrived"]["errors"]
            for report in self.catch_up(stream)
            if report.batchId > last_batch_id and "arrived" in report.observedMetrics
        )
        dropped_count = input_count - (self._counted() - prior_count)
        level = logging.WARNING if dropped_count else logging.INFO
        logger.log(
            level,
            "Dropped %d of %d errors as over %s late.",
            dropped_count,
            input_count,
            self._wait,
        )
        return dropped_count

    def read(self) -> DataFrame:
        """Return ``window_start`` and ``errors`` for all non-empty windows, including open ones."""
        return self._minutes.read()

    def _counted(self) -> int:
        return self.read().agg(F.sum("errors")).first()[0] or 0
