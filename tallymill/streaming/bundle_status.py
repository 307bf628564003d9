"""Maintain a status table with one row per bundle, updated after each log micro-batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.text import empty_to_null, has_text
from tallymill.functions.times import HOUR, SECOND, window_start
from tallymill.plans.logs.records import EVENT_TIME_COLUMN, errors_with_event_time
from tallymill.plans.logs.rules import THRESHOLD
from tallymill.sources.merge_table import MergeTable, hash_partition_id
from tallymill.streaming.alerts import hourly_bundle_errors_table
from tallymill.streaming.base import STREAM, StreamJob


class BundleStatus(StreamJob):
    """Track each bundle's error count, number of alerting hours and latest error.

    The stream must have a ``line_no`` column. A second table of hourly counts is used to detect
    when an hour crosses the threshold, regardless of how late the triggering row arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, threshold: int = THRESHOLD):
        super().__init__(spark, folder)
        self._threshold = threshold
        self._hours = hourly_bundle_errors_table(spark, f"{folder}/hours")
        self._status = MergeTable(
            spark,
            f"{folder}/status",
            "bundle_id string, errors long, alert_hours long,"
            " newest struct<at: timestamp, line_no: long, code: string>",
            keys=["bundle_id"],
            combine=[
                F.sum("errors").alias("errors"),
                F.sum("alert_hours").alias("alert_hours"),
                F.max("newest").alias("newest"),
            ],
            partition=hash_partition_id("bundle_id"),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        error_struct = F.struct(
            window_start(EVENT_TIME_COLUMN, SECOND).alias("at"),
            "line_no",
            empty_to_null("error_code").alias("code"),
        )
        errors_df = errors_with_event_time(stream.where(has_text("bundle_id"))).select(
            window_start(EVENT_TIME_COLUMN, HOUR).alias("window_start"),
            "bundle_id",
            error_struct.alias("error"),
        )
        return errors_df.writeStream.foreachBatch(self._apply)

    def _apply(self, errors_df: DataFrame, batch_id: int) -> None:
        keys = list(self._hours.keys)
        hourly_df = errors_df.groupBy(*keys).agg(
            F.count("*").alias("errors"), F.max("error").alias("newest")
        )
        hourly_df.persist()
        try:
            existing_df = self._hours.read_around(hourly_df).withColumnRenamed(
                "errors", "before"
            )
            prior_count = F.coalesce("before", F.lit(0))
            crosses_threshold = (prior_count <= self._threshold) & (
                prior_count + F.col("errors") > self._threshold
            )
            joined_df = hourly_df.join(existing_df, keys, "left")
            updates_df = joined_df.withColumn(
                "alert_hours", crosses_threshold.cast("long")
            )
            # Merge the status first: a replay must see the hourly counts from before this batch.
            self._status.merge(updates_df, STREAM, batch_id)
            self._hours.merge(hourly_df, STREAM, batch_id)
        finally:
            hourly_df.unpersist()

    def read(self) -> DataFrame:
        """Return one status row for each bundle with at least one error."""
        return self._status.read().select(
            "bundle_id",
            "errors",
            "alert_hours",
            F.col("newest.at").alias("last_error_at"),
            F.col("newest.code").alias("last_error_code"),
        )
