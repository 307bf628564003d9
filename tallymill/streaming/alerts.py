"""Streaming log alerts, with three strategies for handling late and duplicate rows."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallymill.functions.text import has_text
from tallymill.functions.times import HOUR, SECOND, epoch_day, utc_date, window_start
from tallymill.operators.joins import union_all
from tallymill.plans.logs.job import ALERT_COLUMNS, format_alert_line
from tallymill.plans.logs.records import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    EVENT_TIME_COLUMN,
    errors_with_event_time,
)
from tallymill.plans.logs.rules import (
    THRESHOLD,
    WINDOW_KEYS,
    AlertSettings,
    Rule,
    alerts_from_counts,
    filter_matching_rows,
    window_keys,
)
from tallymill.sources.csv_files import may_have_unclosed_quote
from tallymill.sources.merge_table import MergeTable
from tallymill.streaming.base import STREAM, StreamJob, merge_into, read_file_stream


def read_log_stream(
    spark: SparkSession, input_dir: str, multiline: bool = True
) -> DataFrame:
    """Stream CSV log files. A record whose ``date`` spans multiple lines is flagged as corrupt."""
    has_unclosed_quote = may_have_unclosed_quote(LOG_COLUMNS)
    return read_file_stream(
        spark, input_dir, LOG_SCHEMA, is_damaged=has_unclosed_quote, multiLine=multiline
    )


def hourly_bundle_errors_table(spark: SparkSession, path: str) -> MergeTable:
    """Return a merge table that sums ``errors`` by ``window_start`` and ``bundle_id``."""
    return MergeTable(
        spark,
        path,
        "window_start timestamp, bundle_id string, errors long",
        keys=["window_start", "bundle_id"],
        combine=[F.sum("errors").alias("errors")],
        partition=epoch_day("window_start"),
    )


class LiveAlerts(StreamJob):
    """Append each alert to ``alert_log`` once the watermark passes the end of its window.

    ``wait`` is the watermark delay. Only open windows are kept in state, and late rows for closed
    windows are dropped. The watermark advances only on rows that match a rule, so the latest
    windows stay open until the next matching row.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: AlertSettings = AlertSettings(),
        wait: str = "10 minutes",
    ):
        super().__init__(spark, folder)
        self.alert_log = f"{folder}/alert_log"
        self._settings = settings
        self._wait = wait

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        rules = self._settings.rules()
        matching_df = filter_matching_rows(stream, rules, self._settings.time_column)

        def count_per_window(rule: Rule) -> DataFrame:
            # Rows for other rules count as zero instead of being filtered out, so that a
            # rarely matched rule does not hold back the global watermark.
            window = F.window(EVENT_TIME_COLUMN, f"{rule.window // SECOND} seconds")
            return (
                matching_df.withWatermark(EVENT_TIME_COLUMN, self._wait)
                .groupBy(window, rule.attribute().alias("attribute"))
                .agg(F.count(rule.attribute()).alias("count"))
                .withColumns(
                    {"rule_name": F.lit(rule.name), "timestamp": F.col("window.start")}
                )
            )

        lines_df = alerts_from_counts(
            union_all(map(count_per_window, rules)), rules
        ).select(format_alert_line())
        return (
            lines_df.writeStream.outputMode("append")
            .format("text")
            .option("path", self.alert_log)
        )


class AlertStream(StreamJob):
    """Produce exactly the same alerts as the batch job, regardless of how late rows arrive.

    Watermarks cannot handle unbounded lateness, so window counts are stored in a table partitioned
    by day instead of the state store. Each batch writes only the affected partitions, and memory
    usage stays bounded.

    After each batch, ``alert_log`` has one partition per day with one line per alert so far. When a
    count increases, its line is replaced. If given, ``rules`` overrides the rules in ``settings``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: AlertSettings = AlertSettings(),
        rules: Sequence[Rule] | None = None,
    ):
        super().__init__(spark, folder)
        self.alert_log = f"{folder}/alert_log"
        self._rules = settings.rules() if rules is None else rules
        self._time_column = settings.time_column
        self._counts = MergeTable(
            spark,
            f"{folder}/counts",
            "rule_name string, timestamp timestamp, attribute string, count long",
            keys=WINDOW_KEYS,
            combine=[F.sum("count").alias("count")],
            partition=epoch_day("timestamp"),
        )

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        window_keys_df = window_keys(stream, self._rules, self._time_column)
        return window_keys_df.writeStream.foreachBatch(self._apply)

    def _apply(self, window_keys_df: DataFrame, batch_id: int) -> None:
        self._counts.merge(
            window_keys_df.withColumn("count", F.lit(1)), STREAM, batch_id
        )
        # Write the log even if the batch was already merged: the job may have stopped in between.
        self._log(self._counts.read_changed())

    def _log(self, counts_df: DataFrame) -> None:
        """Overwrite the alert log partitions for the days in ``counts_df``.

        Counts never decrease, so existing alerts never need to be removed.
        """
        alerts_df = alerts_from_counts(counts_df, self._rules)
        lines_df = alerts_df.select(
            format_alert_line(), utc_date("timestamp").alias("day")
        )
        writer = lines_df.write.partitionBy("day").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").text(self.alert_log)

    def alerts(self) -> DataFrame:
        """Return all alerts so far, including open windows. Their counts may still increase."""
        return alerts_from_counts(self._counts.read(), self._rules)

    def flush(self) -> DataFrame:
        """Sync the alert log with the counts, even after an interruption, and return the alerts."""
        self._log(self._counts.read_changed())
        return self.alerts().select(*ALERT_COLUMNS)


def _drop_adjacent_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle, unlike streaming ``dropDuplicates``."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


class DeduplicatedAlerts(StreamJob):
    """Count hourly errors per bundle, deduplicating redelivered log lines.

    The state store holds a 32-byte fingerprint of each error. Duplicates can arrive at any time, so
    fingerprints are retained indefinitely by default and state is kept on disk. With a ``horizon``
    such as '3 days', older fingerprints are evicted and rows later than that are dropped.
    """

    state_settings = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }

    def __init__(self, spark: SparkSession, folder: str, horizon: str | None = None):
        super().__init__(spark, folder)
        self._horizon = horizon
        self._hours = hourly_bundle_errors_table(spark, f"{folder}/hours")

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        row_json = F.to_json(
            F.array(*(F.coalesce(name, F.lit("")) for name in LOG_COLUMNS))
        )
        errors_df = errors_with_event_time(stream.where(has_text("bundle_id"))).select(
            EVENT_TIME_COLUMN,
            "bundle_id",
            F.unhex(F.sha2(row_json, 256)).alias("fingerprint"),
        )
        errors_df = _drop_adjacent_duplicates(errors_df)
        if self._horizon:
            errors_df = errors_df.withWatermark(EVENT_TIME_COLUMN, self._horizon)
        hour_start = window_start(EVENT_TIME_COLUMN, HOUR).alias("window_start")
        deduplicated_df = errors_df.dropDuplicates(
            ["fingerprint", EVENT_TIME_COLUMN]
        ).select(hour_start, "bundle_id", F.lit(1).alias("errors"))
        return merge_into(deduplicated_df, self._hours)

    def alerts(self, threshold: int = THRESHOLD) -> DataFrame:
        """Return distinct hourly error counts per bundle above ``threshold``, including open hours."""
        return self._hours.read().where(F.col("errors") > threshold)
