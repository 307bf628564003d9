"""Storage for log records partitioned by day and for per-minute error counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.text import empty_to_null
from tallymill.functions.times import (
    MINUTE,
    epoch_day,
    parse_epoch,
    utc_date,
    window_start,
)
from tallymill.plans.logs.records import (
    LOG_COLUMNS,
    LOG_SCHEMA,
    EVENT_TIME_COLUMN,
    is_error,
    errors_with_event_time,
)
from tallymill.plans.logs.rules import THRESHOLD, with_alert_flag
from tallymill.sources.merge_table import MergeTable

STORED = "stored"
QUARANTINE = "quarantine"


class DailyLog:
    """Parquet log table in ``folder``, partitioned as ``area=stored/day=...`` and ``area=quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def replace(self, log_df: DataFrame) -> None:
        """Overwrite the table, partitioning by UTC day and quarantining rows with unparseable dates.

        Both areas are written in one scan and one commit, without a shuffle. Each log file covers
        few days, so its task writes few files, and a high-volume day stays spread over many tasks.
        """
        area = F.when(F.col(EVENT_TIME_COLUMN).isNull(), QUARANTINE).otherwise(STORED)
        (
            log_df.select(*LOG_COLUMNS, parse_epoch("date").alias(EVENT_TIME_COLUMN))
            .withColumns({"area": area, "day": utc_date(EVENT_TIME_COLUMN)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .partitionBy("area", "day")
            .parquet(self._folder)
        )

    def stored(self) -> DataFrame:
        """Return rows with a valid event time. Filtering on ``day`` enables partition pruning."""
        return self._read().where(F.col("area") == STORED).drop("area")

    def quarantined(self) -> DataFrame:
        """Return rows with an unparseable date in their original form."""
        return self._read().where(F.col("area") == QUARANTINE).select(*LOG_COLUMNS)

    def summary(self) -> DataFrame:
        """Count rows, errors and distinct bundles for each stored ``day`` and for the quarantine."""
        day = F.coalesce(F.col("day").cast("string"), "area").alias("day")
        return (
            self._read()
            .groupBy(day)
            .agg(
                F.count("*").alias("row_count"),
                F.count_if(is_error()).alias("errors"),
                F.count_distinct(empty_to_null("bundle_id")).alias("bundles"),
            )
        )

    def _read(self) -> DataFrame:
        derived_fields = StructType.fromDDL(
            f"{EVENT_TIME_COLUMN} timestamp, area string, day date"
        )
        return self._spark.read.schema(
            StructType([*LOG_SCHEMA, *derived_fields])
        ).parquet(self._folder)


class MinuteCounts:
    """Per-minute error counts in ``folder``, tolerant of late, out-of-order and duplicate batches."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = MergeTable(
            spark,
            folder,
            "window_start timestamp, errors long",
            keys=["window_start"],
            combine=[F.sum("errors").alias("errors")],
            partition=epoch_day("window_start"),
        )

    def merge(self, log_df: DataFrame, batch_id: str) -> None:
        """Merge a batch unless it was already applied, rewriting only the affected day partitions."""
        minute = window_start(EVENT_TIME_COLUMN, MINUTE).alias("window_start")
        self._table.merge(
            errors_with_event_time(log_df).select(minute, F.lit(1).alias("errors")),
            batch_id,
        )

    def read(self, threshold: int = THRESHOLD) -> DataFrame:
        """Return ``window_start``, ``errors`` and ``alert`` for each minute with an error."""
        return with_alert_flag(self._table.read(), threshold)


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Count ``records`` per ``outcome``, plus ``errors`` and ``characters`` for stored records."""
    is_stored = F.col("outcome") == STORED
    return outcomes.groupBy("outcome").agg(
        F.count("*").alias("records"),
        F.when(is_stored, F.count_if(is_error())).alias("errors"),
        F.when(is_stored, F.sum(F.length(F.concat_ws("", *LOG_COLUMNS)))).alias(
            "characters"
        ),
    )
