"""Log analysis queries on the Parquet table ``app_logs``, where ``line_no`` is arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.predicates import not_in
from tallymill.functions.times import DAY, MINUTE
from tallymill.plans.logs import analysis, records, spikes
from tallymill.plans.logs.rules import Rule, evaluate_rules
from tallymill.sources.tables import read_table


def read_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``app_logs`` table, including line numbers."""
    return read_table(spark, data_dir, "app_logs")


def operations_rules() -> list[Rule]:
    """Return rules for errors per device model, warnings per country and non-test failures."""
    severity = F.col("severity")
    return [
        Rule(
            name="errors_per_model",
            condition=records.is_error(),
            window=10 * MINUTE,
            threshold=10,
            message="{count} errors on {attribute}",
            group_by="model",
        ),
        Rule(
            name="warnings_per_country",
            condition=severity == "Warning",
            window=DAY,
            threshold=5,
            message="{count} warnings in {attribute}",
            group_by="country_code",
        ),
        Rule(
            name="live_failures",
            condition=severity.isin("Error", "Exception")
            & not_in("test_mode", ["True"]),
            window=15 * MINUTE,
            threshold=12,
            message="{count} live failures",
        ),
    ]


def operations_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts triggered by ``operations_rules``."""
    return evaluate_rules(read_log_table(spark, data_dir), operations_rules())


def parsed_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the server and device timestamps of each row."""
    return records.parse_times(read_log_table(spark, data_dir))


def sliding_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of over ten errors in a sliding window: one minute, or one hour per bundle."""
    return spikes.sliding_bursts(read_log_table(spark, data_dir))


def incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bundle's consecutive alerting hours into incidents."""
    return spikes.incidents(read_log_table(spark, data_dir))


def anomalous_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours that exceed a threshold learned per bundle and time of day."""
    return spikes.detect_anomalous_hours(read_log_table(spark, data_dir))


def error_share_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate per app and version."""
    return analysis.error_share_by_release(read_log_table(spark, data_dir))


def session_error_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize streaks of consecutive errors per session."""
    return analysis.session_error_streaks(read_log_table(spark, data_dir))


def lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of errors by arrival lateness."""
    return analysis.lateness_profile(read_log_table(spark, data_dir))


def affected_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct devices affected by each bundle's errors."""
    return analysis.affected_devices(read_log_table(spark, data_dir))
