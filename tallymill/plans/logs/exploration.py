"""Exploratory queries on the log table, for tracing an alert back to its source lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import has_text
from tallymill.functions.times import DAY
from tallymill.operators.groups import group_by_non_null, value_counts
from tallymill.operators.sequences import run_lengths
from tallymill.operators.series import slice_by_range
from tallymill.plans.logs.job import ALERT_COLUMNS, append_to_alert_log
from tallymill.plans.logs.queries import parsed_times, read_log_table
from tallymill.plans.logs.records import EVENT_TIME_COLUMN, is_error
from tallymill.plans.logs.rules import AlertSettings, Rule, evaluate_rules
from tallymill.workspace import new_scratch_path

PREVIEW_LINES = 20


def first_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ``PREVIEW_LINES`` log lines in arrival order."""
    return read_log_table(spark, data_dir).orderBy("line_no").limit(PREVIEW_LINES)


def error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line number, bundle, code and message of each error."""
    errors = read_log_table(spark, data_dir).where(is_error())
    return errors.select("line_no", "bundle_id", "error_code", "error_message")


def server_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's server timestamp, parsed from epoch seconds."""
    return parsed_times(spark, data_dir).select("line_no", EVENT_TIME_COLUMN)


def device_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's device timestamp."""
    return parsed_times(spark, data_dir).select("line_no", "device_at")


def severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count log lines per raw ``severity`` value."""
    return value_counts(read_log_table(spark, data_dir), "severity")


def severity_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run-length encode ``severity`` across the whole log, in arrival order."""
    lines = read_log_table(spark, data_dir).select("line_no", "severity")
    return run_lengths(slice_by_range(lines, [], ["line_no"]), F.array("severity"))


def most_common_error_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent error code, breaking ties by the lowest code."""
    errors = read_log_table(spark, data_dir).where(is_error() & has_text("error_code"))
    return value_counts(errors, "error_code").limit(1)


def lines_per_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total lines and lines with a non-null ``session_id`` per bundle."""
    per_bundle = read_log_table(spark, data_dir).groupBy("bundle_id")
    return per_bundle.agg(
        F.count("*").alias("lines"), F.count("session_id").alias("in_sessions")
    )


def bundles_with_multiple_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles with more than one distinct app version."""
    per_bundle = group_by_non_null(read_log_table(spark, data_dir), "bundle_id")
    return per_bundle.agg(F.count_distinct("appv").alias("versions")).where(
        F.col("versions") > 1
    )


def _evaluate_alerts(spark: SparkSession, data_dir: str, *rules: Rule) -> DataFrame:
    return evaluate_rules(read_log_table(spark, data_dir), rules).select(*ALERT_COLUMNS)


def minute_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for one-minute windows with more than ten errors."""
    return _evaluate_alerts(spark, data_dir, AlertSettings().overall_rule())


def bundle_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for one-hour windows with more than ten errors from a single bundle."""
    return _evaluate_alerts(spark, data_dir, AlertSettings().attribute_rule())


def standard_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for both standard rules, evaluated in a single scan."""
    return _evaluate_alerts(spark, data_dir, *AlertSettings().rules())


def alerts_with_logger_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the standard rules plus a daily exception threshold per logger version."""
    logger_rule = Rule(
        name="exceptions_per_logger",
        condition=is_error("Exception"),
        window=DAY,
        threshold=3,
        message="Logger {attribute} threw {count} exceptions from {start}",
        group_by="sdkv",
    )
    return _evaluate_alerts(
        spark, data_dir, *AlertSettings(extra_rules=[logger_rule]).rules()
    )


def alert_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the standard alerts to a new alert log and return its lines."""
    alert_log_dir = new_scratch_path(spark, "alert_log")
    append_to_alert_log(standard_alerts(spark, data_dir), alert_log_dir)
    return spark.read.text(alert_log_dir).toDF("line")
