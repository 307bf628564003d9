"""Batch alerting job: read CSV log files, evaluate the rules and append to the alert log."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.plans.logs.records import read_log
from tallymill.plans.logs.rules import AlertSettings, evaluate_rules
from tallymill.sources.gate import reporting_unreadable
from tallymill.workspace import materialize

logger = logging.getLogger(__name__)

ALERT_COLUMNS = ("rule_name", "message", "timestamp")

# Alert log line template. The placeholders are the rule name and the message.
ALERT_LINE_FORMAT = "ALERT >>> [%s] - %s"


def format_alert_line() -> Column:
    """Format an alert as a single line, escaping line breaks to prevent log injection."""
    line = F.format_string(ALERT_LINE_FORMAT, "rule_name", "message")
    for character, escape in (("\r", r"\r"), ("\n", r"\n")):
        line = F.replace(line, F.lit(character), F.lit(escape))
    return line.alias("value")


def append_to_alert_log(alerts: DataFrame, alert_log_dir: str) -> None:
    """Append the alerts to ``alert_log_dir`` as text files."""
    alerts.select(format_alert_line()).write.mode("append").text(alert_log_dir)


def run_alert_job(
    spark: SparkSession,
    log_path: str,
    alert_log_dir: str,
    settings: AlertSettings = AlertSettings(),
    multiline: bool = True,
) -> DataFrame:
    """Evaluate the rules on the files at ``log_path`` and append the alerts to ``alert_log_dir``.

    Returns the alerts. A missing, empty or unreadable input raises ``SourceError`` and leaves the
    alert log unchanged.
    """
    log_df = read_log(spark, log_path, multiline)
    with reporting_unreadable(log_path):
        alerts = evaluate_rules(log_df, settings.rules(), settings.time_column).select(
            *ALERT_COLUMNS
        )
        alerts = materialize(alerts, "alerts")
    append_to_alert_log(alerts, alert_log_dir)
    logger.info("Appended the alerts of %s to %s.", log_path, alert_log_dir)
    return alerts
