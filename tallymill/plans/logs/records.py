"""Log schema, CSV reader and event time parsing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.times import (
    assume_utc,
    from_epoch,
    is_epoch,
    parse_epoch,
    parse_mixed_clock,
)
from tallymill.sources.csv_files import (
    may_have_unclosed_quote,
    read_csv_by_position,
    read_header,
    string_schema,
)
from tallymill.sources.gate import READ_ERROR_CLASS, require_source

# Log file columns, matched by position. Header names are ignored.
LOG_COLUMNS = (
    "error_code",
    "error_message",
    "severity",
    "log_location",
    "mode",
    "model",
    "graphics",
    "session_id",
    "sdkv",
    "test_mode",
    "flow_id",
    "flow_type",
    "sdk_date",
    "publisher_id",
    "game_id",
    "bundle_id",
    "appv",
    "language",
    "os",
    "adv_id",
    "gdpr",
    "ccpa",
    "country_code",
    "date",
)
LOG_SCHEMA = string_schema(LOG_COLUMNS)

ERROR_LEVEL = "Error"

# Column added by ``with_event_time``.
EVENT_TIME_COLUMN = "logged_at"


def read_log(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read CSV log files; a missing or empty ``path`` raises ``SourceError``.

    A malformed record fails the query that reads it. If no message contains a line break,
    ``multiline=False`` lets Spark split large files.
    """
    require_source(spark, path)
    # Check the header, or a binary file with no line feed would parse as a header-only CSV.
    read_header(spark, path, multiLine=multiline)
    log_df = read_csv_by_position(spark, path, LOG_SCHEMA, multiLine=multiline)
    quote_error = F.raise_error(
        f"{READ_ERROR_CLASS}: a quote in {path} is never closed."
    )
    return log_df.where(
        F.when(may_have_unclosed_quote(LOG_COLUMNS), quote_error).otherwise(True)
    )


def is_error(level: str = ERROR_LEVEL, column: str = "severity") -> Column:
    """Return a predicate matching rows with the given error level."""
    return F.col(column) == level


def with_event_time(log_df: DataFrame, time_column: str = "date") -> DataFrame:
    """Parse ``time_column`` into ``EVENT_TIME_COLUMN``, dropping rows without a valid timestamp.

    ``date`` holds epoch seconds and ``sdk_date`` the device time, interpreted as UTC. Any other
    column must be castable to a timestamp.
    """
    if time_column == "date":
        return log_df.where(is_epoch("date")).withColumn(
            EVENT_TIME_COLUMN, from_epoch("date")
        )
    if time_column == "sdk_date":
        event_time = assume_utc(parse_mixed_clock("sdk_date"))
    else:
        event_time = F.col(time_column).try_cast("timestamp")
    return log_df.withColumn(EVENT_TIME_COLUMN, event_time).where(
        F.col(EVENT_TIME_COLUMN).isNotNull()
    )


def errors_with_event_time(log_df: DataFrame) -> DataFrame:
    """Return the error rows with a parseable ``date``, adding their event time."""
    return with_event_time(log_df.where(is_error()))


def parse_times(log_df: DataFrame) -> DataFrame:
    """Return each ``line_no`` with its server and device timestamps, null where unparseable."""
    return log_df.select(
        "line_no",
        parse_epoch("date").alias(EVENT_TIME_COLUMN),
        parse_mixed_clock("sdk_date").alias("device_at"),
    )
