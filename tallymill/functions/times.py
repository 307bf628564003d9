"""Expressions for timestamp parsing and arithmetic.

Parsers return null for malformed input, even in ANSI mode. Instants (``timestamp`` values) are
parsed, truncated and formatted in UTC, regardless of the session time zone.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column
from tallymill.functions.numbers import floor_divide
from tallymill.functions.predicates import any_of

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# AM/PM markers in English, Malay and Vietnamese.
AM_MARKERS = ("AM", "PG", "SA")
PM_MARKERS = ("PM", "PTG", "CH")

_YEAR_PATTERN = r"(?!0000)\d{4}"
_EPOCH_PATTERN = r"\A\d{1,10}(\.\d+)?\z"
_DATETIME_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
_ISO_DATETIME_PATTERN = (
    rf"\A{_YEAR_PATTERN}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{{1,6}})?)?\z"
)
_MIXED_DATETIME_PATTERN = (
    rf"\A(\d\d?)/(\d\d?)/({_YEAR_PATTERN}) "
    r"(?:(\d\d?:\d\d?:\d\d?)"
    rf"|((?:0?[1-9]|1[0-2]):\d\d?:\d\d?) (?:{'|'.join(AM_MARKERS + PM_MARKERS)}))\z"
)


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a datetime."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to integer microseconds."""
    return duration // timedelta(microseconds=1)


def is_epoch(text: ColumnOrName) -> Column:
    """Check whether the text is epoch seconds: up to ten digits, with an optional fraction."""
    return as_column(text).rlike(_EPOCH_PATTERN)


def from_epoch(text: ColumnOrName) -> Column:
    """Convert text already validated by ``is_epoch`` to a timestamp.

    The digits are parsed as integer microseconds because a double would lose precision.
    """
    seconds = F.substring_index(text, ".", 1)
    fraction = F.rpad(F.substring(text, F.length(seconds) + 2, 6), 6, "0")
    return F.timestamp_micros(F.concat(seconds, fraction).try_cast("long"))


def parse_epoch(text: ColumnOrName) -> Column:
    """Parse epoch seconds as a timestamp."""
    return F.when(is_epoch(text), from_epoch(text))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse ``year-month-day hour:minute:second`` as a UTC timestamp; zero padding is optional."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATETIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp")
    )


def parse_iso_wall_clock(text: ColumnOrName) -> Column:
    """Parse an ISO date or datetime, with up to six fractional digits, as ``timestamp_ntz``."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def parse_mixed_clock(text: ColumnOrName) -> Column:
    """Parse ``month/day/year`` with a 24-hour or AM/PM time as ``timestamp_ntz``."""
    text = as_column(text)
    # Any other format matches the fallback alternative, which leaves all capture groups empty.
    iso = F.regexp_replace(text, rf"{_MIXED_DATETIME_PATTERN}|(?s:.+)", "$3-$1-$2 $4$5")
    is_am = any_of(text.endswith(suffix) for suffix in AM_MARKERS)
    is_pm = any_of(text.endswith(suffix) for suffix in PM_MARKERS)
    is_hour_12 = text.contains(" 12:")
    hour_offset = (
        F.when(is_pm & ~is_hour_12, 12).when(is_am & is_hour_12, -12).otherwise(0)
    )
    return F.timestamp_add("HOUR", hour_offset, iso.try_cast("timestamp_ntz"))


def _ntz_to_epoch_seconds(timestamp_ntz: ColumnOrName) -> Column:
    return (
        as_column(timestamp_ntz) - timestamp_ntz_literal(datetime(1970, 1, 1))
    ).cast("decimal(18,6)")


def assume_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to a timestamp, interpreting it as UTC."""
    return F.timestamp_seconds(_ntz_to_epoch_seconds(timestamp_ntz))


def window_start(instant: ColumnOrName, duration: timedelta) -> Column:
    """Return the start of the tumbling window containing the timestamp.

    Windows are aligned to the epoch, so durations that evenly divide a day align with midnight UTC.
    """
    if duration < SECOND or duration % SECOND:
        raise ValueError(
            f"A window is a positive number of whole seconds, not {duration}."
        )
    seconds = F.unix_seconds(instant)
    return F.timestamp_seconds(seconds - F.pmod(seconds, duration // SECOND))


def epoch_day(instant: ColumnOrName) -> Column:
    """Return the number of days from 1970-01-01 to the timestamp's UTC date."""
    return floor_divide(F.unix_seconds(instant), DAY // SECOND).cast("int")


def utc_date(instant: ColumnOrName) -> Column:
    """Return the timestamp's date in UTC."""
    return F.date_from_unix_date(epoch_day(instant))


def utc_hour(instant: ColumnOrName) -> Column:
    """Return the timestamp's hour of day (0-23) in UTC."""
    return F.pmod(floor_divide(F.unix_seconds(instant), HOUR // SECOND), 24).cast("int")


def format_utc(instant: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = timestamp_ntz_literal(datetime(1970, 1, 1))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def elapsed_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Seconds between two times without a zone, each first cut to whole seconds."""
    return F.floor(_ntz_to_epoch_seconds(end)).cast("long") - F.floor(
        _ntz_to_epoch_seconds(start)
    ).cast("long")


def age_years(birthday: ColumnOrName, as_of: datetime) -> Column:
    """Return the age in completed years at ``as_of``, or a negative age for a later birthday.

    Time of day is taken into account. In non-leap years, a 29 February birthday falls on 1 March.
    """
    birthday = as_column(birthday)
    as_of_ts = timestamp_ntz_literal(as_of)
    years = F.timestamp_diff(
        "YEAR", F.least(birthday, as_of_ts), F.greatest(birthday, as_of_ts)
    )
    return F.when(birthday <= as_of_ts, years).when(birthday > as_of_ts, -years)
