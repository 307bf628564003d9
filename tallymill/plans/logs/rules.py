"""Declarative alert rules and their evaluation.

All rules share a single scan of the log and a single aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import any_of
from tallymill.functions.text import empty_to_null
from tallymill.functions.times import HOUR, MINUTE, format_utc, window_start
from tallymill.plans.logs.records import (
    ERROR_LEVEL,
    EVENT_TIME_COLUMN,
    is_error,
    with_event_time,
)

THRESHOLD = 10

# Names and message templates of the standard rules. Alert log consumers depend on these.
OVERALL_ALERT = ("errors_per_time", "Detected {count} fatal errors at {start}")
ATTRIBUTE_ALERT = (
    "errors_per_time_and_attribute",
    "Attribute '{attribute}' has {count} errors at {start}",
)

# Attribute value for rules without ``group_by``.
GLOBAL_GROUP = "all"

WINDOW_KEYS = ("rule_name", "timestamp", "attribute")


@dataclass(frozen=True, eq=False)
class Rule:
    """Alert when more than ``threshold`` rows in a tumbling ``window`` match ``condition``.

    With ``group_by``, each non-empty value of that column is counted separately. ``message`` may
    use the placeholders ``{count}``, ``{attribute}`` and ``{start}``.
    """

    name: str
    message: str
    condition: Column
    window: timedelta
    threshold: int
    group_by: str | None = None

    def attribute(self) -> Column:
        """Return the row's grouping key, or null if this rule does not count the row."""
        group_key = F.lit(GLOBAL_GROUP)
        if self.group_by is not None:
            group_key = empty_to_null(F.col(self.group_by).cast("string"))
        return F.when(self.condition, group_key)

    def window_key(self) -> Column:
        """Return the row's aggregation key as a ``WINDOW_KEYS`` struct. Requires an event time."""
        key_cols = (
            F.lit(self.name),
            window_start(EVENT_TIME_COLUMN, self.window),
            self.attribute(),
        )
        return F.struct(
            *(column.alias(name) for column, name in zip(key_cols, WINDOW_KEYS))
        )

    def alert_message(self) -> Column:
        """Return the message for a ``window_counts`` row, or null if this rule does not fire."""
        format_specifiers = {"count": "%1$s", "attribute": "%2$s", "start": "%3$s"}
        template = self.message.replace("%", "%%").format(**format_specifiers)
        message = F.format_string(
            template, "count", "attribute", format_utc("timestamp")
        )
        is_triggered = (F.col("rule_name") == self.name) & (
            F.col("count") > self.threshold
        )
        return F.when(is_triggered, message)


@dataclass(frozen=True)
class AlertSettings:
    """Settings for the two standard rules: overall errors and errors per attribute."""

    time_column: str = "date"
    level_column: str = "severity"
    error_level: str = ERROR_LEVEL
    threshold: int = THRESHOLD
    window: timedelta = MINUTE
    attribute: str = "bundle_id"
    attribute_window: timedelta = HOUR
    extra_rules: Sequence[Rule] = ()

    def overall_rule(self) -> Rule:
        """Build the threshold rule for total errors per ``window``."""
        return Rule(*OVERALL_ALERT, self._is_error(), self.window, self.threshold)

    def attribute_rule(self) -> Rule:
        """Build the threshold rule for errors per ``attribute`` value and ``attribute_window``."""
        window_and_threshold = self.attribute_window, self.threshold
        return Rule(
            *ATTRIBUTE_ALERT,
            self._is_error(),
            *window_and_threshold,
            group_by=self.attribute
        )

    def rules(self) -> list[Rule]:
        """Return the standard rules followed by ``extra_rules``."""
        return [self.overall_rule(), self.attribute_rule(), *self.extra_rules]

    def _is_error(self) -> Column:
        return is_error(self.error_level, self.level_column)


def filter_matching_rows(
    log_df: DataFrame, rules: Sequence[Rule], time_column: str = "date"
) -> DataFrame:
    """Return the rows that match any rule's condition and have a valid event time."""
    if not rules or len({rule.name for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and no two with the same name.")
    return with_event_time(
        log_df.where(any_of(rule.condition for rule in rules)), time_column
    )


def window_keys(
    log_df: DataFrame, rules: Sequence[Rule], time_column: str = "date"
) -> DataFrame:
    """Explode each log row into one row of ``WINDOW_KEYS`` per rule that counts it."""
    return (
        filter_matching_rows(log_df, rules, time_column)
        .select(F.inline(F.array(*(rule.window_key() for rule in rules))))
        .where(F.col("attribute").isNotNull())
    )


def window_counts(
    log_df: DataFrame, rules: Sequence[Rule], time_column: str = "date"
) -> DataFrame:
    """Count rows per rule, window and group. Counts are additive across batches of a log."""
    return window_keys(log_df, rules, time_column).groupBy(*WINDOW_KEYS).count()


def alerts_from_counts(counts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter ``window_counts`` to the rows above their rule's threshold and add ``message``."""
    message = F.coalesce(*(rule.alert_message() for rule in rules))
    return counts.withColumn("message", message).where(F.col("message").isNotNull())


def evaluate_rules(
    log_df: DataFrame, rules: Sequence[Rule], time_column: str = "date"
) -> DataFrame:
    """Return the alerts for a batch or streaming log; ``timestamp`` is the window start."""
    return alerts_from_counts(window_counts(log_df, rules, time_column), rules)


def with_alert_flag(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Add a boolean ``alert`` column that is true when ``errors`` exceeds the threshold."""
    return counts.withColumn("alert", F.col("errors") > threshold)
