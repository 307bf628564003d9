"""Alerting beyond tumbling windows: sliding-window bursts, incidents and adaptive thresholds."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tallymill.functions.text import empty_to_null, has_text
from tallymill.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    to_microseconds,
    utc_hour,
    window_start,
)
from tallymill.operators.series import slice_by_range, with_running_sum
from tallymill.plans.logs.records import (
    EVENT_TIME_COLUMN,
    is_error,
    with_event_time,
    errors_with_event_time,
)
from tallymill.plans.logs.rules import GLOBAL_GROUP, THRESHOLD
from tallymill.workspace import materialize

# Number of buckets per doubling in the log-scale dispersion histogram.
STEPS_PER_DOUBLING = 4

# Lower bound on the probability that a bundle has an error in a given hour.
MIN_ERROR_RATE = 0.01

# Minimum fraction of the hours with errors that is assumed to be outage-free.
BASELINE_FRACTION = 0.98


def sliding_bursts(
    log_df: DataFrame, threshold: int = THRESHOLD, slice_rows: int | None = None
) -> DataFrame:
    """Return the peak burst for each tumbling window in which a burst above the threshold ends.

    A burst is the error count in a sliding window ending at an error: one minute globally, or one
    hour per bundle. This catches spikes that cross a tumbling window boundary. To avoid a
    self-join, each error adds 1 to a running sum at its event time and subtracts 1 a window length
    later. The sum is computed over equal-sized slices, so even a single heavily skewed minute is
    distributed across tasks.
    """
    event_micros = F.unix_micros(EVENT_TIME_COLUMN)

    def build_deltas(
        rule_name: str, attribute: Column, duration: timedelta
    ) -> list[Column]:
        group_cols = F.lit(rule_name).alias("rule_name"), attribute.alias("attribute")
        duration_micros = F.lit(to_microseconds(duration)).cast("long")
        return [
            F.struct(
                *group_cols,
                duration_micros.alias("span"),
                ts.alias("at"),
                F.lit(delta).alias("step")
            )
            for ts, delta in ((event_micros, 1), (event_micros + duration_micros, -1))
        ]

    deltas = build_deltas("any_minute", F.lit(GLOBAL_GROUP), MINUTE)
    deltas += build_deltas("any_hour", empty_to_null("bundle_id"), HOUR)
    net_changes = (
        errors_with_event_time(log_df)
        .select(F.inline(F.array(*deltas)))
        .where(F.col("attribute").isNotNull())
        .groupBy("rule_name", "attribute", "span", "at")
        .agg(F.sum("step").alias("change"), (F.max("step") > 0).alias("has_error"))
    )
    series = slice_by_range(net_changes, ["rule_name", "attribute"], ["at"], slice_rows)
    period_start = F.timestamp_micros(F.col("at") - F.col("at") % F.col("span"))
    return (
        with_running_sum(series, "burst", "change")
        .where(F.col("has_error") & (F.col("burst") > threshold))
        .groupBy("rule_name", "attribute", period_start.alias("window_start"))
        .agg(F.max("burst").alias("peak_errors"))
    )


def incidents(log_df: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Group each bundle's consecutive hours above the error threshold into incidents.

    Errors are aggregated first, so the window function processes one row per alerting hour
    regardless of a bundle's error volume.
    """
    start_seconds = F.unix_seconds("hour")
    row_number = (
        F.row_number()
        .over(Window.partitionBy("bundle_id").orderBy("hour"))
        .cast("long")
    )
    return (
        errors_with_event_time(log_df.where(has_text("bundle_id")))
        .groupBy("bundle_id", window_start(EVENT_TIME_COLUMN, HOUR).alias("hour"))
        .count()
        .where(F.col("count") > threshold)
        .withColumn("incident", start_seconds - row_number * (HOUR // SECOND))
        .groupBy("bundle_id", "incident")
        .agg(
            F.min("hour").alias("started_at"),
            F.timestamp_seconds(F.max(start_seconds) + HOUR // SECOND).alias(
                "ended_at"
            ),
            F.sum("count").alias("errors"),
            F.max("count").alias("peak_errors"),
        )
        .drop("incident")
    )


def _hour_of_day_profile(hourly_counts: DataFrame) -> DataFrame:
    """Count observed ``days`` and errors per hour of day (at most 24 rows), with grand totals."""
    profile = hourly_counts.groupBy("hour").agg(
        F.count_distinct("window_start").alias("days"),
        F.sum("errors").alias("hour_errors"),
    )
    global_window = Window.partitionBy()
    return profile.select(
        "*",
        F.sum("days").over(global_window).alias("all_hours"),
        F.sum("hour_errors").over(global_window).alias("all_errors"),
    )


def expected_errors(log_df: DataFrame, prior_days: float = 7.0) -> DataFrame:
    """Return observed ``errors`` and ``expected_errors`` for each bundle and hour with errors.

    The expected count is the bundle's mean for that hour of day on all other days, including days
    without errors. It is smoothed toward a prior, weighted by ``prior_days``: the bundle's overall
    rate scaled by the daily seasonality of all bundles. All estimates are leave-one-out, so a
    spike cannot inflate its own baseline. The estimate is null if the log covers only one hour.
    """
    hourly_counts = (
        with_event_time(log_df)
        .groupBy(
            "bundle_id", window_start(EVENT_TIME_COLUMN, HOUR).alias("window_start")
        )
        .agg(F.count_if(is_error()).alias("errors"))
    )
    hourly_counts = materialize(hourly_counts, "hourly").withColumn(
        "hour", utc_hour("window_start")
    )

    def sum_other_errors(*keys: str) -> Column:
        return F.sum("errors").over(Window.partitionBy(*keys)) - F.col("errors")

    other_days = F.col("days") - 1
    other_hours = F.col("all_hours") - 1
    overall_rate = F.try_divide(F.col("all_errors") - F.col("errors"), other_hours)
    hour_rate = (F.col("hour_errors") - F.col("errors") + overall_rate) / (
        other_days + 1
    )
    seasonal_factor = F.coalesce(F.try_divide(hour_rate, overall_rate), F.lit(1.0))
    prior = F.try_divide(sum_other_errors("bundle_id"), other_hours) * seasonal_factor
    smoothed_mean = (prior_days * prior + sum_other_errors("bundle_id", "hour")) / (
        prior_days + other_days
    )
    return (
        hourly_counts.where(has_text("bundle_id") & (F.col("errors") > 0))
        .join(F.broadcast(_hour_of_day_profile(hourly_counts)), "hour")
        .select(
            "bundle_id",
            "window_start",
            "errors",
            smoothed_mean.alias("expected_errors"),
        )
    )


def _estimate_robust_dispersion(histogram: Sequence[Row], lower_bound: float) -> float:
    """Estimate dispersion from the baseline hours, iteratively adding hours that become inliers.

    Converging from below prevents an outage from inflating the threshold meant to detect it.
    """
    histogram = sorted(histogram, key=lambda row: row.step)
    cumulative_hours = list(accumulate(row.hours for row in histogram))
    baseline_step = histogram[
        bisect_left(
            cumulative_hours, math.floor(BASELINE_FRACTION * cumulative_hours[-1])
        )
    ].step
    while True:
        max_step = max(baseline_step, STEPS_PER_DOUBLING * math.log2(lower_bound))
        inliers = [row for row in histogram if row.step <= max_step]
        estimate = sum(row.spread for row in inliers) / max(
            1, sum(row.errors for row in inliers)
        )
        if estimate <= lower_bound:
            return lower_bound
        lower_bound = estimate


def detect_anomalous_hours(
    log_df: DataFrame, false_alarm_rate: float = 1e-4
) -> DataFrame:
    """Return hours whose error count exceeds a ``threshold`` fitted per bundle and hour of day.

    Errors are bursty, so the variance of a normal hour is a multiple of ``expected_errors``. This
    ``dispersion`` is estimated from the hours with errors, in tiers that each span a fourfold
    range of expected counts. It is non-decreasing from one tier to the next.

    Assuming burst lengths have a geometric tail, the Chernoff bound limits the probability that a
    normal hour reaches n errors to ``exp(-2 * (sqrt(n) - sqrt(expected_errors)) ** 2 / dispersion)``.
    For low-volume hours this is scaled by the probability of having any error. The threshold is
    set so that the combined probability equals ``false_alarm_rate``.
    """
    hourly_estimates = materialize(expected_errors(log_df).dropna(), "expected")
    errors = F.col("errors")
    expected = F.col("expected_errors")
    error_probability = F.least(F.greatest(expected, F.lit(MIN_ERROR_RATE)), F.lit(1.0))
    tail_exponent = F.greatest(F.log(error_probability / false_alarm_rate), F.lit(1.0))
    tier = F.floor(F.log(4.0, 1 + expected))

    # Smallest dispersion at which the hour would not be flagged as anomalous.
    required_dispersion = (
        2
        * F.pow(F.greatest(F.sqrt(errors) - F.sqrt(expected), F.lit(0)), 2)
        / tail_exponent
    )
    step = F.ceil(
        STEPS_PER_DOUBLING * F.log2(F.greatest(required_dispersion, F.lit(1)))
    ).alias("step")
    sum_exprs = F.sum(F.pow(errors - expected, 2)).alias("spread"), F.sum(errors).alias(
        "errors"
    )
    by_step = hourly_estimates.groupBy(tier.alias("tier"), step)
    histogram = by_step.agg(F.count("*").alias("hours"), *sum_exprs).collect()
    estimate, dispersion = 1.0, F.lit(1.0)
    for tier_id in sorted({row.tier for row in histogram}):
        estimate = _estimate_robust_dispersion(
            [row for row in histogram if row.tier == tier_id], estimate
        )
        dispersion = F.when(tier == tier_id, estimate).otherwise(dispersion)

    threshold = F.pow(
        F.sqrt(expected) + F.sqrt(tail_exponent * F.col("dispersion") / 2), 2
    )
    hourly_thresholds = hourly_estimates.withColumn(
        "dispersion", dispersion
    ).withColumn("threshold", threshold)
    return hourly_thresholds.where(errors > F.col("threshold"))
