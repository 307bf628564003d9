"""Error analysis by release, session, device and arrival lateness, for investigating alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import is_true, share
from tallymill.functions.text import empty_to_null, has_text
from tallymill.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    to_microseconds,
    utc_date,
)
from tallymill.operators.sequences import run_lengths
from tallymill.operators.series import slice_by_range, with_running_max
from tallymill.plans.logs.records import (
    EVENT_TIME_COLUMN,
    is_error,
    with_event_time,
    errors_with_event_time,
)

# Inclusive upper bound of each lateness band. Larger values fall into the overflow band.
LATENESS_BANDS = {
    "none": timedelta(0),
    "to_10s": 10 * SECOND,
    "to_10m": 10 * MINUTE,
    "to_1h": HOUR,
    "to_1d": DAY,
}
OVERFLOW_BAND = "over_1d"

# Advertising id reported by devices with tracking disabled.
ANONYMOUS_DEVICE = "00000000-0000-0000-0000-000000000000"

# 2**14 registers give a standard error of 0.8% in at most 16 KB per sketch.
DEVICE_SKETCH_BITS = 14


def error_share_by_release(log_df: DataFrame) -> DataFrame:
    """Return rows, errors, error rate, affected sessions and top error code per bundle and version.

    Sessions and codes are counted as two grouping sets in a single scan, then merged.
    """
    release_keys = ["bundle_id", "appv"]
    events = log_df.where(has_text("bundle_id") & has_text("appv")).select(
        *release_keys,
        is_error().alias("is_error"),
        F.when(is_error(), empty_to_null("session_id")).alias("session"),
        F.when(is_error(), empty_to_null("error_code")).alias("code"),
    )
    grouping_sets = [[*release_keys, "session"], [*release_keys, "code"]]
    counts = events.groupingSets(grouping_sets, *release_keys, "session", "code").agg(
        (F.grouping("code") == 0).alias("by_code"),
        F.count("*").alias("rows"),
        F.count_if("is_error").alias("error_rows"),
    )
    row_count = F.sum(F.when(F.col("by_code"), F.col("rows")))
    error_count = F.sum(F.when(F.col("by_code"), F.col("error_rows")))
    top_error = F.min(
        F.when(F.col("code").isNotNull(), F.struct(-F.col("rows"), "code"))
    )
    return counts.groupBy(*release_keys).agg(
        row_count.alias("row_count"),
        error_count.alias("errors"),
        (error_count / row_count).alias("error_share"),
        F.count("session").alias("sessions_hit"),
        top_error["code"].alias("top_error_code"),
    )


def session_error_streaks(log_df: DataFrame) -> DataFrame:
    """Return the error count, error streak count and longest streak per session with errors."""
    events = with_event_time(log_df.where(has_text("session_id"))).select(
        "session_id",
        F.unix_micros(EVENT_TIME_COLUMN).alias("at"),
        "line_no",
        is_true(is_error()).alias("failed"),
    )
    ordered_events = slice_by_range(events, ["session_id"], ["at", "line_no"])
    return (
        run_lengths(ordered_events, F.array("failed"))
        .where("value")
        .groupBy("session_id")
        .agg(
            F.sum("run_length").alias("errors"),
            F.count("*").alias("streaks"),
            F.max("run_length").alias("longest_streak"),
        )
    )


def lateness_profile(log_df: DataFrame) -> DataFrame:
    """Count errors by lag behind the running maximum event time, to help tune watermark delays."""
    arrivals = errors_with_event_time(log_df).select(
        "line_no", F.unix_micros(EVENT_TIME_COLUMN).alias("at")
    )
    lateness = F.col("newest") - F.col("at")
    band_conditions, lower_bound = {}, -1
    for band, upper_bound in LATENESS_BANDS.items():
        band_conditions[band] = (lateness > lower_bound) & (
            lateness <= to_microseconds(upper_bound)
        )
        lower_bound = to_microseconds(upper_bound)
    band_conditions[OVERFLOW_BAND] = lateness > lower_bound
    band_aggs = [
        F.struct(
            F.lit(band).alias("band"),
            F.count_if(in_band).alias("errors"),
            share(in_band).alias("share"),
        )
        for band, in_band in band_conditions.items()
    ]
    return (
        with_running_max(slice_by_range(arrivals, [], ["line_no"]), "newest", "at")
        .agg(F.array(*band_aggs).alias("bands"))
        .select(F.inline("bands"))
    )


def affected_devices(log_df: DataFrame) -> DataFrame:
    """Count errors and estimate distinct affected devices per bundle, daily and overall ('all').

    The daily HyperLogLog sketches are merged for 'all', which avoids shuffling device ids.
    """
    device_id = F.when(F.col("adv_id") != ANONYMOUS_DEVICE, empty_to_null("adv_id"))
    return (
        errors_with_event_time(log_df.where(has_text("bundle_id")))
        .groupBy("bundle_id", utc_date(EVENT_TIME_COLUMN).alias("day"))
        .agg(
            F.count("*").alias("errors"),
            F.hll_sketch_agg(device_id, DEVICE_SKETCH_BITS).alias("seen"),
        )
        .withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("bundle_id", "period")
        .agg(
            F.sum("errors").alias("errors"),
            F.hll_sketch_estimate(F.hll_union_agg("seen")).alias("devices"),
        )
    )
