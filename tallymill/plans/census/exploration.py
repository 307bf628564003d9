"""Exploratory census queries for drilling down from a result to the underlying records."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.numbers import bin_label
from tallymill.functions.predicates import not_in
from tallymill.operators.groups import (
    group_by_non_null,
    keys_having,
    pandas_reducer,
    reduce_groups,
)
from tallymill.operators.ranking import rows_at_max, top_ranks_per_group
from tallymill.plans.census.answers import (
    HIGHER_EDUCATION,
    is_married,
    is_young_and_above_min_hours,
)
from tallymill.plans.census.queries import read_people

# Bucket labels and bounds for weekly hours. Upper bounds are inclusive.
WEEKLY_HOURS_LABELS = ("part-time", "full-time", "overtime")
WEEKLY_HOURS_BOUNDS = (1, 34, 40, 168)


def people_without_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return people with no recorded higher education."""
    people = read_people(spark, data_dir).where(not_in("education", HIGHER_EDUCATION))
    return people.select("row_no", "education", "salary")


def marriage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ``married`` flag for each person, null if the marital status is missing."""
    married = is_married().alias("married")
    return read_people(spark, data_dir).select("row_no", "marital_status", married)


def people_with_max_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return everyone whose weekly hours equal the maximum."""
    return rows_at_max(read_people(spark, data_dir), "hours_per_week")


def weekly_hours_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each person's weekly hours as part-time, full-time or overtime."""
    bucket = bin_label(
        "hours_per_week", WEEKLY_HOURS_BOUNDS, WEEKLY_HOURS_LABELS
    ).alias("week_kind")
    return read_people(spark, data_dir).select("row_no", "hours_per_week", bucket)


def distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop ``row_no`` and deduplicate the census on the remaining columns."""
    return read_people(spark, data_dir).drop("row_no").distinct()


def hours_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of weekly hours per occupation."""
    return group_by_non_null(read_people(spark, data_dir), "occupation").agg(
        F.avg("hours_per_week").alias("mean"),
        F.stddev_samp("hours_per_week").alias("std"),
    )


def most_common_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common occupation per country, including ties."""
    counts_df = group_by_non_null(
        read_people(spark, data_dir), "native_country", "occupation"
    ).count()
    return top_ranks_per_group(counts_df, ["native_country"], 1, "count", "rank").drop(
        "rank"
    )


def young_groups_above_min_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (country, occupation) pairs with mean age <= 40 where all work over 5 hours a week."""
    keys = ["native_country", "occupation"]
    return keys_having(
        read_people(spark, data_dir), keys, is_young_and_above_min_hours()
    )


def geometric_mean_capital_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric mean of positive capital gains per occupation, via a pandas reducer."""

    def compute_partial_state(people_pdf: pd.DataFrame) -> dict:
        gains = people_pdf["capital_gain"][people_pdf["capital_gain"] > 0]
        return {"log_sum": np.log(gains).sum(), "gainers": len(gains)}

    def merge_states(states_pdf: pd.DataFrame) -> dict:
        return {
            "log_sum": states_pdf["log_sum"].sum(),
            "gainers": states_pdf["gainers"].sum(),
        }

    geometric_mean = F.exp(F.try_divide("log_sum", "gainers"))
    state_schema = "log_sum double, gainers long"
    reducers = {
        "typical_gain": pandas_reducer(
            ["capital_gain"],
            state_schema,
            compute_partial_state,
            merge_states,
            geometric_mean,
        )
    }
    return reduce_groups(read_people(spark, data_dir), ["occupation"], reducers)
