"""Weighted statistics, segmentation and an income model for census data."""

import logging
from collections.abc import Sequence

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import all_not_null, share
from tallymill.operators.classification import (
    FEATURES,
    HELD_OUT,
    LABEL,
    ScoringResult,
    evaluate_holdout,
    with_probability,
)
from tallymill.operators.clustering import with_segments
from tallymill.operators.groups import reduce_groups
from tallymill.operators.quantiles import QUARTILES, weighted_median
from tallymill.operators.sketches import approximate_percentiles
from tallymill.plans.census.answers import HIGH_SALARY, LOW_SALARY, is_high_earner

logger = logging.getLogger(__name__)

SEGMENT_COLUMNS = ("age", "education_num", "hours_per_week")

# Race and sex are deliberately excluded from the income model's features.
CATEGORICAL_INPUTS = (
    "workclass",
    "education",
    "marital_status",
    "occupation",
    "relationship",
)


def country_profile(people: DataFrame) -> DataFrame:
    """Return the share of high earners and the ``fnlwgt``-weighted median age per country."""

    def compute_median_age(
        df: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        return weighted_median(df, keys, "age", "fnlwgt", output_column)

    reducers = {
        "share": share(is_high_earner()),
        "weighted_median_age": compute_median_age,
    }
    profile_df = reduce_groups(people, ["native_country"], reducers)
    return profile_df.withColumnRenamed("native_country", "country")


def sampling_weight_quartiles(people: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """Return ``fnlwgt`` count, min, max and approximate quartiles per country and salary class."""
    keys = ["country", "salary"]
    renamed_df = people.withColumnRenamed("native_country", "country")
    non_null_df = renamed_df.where(all_not_null(*keys, "fnlwgt"))
    quartiles = [
        F.col("estimates")[index].alias(f"p{p}") for index, p in enumerate(QUARTILES)
    ]
    summary_df = approximate_percentiles(
        non_null_df, keys, "fnlwgt", QUARTILES, rank_error
    )
    return summary_df.select(*keys, "count", "min", *quartiles, "max")


def segment_people(people: DataFrame, num_segments: int = 6) -> DataFrame:
    """Cluster by age, education and hours; return each person's segment and centroid distance."""
    return with_segments(people, SEGMENT_COLUMNS, num_segments).select(
        "row_no", "segment", "distance"
    )


def predict_income_probabilities(
    people: DataFrame, holdout_every: int = 5
) -> ScoringResult:
    """Predict each person's probability of earning over 50K and report holdout metrics.

    Numeric features are binned to capture non-linear effects and limit the influence of outliers.
    """
    binned_features = {
        "age_band": F.floor(F.col("age") / 5),
        "hours_band": F.floor(F.col("hours_per_week") / 10),
        "education_band": F.col("education_num"),
        "gain_band": F.floor(F.log1p("capital_gain")),
        "loss_band": F.floor(F.log1p("capital_loss")),
    }
    features_df = people.select(
        "row_no",
        (F.col("row_no") % holdout_every == 0).alias(HELD_OUT),
        F.when(F.col("salary").isin(HIGH_SALARY, LOW_SALARY), is_high_earner()).alias(
            LABEL
        ),
        *CATEGORICAL_INPUTS,
        *(
            feature.cast("string").alias(name)
            for name, feature in binned_features.items()
        ),
    )
    feature_columns = [*CATEGORICAL_INPUTS, *binned_features]
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol=FEATURES, numFeatures=2**13
    )
    scored_df = with_probability(
        features_df, feature_columns, [hasher], regularization=0.01
    )
    metrics = evaluate_holdout(scored_df)
    logger.info("Income model on held-out people: %s", metrics)
    return ScoringResult(scored_df.drop(LABEL), metrics)
