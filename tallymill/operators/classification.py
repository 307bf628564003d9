"""Binary classification with logistic regression and holdout evaluation."""

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.workspace import materialize, new_scratch_path

logger = logging.getLogger(__name__)

LABEL = "label"
HELD_OUT = "held_out"
FEATURES = "features"
PROBABILITY = "probability"

QUALITY_BINS = 10_000


@dataclass(frozen=True)
class ClassificationMetrics:
    """Evaluation metrics for predicted probabilities. Undefined metrics are None."""

    rows: int
    positive_share: float | None
    mean_probability: float | None
    roc_area: float | None


class ScoringResult(NamedTuple):
    """Scored rows with a ``PROBABILITY`` column, and metrics on the holdout set."""

    rows: DataFrame
    quality: ClassificationMetrics


def with_probability(
    df: DataFrame,
    input_cols: Sequence[str],
    featurizers: Sequence[Transformer],
    regularization: float,
    max_iterations: int = 25,
) -> DataFrame:
    """Train on rows that have a ``LABEL`` and are not ``HELD_OUT``, then score every row.

    The label is boolean. ``featurizers`` must map ``input_cols`` to a fixed-size ``FEATURES``
    vector without fitting (e.g. feature hashing), so the model does not grow with the data.
    Duplicate examples are aggregated into one weighted example. The scored rows are materialised
    without ``input_cols``.
    """
    train_df = df.where(F.col(LABEL).isNotNull() & ~F.col(HELD_OUT))
    examples = materialize(train_df.groupBy(*input_cols, LABEL).count(), "examples")
    class_counts = Counter(dict(examples.groupBy(LABEL).sum("count").collect()))
    if len(class_counts) < 2:
        probability = (class_counts[True] + 1) / (class_counts.total() + 2)
        return df.drop(*input_cols).withColumn(PROBABILITY, F.lit(probability))

    featurize = PipelineModel(list(featurizers)).transform
    estimator = LogisticRegression(
        weightCol="count", regParam=regularization, maxIter=max_iterations, tol=1e-4
    )
    model = estimator.fit(
        featurize(examples.withColumn(LABEL, F.col(LABEL).cast("double")))
    )
    if model.summary.totalIterations >= max_iterations:
        logger.warning(
            "The fit stopped after %d iterations without converging.", max_iterations
        )
    # Save and reload: a freshly fitted model references its session, which may not be serialisable.
    model_path = new_scratch_path(df.sparkSession, "model")
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(featurize(df))
    probability = vector_to_array(F.col(PROBABILITY))[1].alias(PROBABILITY)
    return materialize(
        scored.select(*df.drop(*input_cols).columns, probability), "scored"
    )


def evaluate_holdout(scored: DataFrame) -> ClassificationMetrics:
    """Compute metrics on labelled holdout rows. Probabilities in the same bin count as ties."""
    bins = sorted(
        scored.where(F.col(HELD_OUT) & F.col(LABEL).isNotNull())
        .groupBy(F.floor(F.col(PROBABILITY) * QUALITY_BINS))
        .agg(F.count_if(LABEL), F.count_if(~F.col(LABEL)), F.sum(PROBABILITY))
        .collect()
    )
    positives = negatives = probability_sum = concordant_pairs = 0
    for _, bin_positives, bin_negatives, bin_probability_sum in bins:
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives += bin_positives
        negatives += bin_negatives
        probability_sum += bin_probability_sum
    total = positives + negatives
    if not total:
        return ClassificationMetrics(0, None, None, None)
    roc_auc = (
        concordant_pairs / (positives * negatives) if positives and negatives else None
    )
    return ClassificationMetrics(
        total, positives / total, probability_sum / total, roc_auc
    )
