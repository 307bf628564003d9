"""Text classification of reviews as complaints or praise."""

import logging

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import any_of, is_true
from tallymill.operators.classification import (
    FEATURES,
    HELD_OUT,
    LABEL,
    ScoringResult,
    evaluate_holdout,
    with_probability,
)

logger = logging.getLogger(__name__)

COMPLAINT_SCORES = ("1", "2")
PRAISE_SCORES = ("4", "5")

# Reviews with these ID suffixes are held out of training, along with their duplicates and edits.
HOLDOUT_ID_SUFFIXES = ("0", "1", "2")

# Matches words in any script, single Han characters (not space-delimited) and single emoji.
_TOKEN = r"\p{IsHan}|[\p{L}\p{M}&&[^\p{IsHan}]]+|\p{So}"


def complaint_probabilities(raw_reviews: DataFrame) -> ScoringResult:
    """Predict the probability that each review is a complaint, using only its full text.

    The text is not cleaned, because emoji are a strong signal.
    """
    score = F.col("score")
    text = F.lower(F.coalesce("content", F.lit("")))
    is_holdout = any_of(
        F.col("review_id").endswith(suffix) for suffix in HOLDOUT_ID_SUFFIXES
    )
    label = F.when(score.isin(*COMPLAINT_SCORES), True).when(
        score.isin(*PRAISE_SCORES), False
    )
    tokenized = raw_reviews.select(
        "review_id",
        "score",
        is_true(is_holdout).alias(HELD_OUT),
        label.alias(LABEL),
        F.array_distinct(F.regexp_extract_all(text, F.lit(_TOKEN), 0)).alias("tokens"),
    )
    featurizers = [
        HashingTF(
            inputCol="tokens", outputCol="present", numFeatures=2**16, binary=True
        ),
        Normalizer(inputCol="present", outputCol=FEATURES),
    ]
    scored = with_probability(tokenized, ["tokens"], featurizers, regularization=0.05)
    metrics = evaluate_holdout(scored)
    logger.info("Complaint model on held-out reviews: %s", metrics)
    return ScoringResult(scored.drop(LABEL), metrics)
