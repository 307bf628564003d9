"""Tests for exact and approximate order statistics, using NumPy as the reference."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.operators import quantiles, sketches
from tests.support import assert_rows, make_df, rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SAMPLES = {
    "spread": np.random.default_rng(1).normal(1e9, 3, 400).tolist(),
    "tied": [2.0] * 300 + [1.0, 5.0, 5.0],
    None: [-1.0, 4.0],
    "one": [7.0],
}


@pytest.fixture
def samples(spark):
    records = [(key, value) for key, sample in SAMPLES.items() for value in sample]
    return make_df(
        spark, "key string, x double", [*records, ("tied", None), ("none", None)]
    )


def test_percentiles_interpolate_linearly(samples):
    cumulative_df = quantiles.cumulative_weights(samples, ["key"], "x", slice_rows=7)
    expected = [
        (key, percent, float(np.percentile(sample, percent)))
        for key, sample in SAMPLES.items()
        for percent in range(101)
    ]
    assert_rows(quantiles.percentiles(cumulative_df, ["key"], range(101)), expected)


def test_rejects_non_integer_percentiles(samples):
    with pytest.raises(ValueError, match="whole numbers"):
        quantiles.percentiles(samples, [], [2.5])


def test_describe_is_numerically_stable_for_large_values(samples):
    def compute_expected_summary(key, sample):
        std = float(np.std(sample, ddof=1)) if len(sample) > 1 else None
        order_stats = np.percentile(sample, [0, 25, 50, 75, 100]).tolist()
        return (
            key,
            int(key == "tied"),
            len(sample),
            float(np.mean(sample)),
            std,
            *order_stats,
        )

    expected = [
        *(compute_expected_summary(*item) for item in SAMPLES.items()),
        ("none", 1, 0, *[None] * 7),
    ]
    assert_rows(quantiles.describe(samples, ["key"], "x"), expected)


def test_sorted_positions_preserve_duplicates(samples):
    sorted_values = sorted(value for sample in SAMPLES.values() for value in sample)
    assert_rows(quantiles.sorted_positions(samples, "x"), enumerate(sorted_values))


def test_weighted_median_is_first_value_reaching_half_total_weight(spark):
    records = [("half", 1, 2), ("half", 9, 2), ("none", 1, 0), ("none", 2, None)]
    records += [("heavy", 1, 1), ("heavy", 9, 2), ("heavy", None, 50), ("heavy", 0, -7)]
    df = make_df(spark, "key string, x int, w int", records)
    result = quantiles.weighted_median(df, ["key"], "x", "w", "median")
    assert_rows(result, [("half", 1), ("heavy", 9), ("none", None)])


def test_approximate_percentiles_are_within_rank_error(spark):
    size, percents = 200_003, range(1, 100)
    shuffled_ranks_df = spark.range(size, numPartitions=40).withColumn(
        "x", F.col("id") * 7919 % size
    )
    [(count, min_value, estimates, max_value)] = rows(
        sketches.approximate_percentiles(
            shuffled_ranks_df, [], "x", percents, rank_error=0.001
        )
    )
    assert (count, min_value, max_value) == (size, 0, size - 1)
    assert all(
        abs(rank - size * p / 100) <= 0.001 * size
        for p, rank in zip(percents, estimates)
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    counts = Counter(
        {"hot": 40_000, "in": 500, "out": 399, **dict.fromkeys(range(59_101), 1)}
    )
    texts = np.random.default_rng(2).permutation(
        [str(value) for value in counts.elements()]
    )
    df = make_df(
        spark, "text string", ((text,) for text in texts.tolist())
    ).repartition(3)
    estimated_counts = dict(
        rows(sketches.frequent_values(df, "text", min_share=0.005, tolerance=0.001))
    )
    assert estimated_counts.keys() == {"hot", "in"}
    assert all(
        abs(estimated_counts[text] - counts[text]) <= 100 for text in estimated_counts
    )


def test_all_null_input_has_no_frequent_values(spark):
    assert not rows(
        sketches.frequent_values(make_df(spark, "x string", [(None,)]), "x", 0.1, 0.01)
    )
