"""Tests comparing series operators with plain Python, using tiny slices to exercise slice boundaries."""

import random
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from tallymill.operators import sequences, series
from tests.support import assert_rows, make_df, largest_partition_share, values

pytestmark = pytest.mark.usefixtures("like_a_cluster")

SLICERS = {
    "position": lambda df: series.slice_by_position(df, ["key"], "pos", slice_rows=5),
    "range": lambda df: series.slice_by_range(df, ["key"], ["pos"], slice_rows=3),
}


@pytest.fixture(params=SLICERS)
def sliced(request, spark):
    """Return a factory that builds a shuffled, sliced series with position gaps from per-key value lists."""

    def build_series(groups: dict, value_type: str) -> series.Series:
        records = [
            (key, index * 2 - 9, value)
            for key, group in groups.items()
            for index, value in enumerate(group)
        ]
        random.Random(1).shuffle(records)
        df = make_df(spark, f"key string, pos long, x {value_type}", records)
        return SLICERS[request.param](df)

    return build_series


def random_groups(population: list) -> dict:
    rng = random.Random(2)
    sizes = {"hot": 150, None: 20, "one": 1}
    return {key: rng.choices(population, k=size) for key, size in sizes.items()}


def random_vectors() -> dict:
    groups = random_groups([[], [], [0], [0, 0], [None], [1, 0], [-3, None, None], [2]])
    return groups | {
        "flat": [[7, 7]] * 40,
        "hollow": [[0], *[[]] * 20, [-4]],
        "empty": [[], None],
    }


def flatten_group(group: list) -> list:
    return [cell for cells in group for cell in cells or []]


def compute_expected_rows(groups: dict, reference_fn) -> list[tuple]:
    return [
        (key, index * 2 - 9, result)
        for key, group in groups.items()
        for index, result in enumerate(reference_fn(group))
    ]


def test_running_sum(sliced):
    groups = random_groups([-5, 0, 1, 9])
    result = series.with_running_sum(sliced(groups, "long"), "sum", "x")
    assert_rows(
        result.select("key", "pos", "sum"), compute_expected_rows(groups, accumulate)
    )


def test_running_max(sliced):
    groups = random_groups(list(range(-500, 500)))
    result = series.with_running_max(sliced(groups, "long"), "max", "x")
    assert_rows(
        result.select("key", "pos", "max"),
        compute_expected_rows(groups, lambda g: accumulate(g, max)),
    )


def test_row_numbers(sliced):
    groups = random_groups([0])
    result = series.with_row_number(sliced(groups, "long"), "n", start=1)
    assert_rows(
        result.select("key", "pos", "n"),
        compute_expected_rows(groups, lambda g: range(1, len(g) + 1)),
    )


def test_next_value_may_be_null(sliced):
    groups = random_groups([None, 1, 2])
    result = series.with_next(sliced(groups, "long"), "next", "x")
    assert_rows(
        result.select("key", "pos", "next"),
        compute_expected_rows(groups, lambda g: [*g[1:], None]),
    )


def test_runs_span_row_and_slice_boundaries(sliced):
    groups = random_vectors()
    expected = [
        (key, position, value, len(list(run)))
        for key, group in groups.items()
        for position, (value, run) in enumerate(groupby(flatten_group(group)))
    ]
    assert_rows(sequences.run_lengths(sliced(groups, "array<long>"), "x"), expected)


def test_max_after_marker_skips_empty_slices(sliced):
    groups = random_vectors()

    def max_after_zero(group: list):
        candidates = [
            b for a, b in pairwise(flatten_group(group)) if a == 0 and b is not None
        ]
        return max(candidates, default=None)

    result = sequences.max_after_marker(
        sliced(groups, "array<long>"), "x", "max", marker=0
    )
    assert_rows(result, [(key, max_after_zero(group)) for key, group in groups.items()])


def test_skewed_group_is_distributed_in_bounded_slices(spark):
    df = spark.range(40_000).select(
        F.lit("hot").alias("key"), (F.col("id") * 10**9).alias("pos")
    )
    sliced_series = series.slice_by_range(df, ["key"], ["pos"], slice_rows=200)
    assert (
        max(
            values(
                sliced_series.rows.groupBy(series.SLICE_COLUMN).count().select("count")
            )
        )
        <= 200
    )
    numbered_df = series.with_row_number(sliced_series, "n").where(
        "n * 1000000000 = pos"
    )
    assert numbered_df.count() == 40_000
    assert largest_partition_share(numbered_df) < 0.25


def test_large_range_is_expanded_across_partitions(spark):
    ranges_df = make_df(spark, "low long, high long", [(0, 9_999), (-3, -3), (5, 4)])
    expanded_df = sequences.expand_range(
        ranges_df, "n", F.col("low"), F.col("high"), step_rows=64
    )
    assert sorted(values(expanded_df.select("n"))) == [-3, *range(10_000)]
    assert largest_partition_share(expanded_df) < 0.25
