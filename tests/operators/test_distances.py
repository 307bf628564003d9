"""Tests comparing the distance operators with brute-force results."""

import math

import numpy as np
import pytest

from tallymill.operators import distances
from tests.support import assert_rows, executed_plan, make_df, rows

SCHEMA = "id long, vector array<double>, label int"


@pytest.mark.parametrize("broadcast_cells", [0, 100])
def test_pairwise_distances_with_tiling_and_broadcast(spark, broadcast_cells):
    left_df = make_df(spark, SCHEMA, enumerate([[1, 2], [3, 4], [5, 6]]))
    right_df = make_df(spark, SCHEMA, enumerate([[0, 0], [1, 1]]))
    result = distances.pairwise_distances(
        left_df, right_df, broadcast_cells, block_rows=1
    )
    squared_distances = [[5, 1], [25, 13], [61, 41]]
    assert_rows(
        result,
        [
            (x, y, math.sqrt(squared_distances[x][y]))
            for x in range(3)
            for y in range(2)
        ],
    )
    assert ("Exchange" in executed_plan(result)) == (broadcast_cells == 0)


def brute_force_nearest_neighbors(records: list[tuple]) -> list[tuple]:
    def find_nearest(point, label):
        return min(
            (math.dist(point, y), y_id)
            for y_id, y, y_label in records
            if y_label != label
        )

    return [(x_id, *reversed(find_nearest(x, label))) for x_id, x, label in records]


def test_nearest_neighbor_is_exact_despite_catastrophic_cancellation(spark):
    rng = np.random.default_rng(4)
    points = (1e9 + rng.integers(0, 4, size=(150, 3))).tolist()
    records = [
        (index, point, int(rng.integers(3))) for index, point in enumerate(points)
    ]
    result = distances.find_nearest_with_other_label(
        make_df(spark, SCHEMA, records), block_rows=20
    )
    assert_rows(result, brute_force_nearest_neighbors(records))


def test_pruning_distant_clusters_preserves_exact_results(spark, monkeypatch):
    monkeypatch.setattr(distances, "SAMPLED_VECTORS", 200)
    monkeypatch.setattr(distances.kernels, "CHUNK_CELLS", 200)
    rng = np.random.default_rng(4)
    points = rng.normal(size=(600, 8)) + np.repeat(
        rng.normal(0, 30, (12, 8)), 50, axis=0
    )
    # The first cluster has a single label, so its neighbors must come from other clusters.
    labels = [0] * 50 + rng.integers(3, size=550).tolist()
    records = list(zip(range(600), points.tolist(), labels))
    vectors_df = make_df(spark, SCHEMA, records)

    tiles = rows(
        distances.build_candidate_tiles(vectors_df, block_rows=40).select(
            "tile", "block"
        )
    )
    tile_count, block_count = (len(set(column)) for column in zip(*tiles))
    assert tile_count < block_count * (block_count + 1) / 2 / 3
    assert_rows(
        distances.find_nearest_with_other_label(vectors_df, 40),
        brute_force_nearest_neighbors(records),
    )


def test_duplicate_vectors_with_signed_zeros_have_same_neighbor(spark):
    duplicates = [
        (vector_id, [zero, 1.0], 1) for vector_id, zero in enumerate([0.0, -0.0] * 10)
    ]
    vectors_df = make_df(spark, SCHEMA, [*duplicates, (50, [0.0, 3.0], 2)])
    expected = [*((vector_id, 50, 2.0) for vector_id in range(20)), (50, 0, 2.0)]
    assert_rows(distances.find_nearest_with_other_label(vectors_df), expected)


def test_single_label_input_has_no_neighbors(spark):
    vectors_df = make_df(spark, SCHEMA, [(1, [0.0], 5), (2, [1.0], 5)])
    assert_rows(distances.find_nearest_with_other_label(vectors_df), [])
