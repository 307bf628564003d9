"""Tests for matrix operators on small examples that can be verified by hand."""

from tallymill.operators import matrices
from tests.support import assert_rows, make_df


def make_matrix_df(spark, *rows):
    records = [(0, position, cells) for position, cells in enumerate(rows)]
    return make_df(spark, "matrix_id long, row_pos long, cells array<long>", records)


def test_diagonal_product(spark):
    tall_matrix_df = make_matrix_df(spark, [1, 0, 1], [2, 0, 2], [3, 0, 3], [4, 4, 4])
    assert_rows(matrices.diagonal_product(tall_matrix_df), [(0, 2, 3.0)])
    assert_rows(
        matrices.diagonal_product(make_matrix_df(spark, [0, 5], [5, 0])), [(0, 0, 1.0)]
    )


def test_max_after_zero(spark):
    assert_rows(
        matrices.max_after_zero(make_matrix_df(spark, [6, 2, 0], [3, 0, 0], [5, 7, 0])),
        [(0, 5)],
    )
    assert_rows(matrices.max_after_zero(make_matrix_df(spark, [1, 2, 0])), [(0, None)])


def test_run_length_encoding(spark):
    runs_df = matrices.run_length_encode(
        make_matrix_df(spark, [2, 2], [2, 3], [3, 3, 5])
    )
    assert_rows(runs_df, [(0, 0, 2, 3), (0, 1, 3, 3), (0, 2, 5, 1)])


def test_cartesian_product_varies_first_row_slowest(spark):
    pairs_df = matrices.row_cartesian_product(
        make_matrix_df(spark, [0, 1], [3, 4, 5], [9])
    ).drop("matrix_id")
    assert_rows(
        pairs_df, [(0, 0, 3), (1, 0, 4), (2, 0, 5), (3, 1, 3), (4, 1, 4), (5, 1, 5)]
    )


def test_distinct_rows_sorts_numerically_and_is_idempotent(spark):
    distinct_df = matrices.distinct_rows(
        make_matrix_df(spark, [10], [2, 1], [2], [None, 9], [10], [])
    )
    expected = [
        (0, 0, []),
        (0, 1, [None, 9]),
        (0, 2, [2]),
        (0, 3, [2, 1]),
        (0, 4, [10]),
    ]
    assert_rows(distinct_df, expected)
    assert_rows(matrices.distinct_rows(distinct_df), expected)


def test_replaces_all_occurrences_of_negative_max(spark):
    replaced_df = matrices.replace_max(make_matrix_df(spark, [-1, -5], [None, -1]))
    assert_rows(replaced_df, [(0, 0, [0, -5]), (0, 1, [None, 0])])
