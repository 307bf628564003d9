"""Tests for the benchmark profile and the approximate percentile grid."""

from bisect import bisect_left, bisect_right

import pytest

from tallymill.plans.distribution import profile, queries, sql
from tests.support import assert_matches_sql, assert_rows, rows, run_duckdb_query

DATA_DIR_FIXTURES = ["sample_dir", "awkward_dir", "empty_dir"]


@pytest.mark.parametrize(
    ("benchmark", "expected"),
    [(60, (10.0, 70.0, 26, 0.6, 200**0.5)), (90, (-20.0, 70.0, None, 0.0, 200**0.5))],
)
def test_value_equal_to_benchmark_is_not_counted_as_above(
    spark, tmp_path, benchmark, expected
):
    (tmp_path / "sample.csv").write_text("90, 50 ,70\n60,80,nan")
    assert_rows(
        profile.profile_numeric_text(spark, str(tmp_path), benchmark), [expected]
    )


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_profile_matches_sql(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    comparison_df = profile.compare_to_benchmark(queries.read_sample(spark, data_dir))
    assert_matches_sql(comparison_df, data_dir, sql.BENCHMARK_COMPARISON)


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_approximate_percentiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sample = sorted(value for (value,) in run_duckdb_query(data_dir, sql.SAMPLE))
    grid = [
        value
        for _, value in sorted(rows(queries.estimated_percentile_grid(spark, data_dir)))
    ]
    assert len(grid) == (101 if sample else 0)
    assert grid == sorted(grid) and (grid[:1], grid[-1:]) == (sample[:1], sample[-1:])
    for percentile, value in enumerate(grid):
        ranks = range(bisect_left(sample, value) + 1, bisect_right(sample, value) + 1)
        tolerance = 0.001 * len(sample) + 1
        assert any(
            abs(rank - len(sample) * percentile / 100) <= tolerance for rank in ranks
        )
