"""Tests for the census job, approximate quartiles, segmentation and income model."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallymill.plans.census import analysis, queries, sql
from tallymill.plans.census.answers import STANDARD_QUERIES, mean_male_age
from tallymill.plans.census.job import read_census, run_census_report
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    make_df,
    roc_area,
    rows,
    run_duckdb_query,
    values,
    write_csv_file,
)

POINTS_SCHEMA = "row_no long, age int, education_num int, hours_per_week int"


def test_report_from_csv_matches_sql_for_all_standard_queries(
    spark, tmp_path, awkward_dir
):
    header = [
        name.replace("_", "-")
        for name in queries.read_people(spark, awkward_dir).columns
    ]
    people = [
        {name.replace("_", "-"): value for name, value in person.items()}
        for person in generate_edge_case_tables()["census_people"]
    ]
    source = write_csv_file(tmp_path / "census.csv", header, people)
    headline_df = run_census_report(spark, source, f"{tmp_path}/out")
    assert_matches_sql(headline_df, awkward_dir, sql.HEADLINE)
    for name, query in STANDARD_QUERIES.items():
        output_df = spark.read.parquet(f"{tmp_path}/out/{name}")
        assert_matches_sql(output_df, awkward_dir, getattr(sql, query.__name__.upper()))


def test_read_fails_on_text_in_numeric_column(spark, tmp_path):
    source = write_csv_file(tmp_path / "census.csv", ["age"], [{"age": "forty"}])
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_census(spark, source).collect()


def test_mean_age_rounds_half_to_even(spark):
    men_df = make_df(spark, "sex string, age int", [("Male", 38)] * 7 + [("Male", 39)])
    assert values(mean_male_age(men_df)) == [38.12]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approximate_quartiles_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    groups_sql = """SELECT native_country, salary, list(fnlwgt ORDER BY fnlwgt) FROM census_people
                WHERE native_country || salary || fnlwgt IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""
    estimated = sorted(rows(queries.sampling_weight_quartiles(spark, data_dir)))
    for (*key, weights), row in zip(
        run_duckdb_query(data_dir, groups_sql), estimated, strict=True
    ):
        size = len(weights)
        assert (*row[:4], row[-1]) == (*key, size, weights[0], weights[-1])
        for quantile, value in zip((0.25, 0.5, 0.75), row[4:7]):
            ranks = range(
                bisect_left(weights, value) + 1, bisect_right(weights, value) + 1
            )
            assert any(abs(rank - size * quantile) <= 0.01 * size + 1 for rank in ranks)


def assert_segments_converged(people_df, expected_segments: int) -> float:
    """Assert that clustering converged and return the fraction of variance unexplained."""
    features_df = people_df.select("row_no", *analysis.SEGMENT_COLUMNS).dropna()
    data = np.array(
        rows(features_df.join(analysis.segment_people(people_df), "row_no", "full")),
        dtype=float,
    )
    points, labels, distances = data[:, 1:4], data[:, 4].astype(int), data[:, 5]
    points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0), points.std(axis=0), 1
    )
    assert set(labels) == set(range(expected_segments))

    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(expected_segments)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(points)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.min(axis=1) < distances - 1e-9) <= 0.005
    return np.square(distances).sum() / np.square(points).sum()


def test_segments_converge_and_explain_most_variance(spark, sample_dir):
    assert assert_segments_converged(queries.read_people(spark, sample_dir), 6) < 0.5


@pytest.mark.parametrize("distinct_points", [2, 6, 7])
def test_segment_count_is_capped_by_distinct_points(spark, distinct_points):
    ages = [30] * 500 + [30 + offset for offset in range(distinct_points)] + [None]
    people_df = make_df(
        spark, POINTS_SCHEMA, [(row_no, age, 9, 40) for row_no, age in enumerate(ages)]
    )
    assert_segments_converged(people_df, min(distinct_points, 6))


def test_models_segment_and_score_edge_case_rows(spark, awkward_dir):
    people_df = queries.read_people(spark, awkward_dir)
    assert_segments_converged(people_df, 6)
    probabilities = values(
        queries.income_probabilities(spark, awkward_dir).select("probability")
    )
    assert len(probabilities) == people_df.count() and all(
        0 <= p <= 1 for p in probabilities
    )


def test_models_return_no_rows_for_empty_input(spark, empty_dir):
    assert rows(queries.segments(spark, empty_dir)) == []
    assert rows(queries.income_probabilities(spark, empty_dir)) == []


def test_income_is_predicted_without_holdout_labels_race_or_sex(spark, sample_dir):
    people_df = queries.read_people(spark, sample_dir)
    predictions_df, metrics = analysis.predict_income_probabilities(people_df)
    predictions = sorted(rows(predictions_df))
    salaries = dict(rows(people_df.select("row_no", "salary")))
    assert [row[:2] for row in predictions] == [
        (row_no, row_no % 5 == 0) for row_no in sorted(salaries)
    ]

    holdout_pairs = [
        (salaries[row_no] == ">50K", probability)
        for row_no, held_out, probability in predictions
        if held_out and salaries[row_no] in (">50K", "<=50K")
    ]
    assert metrics.roc_area == pytest.approx(roc_area(holdout_pairs), abs=1e-3)
    means = np.mean(holdout_pairs, axis=0)
    assert (metrics.positive_share, metrics.mean_probability) == pytest.approx(means)
    assert (
        metrics.roc_area > 0.8
        and abs(metrics.mean_probability - metrics.positive_share) < 0.04
    )

    masked_salary = F.when(F.col("row_no") % 5 != 0, F.col("salary")).otherwise(">50K")
    masked = analysis.predict_income_probabilities(
        people_df.drop("race", "sex").withColumn("salary", masked_salary)
    )
    masked_probabilities = [
        probability for *_, probability in sorted(rows(masked.rows))
    ]
    assert masked_probabilities == pytest.approx(
        [probability for *_, probability in predictions]
    )
