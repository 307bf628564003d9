"""Tests for the review jobs. All reviews here, including the malformed ones, are synthetic."""

import csv
import logging
from datetime import datetime

import pytest

from tallymill.plans.reviews import queries, sql
from tallymill.plans.reviews.cleaning import clean_reviews
from tallymill.plans.reviews.complaints import complaint_probabilities
from tallymill.plans.reviews.job import (
    ReviewJob,
    load_documents,
    read_source,
    read_staged,
    shared_source,
    stage_reviews,
)
from tallymill.plans.reviews.latest import LatestReviews
from tallymill.sources.csv_files import write_csv
from tallymill.sources.gate import SourceError
from tallymill.sources.json_files import DocumentCollection
from tests.support import (
    assert_matches_sql,
    assert_rows,
    list_data_files,
    make_df,
    roc_area,
    rows,
    run_duckdb_query,
    values,
    write_csv_file,
)


@pytest.mark.usefixtures("like_a_cluster")
def test_staged_files_are_cleaned_sorted_by_time_and_deterministic(
    spark, tmp_path, awkward_dir
):
    source = f"{tmp_path}/source"
    staging = tmp_path / "staged"
    write_csv(queries.read_raw(spark, awkward_dir).repartition(3), source)

    def stage_and_read_records() -> list[dict]:
        stage_reviews(spark, source, str(staging))
        records = []
        for path in list_data_files(staging):
            with path.open(newline="", encoding="utf-8") as file:
                records += csv.DictReader(file)
        return records

    records = stage_and_read_records()
    timestamps = [record["posted_at"] for record in records]
    assert len(list_data_files(staging)) > 3
    assert timestamps == sorted(timestamps, key=lambda ts: (ts == "", ts))
    assert stage_and_read_records() == records
    assert_matches_sql(read_staged(spark, str(staging)), awkward_dir, sql.CLEANED)
    documents_df = load_documents(
        spark, str(staging), DocumentCollection(f"{tmp_path}/documents")
    )
    assert_matches_sql(documents_df, awkward_dir, sql.DOCUMENTS)


def test_staging_rejects_empty_source(spark, tmp_path):
    (tmp_path / "source.csv").touch()
    with pytest.raises(SourceError, match="no bytes"):
        stage_reviews(spark, f"{tmp_path}/source.csv", f"{tmp_path}/staged")
    assert not (tmp_path / "staged").exists()


@pytest.mark.parametrize(
    "source",
    [b'id,content\n1,"cut\n2,fine\n', b"id,content\n1,too,many\n", b"PAR1\x00\x15\xff"],
)
def test_staging_rejects_malformed_source(spark, tmp_path, source):
    (tmp_path / "source.csv").write_bytes(source)
    with pytest.raises(SourceError, match="cannot be read"):
        stage_reviews(spark, f"{tmp_path}/source.csv", f"{tmp_path}/staged")
    assert not (tmp_path / "staged").exists()


@pytest.mark.parametrize("texts", [[], [None], ["twice", "twice", None, "two\nlines"]])
def test_well_formed_source_is_validated_and_parsed_in_one_pass(spark, tmp_path, texts):
    records = [{"id": "1", "content": text} for text in texts]
    source = write_csv_file(tmp_path / "source.csv", ["id", "content"], records)
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", source)
    try:
        raw_df = read_source(spark, source)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    # One Spark job reads the header and the other reads the records.
    assert len(sc.statusTracker().getJobIdsForGroup(source)) == 2
    assert_rows(raw_df, [("1", text) for text in texts])


def test_missing_value_markers_are_configurable(spark, tmp_path):
    texts = ["NA", "nothing", " nothing", "", "😀", "two\nlines, or a record?"]
    records = [{"score": text, "content": text} for text in [*texts, "5"]]
    source = write_csv_file(tmp_path / "source.csv", ["score", "content"], records)
    outputs = (
        f"{tmp_path}/staged",
        DocumentCollection(f"{tmp_path}/documents"),
        f"{tmp_path}/reports",
    )
    job = ReviewJob(source, *outputs, missing_words=["nothing"])
    job.run(spark)
    staged_content = values(read_staged(spark, job.staging).select("content"))
    assert staged_content == ["NA", "-", "nothing", "-", "-", texts[-1], "5"]
    assert_rows(job.missing_values(spark), [("score", 2, 6), ("content", 2, 3)])


def test_staging_does_not_overwrite_source_directory(spark, tmp_path):
    source = write_csv_file(tmp_path / "source.csv", ["content"], [{"content": "kept"}])
    with pytest.raises(ValueError, match="would destroy"):
        stage_reviews(spark, source, f"file:{tmp_path}/")
    assert (tmp_path / "source.csv").exists()


def test_load_rejects_incomplete_staging(spark, tmp_path):
    write_csv_file(
        tmp_path / "staged" / "part-0.csv", ["content"], [{"content": "half"}]
    )
    with pytest.raises(SourceError, match="incomplete"):
        load_documents(
            spark, f"{tmp_path}/staged", DocumentCollection(f"{tmp_path}/documents")
        )


def test_cleaning_passes_other_columns_through(spark):
    input_df = make_df(spark, "`a.b` int, c string", [(1, " x "), (None, "N/A")])
    assert_rows(clean_reviews(input_df), [("1", " x "), ("-", "-")])


@pytest.fixture
def job(tmp_path) -> ReviewJob:
    collection = DocumentCollection(f"{tmp_path}/documents")
    source = f"{tmp_path}/in.csv"
    staging = f"{tmp_path}/staged"
    return ReviewJob(source, staging, collection, f"{tmp_path}/out", time_column="at")


def test_interrupted_run_resumes_from_staging_and_next_run_rereads_source(
    spark, tmp_path, job, caplog
):
    caplog.set_level(logging.INFO, "tallymill")
    review = {"content": "fine \U0001f44d", "score": "4", "at": "2024-03-10 02:30:00"}
    write_csv_file(tmp_path / "in.csv", list(review), [review] * 2)
    stage_reviews(spark, job.source, job.staging, job.time_column)
    write_csv_file(tmp_path / "in.csv", list(review), [review] * 3)

    report_counts = {"top_comments": 1, "short_comments": 2, "daily_score": 1}
    assert dict(rows(job.run(spark))) == {"staged": 2, "collection": 2, **report_counts}
    assert "Loaded 2 documents." in caplog.messages
    assert_rows(
        spark.read.parquet(f"{job.report_dir}/daily_score"),
        [(datetime(2024, 3, 10), 4.0)],
    )
    assert dict(rows(job.run(spark)))["collection"] == 3


def has_cached_data(spark) -> bool:
    return not spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_reports_share_one_cached_scan_of_collection(
    spark, tmp_path, job, stored_steps
):
    spark.catalog.clearCache()
    write_csv_file(
        tmp_path / "in.csv", ["content", "score", "at"], [{"content": "fine"}]
    )
    job.run(spark, report_missing=True)
    reports_using_cache = {
        step.folder for step in stored_steps if "StorageLevel(disk, 1 " in step.plan
    }
    assert reports_using_cache == {
        "top_comments",
        "short_comments",
        "daily_score",
        "missing_values",
    }
    assert not has_cached_data(spark)


def test_default_run_does_not_cache_collection(spark, tmp_path, job, stored_steps):
    write_csv_file(tmp_path / "in.csv", ["content", "score", "at"], [{"score": "4"}])
    assert dict(rows(job.run(spark)))["daily_score"] == 1
    assert not any("StorageLevel" in step.plan for step in stored_steps)


@pytest.mark.parametrize("copies", [0, 2])
def test_all_reports_count_null_and_duplicate_reviews(spark, tmp_path, job, copies):
    reviews = [
        {},
        {"content": "😀", "score": "NA", "at": "soon"},
        {"content": "ok", "score": "4"},
    ]
    write_csv_file(tmp_path / "in.csv", ["content", "score", "at"], reviews * copies)
    job.run(spark, report_missing=True)

    expected_reports = {
        "top_comments": [("-", 4), ("ok", 2)],
        "short_comments": [("-", None, None)] * 4 + [("ok", 4, None)] * 2,
        "daily_score": [(None, 4.0)],
    }
    for name, expected in expected_reports.items():
        assert_rows(
            spark.read.parquet(f"{job.report_dir}/{name}"), expected if copies else []
        )
    counts_per_copy = [("content", 1, 2), ("score", 2, 2), ("at", 2, 3)]
    expected_missing = [
        (name, filled * copies, missing * copies)
        for name, filled, missing in counts_per_copy
    ]
    assert_rows(
        spark.read.parquet(f"{job.report_dir}/missing_values"), expected_missing
    )
    assert_rows(job.missing_values(spark), expected_missing)


@pytest.mark.usefixtures("like_a_cluster")
def test_staging_from_shared_source_matches_direct_read(spark, tmp_path):
    timestamps = [
        None,
        "NA",
        "soon",
        *(f"2024-3-{day} 1:00:00" for day in range(12, 0, -1)),
    ]
    reviews = [
        {"content": text, "at": ts}
        for text in ("b", None, "NA", "a")
        for ts in timestamps
    ]
    source = write_csv_file(tmp_path / "in.csv", ["content", "at"], reviews * 2)

    def stage_and_read_lines(markers: list[str], sorted_source=None) -> list[str]:
        stage_reviews(spark, source, f"{tmp_path}/staged", "at", markers, sorted_source)
        files = list_data_files(tmp_path / "staged")
        assert len(files) > 3
        return [line for path in files for line in path.read_text().splitlines()[1:]]

    missing_marker_lists = [["NA"], ["a", timestamps[-1]]]
    expected = [stage_and_read_lines(markers) for markers in missing_marker_lists]
    with shared_source(spark, source, "at") as sorted_source:
        assert [
            stage_and_read_lines(markers, sorted_source)
            for markers in missing_marker_lists
        ] == expected


def test_job_does_not_reread_shared_source(spark, tmp_path, job):
    spark.catalog.clearCache()
    reviews = [
        {"content": "NA", "at": f"2024-03-{day} 01:00:00"} for day in range(1, 21)
    ]
    write_csv_file(tmp_path / "in.csv", ["content", "at"], reviews)
    with shared_source(spark, job.source, job.time_column) as sorted_source:
        (tmp_path / "in.csv").write_text("")
        job.run(spark, sorted_source, report_missing=True)

    missing_df = spark.read.parquet(f"{job.report_dir}/missing_values")
    assert_rows(missing_df, [("content", 20, 20), ("at", 0, 0)])
    assert len(list_data_files(tmp_path / "staged")) == 1
    assert not has_cached_data(spark)


def test_header_only_source_produces_empty_collection(spark, tmp_path, job):
    write_csv_file(tmp_path / "in.csv", ["content", "at"], [])
    assert set(values(job.run(spark).select("row_count"))) == {0}


def test_merge_keeps_latest_version_regardless_of_batch_order(
    spark, tmp_path, awkward_dir
):
    reviews_df = queries.read_raw(spark, awkward_dir)
    records = rows(reviews_df)
    latest_reviews = LatestReviews(spark, str(tmp_path), partitions=3)
    for batch in (2, 0, 2, 1):
        latest_reviews.merge(
            make_df(spark, reviews_df.schema, records[batch::3]), f"exports/{batch}"
        )
    assert_matches_sql(latest_reviews.read(), awkward_dir, sql.LATEST_VERSIONS)
    rejected_df = spark.read.parquet(latest_reviews.set_aside_folder).drop("delivery")
    assert_rows(rejected_df, [record for record in records if not record[0]])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_frequent_comment_estimates_are_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    exact = dict(run_duckdb_query(data_dir, sql.COMMENT_COUNTS))
    total = sum(exact.values())
    estimated = dict(rows(queries.frequent_comments(spark, data_dir)))
    assert {
        text for text, count in exact.items() if count >= 0.005 * total
    } <= estimated.keys()
    for text, count in estimated.items():
        assert (
            exact[text] >= 0.004 * total and abs(count - exact[text]) <= 0.001 * total
        )


def test_model_detects_complaints_in_holdout_set(spark, sample_dir):
    predictions = rows(queries.complaint_probabilities(spark, sample_dir))
    assert len(predictions) == queries.read_raw(spark, sample_dir).count()
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    holdout_pairs = [
        (score in ("1", "2"), probability)
        for _, score, held_out, probability in predictions
        if held_out and score in ("1", "2", "4", "5")
    ]
    assert roc_area(holdout_pairs) > 0.85


def test_single_class_training_set_predicts_constant_probability(spark):
    records = [("a", "1", "awful"), ("b", "2", None), ("c-0", "5", "lovely")]
    reviews_df = make_df(
        spark, "review_id string, score string, content string", records
    )
    predictions_df, metrics = complaint_probabilities(reviews_df)
    assert values(predictions_df.select("probability")) == [0.75] * 3
    assert (metrics.rows, metrics.roc_area) == (1, None)


def test_holdout_reviews_do_not_leak_into_training(spark):
    training = [("awful", "1", "awful"), ("lovely", "5", "lovely")] * 5
    flipped_holdout = [("awful-0", "5", "awful"), ("lovely-1", "1", "lovely")] * 50
    unlabelled = [
        ("long", None, "filler " * 5000 + "awful"),
        (None, None, None),
        ("", "3", ""),
    ]
    schema = "review_id string, score string, content string"
    predictions_df = complaint_probabilities(
        make_df(spark, schema, training + flipped_holdout + unlabelled)
    ).rows

    distinct_predictions = set(rows(predictions_df.select("review_id", "probability")))
    prob_by_id = dict(distinct_predictions)
    assert len(prob_by_id) == len(distinct_predictions)
    assert (prob_by_id["awful-0"], prob_by_id["lovely-1"]) == (
        prob_by_id["awful"],
        prob_by_id["lovely"],
    )
    assert (
        prob_by_id["awful"]
        > prob_by_id["long"]
        > prob_by_id[None]
        == prob_by_id[""]
        > prob_by_id["lovely"]
    )
