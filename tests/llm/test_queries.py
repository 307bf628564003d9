"""Tests for the corpus queries and pipeline on sample, edge-case and empty tables."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallymill.llm import queries, sql
from tallymill.sources.tables import read_table
from tallymill.workspace import materialize, run_concurrently
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_text,
)
from tests.support import assert_matches_sql, make_df, physical_plan, rows, values

EXPECTED_SQL_BY_QUERY = {
    queries.exact_copies: sql.EXACT_DEDUP_SQL,
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.shared_lines_removed: sql.LINE_DEDUP_SQL,
}
JVM_ONLY_QUERIES = (
    queries.exact_copies,
    queries.quality_verdicts,
    queries.shared_lines_removed,
)
ALL_QUERIES = (
    *JVM_ONLY_QUERIES,
    queries.archived_pages,
    queries.predicted_languages,
    queries.sharded_documents,
    queries.document_licenses,
    queries.packed_documents,
    queries.near_copies,
    queries.sentence_piece_round_trip,
    corpus_pipeline.run,
)


def write_input_tables(spark, data_dir, docs_df) -> str:
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    pages_df = docs_df.selectExpr("doc_id AS page_id", "lang AS url", "text AS html")
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    texts = [*EDGE_CASE_TEXTS, *(text * 5 for text in generate_fuzz_texts(200))] * 3
    return write_input_tables(
        spark, tmp_path_factory.mktemp("odd"), documents(spark, enumerate(texts))
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
@pytest.mark.parametrize("query", EXPECTED_SQL_BY_QUERY)
def test_query_matches_sql(spark, request, query, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, data_dir), data_dir, EXPECTED_SQL_BY_QUERY[query])


def test_empty_tables_produce_empty_results(spark, tmp_path):
    data_dir = write_input_tables(spark, tmp_path, documents(spark, []))
    results = run_concurrently(
        spark, (partial(lambda q: rows(q(spark, data_dir)), q) for q in ALL_QUERIES)
    )
    assert results == [[]] * len(ALL_QUERIES)


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES)
def test_plans_avoid_python_execution_and_cross_joins(
    spark, odd_dir, stored_steps, query
):
    plans = [
        physical_plan(query(spark, odd_dir)),
        *(step.plan for step in stored_steps),
    ]
    assert len(plans) > 1
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "\n".join(plans)
    )


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    mislabelled_df = docs_df.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    predictions_df = queries.predicted_languages(
        spark, write_input_tables(spark, tmp_path, mislabelled_df)
    )
    is_correct = values(
        predictions_df.where("held_out")
        .join(docs_df, "doc_id")
        .selectExpr("lang_pred = lang")
    )
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_packed_sequence_count_is_near_optimal(spark, sample_dir):
    packed_df = queries.packed_documents(spark, sample_dir)
    [(token_count, sequence_count)] = rows(
        packed_df.agg(F.sum("length"), F.count_distinct("sequence_id"))
    )
    assert sequence_count <= 1.01 * token_count / 2048 + 1


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean = [
        (n, generate_text(n, 80, "abcdefg" if n % 2 else "tuvwxyz"), f"l{n % 2}")
        for n in range(40)
    ]
    low_quality = [(100, None, None), (None, "", "l0"), (101, "again and " * 40, "l0")]
    no_language = [(102, " ".join(map(str, range(80))), "l0")]
    duplicates = [clean[0], (103, clean[1][1].replace(" ", "\n"), None)]
    near_duplicates = [(None, f"{clean[2][1]} tuv", "l0")]
    docs_df = documents(
        spark, clean + low_quality + no_language + duplicates + near_duplicates
    )
    data_dir = write_input_tables(spark, tmp_path, docs_df)
    columns = docs_df.columns
    row_counts = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        row_counts.append(docs_df.count())
    assert row_counts == [44, 43, 41, 40, 40]
    assert sorted(values(docs_df.select("doc_id"))) == list(range(40))
