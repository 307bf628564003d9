"""Tests for cross-document line deduplication using keep bitmaps."""

import pytest

from tallymill.llm import columns, line_dedup
from tests.llm.corpora import documents
from tests.support import assert_rows, executed_plan, rows

BOILERPLATE_LINE = "Subscribe to our newsletter"


@pytest.fixture(params=["around the sort", "through the sort"])
def either_path(request, monkeypatch):
    """Going around the sort, every line counts as one that would fill half a task."""
    if request.param == "around the sort":
        monkeypatch.setattr(columns, "SAMPLED_PER_TASK", 1)


def test_keeps_all_occurrences_of_shared_line_in_only_one_document(spark, either_path):
    texts = [
        f"{BOILERPLATE_LINE}\nx\n{BOILERPLATE_LINE}",
        f"a\n\t{BOILERPLATE_LINE.upper()} \r\nb\nc\n{BOILERPLATE_LINE}",
        BOILERPLATE_LINE,
        None,
    ]
    docs = documents(spark, enumerate(texts))
    bitmaps = line_dedup.build_keep_bitmaps(docs)
    runs_by_doc = {
        n: [tuple(run.values()) for run in runs]
        for n, runs in rows(bitmaps["doc_id", "keep_runs"])
    }
    assert runs_by_doc == {0: [(0, 3)], 1: [(0, 1), (2, 2)], 2: [], 3: [(0, 1)]}
    assert_rows(
        line_dedup.apply_bitmaps(
            docs, line_dedup.build_keep_bitmaps(docs, keep_last=True)
        ),
        [
            (0, 3, 2, "x"),
            (1, 5, 2, "a\nb\nc"),
            (2, 1, 0, BOILERPLATE_LINE),
            (3, 1, 0, ""),
        ],
    )


def test_keeps_short_rare_and_non_ascii_case_variant_lines(spark, either_path):
    texts = (
        ["😀" * 19] * 3
        + [f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"] * 2
        + ["é" * 20, "é" * 20, "É" * 20]
    )
    bitmaps = line_dedup.build_keep_bitmaps(documents(spark, enumerate(texts)))
    assert bitmaps.where("n_dropped > 0").isEmpty()


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(
    spark, either_path
):
    duplicate_rows = [(1, "A line that only one row repeats")] * 3
    boilerplate_rows = [
        (None, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (2, BOILERPLATE_LINE),
        (2, f"{BOILERPLATE_LINE}\n!"),
    ]
    docs = documents(spark, duplicate_rows + boilerplate_rows)
    deduped_df = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    expected = [(None, 0, BOILERPLATE_LINE), (2, 1, ""), (2, 1, ""), (2, 1, "!")]
    assert_rows(
        deduped_df.drop("n_lines"),
        [(n, 0, text) for n, text in duplicate_rows] + expected,
    )


def test_removes_shared_lines_throughout_long_document(spark):
    long_text = "\n".join(f"{n}\n{BOILERPLATE_LINE}" for n in range(50_000))
    docs = documents(spark, enumerate([BOILERPLATE_LINE, BOILERPLATE_LINE, long_text]))
    deduped_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    ).where("doc_id = 2")
    assert rows(deduped_df) == [
        (2, 100_000, 50_000, "\n".join(map(str, range(50_000))))
    ]


def test_window_functions_reuse_range_partitioning(spark):
    lines_df = spark.range(100).selectExpr(
        "id % 10 AS hash", "id AS key", "id % 3 AS position"
    )
    plan = executed_plan(line_dedup.later_occurrences(lines_df, 3, keep_last=False))
    assert [
        plan.count(operator) for operator in ("Exchange", "rangepartitioning", "Sort ")
    ] == [1, 1, 1]
