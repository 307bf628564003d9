"""Tests for block-based exact deduplication."""

import re
from itertools import product

from tallymill.llm import exact_dedup
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, largest_partition_share, rows


def get_duplicate_groups(docs, **options):
    return exact_dedup.find_duplicate_groups(docs, **options).drop("key", "summary")


def test_distinguishes_all_sequences_of_the_same_blocks(spark):
    sequences = [
        "".join(b) for n in range(1, 6) for b in product(("ab", "é", "a"), repeat=n)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *sequences,
        "two spaces",
        "two \r\n spaces",
        *sequences[::7],
    ]
    normalized = [re.sub(r"[ \t-\r]+", " ", text or "") for text in texts]
    expected = [
        (n, normalized.index(text), normalized.count(text), normalized.index(text) == n)
        for n, text in enumerate(normalized)
    ]
    assert_rows(
        get_duplicate_groups(documents(spark, enumerate(texts)), block_bytes=2),
        expected,
    )


def test_distinguishes_long_texts_differing_only_in_last_byte(spark):
    text = generate_text(0, 200_000)
    docs = documents(spark, [(1, text + "a"), (2, text + "b"), (3, text + "a")])
    expected = [(1, 1, 2, True), (2, 2, 1, True), (3, 1, 2, False)]
    assert_rows(get_duplicate_groups(docs, block_bytes=400_000), expected)


def test_keeps_one_row_per_text_with_null_and_duplicate_ids(spark):
    records = [
        (None, "a a"),
        (7, "a a"),
        (7, "a a"),
        (7, "b b"),
        (None, "c"),
        (None, "c"),
    ]
    docs = documents(spark, records)
    expected = [
        (None, 7, 3, False),
        (7, 7, 3, True),
        (7, 7, 1, True),
        (None, None, 2, True),
    ]
    assert_rows(get_duplicate_groups(docs, block_bytes=2), expected)
    deduped_df = exact_dedup.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df, rows(documents(spark, records[2:5])))


def test_heavily_duplicated_text_does_not_skew_sort_partitions(
    spark, like_a_cluster, stored_steps
):
    docs = documents(
        spark, [(n, f"{n:08d}" if n % 2 else "the same") for n in range(4000)]
    )
    assert get_duplicate_groups(docs, block_bytes=7).where("kept").count() == 2001
    levels = [step.rows for step in stored_steps if step.folder.startswith("names")]
    assert len(levels) == 2 and all(
        largest_partition_share(level) < 0.2 for level in levels
    )
