"""Tests for the shard lookup table and shard assignment."""

from collections import Counter

import pytest

from tallymill.llm.sharding import (
    assign_shards,
    build_lookup_table,
    shard_names,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, list_data_files, executed_plan, rows, values


def test_lookup_table_is_balanced_and_order_independent():
    table = build_lookup_table(shard_names(100))
    assert set(Counter(table).values()) == {655, 656}
    assert build_lookup_table(shard_names(100)[::-1]) == table


def test_adding_shard_remaps_few_slots_between_existing_shards():
    before = build_lookup_table(shard_names(50))
    after = build_lookup_table(shard_names(51))
    remapped = [
        new for old, new in zip(before, after) if new not in (old, "shard-00050")
    ]
    assert len(remapped) < 0.01 * len(before)


@pytest.mark.parametrize(
    ("shards", "slots"), [("ab", 9), ("ab", 1), ("", 7), ("aa", 7), ("abc", 2)]
)
def test_build_lookup_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(list(shards), slots)


def test_assign_shards_matches_lookup_table_without_shuffle(spark, like_a_cluster):
    sharded_df = assign_shards(
        spark.range(500).toDF("doc_id"), shard_names(5), slots=503
    )
    table = build_lookup_table(shard_names(5), 503)
    assignments = rows(sharded_df.selectExpr("pmod(xxhash64(doc_id), 503)", "shard"))
    assert len(assignments) == 500 and all(
        table[slot] == shard for slot, shard in assignments
    )
    assert "ShuffleQueryStage" not in executed_plan(sharded_df)


def test_write_shards_preserves_all_rows(spark, tmp_path):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, "a"),
        (3, generate_text(0, 200_000)),
    ]
    docs_df = documents(spark, records)
    written_df = write_shards(
        docs_df.withColumn("shard", docs_df.key), f"{tmp_path}/out", shard_names(3)
    )
    assert_rows(written_df.drop("shard"), rows(docs_df))
    assert set(values(written_df.select("shard"))) == set(shard_names(3))


def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    ids_df = spark.range(20_000, numPartitions=8)
    docs_df = ids_df.selectExpr("'hot' AS source", "sha(string(id)) AS text")
    write_shards(docs_df, f"{tmp_path}/out", shard_names(3), keys=["source"])
    files = list_data_files(tmp_path)
    assert len(files) >= 4 and len({path.parent for path in files}) == 1
