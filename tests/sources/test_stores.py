"""Tests for catalog tables, databases, MergeTable and RangeTable."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallymill.sources import filesystem, tables
from tallymill.sources.merge_table import MergeTable
from tallymill.sources.range_table import RangeTable
from tallymill.workspace import unique_name
from tests.support import assert_rows, list_data_files, make_df, values


@pytest.fixture
def namespace(spark, tmp_path) -> str:
    name = unique_name("test")
    for _ in range(2):
        tables.ensure_namespace(spark, name, str(tmp_path))
    return name


@pytest.mark.usefixtures("like_a_cluster")
def test_sorted_table_is_globally_ordered_across_files(spark, tmp_path, namespace):
    df = spark.range(4000).withColumn(
        "room", F.least(F.col("id") * 37 % 101, F.lit(50))
    )
    tables.replace_table(spark.range(3), f"{namespace}.t")
    tables.replace_sorted_table(df, f"{namespace}.t", ["room", "id"])
    rooms_by_file = [
        pq.read_table(path)["room"].to_pylist() for path in list_data_files(tmp_path)
    ]
    rooms = [room for file_rooms in rooms_by_file for room in file_rooms]
    assert rooms == sorted(rooms) and len(rooms) == 4000
    assert max(map(len, rooms_by_file)) < 1000


def test_replace_table_overwrites_location_missing_from_catalog(
    spark, tmp_path, namespace
):
    spark.range(5).write.parquet(str(tmp_path / "t"))
    tables.replace_table(spark.range(2), f"{namespace}.t")
    assert_rows(spark.table(f"{namespace}.t"), [(0,), (1,)])


@pytest.fixture
def totals(spark, tmp_path) -> MergeTable:
    agg_exprs = [F.sum("n").alias("n")]
    return MergeTable(
        spark, str(tmp_path), "key int, n long", ["key"], agg_exprs, F.col("key") % 2
    )


def merge_batch(
    table: MergeTable, source_name: str, *records: tuple, batch: int = 0
) -> None:
    table.merge(make_df(table.spark, table.schema, records), source_name, batch)


def test_merge_is_idempotent_per_source_and_batch(totals):
    assert_rows(totals.read(), [])
    merge_batch(totals, "a", (1, 1), (2, 1), (2, 1))
    merge_batch(totals, "empty")
    merge_batch(totals, "a", (1, 1))
    for batch in (0, 1, 1, 0):
        merge_batch(totals, "stream", (2, 10), (3, 10), batch=batch)
    assert_rows(totals.read(), [(1, 1), (2, 22), (3, 20)])


def test_merge_preserves_unchanged_partitions_and_earlier_snapshots(totals):
    merge_batch(totals, "a", (1, 1), (2, 1))
    snapshot_df = totals.read()
    initial_dirs = set(totals.folders_in_use())
    merge_batch(totals, "b", (2, 1))
    assert len(initial_dirs & set(totals.folders_in_use())) == 1
    assert_rows(snapshot_df, [(1, 1), (2, 1)])


def test_large_partition_is_compacted_only_at_change_threshold(totals):
    totals = replace(totals, rewrite_rows=0)
    merge_batch(totals, "base", *((key, 1) for key in range(0, 12, 2)))
    [base_dir] = totals.folders_in_use()
    for batch in range(3):
        assert base_dir in totals.folders_in_use()
        merge_batch(totals, "stream", (0, 1), batch=batch)
        assert_rows(
            totals.read(), [(0, batch + 2), *((key, 1) for key in range(2, 12, 2))]
        )
    assert len(totals.folders_in_use()) == 1


def test_merge_can_be_retried_after_manifest_write_failure(totals, monkeypatch):
    def fail_write(*_):
        raise OSError("stopped")

    merge_batch(totals, "a", (1, 1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(filesystem, "create_text", fail_write)
        merge_batch(totals, "b", (1, 5))
    assert_rows(totals.read(), [(1, 1)])
    merge_batch(totals, "b", (1, 5))
    assert_rows(totals.read(), [(1, 6)])


def test_retention_expires_only_superseded_versions_from_current_run(totals, tmp_path):
    merge_batch(totals, "earlier run", (2, 1))
    totals = replace(totals, keep_versions=2)
    merge_batch(totals, "odd and even", (1, 1), (2, 1))
    for batch in range(4):
        previous_df = totals.read()
        merge_batch(totals, "stream", (2, 1), batch=batch)

    assert_rows(previous_df, [(1, 1), (2, 5)])
    assert_rows(totals.read(), [(1, 1), (2, 6)])
    assert sorted(int(path.stem) for path in tmp_path.glob("manifests/*.json")) == [
        1,
        5,
        6,
    ]
    assert sorted(path.name[:2] for path in tmp_path.glob("data/*")) == [
        "v1",
        "v2",
        "v5",
        "v6",
    ]


def test_range_table_is_built_once_and_prunes_ranges_on_read(spark, tmp_path):
    squares_df = spark.range(2000).selectExpr("id * id AS id")
    RangeTable(spark, str(tmp_path), "id", lambda: squares_df, range_rows=100)
    reopened = RangeTable(spark, str(tmp_path), "id", build=pytest.fail)
    lookup_keys_df = make_df(spark, "id long", [(-(2**63),), (1000**2,), (2**63 - 1,)])
    ids = values(reopened.read_around(lookup_keys_df))
    assert 1000**2 in ids and len(ids) < 400
