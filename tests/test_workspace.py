"""Tests for intermediate data storage and concurrent Spark actions."""

from types import SimpleNamespace

import pytest
from pyspark import StorageLevel

from tallymill import workspace
from tests.support import assert_rows, physical_plan


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert df.count() == 3


def test_local_mode_without_checkpoint_dir_uses_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    roots = {workspace.get_checkpoint_root(session) for _ in range(2)}
    assert roots == {str(path) for path in tmp_path.iterdir()} and len(roots) == 1


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_dataframe_is_persisted_disk_only_and_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(InterruptedError), workspace.kept_on_disk(df):
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise InterruptedError
    assert df.storageLevel == StorageLevel.NONE


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("test.owner", "caller")
    actions = [spark.range(5).count, lambda: context.getLocalProperty("test.owner")]
    assert workspace.run_concurrently(spark, actions) == [5, "caller"]


def test_materialize_bucketed_avoids_group_by_shuffle_and_leaves_no_catalog_table(
    spark,
):
    tables_before = spark.catalog.listTables()
    bucketed_df = workspace.materialize_bucketed(
        spark.range(6).selectExpr("id % 2 AS half"), "half"
    )
    counts_df = bucketed_df.groupBy("half").count()
    assert "Exchange" not in physical_plan(counts_df)
    assert_rows(counts_df, [(0, 3), (1, 3)])
    assert spark.catalog.listTables() == tables_before
