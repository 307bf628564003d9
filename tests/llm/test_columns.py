"""Tests for helpers shared by the corpus operators."""

from pyspark.sql import functions as F

from tallymill.llm.columns import document_key, join_source_rows, with_load_splits
from tallymill.workspace import materialize
from tests.llm.corpora import documents
from tests.support import assert_rows


def test_join_source_rows_shuffles_each_side_once(spark, like_a_cluster):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None), (2, "unwanted")])
    keys_df = (
        docs.where("text IS DISTINCT FROM 'unwanted'").select(document_key()).distinct()
    )
    joined_df = join_source_rows(materialize(docs), materialize(keys_df)).select(
        "row.doc_id", "row.text"
    )
    assert (
        joined_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )
    assert_rows(joined_df, [(1, "a"), (None, None)])


def test_with_load_splits_salts_only_oversized_groups(spark):
    skewed_df = spark.range(1003).withColumn(
        "group", F.greatest(F.col("id") - 999, F.lit(0))
    )
    salted_df = with_load_splits(skewed_df, "group", F.lit(1 / 256), unique="id")
    split_counts_df = salted_df.groupBy("group", "shares").agg(
        F.count_distinct("share")
    )
    assert_rows(split_counts_df, [(0, 4, 4), (1, 1, 1), (2, 1, 1), (3, 1, 1)])
