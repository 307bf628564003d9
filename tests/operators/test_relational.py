"""Tests for joins, rankings, multisets, group reducers and constraints."""

import pytest
from pyspark.sql import functions as F

from tallymill.operators import constraints, groups, joins, multisets, ranking
from tallymill.workspace import materialize
from tests.support import (
    assert_rows,
    executed_plan,
    make_df,
    largest_partition_share,
    physical_plan,
    rows,
    values,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a third have a null key."""
    key = F.when(F.col("id") < 3000, 0).when(F.col("id") < 6000, F.col("id"))
    return spark.range(9000).select(key.alias("key"), "id")


@pytest.fixture
def parents(spark):
    return make_df(
        spark, "key int, parent string", [(key, "p") for key in range(0, 5000, 2)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join_and_reduces_skew(skewed, parents, how):
    unsalted_df = skewed.join(parents, "key", how)
    salted_df = joins.lookup_join(skewed, parents, "key", how)
    assert_rows(salted_df, rows(unsalted_df))
    assert largest_partition_share(unsalted_df) > 0.33
    assert largest_partition_share(salted_df) < 0.25


def test_uniform_keys_are_not_salted(spark):
    uniform_df = spark.range(50_000).select((F.col("id") % 1500).alias("key"))
    assert values(
        uniform_df.select(
            joins.estimate_salt_counts(uniform_df, ["key"])["key"]
        ).distinct()
    ) == [1]


def test_hot_key_threshold_depends_on_shuffle_partitions(spark, settings):
    df = spark.range(100_000).select(F.greatest("id", F.lit(1000)).alias("key"))
    for num_partitions, salted_keys in ((8, []), (400, [1000])):
        settings("spark.sql.shuffle.partitions", num_partitions)
        salt_count = joins.estimate_salt_counts(df, ["key"])["key"]
        assert list(set(values(df.where(salt_count > 1)))) == salted_keys


def test_lookup_join_allows_predicate_pushdown(skewed, parents):
    joined_df = joins.lookup_join(materialize(skewed), parents, "key")
    assert "EqualTo(id,5)" in physical_plan(joined_df.where("id = 5"))


def test_find_orphans_uses_single_join(skewed, parents):
    orphans_df = constraints.find_orphans(skewed, "key", parents, "key")
    assert orphans_df.count() == 2000 and physical_plan(orphans_df).count("Join ") == 1


def test_lookup_join_rejects_join_types_incompatible_with_salting(skewed, parents):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(skewed, parents, "key", "full")


def test_roll_up_aggregates_before_each_join(spark):
    facts_df = make_df(
        spark,
        "a int, n long",
        [(1, 5), (1, None), (2, 7), (3, 1), (None, 1), (4, None)],
    )
    child_dim_df = make_df(
        spark, "a int, b int", [(1, 10), (2, 10), (3, None), (4, 20)]
    )
    parent_dim_df = make_df(spark, "b int, c string", [(10, "x"), (20, "y")])
    foreign_keys = [
        joins.ForeignKey(child_dim_df, "a", "b"),
        joins.ForeignKey(parent_dim_df, "b", "c"),
    ]
    result = joins.roll_up(facts_df, foreign_keys, ["n"])
    assert_rows(result.select("c", "n"), [("x", 12), ("y", None)])


@pytest.fixture
def scores(spark):
    records = [
        ("g", "b", 5),
        ("g", None, 5),
        ("g", "a", 5),
        ("g", "c", 3),
        ("h", "d", 1),
    ]
    return make_df(
        spark, "group string, name string, score int", [*records, ("i", "e", None)]
    )


def test_top_k_breaks_ties_by_name_with_nulls_last(scores):
    assert values(ranking.top_k(scores, 4, "score", "name").select("name")) == [
        "a",
        "b",
        None,
        "c",
    ]
    assert rows(ranking.top_k(scores, 1, "score", "name", lowest=True)) == [
        ("h", "d", 1)
    ]


def test_top_ranks_keep_ties_without_a_window(scores):
    ranked_df = ranking.top_ranks(scores, 2, "score", "rank").select("name", "rank")
    assert_rows(ranked_df, [("a", 1), ("b", 1), (None, 1), ("c", 2)])
    assert "Window" not in executed_plan(ranked_df)


def test_top_ranks_per_group_are_limited_before_the_shuffle(scores):
    ranked_df = ranking.top_ranks_per_group(
        scores, ["group"], 1, "score", "rank"
    ).select("name")
    assert_rows(ranked_df, [("a",), ("b",), (None,), ("d",)])
    assert "1, Partial" in executed_plan(ranked_df)


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        ([1, 2, 2, 4], [4, 2, 1, 2], (True, 0)),
        ([1, 2, 2], [1, 1, 2], (False, 2)),
        ([None], [None, None], (False, 1)),
        ([], [], (True, 0)),
    ],
)
def test_multiset_equality(spark, left, right, expected):
    left, right = (
        make_df(spark, "x int", [(x,) for x in side]) for side in (left, right)
    )
    assert_rows(multisets.multiset_equal(left, right, ["x"]), [expected])


def test_pandas_reducer_processes_groups_in_batches(skewed, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    reducer = groups.pandas_reducer(
        ["id"],
        "total long, most_rows long",
        summarise=lambda batch: {"total": batch["id"].sum(), "most_rows": len(batch)},
        merge=lambda states: states.agg({"total": "sum", "most_rows": "max"}),
        finish=F.array("total", "most_rows"),
    )
    reducers = {"by_pandas": reducer, "rows": F.count("*")}
    result = groups.reduce_groups(
        skewed.where("id <= 3000 OR key IS NULL"), ["key"], reducers
    )
    assert_rows(result, [(0, [sum(range(3000)), 100], 3000), (3000, [3000, 1], 1)])


def test_reports_all_constraint_violations_per_row(spark):
    records = [
        (1, "ok", 1),
        (2, None, None),
        (3, "long", 9),
        (3, "ok", 1),
        (None, "x", 1),
    ]
    df = make_df(spark, "id int, name string, parent int", records)
    rules = [
        constraints.not_null("id"),
        constraints.max_length("name", 2),
        constraints.check("name", F.col("name") != "x"),
    ]
    parents_df = make_df(spark, "key long", [(1,), (1,), (None,)])
    flagged_df = constraints.flag_key_violations(
        constraints.flag_rule_violations(df, rules), "id", {"parent": parents_df}
    )
    assert_rows(constraints.accepted(flagged_df), records[:2])
    assert_rows(
        constraints.rejected(flagged_df).select("name", "reasons"),
        [
            ("long", ["name:max_length", "id:unique", "parent:foreign_key"]),
            ("ok", ["id:unique"]),
            ("x", ["id:not_null", "name:check"]),
        ],
    )
    assert_rows(constraints.filter_unique_keys(df, "id"), records[:2])
