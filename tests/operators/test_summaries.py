"""Tests comparing shared-scan summaries with the same summaries computed individually."""

import pytest
from pyspark.sql import functions as F

from tallymill.operators.summaries import Summary, summarise_together
from tests.support import assert_rows, make_df, rows

SALES = [
    ("a", 1, 5),
    ("a", 1, 5),
    ("a", None, 7),
    (None, 2, 1),
    ("b", 2, None),
    (None, None, 3),
]


@pytest.mark.parametrize("records", [SALES, []])
def test_batched_summaries_use_two_scans_and_match_individual_results(
    spark, stored_steps, records
):
    sales_df = make_df(spark, "shop string, day int, amount int", records)
    shop_key = {"shop": F.col("shop")}
    day_key = {"day": F.col("day")}
    total_agg = {"total": F.sum("amount")}
    is_large = F.col("amount") > 4
    summaries = {
        "by shop": Summary(shop_key, total_agg),
        "sales by shop": Summary(
            shop_key, {"total": F.count("*"), "last": F.max("day")}
        ),
        "by both": Summary(shop_key | day_key, total_agg),
        "best day": Summary(
            day_key, total_agg, lambda daily_df: daily_df.agg(F.max_by("day", "total"))
        ),
        "in all": Summary({}, total_agg),
        "large": Summary({}, {"count": F.count_if(is_large)}, needs=is_large),
    }
    results = summarise_together(sales_df, summaries)
    assert len(stored_steps) == 2
    assert_rows(results["by shop"], [("a", 17), ("b", None)] if records else [])
    for name, summary in summaries.items():
        expected_df = summary.of(sales_df)
        assert results[name].dtypes == expected_df.dtypes
        assert_rows(results[name], rows(expected_df))
