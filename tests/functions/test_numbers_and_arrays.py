"""Tests for numeric, array and predicate column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from tallymill.functions import arrays, numbers, predicates
from tests.support import assert_rows, evaluate, make_df


def test_bins_are_right_closed_and_include_lowest_edge(spark):
    def bin_age(age):
        return numbers.bin_label(age, [16, 35, 70], ["young", "adult"])

    labels = evaluate(spark, bin_age, "int", [None, 15, 16, 35, 36, 70, 71])
    assert labels == [None, None, "young", "young", "adult", "adult", None]


@pytest.mark.parametrize(
    ("edges", "labels"), [([1, 2], ["a", "b"]), ([2, 2], ["a"]), ([1], [])]
)
def test_bin_label_rejects_invalid_bins(edges, labels):
    with pytest.raises(ValueError):
        numbers.bin_label("x", edges, labels)


def test_parse_whole_number_accepts_only_one_to_nine_digits(spark):
    inputs = [
        "0",
        "05",
        "999999999",
        "1000000000",
        "-1",
        "+1",
        " 5",
        "5.0",
        "5\n",
        "",
        None,
    ]
    parsed = evaluate(spark, numbers.parse_whole_number, "string", inputs)
    assert parsed == [0, 5, 999999999] + [None] * 8


def test_floor_division_is_exact_and_rounds_down(spark):
    inputs = [-(2**63), -8, -7, -1, 0, 6, 2**63 - 1]
    quotients = evaluate(spark, lambda x: numbers.floor_divide(x, 7), "long", inputs)
    assert quotients == [number // 7 for number in inputs]


def test_is_finite_is_false_for_nan_and_infinity(spark):
    inputs = [0.0, -1e308, math.nan, math.inf, -math.inf]
    assert evaluate(spark, numbers.is_finite, "double", inputs) == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_negate_between_excludes_bounds(spark):
    negated = evaluate(
        spark, lambda x: numbers.negate_between(x, 3, 8), "int", [3, 4, 7, 8, None]
    )
    assert negated == [3, -4, -7, 8, None]


def test_contains_all_requires_every_element(spark):
    inputs = [[3, 0, 1], [0, 1, None], [], None]
    required_values = [[0, 1], [3, 1]]
    actual = evaluate(
        spark, lambda x: arrays.contains_all(x, required_values), "array<long>", inputs
    )
    assert actual == [True, False, False, False]


def test_is_not_constant_requires_two_distinct_non_null_values(spark):
    inputs = [[2, 2, 3], [3, 3, 3], [3, None], [1], []]
    actual = evaluate(spark, arrays.is_not_constant, "array<long>", inputs)
    assert actual == [True, False, False, False, False]


def test_nulls_count_in_share_denominator_fail_all_rows_match_and_pass_not_in(spark):
    x = F.col("x")
    result_df = make_df(spark, "x int", [(1,), (2,), (3,), (None,)]).agg(
        predicates.share(x > 1),
        predicates.all_rows_match(x > 0),
        F.count_if(predicates.not_in(x, [1])),
    )
    assert_rows(result_df, [(0.5, False, 3)])
