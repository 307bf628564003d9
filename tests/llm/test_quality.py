"""Tests for quality metrics, the binomial test and cutoff calibration guarantees."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate, product, takewhile
from math import comb

from pyspark.sql import functions as F

from tallymill.llm import quality
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, make_df, rows, values


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_indices = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines),
        len(lines) - len(set(lines)),
    )
    return (
        *counts,
        len(repeated_indices),
        len(words) < 50 or 2 * len(repeated_indices) > len(words),
    )


def make_labels_df(spark, records):
    return make_df(spark, "doc_id long, quality int", records)


def test_quality_metrics_match_reference(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#  \n\r", k=rng.randrange(200))) for _ in range(200)
    ]
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    long_text = f"{generate_text(3, 150_000)}\n{generate_text(3, 50_000)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "a a a",
        "a a a a",
        generate_text(0, 50),
        half_repeated,
        long_text,
    ]
    metrics_df = quality.compute_quality_metrics(
        documents(spark, enumerate(texts))
    ).drop("key", "stratum")
    assert_rows(
        metrics_df,
        [(n, *reference_quality_metrics(text)) for n, text in enumerate(texts)],
    )


def test_binomial_critical_value_is_exact(spark):
    def exact_critical_value(trials: int, rate: float) -> int:
        p = Fraction(str(rate))
        pmf = (
            comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(trials + 1)
        )
        return (
            len(list(takewhile(lambda cdf: cdf <= Fraction(1, 200), accumulate(pmf))))
            - 1
        )

    cases = list(product((0, 1, 173, 174, 500, 3000), (0.005, 0.03, 0.5)))
    critical_value = quality.binomial_critical_value(
        F.col("trials"), F.col("rate"), 0.005
    )
    result = make_df(
        spark, "trials long, rate double", [*cases, (10**10, 0.5)]
    ).select(critical_value)
    *small_n_values, large_n_value = values(result)
    assert small_n_values == [exact_critical_value(*case) for case in cases]
    assert abs(large_n_value - (5e9 - 2.5758293 * 5e4)) < 2


def test_cutoffs_bound_false_rejection_rate_in_all_strata(spark):
    """Good documents have uniform symbol ratios up to a per-stratum limit, so the true rejection rate is known."""
    rng = random.Random(0)
    limits = {f"s{n}": 100 + 10 * n for n in range(20)}
    records = [
        (stratum, is_good, rng.uniform(0 if is_good else limit / 2, limit), 1000, False)
        for stratum, limit in limits.items()
        for is_good in (1, 0) * 1000
    ]
    schema = "stratum string, quality int, n_symbols double, word_chars long, base_failed boolean"
    metrics_df = make_df(
        spark, f"doc_id long, {schema}", [(n, *r) for n, r in enumerate(records)]
    )
    rule = quality.QualityRule(
        "symbols", "n_symbols", "word_chars", highest=0.3, allowance=0.1
    )
    cutoffs_df = quality.calibrate_cutoffs(
        metrics_df.drop("quality"), metrics_df["doc_id", "quality"], [rule]
    )
    rejection_rates = [
        1 - 1000 * cutoff / limits[stratum]
        for stratum, cutoff in rows(cutoffs_df["stratum", "cutoff"])
    ]
    assert (
        len(rejection_rates) == 20
        and 0.04 < min(rejection_rates)
        and max(rejection_rates) <= 0.1
    )


def test_only_strata_with_enough_labels_are_filtered(spark):
    def generate_noisy_text(seed: int) -> str:
        return generate_text(seed, 60).replace(" ", "### ")

    labelled = [
        (n, generate_text(n, 60) if n % 10 else generate_noisy_text(n), None)
        for n in range(300)
    ]
    rare_stratum = [
        (300, generate_text(300, 60), "rare"),
        (310, generate_noisy_text(310), "rare"),
    ]
    edge_cases = [
        (None, generate_noisy_text(1), None),
        (None, generate_text(1, 60), None),
        (1, None, None),
        labelled[1],
    ]
    labels_df = make_labels_df(
        spark, [(n, int(n % 10 > 0)) for n in range(311)] + [(None, 1), (1, None)]
    )
    docs_df = documents(spark, labelled + rare_stratum + edge_cases)

    filtered_df = quality.drop_low_quality(docs_df, labels_df)
    expected = (
        [row for row in labelled if row[0] % 10]
        + rare_stratum
        + [edge_cases[1], edge_cases[3]]
    )
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, rows(documents(spark, expected)))


def test_only_base_rules_apply_without_labels(spark):
    docs_df = documents(
        spark, enumerate([generate_text(0, 60).replace(" ", " | "), "short"])
    )
    evaluated_df = quality.evaluate_quality(
        docs_df, make_labels_df(spark, []), strata=[]
    )
    assert_rows(
        evaluated_df["doc_id", "failed_rules", "kept"], [(0, [], True), (1, [], False)]
    )
