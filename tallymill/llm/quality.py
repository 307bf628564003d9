"""Quality filter rules with cutoffs calibrated to bound the false rejection rate.

Each rule evaluates a fixed grid of cutoffs against hand-labelled documents. A cutoff is certified
in a stratum if an exact binomial test rules out that it rejects more than the rule's allowance of
good documents. Within a rule the tests are nested, so they need no correction; across rules and
strata a Bonferroni correction is applied (Angelopoulos et al., "Learn then Test", 2021).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import named
from tallymill.llm.columns import (
    SPACE_CLASS,
    SPACES,
    document_key,
    let,
    text_or_empty,
    row_struct,
)
from tallymill.operators.joins import lookup_join
from tallymill.workspace import materialize

METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)
SYMBOLS_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
GRID_STEPS = 200


class QualityRule(NamedTuple):
    """Rejects documents whose metric ratio ``numerator / denominator`` exceeds a cutoff.

    Candidate cutoffs range from 0 to ``highest``. ``allowance`` is the maximum fraction of a
    stratum's good documents that the rule may reject.
    """

    name: str
    numerator: str
    denominator: str
    highest: float
    allowance: float

    def step(self) -> Column:
        """Return the lowest grid step the document passes, or ``GRID_STEPS + 1`` if none."""
        ratio = F.coalesce(F.try_divide(self.numerator, self.denominator), F.lit(0.0))
        return F.least(
            F.ceil(ratio * (GRID_STEPS / self.highest)), F.lit(GRID_STEPS + 1)
        )


# The allowances add up to 5%.
RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", highest=0.5, allowance=0.03),
    QualityRule(
        "repeated_lines", "n_dup_lines", "n_lines", highest=1.0, allowance=0.005
    ),
    QualityRule(
        "repeated_words", "n_repeat_words", "n_words", highest=0.5, allowance=0.005
    ),
    QualityRule("long_words", "word_chars", "n_words", highest=40.0, allowance=0.005),
    QualityRule("short_words", "n_words", "word_chars", highest=1.0, allowance=0.005),
)


def _find_repeated_items(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Sort the items and return those whose ``key_fn`` value equals that of an adjacent item."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return key_fn(item).isin(
                *(key_fn(F.get(sorted_items, index + offset)) for offset in (-1, 1))
            )

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), keep_duplicates)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting by hash finds the few candidate n-grams; sorting those by their words confirms repeats.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
        )

    hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_hash_and_start
    )
    candidates = _find_repeated_items(hashes, lambda packed: F.shiftright(packed, 32))
    repeated = _find_repeated_items(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["words"]
    )
    count = let(F.sort_array(repeated["start"]), count_covered_words)
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def text_metrics() -> Column:
    """Return a struct of the ``METRICS`` for the whole ``text``; all are 0 if it is null or empty.

    Words are separated by ASCII whitespace, and blank lines are ignored. ``n_repeat_words`` counts
    the words covered by a trigram that occurs more than once.
    """
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text, F.lit(SYMBOLS_PATTERN)),
            F.size(lines),
            F.size(lines) - F.size(F.array_distinct(lines)),
            _words_in_repeated_windows(words),
        )
        return F.struct(
            *(count.cast("long").alias(name) for name, count in zip(METRICS, counts))
        )

    all_words = F.regexp_extract_all(text, F.lit(f"[^{SPACE_CLASS}]+"), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != ""
    )
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _stratum_key(strata: Sequence[str]) -> Column:
    """Encode the ``strata`` column values as a single non-null JSON string."""
    return F.to_json(F.array(*(named(name).cast("string") for name in strata)))


def compute_quality_metrics(
    docs: DataFrame, strata: Sequence[str] = ("lang",)
) -> DataFrame:
    """Return ``key``, ``doc_id``, ``stratum``, the ``METRICS`` and ``base_failed`` per row."""
    stratum = _stratum_key(strata)
    metric_columns = F.inline_outer(F.array(text_metrics()))
    is_too_short = F.col("n_words") < MIN_WORDS
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    metrics = docs.select(
        document_key(stratum), "doc_id", stratum.alias("stratum"), metric_columns
    )
    return metrics.withColumn("base_failed", is_too_short | is_repetitive)


def binomial_critical_value(trials: Column, rate: Column, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    Probabilities are computed from the ratio of consecutive terms. Only terms within 12 standard
    deviations plus 40 of the mean are summed; the rest are negligible in double precision.
    """
    half_width = 12 * F.sqrt(trials * rate * (1 - rate)) + 40
    min_k = F.greatest(F.floor(trials * rate - half_width), F.lit(0))
    k_values = F.sequence(min_k, F.least(F.ceil(trials * rate + half_width), trials))

    def sum_terms(limit: Column) -> Column:
        def build_state(term: Column, total: Column, last_k: Column) -> Column:
            return F.struct(
                term.alias("term"), total.alias("total"), last_k.alias("last")
            )

        def add_term(acc: Column, k: Column) -> Column:
            total = acc["total"] + acc["term"]
            ratio = (trials - k) / (k + 1) * rate / (1 - rate)
            last_k = F.when(total <= limit, k).otherwise(acc["last"])
            return build_state(acc["term"] * ratio, total, last_k)

        return F.aggregate(
            k_values, build_state(F.lit(1.0), F.lit(0.0), min_k - 1), add_term
        )

    return let(
        sum_terms(F.lit(0.0))["total"],
        lambda total_mass: sum_terms(total_mass * alpha)["last"],
    )


def _count_rejections_by_step(
    labelled: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Count the good and bad documents that would be rejected per stratum, rule and grid step."""
    steps = F.create_map(
        *(part for rule in rules for part in (F.lit(rule.name), rule.step()))
    )
    step_counts = F.struct("step", "good", "bad")
    histograms = (
        labelled.select("stratum", "is_good", F.explode(steps).alias("rule", "step"))
        .groupBy("stratum", "rule", "step")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
        .groupBy("stratum", "rule")
        .agg(
            F.sum("good").alias("n_good"), F.collect_list(step_counts).alias("tallies")
        )
    )

    def count_rejected(label: str, step: Column) -> Column:
        counts_above = F.filter("tallies", lambda entry: entry["step"] > step)[label]
        return F.aggregate(counts_above, F.lit(0).cast("long"), lambda acc, x: acc + x)

    def evaluate_step(step: Column) -> Column:
        counts = (
            count_rejected(label, step).alias(f"{label}_rejected")
            for label in ("good", "bad")
        )
        return F.struct(step.alias("step"), *counts)

    grid = F.sequence(F.lit(0), F.lit(GRID_STEPS))
    return histograms.withColumn("outcomes", F.transform(grid, evaluate_step)).drop(
        "tallies"
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Select a grid ``step`` and its ``cutoff`` for each ``stratum`` and ``rule``.

    ``labels`` has ``doc_id`` and ``quality``: 1 for good, 0 for bad. Null ids and labels are
    ignored, and a document with several labels is good if any of them is. If the labelled documents
    are a random sample, then with probability ``confidence`` every rule stays within its allowance
    in every stratum simultaneously, among the good documents that pass the base rules.

    The median of the certified cutoffs with the fewest misclassifications is selected. A rule has
    no row for a stratum where there are too few labels to certify it, or where it would not reduce
    misclassifications.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") > 0).alias("is_good")).dropna()
    )
    labelled = metrics.where(~F.col("base_failed")).join(doc_labels, "doc_id")
    rejection_counts = materialize(
        _count_rejections_by_step(labelled, rules), "cutoffs"
    )
    alpha = (1 - confidence) / max(1, rejection_counts.count())

    def get_rule_field(field: str) -> Column:
        pairs = (
            (F.lit(rule.name), F.lit(float(getattr(rule, field)))) for rule in rules
        )
        return F.create_map(*(part for pair in pairs for part in pair))[F.col("rule")]

    max_good_rejected = binomial_critical_value(
        F.col("n_good"), get_rule_field("allowance"), alpha
    )
    gain = F.col("bad_rejected") - F.col("good_rejected")
    gain_window = Window.partitionBy("stratum", "rule").orderBy(gain.desc())
    tied_steps = F.sort_array(F.collect_list("step"))
    return (
        rejection_counts.select(
            "*", F.explode(F.array(max_good_rejected)).alias("allowed")
        )
        .select("stratum", "rule", "allowed", F.inline("outcomes"))
        .where((F.col("good_rejected") <= F.col("allowed")) & (gain > 0))
        .withColumn("rank", F.rank().over(gain_window))
        .where(F.col("rank") == 1)
        .groupBy("stratum", "rule")
        .agg(F.get(tied_steps, F.shiftright(F.size(tied_steps), 1)).alias("step"))
        .withColumn("cutoff", F.col("step") * get_rule_field("highest") / GRID_STEPS)
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the ``compute_quality_metrics`` columns plus ``failed_rules`` and a ``kept`` flag.

    The output has one row per row of ``docs``, including duplicates and null ids, and metrics cover
    the full text. Null and empty texts fail the base rules. Null is treated like any other stratum.
    A document exactly at a cutoff passes. Without labels only the base rules apply.
    """
    metrics = materialize(compute_quality_metrics(docs, strata), "measures")
    cutoffs = calibrate_cutoffs(metrics, labels, rules, confidence)
    limits = F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias(
        "limits"
    )
    stratum_limits = materialize(cutoffs.groupBy("stratum").agg(limits), "limits")
    failures = (
        F.when(rule.step() > F.col("limits")[rule.name], rule.name) for rule in rules
    )
    return (
        lookup_join(metrics, stratum_limits, "stratum", "left", unique="key")
        .select(
            *metrics.columns, F.array_compact(F.array(*failures)).alias("failed_rules")
        )
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = RULES,
    confidence: float = 0.9,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    rejected = evaluate_quality(docs, labels, strata, rules, confidence).where(
        ~F.col("kept")
    )
    keyed_docs = docs.select(document_key(_stratum_key(strata)), row_struct(docs))
    return keyed_docs.join(rejected.select("key").distinct(), "key", "anti").select(
        "row.*"
    )
