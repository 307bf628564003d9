"""Relational constraint checks, run as queries before any data is written.

The reporting functions summarise violations. The ``flag_`` functions record each row's violations
in the array column ``REASONS_COLUMN``, so a load can keep valid rows and explain rejected ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.predicates import any_of, is_true
from tallymill.operators.joins import lookup_join, star_join

REASONS_COLUMN = "reasons"


class ConstraintError(ValueError):
    """Raised when an all-or-nothing load encounters invalid rows."""


@dataclass(frozen=True, eq=False)
class RowRule:
    """A row-level constraint, violated only where ``broken`` is true (not false or null)."""

    column: str
    rule: str
    broken: Column


def not_null(column: str) -> RowRule:
    """Build a rule that requires the column to be non-null."""
    return RowRule(column, "not_null", F.col(column).isNull())


def max_length(column: str, code_points: int) -> RowRule:
    """Build a rule that limits string length, including leading and trailing spaces."""
    return RowRule(column, "max_length", F.length(column) > code_points)


def parseable_rule(column: str, parse: Callable[[Column], Column]) -> RowRule:
    """Build a rule that requires non-null values to be parseable by ``parse``."""
    return RowRule(
        column, "type", F.col(column).isNotNull() & parse(F.col(column)).isNull()
    )


def check(column: str, condition: Column) -> RowRule:
    """Build a CHECK constraint. As in SQL, a condition that evaluates to null passes."""
    return RowRule(column, "check", ~condition)


def passes(rules: Sequence[RowRule]) -> Column:
    """Return a predicate matching rows that violate none of the rules."""
    return ~any_of(is_true(rule.broken) for rule in rules)


def count_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Return ``column_name``, ``rule``, ``violations`` and ``checked`` per rule, in one scan."""
    results = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.rule).alias("rule"),
            F.count_if(rule.broken).alias("violations"),
            F.count("*").alias("checked"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate primary key values with their ``row_count``."""
    counts = df.groupBy(key).agg(F.count("*").alias("row_count"))
    return counts.where(F.col(key).isNull() | (F.col("row_count") > 1))


def find_missing_parent_keys(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return non-null foreign keys absent from ``parent``, as ``missing_id`` and ``row_count``."""
    references = (
        child.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count("*").alias("row_count"))
    )
    parent_keys = parent.select(F.col(key).alias("missing_id")).distinct()
    return references.join(parent_keys, "missing_id", "left_anti")


def find_orphans(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return rows of ``child`` whose non-null ``column`` matches no ``key`` in ``parent``."""
    parent_keys = parent.select(F.col(key).alias(column)).distinct()
    non_null_df = child.where(F.col(column).isNotNull())
    return lookup_join(non_null_df, parent_keys, column, "left_anti").select(
        *child.columns
    )


def filter_unique_keys(df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is non-null and unique. Duplicates are aggregated before the shuffle."""
    non_key_aggs = [F.first(name).alias(name) for name in df.columns if name != key]
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("_rows"), *non_key_aggs)
        .where(F.col("_rows") == 1)
        .select(*df.columns)
    )


def flag_rule_violations(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add ``column:rule`` to ``REASONS_COLUMN`` for every rule that a row violates."""
    violations = [
        F.when(rule.broken, f"{rule.column}:{rule.rule}").otherwise("")
        for rule in rules
    ]
    reasons = F.array_remove(F.array(*violations), "")
    if REASONS_COLUMN in df.columns:
        reasons = F.array_union(REASONS_COLUMN, reasons)
    return df.withColumn(REASONS_COLUMN, reasons)


def flag_key_violations(
    df: DataFrame, key: str, references: Mapping[str, DataFrame] | None = None
) -> DataFrame:
    """Flag rows with a duplicate primary ``key`` or an orphaned foreign key.

    ``references`` maps each foreign key column to a single-column DataFrame of parent keys. All
    rows with a duplicate key are flagged, since there is no way to tell which one is correct.
    """
    references = references or {}
    lookups = {
        key: find_key_violations(df, key).select(key, F.lit(True).alias("_repeated"))
    }
    rules = [RowRule(key, "unique", F.col("_repeated"))]
    for column, parent_keys in references.items():
        found_column = f"_found_{column}"
        lookups[column] = (
            parent_keys.toDF(column).distinct().withColumn(found_column, F.lit(True))
        )
        is_orphan = F.col(column).isNotNull() & F.col(found_column).isNull()
        rules.append(RowRule(column, "foreign_key", is_orphan))
    flagged = flag_rule_violations(star_join(df, lookups, "left"), rules)
    return flagged.select(*df.drop(REASONS_COLUMN).columns, REASONS_COLUMN)


def accepted(flagged: DataFrame) -> DataFrame:
    """Return rows with no violations."""
    return flagged.where(F.size(REASONS_COLUMN) == 0).drop(REASONS_COLUMN)


def rejected(flagged: DataFrame) -> DataFrame:
    """Return rows with violations, including their ``REASONS_COLUMN``."""
    return flagged.where(F.size(REASONS_COLUMN) > 0)
