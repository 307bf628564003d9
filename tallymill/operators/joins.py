"""Skew-resistant joins for tables dominated by a few hot keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions import named
from tallymill.session import estimate_size_bytes, get_shuffle_partitions

# Target sampled rows per shuffle partition, and maximum sampled rows per salt bucket of a hot key.
SAMPLED_PER_TASK = 128
SAMPLED_PER_SALT = 8


class ForeignKey(NamedTuple):
    """A foreign key lookup from ``key``, which is unique in ``table``, to column ``leads_to``."""

    table: DataFrame
    key: str
    leads_to: str


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def sample_fraction(spark: SparkSession, row_count: int) -> float:
    """Return the sampling fraction needed to detect hot keys in ``row_count`` rows."""
    return min(
        1.0, SAMPLED_PER_TASK * get_shuffle_partitions(spark) / max(1, row_count)
    )


def estimate_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[str, Column]:
    """Map each key column to an expression giving the number of salt buckets per value.

    Values are counted in a sample sized by the number of shuffle partitions, not rows. Values that
    would fill half a partition get buckets in proportion to their frequency; all others get one.
    """
    hashes = [F.xxhash64(F.col(key).try_cast(df.schema[key].dataType)) for key in keys]
    sample = df.sample(sample_fraction(df.sparkSession, df.count()), seed=0)
    counts = sample.select(F.posexplode(F.array(*hashes))).groupBy("pos", "col").count()
    tiers = defaultdict(list)
    for index, value, frequency in counts.where(
        F.col("count") >= SAMPLED_PER_TASK / 2
    ).collect():
        tiers[index, 4 ** math.ceil(math.log(frequency / SAMPLED_PER_SALT, 4))].append(
            value
        )
    salt_counts = [F.lit(1) for _ in keys]
    for (index, count), values in tiers.items():
        salt_counts[index] = F.when(hashes[index].isin(values), count).otherwise(
            salt_counts[index]
        )
    return dict(zip(keys, salt_counts))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_count: Column,
    how: str = "inner",
    unique: str | None = None,
) -> DataFrame:
    """Join ``df`` to a table with one row per key, salting each key into ``salt_count`` buckets.

    ``salt_count`` is an expression over the join keys; ``lookup_df`` rows are replicated to each
    bucket. Rows of ``df`` are salted by a hash of the ``unique`` column, or of all columns by
    default, so task retries are deterministic and predicate pushdown still works. Milder skew and
    exact duplicate rows are left to adaptive query execution.
    """
    row_hash = F.xxhash64(*map(named, [unique] if unique else df.columns))
    all_salts = F.explode(F.sequence(F.lit(0), salt_count - 1))
    return (
        df.withColumn("_salt", F.pmod(row_hash, salt_count).cast("int"))
        .join(
            lookup_df.withColumn("_salt", all_salts),
            [*keys, "_salt"],
            _validate_join_type(how),
        )
        .drop("_salt")
    )


def _validate_join_type(how: str) -> str:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A {how} join would return the repeated rows of the right side."
        )
    return how


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def star_join(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    unique: str | None = None,
) -> DataFrame:
    """Join ``df`` to each of ``lookups``, which maps join keys to tables with one row per key.

    Broadcast joins need no shuffle and so have no skew. Larger tables use ``salted_join``, which
    requires counting and sampling ``df``; materialize it first if it is expensive to compute.
    """
    shuffle_keys = [
        key for key, lookup_df in lookups.items() if not is_broadcastable(lookup_df)
    ]
    salt_counts = estimate_salt_counts(df, shuffle_keys) if shuffle_keys else {}
    for key, lookup_df in lookups.items():
        if key in salt_counts:
            df = salted_join(df, lookup_df, [key], salt_counts[key], how, unique)
        else:
            df = df.join(lookup_df, key, _validate_join_type(how))
    return df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    unique: str | None = None,
) -> DataFrame:
    """Join ``df`` to a single lookup table using ``star_join``."""
    return star_join(df, {key: lookup_df}, how, unique)


def roll_up(
    facts: DataFrame, join_path: Sequence[ForeignKey], measures: Sequence[str]
) -> DataFrame:
    """Roll up ``measures`` along a chain of foreign keys, summing them before every join.

    Each join then sees one row per key, however many facts share it, and reuses the aggregation's
    shuffle. Unmatched facts are dropped. The result contains ``measures`` and the last foreign
    key's ``leads_to`` column, and still needs a final aggregation.
    """
    for fk in join_path:
        totals = facts.groupBy(fk.key).agg(
            *(F.sum(name).alias(name) for name in measures)
        )
        facts = totals.join(fk.table.select(fk.key, fk.leads_to), fk.key).drop(fk.key)
    return facts
