"""Group counting, filtering and aggregation, including user-defined reducers.

As in DataFrame libraries such as pandas, and unlike in SQL, rows with a null key are excluded.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.functions.predicates import all_not_null

# Takes a DataFrame, keys and an output column name; returns the keys and that column per group.
Reducer = Callable[[DataFrame, Sequence[str], str], DataFrame]

MERGE_TASKS = 256


def group_by_non_null(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys``, excluding rows where any key is null."""
    return df.where(all_not_null(*keys)).groupBy(*keys)


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each non-null value with its ``count``, sorted by descending count, then by value."""
    return group_by_non_null(df, column).count().orderBy(F.desc("count"), column)


def keys_having(df: DataFrame, keys: Sequence[str], condition: Column) -> DataFrame:
    """Return the keys of groups that satisfy an aggregate condition, like SQL ``HAVING``."""
    return (
        group_by_non_null(df, *keys)
        .agg(condition.alias("_passes"))
        .where("_passes")
        .drop("_passes")
    )


def reduce_groups(
    df: DataFrame, keys: Sequence[str], reducers: Mapping[str, Column | Reducer]
) -> DataFrame:
    """Aggregate to one row per group, with a column for each named reducer.

    A reducer is an aggregate expression, or a ``Reducer`` for multi-step aggregations. Neither
    receives all of a group's rows at once. All expressions share a single aggregation.
    """
    if not keys or not reducers:
        raise ValueError("Give at least one key and one reducer.")
    non_null_df = df.where(all_not_null(*keys))
    expressions = [
        agg.alias(name) for name, agg in reducers.items() if isinstance(agg, Column)
    ]
    results = [non_null_df.groupBy(*keys).agg(*expressions)] if expressions else []
    results += [
        agg(non_null_df, keys, name) for name, agg in reducers.items() if callable(agg)
    ]
    joined = reduce(lambda left, right: left.join(right, list(keys), "full"), results)
    return joined.select(*keys, *reducers)


def pandas_reducer(
    columns: Sequence[str],
    state_schema: str,
    summarise: Callable[[pd.DataFrame], Mapping],
    merge: Callable[[pd.DataFrame], Mapping],
    finish: Column,
) -> Reducer:
    """Build a pandas-based ``Reducer`` for logic that Spark's built-in functions cannot express.

    ``summarise`` aggregates a batch of a group's rows into a partial state matching
    ``state_schema``, ``merge`` combines partial states, and ``finish`` is an expression over the
    final state. Rows are aggregated map-side, and the states are merged in two stages.
    """

    def reducer(df: DataFrame, keys: Sequence[str], output_column: str) -> DataFrame:
        keys = list(keys)
        schema = StructType(
            [*df.select(*keys).schema, *StructType.fromDDL(state_schema)]
        )

        def summarise_batches(
            batches: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame(
                    {**dict(zip(keys, key)), **summarise(rows)}
                    for key, rows in batch.groupby(keys)
                )

        def merge_states(key: tuple, states: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame([{**dict(zip(keys, key)), **merge(states)}])

        return (
            df.select(*dict.fromkeys([*keys, *columns]))
            .mapInPandas(summarise_batches, schema)
            .withColumn("_task", F.spark_partition_id() % MERGE_TASKS)
            .groupBy(*keys, "_task")
            .applyInPandas(merge_states, schema)
            .groupBy(*keys)
            .applyInPandas(merge_states, schema)
            .select(*keys, finish.alias(output_column))
        )

    return reducer
