"""Small aggregations over one table, computed individually or batched into shared scans."""

from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tallymill.functions import named
from tallymill.functions.predicates import all_not_null
from tallymill.operators.groups import group_by_non_null
from tallymill.workspace import materialize, run_concurrently


class Summary(NamedTuple):
    """An aggregation of named ``measures`` by named ``keys``, post-processed by ``finish``.

    Rows with a null key are excluded. A global aggregation (no keys) always produces one row.
    ``needs`` is an optional predicate matching the rows that affect the measures. It is applied
    as a pre-filter only when the summary is computed on its own.
    """

    keys: Mapping[str, Column]
    measures: Mapping[str, Column]
    finish: Callable[[DataFrame], DataFrame] = lambda df: df
    needs: Column | None = None

    def of(self, df: DataFrame) -> DataFrame:
        """Compute this summary over ``df`` without sharing a scan."""
        filtered_df = df if self.needs is None else df.where(self.needs)
        measures = (measure.alias(name) for name, measure in self.measures.items())
        return self.finish(
            group_by_non_null(filtered_df.withColumns(dict(self.keys)), *self.keys).agg(
                *measures
            )
        )


def _summarise_in_one_scan(
    df: DataFrame, summaries: Mapping[str, Summary]
) -> dict[str, DataFrame]:
    """Compute summaries in a single scan. They must be either all grouped or all global.

    Each summary gets its own aliased key columns, and its result rows are those where these
    columns are non-null.
    """
    keys = {}
    measures = []
    grouping_sets = {}
    projections = {}
    for index, (name, summary) in enumerate(summaries.items()):
        aliases = {
            column: f"_{index}_{column}"
            for column in (*summary.keys, *summary.measures)
        }
        keys |= {aliases[column]: key for column, key in summary.keys.items()}
        measures += [
            measure.alias(aliases[column])
            for column, measure in summary.measures.items()
        ]
        grouping_sets[name] = [aliases[column] for column in summary.keys]
        projections[name] = [
            named(alias).alias(column) for column, alias in aliases.items()
        ]
    grouped = (
        df.withColumns(keys).groupingSets(list(grouping_sets.values()), *keys)
        if keys
        else df
    )
    agg_df = materialize(grouped.agg(*measures), "summaries")
    return {
        name: summary.finish(
            agg_df.where(all_not_null(*grouping_sets[name])).select(*projections[name])
        )
        for name, summary in summaries.items()
    }


def summarise_together(
    df: DataFrame, summaries: Mapping[str, Summary]
) -> dict[str, DataFrame]:
    """Return summary results by name, using one scan for grouped and one for global summaries.

    Separate scans are needed because grouping sets return no grand total row for empty input.
    """
    grouped_summaries = {
        name: summary for name, summary in summaries.items() if summary.keys
    }
    global_summaries = {
        name: summary for name, summary in summaries.items() if not summary.keys
    }
    scans = (
        partial(_summarise_in_one_scan, df, batch)
        for batch in (grouped_summaries, global_summaries)
        if batch
    )
    batch_results = run_concurrently(df.sparkSession, scans)
    return {
        name: result_df
        for results in batch_results
        for name, result_df in results.items()
    }
