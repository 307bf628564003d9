"""Run-length encoding and adjacent-value operations on vectors of any length.

Each slice of a series is collected into one array, bounded by the slice size. Array expressions
process each slice, and only the boundary elements are compared across slices.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName
from tallymill.functions.arrays import run_start_indexes, values_after
from tallymill.operators.series import ORDER_COLUMN, SLICE_COLUMN, SLICE_ROWS, Series
from tallymill.session import get_shuffle_partitions


def _collect_slice_values(series: Series, values: ColumnOrName) -> DataFrame:
    """Return one row per slice, with its values collected in order into ``_cells``."""
    row = F.struct(ORDER_COLUMN, F.coalesce(values, F.array()).alias("_cells"))
    return (
        series.rows.select(SLICE_COLUMN, row.alias("_row"))
        # Repartition first, since a map-side collect_list would not reduce the shuffle size.
        .repartition(SLICE_COLUMN)
        .groupBy(SLICE_COLUMN)
        .agg(F.flatten(F.sort_array(F.collect_list("_row"))["_cells"]).alias("_cells"))
    )


def max_after_marker(
    series: Series, values: ColumnOrName, output_column: str, marker: float
) -> DataFrame:
    """Return each group's largest value that immediately follows ``marker``, or null if none does.

    ``values`` is an array column; for one value per row pass ``F.array(column)``.
    """
    ends_in_marker = F.try_element_at("_cells", F.lit(-1)).eqNullSafe(marker)
    slice_summaries = _collect_slice_values(series, values).select(
        SLICE_COLUMN,
        F.array_max(values_after("_cells", marker)).alias("_inside"),
        F.get("_cells", 0).alias("_head"),
        F.when(F.size("_cells") > 0, ends_in_marker).alias("_marked"),
    )
    preceding_window = series.across_slices().rowsBetween(Window.unboundedPreceding, -1)
    boundary_value = F.when(
        F.last("_marked", ignorenulls=True).over(preceding_window), F.col("_head")
    )
    return (
        slice_summaries.select(
            *series.slice_keys(),
            F.greatest("_inside", boundary_value).alias(output_column)
        )
        .groupBy(*series.keys)
        .agg(F.max(output_column).alias(output_column))
    )


def _compute_boundary_corrections(series: Series, slice_runs: DataFrame) -> DataFrame:
    """Compute run corrections across slice boundaries, omitting slices that need none.

    ``_continues``: whether the slice's first run began in an earlier slice. ``_first_run``: that
    run's position in the group. ``_overhang``: the length of the slice's last run in later slices.
    """
    slices_window = series.across_slices()
    slice_summaries = slice_runs.select(
        SLICE_COLUMN,
        F.size("_starts").alias("_runs"),
        F.element_at("_cells", 1).alias("_head"),
        F.element_at("_cells", -1).alias("_tail"),
        F.coalesce(F.get("_starts", 1), F.size("_cells")).alias("_head_length"),
    )
    has_previous = F.row_number().over(slices_window) > 1
    continues_run = has_previous & F.col("_head").eqNullSafe(
        F.lag("_tail").over(slices_window)
    )
    new_runs = F.col("_runs") - F.col("_continues").cast("int")
    last_run = (
        F.sum(new_runs).over(slices_window.rowsBetween(Window.unboundedPreceding, 0))
        - 1
    )
    in_next_slice = F.lead(F.when(F.col("_continues"), F.col("_head_length"))).over(
        slices_window
    )
    last_run_window = Window.partitionBy(series.group(), "_last_run")
    return (
        slice_summaries.withColumn("_continues", continues_run)
        .withColumns({"_last_run": last_run, "_in_next_slice": in_next_slice})
        .select(
            SLICE_COLUMN,
            "_continues",
            (F.col("_last_run") - F.col("_runs") + 1).alias("_first_run"),
            F.sum("_in_next_slice").over(last_run_window).alias("_overhang"),
        )
        .where(
            F.col("_continues") | (F.col("_first_run") > 0) | (F.col("_overhang") > 0)
        )
    )


def run_lengths(series: Series, values: ColumnOrName) -> DataFrame:
    """Run-length encode each group as its keys, zero-based ``run_pos``, ``value``, ``run_length``.

    ``values`` is an array column; for one value per row pass ``F.array(column)``.
    Runs can span rows, and values are compared with null-safe equality.
    """
    non_empty = series.where(F.size(values) > 0)
    slice_runs = _collect_slice_values(non_empty, values).withColumn(
        "_starts", run_start_indexes("_cells")
    )

    def build_run(start: Column, index: Column) -> Column:
        end = F.coalesce(
            F.get("_starts", index + 1), F.size("_cells") + F.col("_overhang")
        )
        return F.struct(
            F.get("_cells", start).alias("value"), (end - start).alias("run_length")
        )

    run_pos = (F.col("_first_run") + F.col("_index")).alias("run_pos")
    return (
        slice_runs.join(
            _compute_boundary_corrections(series, slice_runs), SLICE_COLUMN, "left"
        )
        .fillna({"_continues": False, "_first_run": 0, "_overhang": 0})
        .select(
            "*", F.posexplode(F.transform("_starts", build_run)).alias("_index", "_run")
        )
        .where((F.col("_index") > 0) | ~F.col("_continues"))
        .select(*series.slice_keys(), run_pos, "_run.*")
    )


def expand_range(
    df: DataFrame,
    output_column: str,
    first: Column,
    last: Column,
    step_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Explode each row's inclusive integer range, ``first`` to ``last``, into ``output_column``.

    Long ranges are split into chunks that are shuffled before being exploded, so a range of
    billions of values is spread across many tasks. An empty range produces no rows.
    """
    chunks = (
        df.where(first <= last)
        .withColumn("_last", last)
        .withColumn("_from", F.explode(F.sequence(first, last, F.lit(step_rows))))
    )
    chunk_end = F.least(F.col("_from") + (step_rows - 1), "_last")
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn(output_column, F.explode(F.sequence("_from", chunk_end)))
        .drop("_from", "_last")
    )
