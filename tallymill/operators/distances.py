"""Exact Euclidean distances between two sets of vectors.

Each set has the columns ``id`` (unique) and ``vector`` (equal-length arrays of finite numbers).
The distance matrix is partitioned into tiles of bounded size. A task receives the two blocks of
vectors that span a tile, so only vectors are shuffled, never pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from tallymill.functions import ColumnOrName
from tallymill.functions.numbers import is_finite
from tallymill.operators import kernels
from tallymill.operators.joins import estimate_salt_counts, salted_join
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import materialize

# Broadcast the right side if it has at most this many elements (32 MB as doubles).
BROADCAST_CELLS = 4_000_000

# Vectors per side of a tile. Pairwise tiles must be smaller because they return every distance.
PAIRWISE_BLOCK = 2_000
NEAREST_BLOCK = 50_000

# Limits on how much data the nearest-neighbour search collects and broadcasts.
SAMPLED_VECTORS = 4096
MAX_CELLS = 512


def is_valid_vector(vector: ColumnOrName, dimensions: int) -> Column:
    """Return a predicate matching arrays of exactly ``dimensions`` finite numbers."""
    # array_contains returns null when there is a null element and no match, failing the filter.
    no_null_or_nan = ~F.array_contains(vector, F.lit(math.nan).cast("float"))
    has_finite_bounds = is_finite(F.array_min(vector)) & is_finite(F.array_max(vector))
    return (F.size(vector) == dimensions) & no_null_or_nan & has_finite_bounds


def mean_vectors(vectors: DataFrame, key: str, dimensions: int) -> DataFrame:
    """Compute the element-wise mean ``vector`` per ``key``, returning the key as ``id``."""
    means = ", ".join(f"avg(vector[{index}])" for index in range(dimensions))
    return vectors.groupBy(F.col(key).alias("id")).agg(
        F.expr(f"array({means})").alias("vector")
    )


def _result_schema(left: DataFrame, right: DataFrame) -> StructType:
    x_id_type = left.schema["id"].dataType
    y_id_type = right.schema["id"].dataType
    return (
        StructType()
        .add("x_id", x_id_type)
        .add("y_id", y_id_type)
        .add("distance", DoubleType())
    )


def _compute_tiled_distances(
    left: DataFrame, right: DataFrame, block_rows: int
) -> DataFrame:
    num_partitions = get_shuffle_partitions(left.sparkSession)
    grid_rows, grid_cols = (
        max(
            math.ceil(df.count() / block_rows), math.ceil(math.sqrt(2 * num_partitions))
        )
        for df in (left, right)
    )

    def replicate_to_tiles(
        df: DataFrame, first_tile: Column, step: int, count: int
    ) -> DataFrame:
        tile = F.explode(
            F.sequence(first_tile, first_tile + step * (count - 1), F.lit(step))
        )
        # An explicit partition count stops AQE from coalescing small but expensive partitions.
        return df.withColumn("tile", tile).repartition(num_partitions, "tile")

    def compute_distances(x_block: pd.DataFrame, y_block: pd.DataFrame) -> pd.DataFrame:
        return pd.concat(
            list(kernels.iter_pairwise_distances(x_block, y_block)) or [pd.DataFrame()]
        )

    x_tiles = replicate_to_tiles(
        left, F.pmod(F.xxhash64("id"), grid_rows) * grid_cols, 1, grid_cols
    )
    y_tiles = replicate_to_tiles(
        right, F.pmod(F.xxhash64("id"), grid_cols), grid_cols, grid_rows
    )
    tiles = x_tiles.groupBy("tile").cogroup(y_tiles.groupBy("tile"))
    return tiles.applyInPandas(compute_distances, _result_schema(left, right))


def pairwise_distances(
    left: DataFrame,
    right: DataFrame,
    broadcast_threshold: int = BROADCAST_CELLS,
    block_rows: int = PAIRWISE_BLOCK,
) -> DataFrame:
    """Return ``x_id``, ``y_id`` and ``distance`` for every pair of ``left`` and ``right`` vectors.

    If ``right`` has at most ``broadcast_threshold`` vector elements in total, it is broadcast and
    ``left`` is not shuffled.
    """
    left = left.select("id", "vector")
    right = materialize(right.select("id", "vector"), "vectors")
    if (right.agg(F.sum(F.size("vector"))).first()[0] or 0) > broadcast_threshold:
        return _compute_tiled_distances(left, right, block_rows)

    right_broadcast = left.sparkSession.sparkContext.broadcast(
        right.toArrow().to_pandas()
    )

    def compute_distances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from kernels.iter_pairwise_distances(batch, right_broadcast.value)

    return left.mapInPandas(compute_distances, _result_schema(left, right))


def build_candidate_tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign each vector a ``block`` and replicate it to every ``tile`` (block pair) that needs it.

    Vectors are clustered into cells around centres from a bounded sample, and cells are split into
    blocks. Pairs of cells that are far enough apart are pruned using the triangle inequality.
    """
    spark = vectors.sparkSession
    total = vectors.count()
    if not total:
        return vectors.withColumns({"block": F.lit(0), "tile": F.lit(0)})
    block_rows = min(
        block_rows, math.ceil(total / math.sqrt(4 * get_shuffle_partitions(spark)))
    )
    sample = (
        vectors.orderBy(F.xxhash64("id")).limit(SAMPLED_VECTORS).toArrow().to_pandas()
    )
    centres = kernels.sample_farthest_points(
        sample, min(MAX_CELLS, math.ceil(total / block_rows))
    )

    def assign_batch_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (kernels.assign_cells(batch, sample, centres) for batch in batches)

    schema = f"{vectors.schema.toDDL()}, cell long, radius double, reach double"
    assigned = materialize(vectors.mapInPandas(assign_batch_cells, schema), "cells")
    aggs = F.max("radius"), F.max("reach"), F.ceil(F.count("*") / block_rows)
    cells, radius, reach, sizes = map(
        np.array, zip(*assigned.groupBy("cell").agg(*aggs).collect())
    )
    candidate_pairs = kernels.find_candidate_cell_pairs(
        sample.iloc[centres[cells]], radius, reach
    )

    # Each cell's block IDs are consecutive and stored as an inclusive [first, last] range.
    block_ranges = np.column_stack([sizes.cumsum() - sizes, sizes.cumsum() - 1])
    candidates = [block_ranges[mask].tolist() for mask in candidate_pairs]
    plan = pa.table(
        {
            "cell": cells,
            "first": block_ranges[:, 0],
            "size": sizes,
            "partners": candidates,
        }
    )
    other_blocks = F.flatten(
        F.transform("partners", lambda span: F.sequence(span[0], span[1]))
    )
    tile = F.shiftleft(F.least("block", "other"), 32) + F.greatest("block", "other")
    return (
        assigned.join(F.broadcast(spark.createDataFrame(plan)), "cell")
        .withColumn("block", F.col("first") + F.pmod(F.xxhash64("id"), F.col("size")))
        .select(*vectors.columns, "block", F.explode(other_blocks).alias("other"))
        .withColumn("tile", tile)
        .drop("other")
    )


def find_nearest_with_other_label(
    vectors: DataFrame, block_rows: int = NEAREST_BLOCK
) -> DataFrame:
    """Find each vector's nearest neighbour with a different ``label``.

    Returns ``x_id``, the neighbour's ``y_id`` and ``distance``. Labels must be non-null, and ties
    go to the lower id. Vectors are therefore deduplicated to their lowest id for the search, and
    the result is joined back to all duplicates. Each block pair is compared in at most one tile,
    which returns one row per vector. On unclustered data no tiles are pruned and the cost is
    quadratic.
    """
    vectors = vectors.select("id", "label", "vector")
    dedup_keys = ["label", "vector"]
    distinct_df = materialize(
        vectors.groupBy(*dedup_keys).agg(F.min("id").alias("id")), "vectors"
    )
    nearest_df = (
        build_candidate_tiles(distinct_df, block_rows)
        .repartition(get_shuffle_partitions(vectors.sparkSession), "tile")
        .groupBy("tile")
        .applyInPandas(
            kernels.nearest_with_other_label, _result_schema(vectors, vectors)
        )
        .groupBy(F.col("x_id").alias("id"))
        .agg(F.min(F.struct("distance", "y_id")).alias("best"))
        .join(distinct_df, "id")
        .drop("id")
    )
    salt_count = estimate_salt_counts(vectors, ["vector"])["vector"]
    return salted_join(vectors, nearest_df, dedup_keys, salt_count, unique="id").select(
        F.col("id").alias("x_id"), "best.y_id", "best.distance"
    )
