"""Resolve very large near-duplicate groups without pairwise comparisons.

Nodes in oversized LSH buckets form dense groups (``crowd``). Each group is divided into splits
(``share``), and the same small sample of members (``witnesses``) is replicated to every split, so
all tasks compute the same group center. One exact comparison with that center proves that most
members belong to the same cluster. These members form the group's core, and the similarity join
can skip all pairs within it. All other pairs still go through the join, so no match is lost.
"""

from collections.abc import Callable, Iterator
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import lengths_to_offsets, sum_segments, iter_tile_slices
from tallymill.llm.columns import join_source_rows, with_load_splits
from tallymill.llm.minhash import Similarity, build_shingle_sets
from tallymill.operators.joins import lookup_join
from tallymill.workspace import materialize

CONSENSUS_SAMPLE_SIZE = 7
NO_CORE = -1

ShingleSets = list[np.ndarray]

# Takes the shingle sets of a split and of the sample; returns a mask of the split's core members.
CorePredicate = Callable[[ShingleSets, ShingleSets, Similarity], np.ndarray]


def _consensus_shingles(witnesses: ShingleSets) -> np.ndarray:
    shingles, counts = np.unique(np.concatenate(witnesses), return_counts=True)
    return shingles[2 * counts > len(witnesses)]


def _count_differences(
    sets: ShingleSets, center: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count each set's missing and extra shingles relative to ``center``."""
    sizes = np.array(list(map(len, sets)))
    overlap = sum_segments(
        np.isin(np.concatenate(sets), center).astype(np.int64),
        lengths_to_offsets(sizes),
    )
    return len(center) - overlap, sizes - overlap


def all_linked(
    sets: ShingleSets, witnesses: ShingleSets, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the sets close enough to the sample consensus to be pairwise similar.

    The intersection of two sets is at least the consensus minus their missing shingles, and their
    union is at most the consensus plus their extra shingles. Each set may use half of the slack
    allowed by the Jaccard threshold.
    """
    center = _consensus_shingles(witnesses)
    missing, extra = _count_differences(sets, center)
    return similarity.reached(len(center) - 2 * missing, len(center) + 2 * extra)


def all_connected(
    sets: ShingleSets, witnesses: ShingleSets, similarity: Similarity
) -> np.ndarray:
    """Return a mask of the sets similar to the sample member closest to the consensus.

    These sets belong to one connected component but are not necessarily pairwise similar.
    """
    center = witnesses[
        np.argmin(
            np.add(*_count_differences(witnesses, _consensus_shingles(witnesses)))
        )
    ]
    missing, extra = _count_differences(sets, center)
    return similarity.reached(len(center) - missing, len(center) + extra)


def _assign_dense_groups(bucket_nodes: DataFrame) -> DataFrame:
    """Assign each ``node`` its ``centrality`` and, as ``crowd``, the largest neighboring bucket.

    A near duplicate misses some of its group's buckets, so its neighbors' buckets count as well.
    """
    node_max = bucket_nodes.groupBy("node").agg(
        F.max(F.struct("count", "band")).alias("fullest")
    )
    band_max = (
        bucket_nodes.join(node_max, "node")
        .groupBy("band")
        .agg(F.max("fullest").alias("fullest"))
    )
    return (
        lookup_join(
            bucket_nodes, materialize(band_max, "nearby"), "band", unique="node"
        )
        .groupBy("node")
        .agg(
            F.max("fullest")["band"].alias("crowd"), F.sum("count").alias("centrality")
        )
    )


def _partition_member_texts(
    docs: DataFrame, members: DataFrame, load: Column
) -> DataFrame:
    """Assign each member's ``text`` to its split's ``part``; replicate the sample to all parts."""
    sample = (
        members.groupBy(
            "crowd", F.pmod(F.xxhash64("crowd", "node"), CONSENSUS_SAMPLE_SIZE)
        )
        .agg(F.max(F.struct("centrality", "node"))["node"].alias("node"))
        .select("node", F.lit(True).alias("is_witness"))
    )
    salted = with_load_splits(members, "crowd", load, unique="node").join(
        sample, "node", "left"
    )
    all_splits = F.sequence(F.lit(0), F.col("shares") - 1)
    target_splits = F.when(F.col("is_witness"), all_splits).otherwise(F.array("share"))
    return (
        join_source_rows(
            docs.select("doc_id", "text"), salted.fillna({"is_witness": False})
        )
        .withColumn("part", F.explode(target_splits))
        .select("crowd", "part", "share", "node", "weight", "is_witness", "row.text")
    )


def _find_core_members(
    member_texts: DataFrame, similarity: Similarity, in_core: CorePredicate
) -> DataFrame:
    """Return the ``node``, ``crowd`` and ``weight`` of the members that satisfy ``in_core``."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, bounds in iter_tile_slices(batches, "crowd", "part"):
            sets = build_shingle_sets(batch["text"], similarity)
            is_sampled = batch["is_witness"].tolist()
            mask = batch["part"].to_numpy() == batch["share"].to_numpy()
            for start, stop in pairwise(bounds):
                sample_sets = list(compress(sets[start:stop], is_sampled[start:stop]))
                mask[start:stop] &= in_core(sets[start:stop], sample_sets, similarity)
            yield batch.select(["node", "crowd", "weight"]).filter(mask)

    return (
        member_texts.withColumn("tile", F.xxhash64("crowd", "part"))
        .repartition("tile")
        .sortWithinPartitions("tile", "crowd", "part", "node")
        .mapInArrow(filter_batches, "node long, crowd long, weight long")
    )


def with_cores(
    docs: DataFrame,
    nodes: DataFrame,
    bucket_nodes: DataFrame,
    load: Column,
    similarity: Similarity,
    in_core: CorePredicate,
) -> DataFrame:
    """Add each node's ``core`` (the smallest node id in its core) and total ``core_weight``.

    ``bucket_nodes`` has one row per ``node`` in each oversized ``band``, with that band's
    ``count``. ``load`` is the fraction of a split's capacity that a node uses. Nodes outside any
    core get ``NO_CORE`` and a ``core_weight`` of 0.
    """
    members = _assign_dense_groups(materialize(bucket_nodes, "crowded")).join(
        nodes, "node"
    )
    members = materialize(members.drop("fingerprint", "signature"), "crowds")
    core_members = _find_core_members(
        _partition_member_texts(docs, members, load), similarity, in_core
    )
    core_members = materialize(core_members, "core_members")
    agg_exprs = F.min("node").alias("core"), F.sum("weight").alias("core_weight")
    cores = materialize(core_members.groupBy("crowd").agg(*agg_exprs), "cores")
    node_cores = lookup_join(core_members, cores, "crowd", unique="node").select(
        "node", "core", "core_weight"
    )
    result = nodes.join(node_cores, "node", "left").fillna(
        {"core": NO_CORE, "core_weight": 0}
    )
    return materialize(result, "nodes")


def with_empty_cores(nodes: DataFrame) -> DataFrame:
    """Add default core columns, equivalent to ``with_cores`` when no bucket is oversized."""
    return nodes.withColumns(
        {"core": F.lit(NO_CORE).cast("long"), "core_weight": F.lit(0)}
    )
