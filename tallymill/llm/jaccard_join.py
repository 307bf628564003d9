"""Self-join documents on the Jaccard similarity of their word shingles.

1. Documents with the same words are collapsed into one node, weighted by document count.
2. Nodes that share a MinHash band are candidates. In oversized buckets, nodes that provably belong
   to the same class form a core, whose internal pairs are never compared (see ``crowds``).
3. Bayesian pruning compares candidate signatures incrementally. Each connected component that
   remains in a bucket is a cluster.
4. Clustered nodes are partitioned into blocks of bounded size, and each node is replicated to one
   tile per block that it shares a cluster with. Any two nodes are compared in at most one tile.
5. Each tile prunes its pairs, verifies the rest exactly, and returns a link count and one spanning
   edge per node.

Pairs exist only within a tile and are never materialized as rows. The cost of a large group of
near-duplicates is its size times its number of non-core members, spread evenly across the tiles.
"""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm import crowds
from tallymill.llm.batches import (
    mix64,
    iter_text_slices,
    iter_tile_slices,
    rebatch_by_group,
)
from tallymill.llm.columns import (
    document_key,
    join_source_rows,
    min_document_key,
    text_or_empty,
    with_load_splits,
)
from tallymill.llm.crowds import NO_CORE
from tallymill.llm.minhash import (
    Similarity,
    find_candidate_clusters,
    build_shingle_sets,
    to_signature_matrix,
    sketch,
    verify_tile,
)
from tallymill.operators.components import connected_components
from tallymill.operators.joins import lookup_join
from tallymill.workspace import materialize

# Approximate block size limits, in nodes and in bytes of text; whichever is reached first applies.
BLOCK_NODES = 512
BLOCK_BYTES = 2 << 20

# Size of a bucket partition, in blocks. It can exceed one block because signatures are small.
BLOCKS_PER_PART = 4


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key``, text size (``bytes``), ``fingerprint`` and ``signature``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            columns = [batch["key"], batch["bytes"], *sketch(batch["text"], similarity)]
            yield pa.record_batch(columns, ["key", "bytes", "fingerprint", "signature"])

    texts = docs.select(
        document_key(), F.octet_length(text_or_empty()).alias("bytes"), "text"
    )
    schema = (
        f"{texts.drop('text').schema.toDDL()}, fingerprint binary, signature binary"
    )
    return texts.mapInArrow(sketch_batches, schema)


def _load(block_nodes: int) -> Column:
    """Return the fraction of a block's capacity that a node uses."""
    return F.greatest(F.col("bytes") / BLOCK_BYTES, F.lit(1 / block_nodes))


def _explode_bands(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Explode each node into one row per ``band`` of its signature."""
    band_size = similarity.band_size
    band_hashes = (
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_size + 1, band_size)
        )
        for band in range(similarity.bands)
    )
    return nodes.dropna(subset="signature").withColumn(
        "band", F.explode(F.array(*band_hashes))
    )


def _find_shared_buckets(
    node_bands: DataFrame, shared_bands: DataFrame, nodes_per_part: int
) -> DataFrame:
    """Return a row for each ``node`` and ``bucket`` it shares, given each band's ``count``.

    A band's nodes are split into partitions of about ``nodes_per_part``, and each pair of
    partitions forms a bucket. The last partitions are reserved for the band's largest core and are
    not paired with each other.
    """
    largest_cores = (
        node_bands.where(F.col("core") != NO_CORE)
        .groupBy("band", "core")
        .count()
        .groupBy("band")
        .agg(
            F.max_by("core", "count").alias("inner_core"), F.max("count").alias("inner")
        )
    )
    inner_count = F.coalesce("inner", F.lit(0))
    outer_parts = F.ceil((F.col("count") - inner_count) / nodes_per_part)
    band_splits = (
        shared_bands.join(largest_cores, "band", "left")
        .withColumns(
            {
                "outer": outer_parts,
                "parts": outer_parts + F.ceil(inner_count / nodes_per_part),
            }
        )
        .where(F.col("outer") > 0)
        .select("band", "inner_core", "outer", "parts")
    )
    num_outer = F.col("outer")
    num_parts = F.col("parts")
    other_part = F.col("other")
    is_inner = F.col("core") == F.col("inner_core")
    node_hash = F.xxhash64("node")
    own_part = F.when(
        is_inner, num_outer + F.pmod(node_hash, num_parts - num_outer)
    ).otherwise(F.pmod(node_hash, num_outer))
    paired_parts = F.sequence(
        F.lit(0), F.when(is_inner, num_outer).otherwise(num_parts) - 1
    )
    bucket = F.xxhash64(
        "band", F.least(own_part, other_part), F.greatest(own_part, other_part)
    ).alias("bucket")
    return (
        lookup_join(
            node_bands, materialize(band_splits, "parts"), "band", unique="node"
        )
        .withColumn("other", F.explode(paired_parts))
        .where((own_part != other_part) | (num_parts == 1))
        .select("node", bucket)
    )


def _cluster_candidates(
    nodes: DataFrame, buckets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return a row per ``node`` and candidate ``cluster``, with its smallest node as ``anchor``.

    The cluster ID is a hash of its nodes, so a cluster found by several bands is deduplicated.
    Clusters contained in a single core are dropped.
    """

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "bucket"):
            bucket_ids, node_ids, cores = (
                batch[name].to_numpy() for name in ("bucket", "node", "core")
            )
            roots = find_candidate_clusters(
                bucket_ids, to_signature_matrix(batch["signature"]), similarity
            )
            cluster_ids = np.zeros(len(roots), np.int64)
            anchors = node_ids[roots]
            np.add.at(cluster_ids, roots, mix64(node_ids).view(np.int64))
            needs_verification = (node_ids != anchors) & (
                (cores == NO_CORE) | (cores != cores[roots])
            )
            columns = {
                "node": node_ids,
                "core": cores,
                "cluster": cluster_ids[roots],
                "anchor": anchors,
            }
            yield pa.record_batch(columns).filter(
                np.bincount(roots, needs_verification)[roots] > 0
            )

    return (
        buckets.join(nodes.select("node", "core", "signature"), "node")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(cluster_batches, "node long, core long, cluster long, anchor long")
        .distinct()
    )


def _assign_blocks(
    nodes: DataFrame, clusters: DataFrame, block_nodes: int
) -> DataFrame:
    """Assign each clustered node a ``block`` by evenly splitting its core, or else its anchor group."""
    anchored = (
        clusters.groupBy("node")
        .agg(F.min("anchor").alias("anchor"))
        .join(nodes, "node")
    )
    group_key = F.when(F.col("core") == NO_CORE, F.col("anchor")).otherwise(
        -1 - F.col("core")
    )
    split_nodes = with_load_splits(
        anchored.withColumn("home", group_key), "home", _load(block_nodes), "node"
    )
    block = F.xxhash64("home", "share").alias("block")
    return split_nodes.select("node", "key", "weight", "signature", "core", block)


def _build_tiles(clusters: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each row of ``blocks`` for every ``other`` block the node must be compared with.

    These are the node's own block and the blocks of its clusters, excluding those of its core. Few
    clusters span more than one block.
    """
    has_no_core = F.col("core") == NO_CORE
    join_key = F.struct("cluster", "core").alias("side")
    paired_blocks = F.filter(
        "blocks", lambda block: has_no_core | (block["core"] != F.col("core"))
    )
    spanning_clusters = (
        clusters.join(blocks.select("node", "block"), "node")
        .groupBy("cluster")
        .agg(F.sort_array(F.collect_set(F.struct("core", "block"))).alias("blocks"))
        .where(F.size("blocks") > 1)
        .withColumn("core", F.explode(F.array_distinct("blocks.core")))
        .select(join_key, paired_blocks["block"].alias("others"))
    )
    memberships = clusters.select("node", join_key)
    return (
        lookup_join(
            memberships,
            materialize(spanning_clusters, "spanning"),
            "side",
            unique="node",
        )
        .select("node", "others")
        .unionByName(
            blocks.where(has_no_core).select("node", F.array("block").alias("others"))
        )
        .repartition("node")
        .distinct()
        .select("node", F.explode("others").alias("other"))
        .distinct()
        .join(blocks, "node")
    )


def _find_tile_links(
    docs: DataFrame, tiles: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the link count (``links``) and a connected ``root`` per tile and linked ``node``."""

    def verify_batch(batch: pa.RecordBatch, tile_offsets: np.ndarray) -> pa.RecordBatch:
        nodes = batch["node"].to_numpy()
        weights = batch["weight"].to_numpy()
        is_left = batch["is_left"].to_numpy(False)
        shingle_sets = build_shingle_sets(batch["text"], similarity)
        signatures = to_signature_matrix(batch["signature"])
        link_counts, roots = np.empty((2, len(batch)), np.int64)
        for start, stop in pairwise(tile_offsets):
            tile = slice(start, stop)
            link_counts[tile], root_indices = verify_tile(
                shingle_sets[tile],
                signatures[tile],
                is_left[tile],
                weights[tile],
                similarity,
            )
            roots[tile] = nodes[tile][root_indices]
        return pa.record_batch(
            {"node": nodes, "links": link_counts, "root": roots}
        ).filter(link_counts > 0)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return starmap(verify_batch, iter_tile_slices(batches, "low", "high"))

    low = F.least("block", "other")
    high = F.greatest("block", "other")
    return (
        join_source_rows(docs.select("doc_id", "text"), tiles)
        .withColumns({"low": low, "high": high, "tile": F.xxhash64(low, high)})
        .withColumn("is_left", F.col("block") == F.col("low"))
        .select(
            "tile", "low", "high", "is_left", "node", "weight", "signature", "row.text"
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "low", "high", "node")
        .mapInArrow(verify_batches, "node long, links long, root long")
    )


def _find_all_links(
    docs: DataFrame,
    nodes: DataFrame,
    similarity: Similarity,
    block_nodes: int,
    core_predicate: crowds.CorePredicate,
) -> DataFrame:
    """Union the output of ``_find_tile_links`` with equivalent rows for links within cores."""
    band_counts = _explode_bands(nodes, similarity).groupBy("band").count()
    shared_bands = materialize(band_counts.where(F.col("count") > 1), "bands")
    hot_bands = materialize(
        shared_bands.where(F.col("count") > block_nodes), "overfull"
    )
    if hot_bands.isEmpty():
        nodes = crowds.with_empty_cores(nodes)
    else:
        hot_band_nodes = lookup_join(
            _explode_bands(nodes, similarity).select("node", "band"), hot_bands, "band"
        )
        nodes = crowds.with_cores(
            docs, nodes, hot_band_nodes, _load(block_nodes), similarity, core_predicate
        )

    buckets = _find_shared_buckets(
        _explode_bands(nodes, similarity), shared_bands, BLOCKS_PER_PART * block_nodes
    )
    clusters = materialize(_cluster_candidates(nodes, buckets, similarity), "clusters")
    blocks = materialize(_assign_blocks(nodes, clusters, block_nodes), "blocks")
    tile_links = _find_tile_links(docs, _build_tiles(clusters, blocks), similarity)
    core_link_count = (F.col("core_weight") - F.col("weight")).alias("links")
    core_links = nodes.select(
        "node", core_link_count, F.col("core").alias("root")
    ).where("links > 0")
    return materialize(tile_links.unionByName(core_links), "links")


def _summarise_linked_nodes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the total ``links``, class ``leader`` and ``class_size`` for each linked ``node``."""
    components = connected_components(links.where("node != root"), "node", "root")
    link_counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    members = link_counts.join(components, "node").join(
        nodes.select("node", "key", "weight"), "node"
    )
    members = materialize(members, "members")
    classes = members.groupBy("component").agg(
        min_document_key().alias("leader"), F.sum("weight").alias("class_size")
    )
    joined = lookup_join(members, classes, "component", unique="node")
    return joined.select("node", "links", "leader", "class_size")


def _build_classes(
    docs: DataFrame,
    similarity: Similarity,
    block_nodes: int,
    core_predicate: crowds.CorePredicate,
) -> DataFrame:
    """Build the ``find_similarity_classes`` output, counting every pair in a core as a link."""
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    distinct_sketches = sketches.groupBy("fingerprint", "signature").agg(
        min_document_key().alias("key"),
        F.count("*").alias("weight"),
        F.max("bytes").alias("bytes"),
    )
    nodes = materialize(
        distinct_sketches.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )
    links = _find_all_links(docs, nodes, similarity, block_nodes, core_predicate)

    node_classes = nodes.join(
        _summarise_linked_nodes(nodes, links), "node", "left"
    ).select(
        "fingerprint",
        F.coalesce("leader", "key").alias("leader"),
        F.coalesce("class_size", "weight").alias("class_size"),
        (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
    )
    return lookup_join(
        sketches.select("key", "fingerprint"), node_classes, "fingerprint"
    ).select(
        "key",
        "key.doc_id",
        F.col("leader.doc_id").alias("class_id"),
        "class_size",
        "n_links",
        (F.col("key") == F.col("leader")).alias("kept"),
    )


def find_similarity_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Assign each row to a class of near-duplicates.

    Returns ``key``, ``doc_id``, ``class_id``, ``class_size``, ``n_links`` and ``kept`` per row.
    ``n_links`` counts the other rows that meet the similarity threshold, including exact
    duplicates. A class is a connected component of the link graph. Its ID is its smallest
    ``doc_id`` (nulls last), and that document is ``kept``; if IDs tie, one of their texts is kept.

    The full text is split on ASCII whitespace and words are compared exactly. A text shorter than
    one shingle links only to texts with the same words; null and empty texts have no words.
    Repeated rows count as duplicates of each other and get the same result. Other columns are
    ignored, and empty input produces empty output.
    """
    return _build_classes(docs, similarity, block_nodes, crowds.all_linked)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per class from ``find_similarity_classes``.

    Link counts are not needed here, so cores can also include less similar near-duplicates.
    """
    classes = _build_classes(docs, similarity, block_nodes, crowds.all_connected)
    return join_source_rows(
        docs, classes.where("kept").select("key").distinct()
    ).select("row.*")
