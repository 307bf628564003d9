"""Packing of whole documents into training sequences (Ding et al., "Fewer Truncations", 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into pools of
bounded size, and each pool is packed by best-fit decreasing. Each pool is a random sample of the
corpus, so packing them independently costs about one extra sequence per pool.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import lengths_to_offsets, positions_in_segments
from tallymill.llm.byte_pairs import BytePairSegmenter
from tallymill.llm.columns import doc_id_ddl, row_struct
from tallymill.llm.segmenting import pack_ids
from tallymill.llm.word_join import map_encoded
from tallymill.workspace import materialize

SEQUENCE_TOKENS = 2048
POOL_PIECES = 50_000


class OpenBins:
    """Open bins indexed by free space, with a segment tree for best-fit lookup.

    Leaf r holds r if some bin has that much free space and 0 otherwise. Each parent holds the
    maximum of its children.
    """

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._first_leaf)
        self._bins = [[] for _ in range(capacity + 1)]

    def _set_leaf(self, free_space: int, value: int) -> None:
        tree = self._most_room
        node = self._first_leaf + free_space
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node //= 2

    def add(self, bin_id: int, free_space: int) -> None:
        """Register a bin with the given free space."""
        self._bins[free_space].append(bin_id)
        self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fit bin and return its id and free space, or None if no bin fits."""
        tree, node = self._most_room, 1
        if tree[node] < length:
            return None
        while node < self._first_leaf:
            node = 2 * node + (tree[2 * node] < length)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's bin and its offset in it. Equal lengths are placed in input order."""
    if len(lengths) and not 1 <= lengths.min() <= lengths.max() <= capacity:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    open_bins, n_bins = OpenBins(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = open_bins.take_tightest(length) or (n_bins, capacity)
        n_bins = max(n_bins, bin_id + 1)
        bin_ids[piece], offsets[piece] = bin_id, capacity - free_space
        open_bins.add(bin_id, free_space - length)
    return bin_ids, offsets


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenise whole texts, append ``eos_id`` and split those that exceed ``capacity``.

    Returns one row per piece: ``doc_id``, its index ``piece``, its ``start`` in the document, its
    ``length`` and its ``ids`` as little-endian unsigned 32-bit integers. Only a document's first
    piece may be shorter than ``capacity``. A null or empty text yields only the EOS token. Rows are
    split independently, even if their id is null or duplicated. As in the tokenizer library, a
    special token's string is encoded as that token's id.
    """

    def split_batch(
        doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        n_full_pieces, remainders = np.divmod(np.diff(offsets), capacity)
        doc_indexes = np.repeat(np.arange(len(doc_ids)), n_full_pieces + 1)
        piece_indexes = positions_in_segments(n_full_pieces + 1)
        first_length = remainders[doc_indexes] + 1
        lengths = np.where(piece_indexes == 0, first_length, capacity)
        return pa.record_batch(
            {
                "doc_id": doc_ids.take(doc_indexes),
                "piece": piece_indexes.astype(np.int32),
                "start": first_length + piece_indexes * capacity - lengths,
                "length": lengths,
                "ids": pack_ids(
                    np.insert(token_ids, offsets[1:], eos_id),
                    lengths_to_offsets(lengths),
                ),
            }
        )

    schema = f"{doc_id_ddl(docs)}, piece int, start long, length long, ids binary"
    return map_encoded(docs, BytePairSegmenter(tokenizer_path), split_batch, schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns by packing rows by ``length``.

    Pieces in a sequence are contiguous from offset 0. Every row is placed once, including
    duplicates. Pools receive only each piece's row id and length, so other columns may be large or
    null.
    """
    pieces = pieces.drop("sequence_id", "offset")
    numbered = pieces.select(
        F.monotonically_increasing_id().alias("number"), row_struct(pieces)
    )
    materialized = materialize(numbered, "pieces")
    n_pools = max(1, math.ceil(materialized.count() / pool_pieces))

    def pack_pool(pool: pa.Table) -> pa.Table:
        # Sort so that placement is deterministic across task retries.
        pool = pool.sort_by("number")
        bin_ids, offsets = best_fit_decreasing(pool["length"].to_numpy(), capacity)
        sequence_ids = bin_ids * n_pools + pool["pool"].to_numpy()
        return pa.table(
            {"number": pool["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    placements = (
        materialized.select(
            "number", "row.length", F.pmod(F.xxhash64("number"), n_pools).alias("pool")
        )
        .groupBy("pool")
        .applyInArrow(pack_pool, "number long, sequence_id long, offset long")
    )
    packed_pieces = materialized.join(placements.hint("shuffle_hash"), "number")
    return packed_pieces.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id",
        token_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
