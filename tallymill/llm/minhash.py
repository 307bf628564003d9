"""Per-task routines for the Jaccard join: MinHash sketches, Bayesian pruning and exact overlaps."""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from tallymill.llm.batches import (
    hash_strings,
    mix64,
    lengths_to_offsets,
    positions_in_segments,
    iter_bounded_ranges,
    split_words,
)

# Shingles per block, sized to stay in the CPU cache while all hash functions are applied.
CACHED_SHINGLES = 1 << 16
MATRIX_CELLS = 1 << 22


@dataclass
class Similarity:
    """Similarity threshold, LSH and pruning settings for the Jaccard join.

    Texts are linked if their sets of shingles of ``words`` words have a Jaccard similarity of at
    least ``threshold``. A signature has one byte for each of ``bands * band_size`` MinHash values.
    With the defaults, LSH misses a pair exactly at the threshold with probability 3e-6. A candidate
    is pruned once its probability of reaching the threshold falls below ``tolerance``, which is
    checked after every ``step`` values.
    """

    words: int = 5
    threshold: float = 0.8
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-6
    step: int = 32

    def __post_init__(self):
        self.hashes = self.bands * self.band_size
        step_ranges = pairwise([*range(0, self.hashes, self.step), self.hashes])
        self._checks = [
            (slice(start, stop), self.fewest_matches(stop))
            for start, stop in step_ranges
        ]

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Whether ``shared / union`` is at least the threshold, decided in whole numbers."""
        threshold = Fraction(self.threshold).limit_denominator(1_000_000)
        return intersection * threshold.denominator >= union * threshold.numerator

    def fewest_matches(self, n_compared: int) -> int:
        """Return the minimum matches out of ``n_compared`` values needed to keep a candidate.

        Under a uniform prior, m matches out of n give the match rate a Beta(m + 1, n - m + 1)
        posterior, whose mass above a rate r is P(Binomial(n + 1, r) <= m). Different values can
        collide in one byte, which raises the match rate that corresponds to the threshold.
        """
        rate = self.threshold + (1 - self.threshold) / 256
        n = n_compared + 1
        terms = (
            math.comb(n, m) * rate**m * (1 - rate) ** (n - m) for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in accumulate(terms))

    def promising(
        self, signatures: np.ndarray, src: np.ndarray, dst: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row pairs left after pruning (Satuluri and Parthasarathy, VLDB 2012)."""
        matches = np.zeros(len(src), np.int32)
        for hash_slice, min_matches in self._checks:
            if not len(src):
                break
            block = signatures[:, hash_slice]
            matches += (block[src] == block[dst]).sum(axis=1, dtype=np.int32)
            keep_mask = matches >= min_matches
            src = src[keep_mask]
            dst = dst[keep_mask]
            matches = matches[keep_mask]
        return src, dst

    def shingle_starts(self, word_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each shingle's first word and each text's shingle offset."""
        counts = np.maximum(np.diff(word_offsets) - self.words + 1, 0)
        return np.repeat(word_offsets[:-1], counts) + positions_in_segments(
            counts
        ), lengths_to_offsets(counts)


def sketch(texts: pa.Array, similarity: Similarity) -> tuple[pa.Array, pa.Array]:
    """Compute a 128-bit fingerprint of each text's words and its MinHash signature.

    The signature is null for a text with no shingles.
    """
    words, word_indexes, word_offsets = split_words(texts)
    word_hashes = hash_strings(words)[word_indexes]
    fingerprints = [
        hashlib.sha256(word_hashes[a:b]).digest()[:16]
        for a, b in pairwise(word_offsets)
    ]

    starts, offsets = similarity.shingle_starts(word_offsets)
    shingles = np.zeros(len(starts), np.uint64)
    for position, multiplier in enumerate(
        mix64(np.arange(similarity.words)) | np.uint64(1)
    ):
        shingles += word_hashes[position:][starts] * multiplier
    shingles = mix64(shingles).astype(np.uint32)

    has_shingles = np.diff(offsets) > 0
    offsets = np.unique(offsets)
    multipliers = mix64(np.arange(similarity.hashes)).astype(np.uint32) | np.uint32(1)
    min_hashes = np.empty((similarity.hashes, len(offsets) - 1), np.uint32)
    for start, stop in iter_bounded_ranges(offsets, CACHED_SHINGLES):
        block = shingles[offsets[start] : offsets[stop]]
        block_offsets = offsets[start:stop] - offsets[start]
        for row, multiplier in zip(min_hashes, multipliers):
            np.minimum.reduceat(block * multiplier, block_offsets, out=row[start:stop])
    rows = iter(mix64(min_hashes.T).astype(np.uint8))
    signatures = [next(rows).tobytes() if present else None for present in has_shingles]
    return pa.array(fingerprints, pa.binary()), pa.array(signatures, pa.binary())


def to_signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Convert signatures to a byte matrix with one row per signature."""
    flat_bytes = np.frombuffer(b"".join(signatures.to_numpy(False)), np.uint8)
    return flat_bytes.reshape(len(signatures), -1)


def _union_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Merge the pairs into the union-find ``roots``. Each root is its component's lowest row."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def find_candidate_clusters(
    buckets: np.ndarray, signatures: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return each row's component root, connecting same-bucket pairs that pass pruning.

    Rows must be sorted by bucket, and a component's root is its first row. All buckets are scanned
    together, by increasing distance between rows. Rows that are already connected are not compared,
    so a bucket of near-duplicates takes about one comparison per row.
    """
    rows = np.arange(len(buckets))
    roots = np.arange(len(buckets))
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    distance = 1
    while len(rows := rows[rows + distance < bucket_ends[rows]]):
        unmerged = rows[roots[rows] != roots[rows + distance]]
        roots = _union_roots(
            roots, *similarity.promising(signatures, unmerged, unmerged + distance)
        )
        distance += 1
    return roots


def build_shingle_sets(texts: pa.Array, similarity: Similarity) -> list[np.ndarray]:
    """Return each text's distinct shingles as exact ids derived from their words, not hashes."""
    words, word_indexes, word_offsets = split_words(texts)
    starts, offsets = similarity.shingle_starts(word_offsets)
    shingle_ids = word_indexes[starts].astype(np.int64)
    for position in range(1, similarity.words):
        shingle_ids, _ = pd.factorize(
            shingle_ids * len(words) + word_indexes[position:][starts]
        )
    return [pd.unique(shingle_ids[start:stop]) for start, stop in pairwise(offsets)]


def _iter_incidence_blocks(sets: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield column blocks of the set-by-element incidence matrix, for elements in multiple sets."""
    rows = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    elements, _ = pd.factorize(np.concatenate(sets))
    is_shared = np.bincount(elements) > 1
    keep_mask = is_shared[elements]
    rows = rows[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[elements[keep_mask]]
    n_columns = is_shared.sum()
    block_width = max(1, MATRIX_CELLS // len(sets))
    for start in range(0, n_columns, block_width):
        block = np.zeros((len(sets), min(block_width, n_columns - start)), np.float32)
        in_block = (columns >= start) & (columns < start + block_width)
        block[rows[in_block], columns[in_block] - start] = 1
        yield block


def verify_tile(
    sets: list[np.ndarray],
    signatures: np.ndarray,
    is_left: np.ndarray,
    weights: np.ndarray,
    similarity: Similarity,
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each text, the total weight of its linked texts and its component's first row.

    Left texts are compared with the remaining texts, or with each other if all are on the left.
    Pairs that pass pruning are verified by their exact overlap, using integer arithmetic.
    """
    left = np.flatnonzero(is_left)
    right = left if is_left.all() else np.flatnonzero(~is_left)
    i, j = np.nonzero((left[:, None] < right) | (right is not left))
    src, dst = similarity.promising(signatures, left[i], right[j])

    intersection = np.zeros(len(src), np.int64)
    (rows, i), (columns, j) = (
        np.unique(side, return_inverse=True) for side in (src, dst)
    )
    for block in _iter_incidence_blocks(sets) if len(src) else ():
        intersection += (block[rows] @ block[columns].T)[i, j].astype(np.int64)
    sizes = np.array(list(map(len, sets)))
    is_similar = similarity.reached(
        intersection, sizes[src] + sizes[dst] - intersection
    )
    src, dst = src[is_similar], dst[is_similar]

    weighted_degrees = np.zeros(len(sets), np.int64)
    np.add.at(weighted_degrees, src, weights[dst])
    np.add.at(weighted_degrees, dst, weights[src])
    return weighted_degrees, _union_roots(np.arange(len(sets)), src, dst)
