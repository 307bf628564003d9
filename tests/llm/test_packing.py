"""Tests for splitting documents into chunks and packing the chunks into sequences."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from tallymill.llm import packing
from tallymill.llm.queries import BYTE_PAIR_FILE
from tallymill.llm.segmenting import ID_TYPE, tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, make_df, rows


def reference_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted bin loads from a brute-force best-fit decreasing packing."""
    bins = []
    for length in sorted(lengths, reverse=True):
        candidates = [load for load in bins if load + length <= capacity]
        if candidates:
            bins.remove(max(candidates))
        bins.append(max(candidates, default=0) + length)
    return sorted(bins)


@pytest.mark.parametrize("capacity", [1, 2, 7, 64, 100])
def test_best_fit_decreasing_matches_brute_force(capacity):
    for seed in range(20):
        lengths = np.random.default_rng(seed).integers(1, capacity + 1, 10 * seed)
        bins, _ = packing.best_fit_decreasing(lengths, capacity)
        assert sorted(np.bincount(bins, lengths)) == reference_best_fit(
            list(lengths), capacity
        )


@pytest.mark.parametrize("length", [0, 9])
def test_best_fit_decreasing_rejects_out_of_range_lengths(length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        packing.best_fit_decreasing(np.array([length]), 8)


def test_pooled_packing_is_contiguous_with_low_overhead(spark):
    lengths = np.random.default_rng(0).integers(1, 60, 5000).tolist()
    records = [(length, "own", 1) for length in lengths]
    pieces_df = make_df(spark, "length long, offset string, number int", records)
    packed_df = packing.pack_pieces(pieces_df, capacity=128, pool_pieces=1000)
    token_counts = Counter()
    for sequence_id, offset, length in sorted(
        rows(packed_df["sequence_id", "offset", "length"])
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    assert token_counts.total() == sum(lengths) and max(token_counts.values()) <= 128
    assert len(token_counts) <= len(reference_best_fit(lengths, 128)) + 5


def test_splits_only_long_documents_and_preserves_token_ids(spark):
    path = tokenizer_path(BYTE_PAIR_FILE)
    capacity = 16
    boundary_texts = [" the" * count for count in (14, 15, 16, 31, 32)]
    records = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(0, 20_000)]),
        (None, "a"),
        (None, "a"),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in records:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], ID_TYPE
        )
        spans = pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        expected += [
            (doc_id, n, start, end - start, ids[start:end].tobytes())
            for n, (start, end) in enumerate(spans)
        ]

    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(documents(spark, records), path, capacity), capacity
    )
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = dict(rows(packing.assemble_sequences(packed_df)["sequence_id", "ids"]))
    for sequence_id, offset, ids in rows(packed_df["sequence_id", "offset", "ids"]):
        assert sequences[sequence_id].startswith(ids, offset * ID_TYPE.itemsize)
