"""Distributed tokenisation that segments each distinct word once, at any vocabulary size.

1. Each slice of texts is dictionary-encoded into its distinct words and an index per position.
2. Words are hash-partitioned into buckets. Each bucket segments a word on first occurrence, caches
   its token ids, and returns them to every slice that contains the word.
3. The token ids are joined back to the slices and restored to document order using the indexes.

Only distinct words and their ids are shuffled, as one compressed payload per slice and bucket. A
word is sent at most once per slice regardless of its frequency, which limits skew from common
words. Nothing is broadcast or collected.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    to_large_strings,
    get_bytes_and_offsets,
    array_from_buffers,
    hash_strings,
    lengths_to_offsets,
    iter_bounded_ranges,
    iter_text_slices,
)
from tallymill.llm.segmenting import ID_TYPE, Segmenter
from tallymill.session import get_shuffle_partitions
from tallymill.workspace import materialize_bucketed

# Larger slices shuffle fewer words overall but use more memory.
SLICE_BYTES = 16 << 20

# Bytes or words processed at a time, since intermediate arrays are many times the input size.
PART_SIZE = 1 << 19

# Payload bytes processed per batch within a bucket.
BATCH_BYTES = 4 << 20

# A bucket's word table is cleared above this size. More shuffle partitions give smaller tables.
MAX_TABLE_BYTES = 256 << 20

PAYLOAD_SCHEMA = "bucket int, lengths binary, values binary"


def _compress_integers(values: np.ndarray) -> bytes:
    """Compress 32-bit integers, grouping bytes by significance for a better compression ratio."""
    byte_planes = values.astype(ID_TYPE).view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    return zstandard.compress(byte_planes.tobytes())


def _numbers(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return (
        byte_planes.reshape(ID_TYPE.itemsize, -1)
        .T.flatten()
        .view(ID_TYPE)
        .astype(np.int32)
    )


def _serialize_words_by_bucket(
    words: pa.LargeStringArray, buckets: np.ndarray
) -> pa.StructArray:
    """Serialise words into one payload per non-empty bucket, preserving their order."""
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    sorted_words = words.take(np.argsort(buckets, kind="stable"))
    parts = [
        get_bytes_and_offsets(sorted_words[a:b])
        for a, b in pairwise(lengths_to_offsets(counts))
    ]
    columns = {
        "bucket": pa.array(bucket_ids, pa.int32()),
        "lengths": pa.array(
            [_compress_integers(np.diff(offsets)) for _, offsets in parts], pa.binary()
        ),
        "values": pa.array(
            [zstandard.compress(data) for data, _ in parts], pa.binary()
        ),
    }
    return pa.record_batch(columns).to_struct_array()


def _deserialize_words(parcel: dict) -> pa.LargeStringArray:
    data = np.frombuffer(zstandard.decompress(parcel["values"]), np.uint8)
    return array_from_buffers(
        data, lengths_to_offsets(_numbers(parcel["lengths"])), pa.large_string()
    )


def _deserialize_ids(payloads: list[dict]) -> pa.LargeListArray:
    lengths, ids = (
        np.concatenate(
            [np.empty(0, np.int32), *(_numbers(payload[field]) for payload in payloads)]
        )
        for field in ("lengths", "values")
    )
    return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)


def _to_singleton_list(values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _iter_word_parts(words: pa.LargeStringArray) -> Iterator[pa.LargeStringArray]:
    _, offsets = get_bytes_and_offsets(words)
    return (
        words[start:stop] for start, stop in iter_bounded_ranges(offsets, PART_SIZE)
    )


class WordTable:
    """Per-bucket cache mapping distinct words to their token ids."""

    def __init__(self, segmenter: Segmenter, max_bytes: int = MAX_TABLE_BYTES):
        self._segmenter = segmenter
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = _deserialize_ids([])

    def ids_of(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the token ids for each word, segmenting only on a cache miss."""
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._words, self._ids = self._words[:0], self._ids[:0]
        num_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = encoded.dictionary
        new_ids = map(
            self._segmenter.segment, _iter_word_parts(self._words[num_cached:])
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(encoded.indices[num_cached:])


def _build_slices(docs: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return one row per ``slice`` with its doc ids, distinct words (``parcels``) and indexes."""
    bucket_count = get_shuffle_partitions(docs.sparkSession)

    def dictionary_encode_slices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches, SLICE_BYTES):
            parts = [
                segmenter.cut(to_large_strings(part["text"]))
                for part in iter_text_slices([batch], PART_SIZE)
            ]
            words = pa.concat_arrays(parts)
            encoded = words.values.dictionary_encode()
            hashes = map(hash_strings, _iter_word_parts(encoded.dictionary))
            buckets = np.concatenate([np.empty(0, np.uint64), *hashes]) % bucket_count
            yield pa.record_batch(
                {
                    "doc_ids": _to_singleton_list(batch["doc_id"]),
                    "word_counts": [
                        _compress_integers(words.value_lengths().to_numpy())
                    ],
                    "indexes": [_compress_integers(encoded.indices.to_numpy())],
                    "buckets": [_compress_integers(buckets)],
                    "parcels": _to_singleton_list(
                        _serialize_words_by_bucket(encoded.dictionary, buckets)
                    ),
                }
            )

    schema = (
        f"doc_ids array<{docs.schema['doc_id'].dataType.simpleString()}>, word_counts binary, "
        f"indexes binary, buckets binary, parcels array<struct<{PAYLOAD_SCHEMA}>>"
    )
    slices = docs.select("doc_id", "text").mapInArrow(dictionary_encode_slices, schema)
    return slices.withColumn("slice", F.monotonically_increasing_id())


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split payloads sorted by bucket into single-bucket batches of about ``BATCH_BYTES``."""
    for batch in batches:
        _, counts = np.unique(batch["bucket"].to_numpy(), return_counts=True)
        sizes = pc.binary_length(batch["values"]).to_numpy()
        for first, last in pairwise(lengths_to_offsets(counts)):
            for start, stop in iter_bounded_ranges(
                lengths_to_offsets(sizes[first:last]), BATCH_BYTES
            ):
                yield batch[first + start : first + stop]


def _encode_word_payloads(slices: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Tokenise each word payload, returning its source ``slice`` and a payload of token ids."""

    def encode_batch(batch: pa.RecordBatch, cache: WordTable) -> pa.RecordBatch:
        word_arrays = list(map(_deserialize_words, batch.to_pylist()))
        ids = cache.ids_of(pa.concat_arrays(word_arrays))
        parts = [
            ids[a:b]
            for a, b in pairwise(lengths_to_offsets(list(map(len, word_arrays))))
        ]
        return pa.record_batch(
            {
                "slice": batch["slice"],
                "bucket": batch["bucket"],
                "lengths": [
                    _compress_integers(part.value_lengths().to_numpy())
                    for part in parts
                ],
                "values": [
                    _compress_integers(part.flatten().to_numpy()) for part in parts
                ],
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bucket_batches in groupby(
            _rebatch_by_bucket(batches), lambda b: b["bucket"][0].as_py()
        ):
            cache = WordTable(segmenter)
            for batch in bucket_batches:
                yield encode_batch(batch, cache)

    return (
        slices.select("slice", F.inline("parcels"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(encode_partition, f"slice long, {PAYLOAD_SCHEMA}")
    )


def map_encoded(
    docs: DataFrame,
    segmenter: Segmenter,
    build_batch: Callable[[pa.Array, np.ndarray, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Tokenise ``docs`` and map each batch through ``build_batch(doc_ids, ids, offsets)``."""

    def reassemble_slice(slice_table: pa.Table, payloads: pa.Table) -> pa.Table:
        counts, indexes, buckets = (
            _numbers(slice_table[name][0].as_py())
            for name in ("word_counts", "indexes", "buckets")
        )
        inverse_order = np.argsort(np.argsort(buckets, kind="stable"))
        word_ids = _deserialize_ids(payloads.sort_by("bucket").to_pylist()).take(
            inverse_order
        )
        doc_ids = slice_table["doc_ids"][0].values
        word_offsets = lengths_to_offsets(counts)
        batches = []
        for start, stop in iter_bounded_ranges(word_offsets, PART_SIZE):
            ids = word_ids.take(indexes[word_offsets[start] : word_offsets[stop]])
            offsets = ids.offsets.to_numpy()[lengths_to_offsets(counts[start:stop])]
            batches.append(
                build_batch(doc_ids[start:stop], ids.values.to_numpy(), offsets)
            )
        return pa.Table.from_batches(batches)

    slices = materialize_bucketed(_build_slices(docs, segmenter), "slice", "words")
    id_payloads = _encode_word_payloads(slices, segmenter)
    cogrouped = (
        slices.drop("parcels").groupBy("slice").cogroup(id_payloads.groupBy("slice"))
    )
    return cogrouped.applyInArrow(reassemble_slice, schema)
