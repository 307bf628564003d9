"""NumPy and Arrow helpers for processing a partition's texts in bounded-size slices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 4 << 20


def to_large_strings(texts: pa.Array) -> pa.LargeStringArray:
    """Cast to ``large_string`` (64-bit offsets) and replace nulls with empty strings."""
    return texts.cast(pa.large_string()).fill_null("")


def get_bytes_and_offsets(
    strings: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of the string bytes, and the start offsets followed by the final end offset."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a zero-copy large string or binary array from data and offset buffers."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty])
    return sums


def iter_bounded_ranges(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ranges of whole segments with at most ``limit`` elements, or one oversized segment."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most ``slice_bytes`` of ``text``, or one oversized row."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(to_large_strings(batch["text"]))
        for start, stop in iter_bounded_ranges(offsets, slice_bytes):
            yield batch[start:stop]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by an integer column so that no group spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        group_keys = batch[column].to_numpy()
        last_group_start = int(np.searchsorted(group_keys, group_keys[-1]))
        if last_group_start or (
            pending and pending[-1][column][-1].as_py() != group_keys[0]
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def iter_tile_slices(
    batches: Iterable[pa.RecordBatch], *key_columns: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of whole tiles with about ``SLICE_BYTES`` of ``text``, and their tile bounds.

    Rows must be sorted by ``tile`` (a hash of the integer ``key_columns``), then by those columns.
    """
    for batch in rebatch_by_group(batches, "tile"):
        keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
        key_changed = (keys[1:] != keys[:-1]).any(axis=1)
        bounds = np.flatnonzero(np.concatenate([[True], key_changed, [True]]))
        text_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        for start, stop in iter_bounded_ranges(text_offsets[bounds], SLICE_BYTES):
            slice_bounds = bounds[start : stop + 1]
            yield batch[
                slice_bounds[0] : slice_bounds[-1]
            ], slice_bounds - slice_bounds[0]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers bijectively with the SplitMix64 finalizer."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.LargeStringArray) -> np.ndarray:
    """Compute a 64-bit multilinear hash of each string, deterministic across tasks."""
    data, offsets = get_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    terms = mix64(np.arange(lengths.max(initial=0)))[positions_in_segments(lengths)]
    terms *= data
    return mix64(sum_segments(terms, offsets) + lengths.astype(np.uint64))


def split_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and dictionary-encode the words.

    Returns the vocabulary, each word's vocabulary index, and each text's offset into those indexes.
    """
    trimmed = pc.ascii_trim_whitespace(to_large_strings(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    words = word_lists.flatten().dictionary_encode()
    lengths = word_lists.value_lengths().fill_null(0).to_numpy()
    return words.dictionary, words.indices.to_numpy(), lengths_to_offsets(lengths)
