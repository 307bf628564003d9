"""Shared tokenizer interface and utilities.

If no token can span the space before a word, a text's token ids are the concatenation of its
chunks' ids. A segmenter splits text into such chunks and encodes each one as token ids.
"""

import os
from typing import Protocol

import numpy as np
import pyarrow as pa

from tallymill.llm.batches import array_from_buffers

# Token ids are stored as little-endian unsigned 32-bit integers, concatenated in a binary value.
ID_TYPE = np.dtype("<u4")


class Segmenter(Protocol):
    """The minimal tokenizer interface required by a word lookup table."""

    def cut(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Pre-tokenise each text into chunks."""

    def segment(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode each chunk as 32-bit token ids."""


def tokenizer_path(filename: str) -> str:
    """Resolve ``filename`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def split_into_chunks(
    data: np.ndarray, offsets: np.ndarray, split_offsets: np.ndarray
) -> pa.LargeListArray:
    """Split texts, given as a byte buffer and offsets, into chunks at ``split_offsets``."""
    is_start = np.zeros(len(data) + 1, bool)
    is_start[split_offsets] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    chunks = array_from_buffers(data, starts, pa.large_string())
    return pa.LargeListArray.from_arrays(np.searchsorted(starts, offsets), chunks)


def pack_ids(token_ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack the token ids between consecutive offsets into binary values of ``ID_TYPE``."""
    packed = array_from_buffers(
        token_ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize, pa.large_binary()
    )
    return packed.cast(pa.binary())
