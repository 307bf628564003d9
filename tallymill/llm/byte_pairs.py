"""Adapter that exposes a byte-level BPE tokenizer as a segmenter for the distinct-word table."""

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallymill.llm.batches import (
    get_bytes_and_offsets,
    array_from_buffers,
    lengths_to_offsets,
)
from tallymill.llm.segmenting import split_into_chunks

# UTF-8 lead bytes that can start a whitespace or control character.
WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)

CHUNKS_PER_CALL = 256


class BytePairSegmenter:
    """Splits text before each space followed by a word, which is always a token boundary."""

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._tokenizer = None
        spec = json.loads(self._definition)
        pre_tokenizer = spec["pre_tokenizer"] or {}
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(spec[step] for step in ("normalizer", "truncation", "padding"))
            or any(
                t["lstrip"] or t["rstrip"] or " " in t["content"]
                for t in spec["added_tokens"]
            )
        ):
            raise ValueError(f"{tokenizer_path} is not a plain byte-level tokenizer.")

        added = {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in spec["model"]["vocab"].items()
        } | added
        self._token_bytes = np.zeros(max(id_to_token) + 1, np.int32)
        self._token_bytes[list(id_to_token)] = list(map(len, id_to_token.values()))
        self._begins_word = np.ones(256, bool)
        self._begins_word[
            [*WHITESPACE_LEAD_BYTES, *(token[0] for token in added.values())]
        ] = False

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of byte offsets where a space is followed by a word in the same string."""
        word_follows = np.append(self._begins_word[data], False)
        word_follows[offsets] = False
        return np.append((data == ord(" ")) & word_follows[1:], False)

    def cut(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Split each text into chunks at safe token boundaries."""
        data, offsets = get_bytes_and_offsets(texts)
        return split_into_chunks(
            data, offsets, np.flatnonzero(self._safe_cuts(data, offsets))
        )

    def segment(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode each chunk as a list of token ids.

        Chunks that start at a safe boundary are encoded in the same tokenizer call as the preceding
        chunks. Each token has a known byte length, which is used to recover the chunk boundaries.
        """
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
        data, offsets = get_bytes_and_offsets(chunks)
        is_batch_start = ~self._safe_cuts(data, offsets)[offsets]
        is_batch_start[::CHUNKS_PER_CALL] = True
        texts = array_from_buffers(
            data, offsets[is_batch_start], pa.large_string()
        ).to_numpy(False)
        encoded = (
            self._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        )
        token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
        return pa.LargeListArray.from_arrays(token_offsets, token_ids)
