"""SentencePiece encoding and decoding, using a lookup table of distinct normalised words."""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallymill.llm.batches import get_bytes_and_offsets, lengths_to_offsets
from tallymill.llm.columns import doc_id_ddl
from tallymill.llm.segmenting import ID_TYPE, split_into_chunks, pack_ids
from tallymill.llm.word_join import map_encoded

# The model's normaliser replaces spaces with this character.
WORD_BOUNDARY_MARKER = "▁"


class SentencePieceSegmenter:
    """Splits normalised text before each run of boundary markers and tokenises the words.

    If the model has pieces that span word boundaries, each text is kept as a single chunk.
    """

    def __init__(self, model_path: str):
        self.processor = SentencePieceProcessor(model_file=model_path)
        pieces = self.processor.id_to_piece(
            list(range(self.processor.get_piece_size()))
        )
        self._can_cut = not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        )
        self._adds_marker = self.processor.normalize("a").startswith(
            WORD_BOUNDARY_MARKER
        )

    def cut(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        """Normalise each text and split it into words, keeping the boundary markers."""
        normalised = [self.processor.normalize(text) for text in texts.to_numpy(False)]
        data, offsets = get_bytes_and_offsets(pa.array(normalised, pa.large_string()))
        lead, middle, last = WORD_BOUNDARY_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == lead) & (data[1:-1] == middle) & (data[2:] == last)
        )
        starts_run = np.diff(markers, prepend=-4) > 3
        # Keep a single trailing marker with the last word; alone it would encode as empty text.
        ends_text = np.isin(markers + 3, offsets)
        return split_into_chunks(
            data, offsets, markers[starts_run & ~ends_text & self._can_cut]
        )

    def segment(self, chunks: pa.LargeStringArray) -> pa.LargeListArray:
        """Return the token ids for each normalised word."""
        words = pc.utf8_slice_codeunits(chunks, 1) if self._adds_marker else chunks
        ids = (
            self.processor.encode(list(words.to_numpy(False)), num_threads=1)
            if len(words)
            else []
        )
        values = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), values
        )


def _decode_ids(
    processor: SentencePieceProcessor, packed_ids: pa.Array
) -> pa.StringArray:
    data, offsets = get_bytes_and_offsets(
        packed_ids.cast(pa.large_binary()).fill_null(b"")
    )
    sequences = (
        data[start:stop].view(ID_TYPE).tolist() for start, stop in pairwise(offsets)
    )
    return pa.array(
        [processor.decode(ids) if ids else "" for ids in sequences], pa.string()
    )


def encode(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """Tokenise each document, returning ``doc_id`` and its token ``ids`` wrapped in BOS and EOS.

    The ids match SentencePiece's exactly and are packed as little-endian uint32 in a binary column.
    Null or empty text yields only BOS and EOS. Null document ids and duplicate rows are preserved.
    ``with_decoded`` adds the ``decoded`` column (see ``decode``) in the same pass.
    """
    segmenter = SentencePieceSegmenter(model_path)
    bos = segmenter.processor.bos_id()
    eos = segmenter.processor.eos_id()
    if min(bos, eos) < 0:
        raise ValueError(f"The model {model_path} has no begin or no end id.")

    def build_batch(
        doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        wrapped = np.insert(
            ids, np.repeat(offsets, 2)[1:-1], np.tile([bos, eos], len(doc_ids))
        )
        columns = {
            "doc_id": doc_ids,
            "ids": pack_ids(wrapped, lengths_to_offsets(np.diff(offsets) + 2)),
        }
        if with_decoded:
            columns["decoded"] = _decode_ids(segmenter.processor, columns["ids"])
        return pa.record_batch(columns)

    schema = f"{doc_id_ddl(docs)}, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_encoded(docs, segmenter, build_batch, schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` to text, returning ``doc_id`` and ``decoded`` (empty if ``ids`` is null)."""
    processor = SentencePieceProcessor(model_file=model_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = _decode_ids(processor, batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    return encoded.select("doc_id", "ids").mapInArrow(
        decode_batches, f"{doc_id_ddl(encoded)}, decoded string"
    )
