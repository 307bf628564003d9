"""Tests comparing encoding via distinct-word lookup tables with the tokenizer libraries."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tallymill.llm import sentence_pieces, word_join
from tallymill.llm.byte_pairs import BytePairSegmenter
from tallymill.llm.queries import BYTE_PAIR_FILE, SENTENCE_PIECE_FILE
from tallymill.llm.segmenting import ID_TYPE, tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    generate_text,
)
from tests.support import assert_rows, executed_plan, make_df, rows


@pytest.fixture(scope="module")
def model() -> str:
    return tokenizer_path(SENTENCE_PIECE_FILE)


@pytest.mark.parametrize("name", [SENTENCE_PIECE_FILE, BYTE_PAIR_FILE])
def test_segmenting_each_word_once_matches_full_text_encoding(
    spark, like_a_cluster, name
):
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *generate_fuzz_texts(5000),
        *(generate_text(n % 40, 300) for n in range(200)),
    ]
    path = tokenizer_path(name)
    if name == SENTENCE_PIECE_FILE:
        segmenter = sentence_pieces.SentencePieceSegmenter(path)
        expected = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        segmenter, tokenizer = BytePairSegmenter(path), Tokenizer.from_file(path)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
    segmented_count = spark.sparkContext.accumulator(0)

    def count_and_segment(words):
        segmented_count.add(len(words))
        return segmenter.segment(words)

    def to_record_batch(doc_ids, ids, offsets):
        return pa.record_batch(
            {"doc_id": doc_ids, "ids": pa.ListArray.from_arrays(offsets, ids)}
        )

    docs_df = documents(spark, enumerate(texts)).repartition(4)
    segmenter_spy = SimpleNamespace(cut=segmenter.cut, segment=count_and_segment)
    encoded_df = word_join.map_encoded(
        docs_df, segmenter_spy, to_record_batch, "doc_id long, ids array<int>"
    )
    assert sorted(rows(encoded_df)) == list(enumerate(expected))
    assert segmented_count.value == len(
        segmenter.cut(pa.array(texts, pa.large_string())).values.unique()
    )


def test_sentencepiece_encode_and_decode_match_library(spark, model):
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x" * 50_000),
        (1, generate_text(0, 200_000)),
        (5, "a"),
    ]
    processor = SentencePieceProcessor(model_file=model, add_bos=True, add_eos=True)
    encodings = [(doc_id, processor.encode(text or "")) for doc_id, text in records]
    expected = [
        (doc_id, np.array(ids, ID_TYPE).tobytes(), processor.decode(ids))
        for doc_id, ids in encodings
    ]

    encoded_df = sentence_pieces.encode(
        documents(spark, records), model, with_decoded=True
    )
    assert_rows(encoded_df, expected)
    assert_rows(
        sentence_pieces.decode(encoded_df, model),
        [(doc_id, text) for doc_id, _, text in expected],
    )


def test_only_words_and_token_ids_are_shuffled(spark, model):
    plan = executed_plan(
        sentence_pieces.encode(documents(spark, [(1, "two words")]), model)
    )
    final_plan = plan.partition("Initial Plan")[0]
    assert (
        final_plan.count("Exchange hashpartitioning") == 2
        and "Broadcast" not in final_plan
    )


@pytest.mark.parametrize("max_bytes", [0, word_join.MAX_TABLE_BYTES])
def test_word_table_returns_same_ids_after_reset(model, max_bytes):
    segmenter = sentence_pieces.SentencePieceSegmenter(model)
    table = word_join.WordTable(segmenter, max_bytes)
    for text in ("one two one", "two three", "three", "four one"):
        words = segmenter.cut(pa.array([text], pa.large_string())).values
        assert table.ids_of(words).flatten().to_pylist() == segmenter.processor.encode(
            text
        )


def test_batch_without_words_preserves_documents(spark, model):
    bos_eos_ids = np.array([1, 2], ID_TYPE).tobytes()
    encoded_df = sentence_pieces.encode(
        documents(spark, [(1, None), (None, "")]), model
    )
    assert_rows(encoded_df, [(1, bos_eos_ids), (None, bos_eos_ids)])


def test_null_ids_decode_to_empty_string(spark, model):
    encoded_df = make_df(spark, "doc_id int, ids binary", [(1, None), (2, b"")])
    assert_rows(sentence_pieces.decode(encoded_df, model), [(1, ""), (2, "")])


def test_byte_pair_segmenter_rejects_normalizing_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairSegmenter(tokenizer_path("word_bpe_49k.json"))
