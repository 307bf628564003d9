"""Tests for language identification, using three synthetic languages with overlapping alphabets."""

import numpy as np
import pyarrow as pa
import pytest

from tallymill.llm import language
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_rows, rows

ALPHABETS = {"aa": "abcdefgh", "bb": "cdefghij", "cc": "efghijкл"}


def generate_labeled_texts(seeds: range, n_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, n_words, alphabet), lang)
        for seed in seeds
        for lang, alphabet in ALPHABETS.items()
    ]


def predict_languages(model, records: list[tuple]) -> list[dict]:
    return model.predict(pa.array([text for _, text, _ in records]), 0.65).to_pylist()


@pytest.fixture(scope="module")
def model(spark):
    invalid_records = [(None, None, "dd"), (1, "123", "dd"), (2, "no label", None)]
    return language.fit(
        documents(spark, generate_labeled_texts(range(200), 40) + invalid_records)
    )


def test_identifies_held_out_texts(model):
    held_out = generate_labeled_texts(range(1000, 1100), 20)
    assert model.languages == tuple(ALPHABETS)
    predictions = [
        (row["lang_pred"], row["rejected"])
        for row in predict_languages(model, held_out)
    ]
    assert predictions == [(lang, False) for _, _, lang in held_out]


def test_single_word_scores_are_calibrated(model):
    records = generate_labeled_texts(range(1000, 3000), 1)
    predictions = predict_languages(model, records)
    correct = np.array(
        [row["lang_pred"] == lang for row, (_, _, lang) in zip(predictions, records)]
    )
    scores, rejected = (
        np.array([row[field] for row in predictions]) for field in ("score", "rejected")
    )
    assert abs(scores.mean() - correct.mean()) < 0.05
    assert correct[rejected].mean() < 0.65 < correct[~rejected].mean()


def test_only_texts_without_letters_are_undetermined(spark, model):
    texts = [*EDGE_CASE_TEXTS, "12 + ½ = ²", "άγνωστη γραφή παντού"]
    predictions = sorted(
        rows(language.identify_language(documents(spark, enumerate(texts)), model))
    )
    for text, (_, lang, score, rejected) in zip(texts, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in ALPHABETS
            if has_letter
            else (lang, score, rejected) == ("und", 0, True)
        )
    assert predictions[-1][3], "a script that was never seen is rejected"


def test_prediction_uses_full_text_of_long_documents(model):
    text = f"{generate_text(0, 20_000, ALPHABETS['aa'])} {generate_text(0, 200_000, ALPHABETS['cc'])}"
    assert predict_languages(model, [(0, text, None)])[0]["lang_pred"] == "cc"


def test_drop_unidentified_keeps_identified_rows_unchanged(spark, model):
    identifiable = [(None, generate_text(0, 30, ALPHABETS["aa"]), None)] * 2
    filtered_df = language.drop_unidentified(
        documents(spark, [*identifiable, (1, None), (2, "...")]), model
    )
    assert_rows(filtered_df, rows(documents(spark, identifiable)))


def test_fit_supports_more_languages_than_dimensions(spark):
    low_dim_config = language.TrainingConfig(max_examples=90, dimensions=3, steps=500)
    model = language.fit(
        documents(spark, generate_labeled_texts(range(200), 40)), low_dim_config
    )
    predictions = predict_languages(model, generate_labeled_texts(range(999, 1000), 50))
    assert [row["lang_pred"] for row in predictions] == list(ALPHABETS)


def test_untrained_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, "no label"), (2, "404")])
    expected = [(1, "und", 0.0, False), (2, "und", 0.0, True)]
    assert_rows(language.identify_language(docs, language.fit(docs)), expected)
