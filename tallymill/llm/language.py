"""Language identification from hashed subwords (Joulin et al., "Bag of Tricks", 2017).

Each text is represented by the mean embedding of all its character n-grams, and a linear softmax
layer maps that mean to probabilities. The model is fitted on a bounded sample and has a fixed size,
so inference takes one scan and no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.batches import (
    lengths_to_offsets,
    sum_segments,
    split_words,
    iter_text_slices,
)

NGRAM_LENGTHS = (2, 3, 4)
UNDETERMINED = "und"

# A training example is EXAMPLE_RUNS runs of consecutive n-grams, sampled across its document.
EXAMPLE_RUNS = 16
RUN_NGRAMS = 16

# Examples are also truncated to these n-gram counts so the model is less confident on short texts.
EXAMPLE_LENGTHS = (8, 16, 32, 64, 128, 256)

PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    The sample has at most ``max_examples`` distinct texts (one kilobyte each), stratified evenly
    across the ``max_languages`` most frequent labels. One in five is held out for calibration.
    """

    max_examples: int = 10_000
    max_languages: int = 256
    bucket_bits: int = 18
    dimensions: int = 16
    steps: int = 1500
    batch_size: int = 32
    learning_rate: float = 1.0


def subword_buckets(text: str, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's hash bucket and word index (number of preceding spaces), in text order.

    N-grams are taken from runs of lowercased letters and may include the boundary at either end.
    """
    max_length = max(NGRAM_LENGTHS)
    code_points = np.frombuffer(
        f" {text.lower()}{' ' * max_length}".encode("utf-32-le"), np.uint32
    )
    letter_lookup = np.bincount(code_points).astype(bool)
    distinct_code_points = np.flatnonzero(letter_lookup)
    letter_lookup[distinct_code_points] = [
        chr(code_point).isalpha() for code_point in distinct_code_points
    ]
    is_letter = letter_lookup[code_points]
    symbols = code_points * is_letter

    num_positions = len(code_points) - max_length
    buckets = np.empty((num_positions, len(NGRAM_LENGTHS)), np.uint32)
    is_valid = np.empty(buckets.shape, bool)
    rolling_hash = symbols[:num_positions] + np.uint32(1)
    in_word = is_letter[:num_positions] | is_letter[1 : num_positions + 1]
    for length in range(2, max_length + 1):
        end_positions = slice(length - 1, num_positions + length - 1)
        rolling_hash = rolling_hash * np.uint32(0x01000193) + symbols[end_positions]
        if length in NGRAM_LENGTHS:
            column = NGRAM_LENGTHS.index(length)
            buckets[:, column] = (rolling_hash * np.uint32(0x9E3779B1)) >> np.uint32(
                32 - bucket_bits
            )
            is_valid[:, column] = in_word
        in_word = in_word & is_letter[end_positions]
    word_indices = (
        np.cumsum(code_points[:num_positions] == ord(" "), dtype=np.int32) - 1
    )
    return (
        buckets[is_valid],
        np.broadcast_to(word_indices[:, None], is_valid.shape)[is_valid],
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. Logits are scaled by ``sharpness * n / (n + doubt)`` for n n-grams."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    sharpness: float = 1.0
    doubt: float = 1.0

    def calibrated(self, logits: np.ndarray, ngram_counts: np.ndarray) -> np.ndarray:
        """Return calibrated language probabilities from each text's logits and n-gram count."""
        return _softmax(
            logits
            * (self.sharpness * ngram_counts / (ngram_counts + self.doubt))[:, None]
        )

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's logits and n-gram count, embedding each distinct word only once."""
        words, word_indices, text_offsets = split_words(texts)
        bucket_bits = len(self.embeddings).bit_length() - 1
        buckets, ngram_to_word = subword_buckets(
            " ".join(words.to_numpy(False)), bucket_bits
        )
        ngrams_per_word = np.bincount(ngram_to_word, minlength=len(words))
        word_offsets = lengths_to_offsets(ngrams_per_word)
        buckets, word_indices = buckets.astype(np.intp), word_indices.astype(np.intp)

        def sum_per_text(bucket_values: np.ndarray) -> np.ndarray:
            word_sums = sum_segments(
                np.ascontiguousarray(bucket_values)[buckets], word_offsets
            )
            return sum_segments(word_sums[word_indices], text_offsets)

        # The mean and the linear layer commute, so sum in whichever space has fewer dimensions.
        if len(self.languages) < len(self.weights):
            sums = np.column_stack(
                [sum_per_text(self.embeddings @ column) for column in self.weights.T]
            )
        else:
            sums = (
                np.column_stack([sum_per_text(column) for column in self.embeddings.T])
                @ self.weights
            )
        ngram_counts = sum_segments(ngrams_per_word[word_indices], text_offsets)
        return sums / np.maximum(ngram_counts, 1)[:, None], ngram_counts

    def predict(self, texts: pa.Array, min_score: float) -> pa.StructArray:
        """Return a ``PREDICTION_TYPE`` struct for each text."""
        logits, ngram_counts = self.logits(texts)
        label_indices = np.where(
            ngram_counts > 0, logits.argmax(axis=1), len(self.languages)
        )
        labels = np.array([*self.languages, UNDETERMINED], object)[label_indices]
        scores = np.where(
            labels == UNDETERMINED,
            0.0,
            self.calibrated(logits, ngram_counts).max(axis=1),
        )
        rejected = scores < min_score if self.weights.any() else ngram_counts == 0
        columns = [pa.array(labels, pa.string()), scores, rejected]
        return pa.StructArray.from_arrays(columns, fields=list(PREDICTION_TYPE))


def _sample_examples(labelled_docs: DataFrame, training: TrainingConfig) -> pa.Table:
    """Collect a bounded sample with ``lang``, sampled ``buckets`` and n-gram count (``ngrams``)."""
    label_counts = (
        labelled_docs.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    top_counts = dict(label_counts.limit(training.max_languages).collect())
    quota = training.max_examples / max(1, len(top_counts))
    fractions = F.map_from_arrays(
        F.lit(list(top_counts)).cast("array<string>"),
        F.lit([quota / count for count in top_counts.values()]).cast("array<double>"),
    )

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_slices(batches):
            samples, ngram_counts = [], []
            for text, seed in zip(batch["text"].to_pylist(), batch["seed"].to_pylist()):
                buckets, _ = subword_buckets(text, training.bucket_bits)
                starts = np.random.default_rng(seed).integers(
                    1 << 31, size=(EXAMPLE_RUNS, 1)
                )
                positions = (starts + np.arange(RUN_NGRAMS)).ravel()
                samples.append(
                    buckets[positions % len(buckets)] if len(buckets) else buckets
                )
                ngram_counts.append(len(buckets))
            yield (
                batch.drop_columns("text")
                .append_column(
                    "buckets", pa.array(map(np.ndarray.tobytes, samples), pa.binary())
                )
                .append_column("ngrams", pa.array(ngram_counts, pa.int64()))
            )

    # Sample by hash so that a text with many duplicates still counts as one example.
    seed = F.shiftrightunsigned(F.xxhash64("text", "lang"), 1)
    return (
        labelled_docs.withColumn("seed", seed)
        .withColumn("turn", F.col("seed") / 2.0**63 / fractions[F.col("lang")])
        .where(F.col("text").isNotNull() & (F.col("turn") < 1))
        .dropDuplicates(["seed"])
        .select("lang", "seed", "turn", "text")
        .mapInArrow(
            sample_ngrams,
            "lang string, seed long, turn double, buckets binary, ngrams long",
        )
        .where(F.col("ngrams") > 0)
        .orderBy("turn", "seed")
        .limit(training.max_examples)
        .toArrow()
    )


def _fit_sgd(
    buckets: np.ndarray,
    labels: np.ndarray,
    num_languages: int,
    training: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit embeddings and weights by stochastic gradient descent on the cross-entropy loss.

    Embeddings are initialised to zero so that unseen n-grams do not favour any language.
    """
    rng = np.random.default_rng(0)
    dim = training.dimensions
    embeddings = np.zeros((1 << training.bucket_bits, dim), np.float32)
    weights = rng.normal(0, dim**-0.5, (dim, num_languages)).astype(np.float32)
    for step in range(training.steps):
        learning_rate = training.learning_rate * (1 - step / training.steps)
        batch_indices = rng.integers(len(labels), size=training.batch_size)
        positions = rng.integers(buckets.shape[1]) + np.arange(
            rng.choice(EXAMPLE_LENGTHS)
        )
        batch_buckets = (
            buckets[batch_indices].take(positions, axis=1, mode="wrap").astype(np.intp)
        )
        hidden = embeddings[batch_buckets].mean(axis=1)
        error = _softmax(hidden @ weights)
        error[np.arange(len(batch_indices)), labels[batch_indices]] -= 1
        updates = np.repeat(
            error @ weights.T * (-learning_rate / len(positions)),
            len(positions),
            axis=0,
        )
        flat_indices = batch_buckets.reshape(-1, 1) * dim + np.arange(dim)
        np.add.at(embeddings.reshape(-1), flat_indices.ravel(), updates.ravel())
        weights -= learning_rate / len(batch_indices) * hidden.T @ error
    return embeddings, weights


def _calibrate(
    model: LanguageModel,
    buckets: np.ndarray,
    ngram_counts: np.ndarray,
    labels: np.ndarray,
) -> LanguageModel:
    """Grid-search the logit scaling that maximises holdout likelihood across all example lengths.

    Targets are smoothed as in Platt scaling to avoid overconfidence on a small, error-free holdout.
    """
    mean_embeddings = [
        model.embeddings[buckets[:, :length]].mean(axis=1) for length in EXAMPLE_LENGTHS
    ]
    logits = np.concatenate(mean_embeddings) @ model.weights
    lengths = np.concatenate(
        [np.minimum(ngram_counts, length) for length in EXAMPLE_LENGTHS]
    )
    targets = np.ones(logits.shape)
    targets[np.arange(len(logits)), np.tile(labels, len(EXAMPLE_LENGTHS))] += len(
        logits
    )

    def loss(candidate: LanguageModel) -> float:
        return -(targets * np.log(candidate.calibrated(logits, lengths) + 1e-300)).sum()

    grid = product(np.geomspace(0.25, 16, 13), np.geomspace(1, 256, 9))
    return min((replace(model, sharpness=s, doubt=d) for s, d in grid), key=loss)


def fit(docs: DataFrame, training: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, ignoring rows with no label or no letters.

    Duplicate texts count once. With no usable examples, the model predicts ``und`` for every text
    and rejects only texts with no letters.
    """
    examples = _sample_examples(
        docs.select("text", "lang").dropna(subset="lang"), training
    )
    if not len(examples):
        return LanguageModel(
            (UNDETERMINED,), np.zeros((2, 1), np.float32), np.zeros((1, 1))
        )
    languages, labels = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    buckets = np.stack(
        [np.frombuffer(row, np.uint32) for row in examples["buckets"].to_pylist()]
    )
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        is_holdout[np.flatnonzero(labels == label)[4::5]] = True

    params = _fit_sgd(
        buckets[~is_holdout], labels[~is_holdout], len(languages), training
    )
    model = LanguageModel(tuple(languages), *params)
    if not is_holdout.any():
        return model
    ngram_counts = examples["ngrams"].to_numpy()
    return _calibrate(
        model, buckets[is_holdout], ngram_counts[is_holdout], labels[is_holdout]
    )


def _prediction_column(
    docs: DataFrame, model: LanguageModel, min_score: float
) -> Column:
    broadcast_fields = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_fields.value)
        batches = iter_text_slices([pa.record_batch({"text": texts})])
        predictions = [
            local_model.predict(batch["text"], min_score) for batch in batches
        ]
        return pa.concat_arrays([pa.array([], PREDICTION_TYPE), *predictions])

    return predict("text")


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, the calibrated ``score`` and a ``rejected`` flag per row.

    Predictions use the full text and no other column. Rows scoring below ``min_score`` are rejected
    but still report the most likely language, with ties broken alphabetically. Null texts and texts
    with no letters get ``und`` with a score of 0. Null IDs and duplicate rows pass through.
    """
    predictions = docs.select(
        "doc_id", _prediction_column(docs, model, min_score).alias("prediction")
    )
    return predictions.select("doc_id", "prediction.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Drop the rows of ``docs`` that ``identify_language`` rejects, leaving the rest unchanged."""
    return docs.where(~_prediction_column(docs, model, min_score)["rejected"])
