"""Language identification by error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and one logistic classifier over hashed byte n-grams predicts
each bit. Decoding selects the language whose codeword has the lowest loss, weighting each bit's
loss by its classifier's accuracy on that language (Escalera, Pujol and Radeva, 2010).
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.llm.frames import balanced_sample
from paceline.llm.workers import Batches, split_batches_by_size, map_batches

UNDETERMINED = "und"

_HASH_BITS = 16
_LONGEST_GRAM = 4
_STRETCH_BYTES = 2**20
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_NOT_LETTERS = bytes(set(range(128)) - set(string.ascii_letters.encode()))
_TO_SPACES = bytes.maketrans(_NOT_LETTERS, b" " * len(_NOT_LETTERS))

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings for the language identification model.

    Attributes:
        max_documents: Maximum number of labelled documents, split evenly across languages.
        passage_words: Passage lengths in words. Each document contributes its full text plus one
            passage of each length, so that the classifiers are also trained on short texts.
        epochs: Number of stochastic gradient descent passes.
    """

    max_documents: int = 2_000
    passage_words: tuple[int, ...] = (1, 2, 3, 5, 8, 20)
    epochs: int = 3


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: +1/-1 codewords, per-bit classifiers and per-language bit weights."""

    languages: tuple[str, ...]
    codewords: np.ndarray
    classifiers: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the bit classifiers' margins into a probability for each language."""
        losses = (self.reliability * np.logaddexp(0, -self.codewords * margins)).sum(
            axis=1
        )
        likelihoods = np.exp(losses.min() - losses)
        return likelihoods / likelihoods.sum()

    def predict(self, text: str | None, min_lead: float) -> tuple[str, float, bool]:
        """Return the top language, its probability, and whether its lead is below ``min_lead``."""
        if not self.languages or not _has_letter(text):
            return UNDETERMINED, 0.0, True
        buckets, values = _extract_features(text)
        probs = self.decode(values @ self.classifiers.take(buckets, axis=0))
        second, best = np.sort(np.append(probs, 0))[-2:]
        return (
            self.languages[probs.argmax()],
            float(best),
            bool(best - second < min_lead),
        )


def build_codebook(num_languages: int) -> np.ndarray:
    """Build codewords with a pairwise Hamming distance of more than half their length.

    Uses an exhaustive code for up to six languages, and rows of a Hadamard matrix otherwise.
    """
    rows = np.arange(num_languages)[:, None]
    if num_languages <= 6:
        bits = (np.arange(1, 2 ** max(num_languages - 1, 0)) >> rows) & 1
    else:
        bits = (
            np.bitwise_count(np.arange(1, 2 ** (num_languages - 1).bit_length()) & rows)
            & 1
        )
    return 1 - 2 * bits.astype(np.float32)


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns of ``docs``.

    Rows with no language label or no letters are ignored, and duplicate rows count once. A model
    trained on no languages always predicts ``und``.
    """

    def featurize_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _STRETCH_BYTES):
            rows = [
                (row["lang"], *_extract_features(passage))
                for row in batch.to_pylist()
                for passage in _iter_passages(row["text"] or "", config.passage_words)
                if _has_letter(passage)
            ]
            if rows:
                columns = list(map(pa.array, zip(*rows)))
                yield pa.record_batch(columns, ["lang", "buckets", "values"])

    sample = balanced_sample(docs.select("lang", "text"), "lang", config.max_documents)
    table = map_batches(
        sample,
        featurize_batches,
        "lang string, buckets array<int>, values array<float>",
    )
    table = table.toArrow()
    languages, targets = np.unique(table["lang"].to_numpy(), return_inverse=True)
    rows = zip(table["buckets"], table["values"])
    features = [
        (buckets.values.to_numpy(), values.values.to_numpy())
        for buckets, values in rows
    ]

    codewords = build_codebook(len(languages))
    classifiers = np.zeros((2**_HASH_BITS, codewords.shape[1]), np.float32)
    # Measure bit accuracy before each update, so it is not inflated by the example just fitted.
    correct_counts = np.ones_like(codewords)
    sorted_indices = np.tile(np.argsort(targets, kind="stable"), config.epochs)
    order = np.random.default_rng(0).permutation(sorted_indices)
    for index, learning_rate in zip(
        order, np.linspace(4, 0, len(order), dtype=np.float32)
    ):
        (buckets, values), bits = features[index], codewords[targets[index]]
        weights = classifiers.take(buckets, axis=0)
        signed_margins = bits * (values @ weights)
        correct_counts[targets[index]] += signed_margins > 0
        step = learning_rate * bits * (1 - np.tanh(signed_margins / 2)) / 2
        classifiers[buckets] = weights + np.outer(values, step)
    reliability = (
        correct_counts
        * correct_counts.shape[1]
        / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(tuple(languages), codewords, classifiers, reliability)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Predict the language of each input row.

    Returns ``doc_id``, ``lang_pred``, ``score`` (its probability) and ``ambiguous``. Predictions
    depend only on the full text, so null and duplicate ids are safe. Null texts and texts with no
    letters return ``und`` with score 0 and are flagged as ambiguous. Ties resolve to the language
    that sorts first. Empty input returns an empty DataFrame.
    """

    def predict_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _STRETCH_BYTES):
            predictions = [
                model.predict(text, min_lead) for text in batch["text"].to_pylist()
            ]
            columns = [batch["doc_id"], *map(pa.array, zip(*predictions))]
            yield pa.record_batch(
                columns, ["doc_id", "lang_pred", "score", "ambiguous"]
            )

    texts = docs.selectExpr("CAST(doc_id AS LONG)", "text")
    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return map_batches(texts, predict_batches, schema)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _iter_passages(text: str, lengths: tuple[int, ...]) -> Iterator[str]:
    """Yield the full text, then passages with the given word counts at evenly spaced offsets."""
    yield text
    words = text.split()
    for index, length in enumerate(lengths):
        if length < len(words):
            start = (len(words) - length) * index // len(lengths)
            yield " ".join(words[start : start + length])


def _extract_features(text: str) -> Features:
    """Return the byte n-gram hash buckets and the square roots of their relative frequencies."""
    words = text.lower().encode().translate(_TO_SPACES).split()
    text_bytes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    counts = 0
    for start in range(0, len(text_bytes), _STRETCH_BYTES):
        chunk = text_bytes[start : start + _STRETCH_BYTES + _LONGEST_GRAM - 1].astype(
            np.uint32
        )
        ngrams = [chunk]
        for length in range(1, _LONGEST_GRAM):
            ngrams.append(ngrams[-1][:-1] << 8 | chunk[length:])
        chunk_ngrams = np.concatenate([codes[:_STRETCH_BYTES] for codes in ngrams])
        counts += np.bincount(
            chunk_ngrams * _GOLDEN_RATIO >> 32 - _HASH_BITS, minlength=2**_HASH_BITS
        )
    buckets = np.flatnonzero(counts > 0)
    bucket_counts = counts[buckets]
    return buckets.astype(np.int32), np.sqrt(
        bucket_counts / bucket_counts.sum(), dtype=np.float32
    )
