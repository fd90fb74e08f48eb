"""Test lattice likelihoods and word counts against brute-force enumeration and counting."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paceline.llm.lattice import Lattice, Vocabulary
from paceline.llm.lm_scoring import ScoringConfig, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    get_vocabulary_path,
)
from tests.support import collect_column, collect_records

PIECES = "▁ ▁ka ▁lo a ka lo mi kalo ren en tus ▁ba shi ä aa aaa".split()
VOCABULARY = Vocabulary.from_scores(
    {piece: -1 - n / 3 for n, piece in enumerate(PIECES)}
)
PIECE_PROBABILITIES = dict(zip(VOCABULARY.pieces, np.exp(VOCABULARY.log_probs)))
WORDS = ["kalomi", "", "aaaaaaa", "ären😀", "a", "batusren"]


def enumerate_segmentations(text):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in PIECE_PROBABILITIES:
            yield from (
                [text[:end], *rest] for rest in enumerate_segmentations(text[end:])
            )


def score_segmentations(word):
    segmentations = enumerate_segmentations(b" " + word) if word else [[b""]]
    return [
        (pieces, math.prod(map(PIECE_PROBABILITIES.get, pieces)))
        for pieces in segmentations
    ]


def compute_marginal_probability(word):
    return sum(probability for _, probability in score_segmentations(word))


def test_forward_algorithm_sums_over_all_segmentations():
    actual = Lattice(pa.array(["skipped", *WORDS])[1:], VOCABULARY).log_likelihoods()

    assert actual == pytest.approx(
        [math.log(compute_marginal_probability(word.encode())) for word in WORDS]
    )


def test_expected_piece_counts_are_weighted_over_all_segmentations():
    expected = Counter()
    for frequency, word in enumerate(WORDS, start=1):
        for pieces, probability in score_segmentations(word.encode()):
            for piece in pieces:
                expected[piece] += (
                    frequency
                    * probability
                    / compute_marginal_probability(word.encode())
                )

    actual = Lattice(pa.array(WORDS), VOCABULARY).expected_uses(
        np.arange(len(WORDS)) + 1
    )
    assert actual == pytest.approx([expected[piece] for piece in VOCABULARY.pieces])


def test_very_long_word_does_not_underflow():
    (actual,) = Lattice(pa.array(["z" * 70_000]), VOCABULARY).log_likelihoods()

    space_log_prob = math.log(PIECE_PROBABILITIES[b" "])
    letter_log_prob = math.log(PIECE_PROBABILITIES[b"z"])
    assert actual == pytest.approx(space_log_prob + 70_000 * letter_log_prob)


def test_sentencepiece_ranks_are_converted_to_probabilities():
    vocabulary = Vocabulary.from_sentencepiece(
        get_vocabulary_path("piece_bpe_32k.model")
    )

    probabilities = dict(zip(vocabulary.pieces, np.exp(vocabulary.log_probs)))
    assert sum(probabilities.values()) == pytest.approx(1)
    assert (
        probabilities[b" the"]
        > probabilities[b" therefore"]
        > probabilities[b"\xff"]
        > 0
    )


@pytest.mark.parametrize("common_words", [0, 20, 10_000])
def test_scores_match_brute_force_regardless_of_broadcast_size(spark, common_words):
    texts = [generate_text(n, n) for n in range(30)] + EDGE_CASE_TEXTS
    rows = [*enumerate(texts), (None, "Ka lo"), (2, "ka"), (2, "ka")]
    tokens = [[*(text or "").encode().lower().split(), b""] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 3 == 1 for doc_id, _ in rows]
    counts = Counter(
        word
        for words, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for word in words
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            -1 if doc_id is None else doc_id,
            is_held_out,
            len(words),
            sum(word in counts for word in words),
            counts.total(),
            sum(math.log10((counts[word] + 0.5) / smoothed_total) for word in words),
            sum(
                frequency * math.log10(compute_marginal_probability(word))
                for word, frequency in Counter(words).items()
            ),
        )
        for (doc_id, _), words, is_held_out in zip(rows, tokens, held_out)
    ]

    config = ScoringConfig(iterations=0, common_words=common_words)
    scored_df = score_documents(
        create_documents_df(spark, rows), VOCABULARY, F.col("doc_id") % 3 == 1, config
    )
    assert np.allclose(
        sorted(scored_df.fillna(-1).collect()), sorted(expected), rtol=1e-10
    )


def test_adaptation_increases_likelihood_without_leaking_held_out_texts(spark):
    training_rows = [(n, generate_text(n, 40)) for n in range(1, 40)]

    def compute_scores(held_out_text, iterations):
        docs = create_documents_df(spark, [(0, held_out_text), *training_rows])
        scored_df = score_documents(
            docs, VOCABULARY, F.col("doc_id") == 0, ScoringConfig(iterations)
        )
        return collect_column(scored_df, "score", "doc_id")

    adapted_scores = compute_scores(generate_text(0, 40), iterations=2)
    baseline_score = sum(
        math.log10(compute_marginal_probability(word))
        for word in [*generate_text(0, 40).encode().split(), b""]
    )
    assert baseline_score < adapted_scores[0] < 0
    assert compute_scores("something else entirely", iterations=2)[1:] == pytest.approx(
        adapted_scores[1:]
    )


def test_scoring_handles_empty_input_and_empty_training_set(spark):
    docs = create_documents_df(spark, [(1, None)])

    assert score_documents(docs.limit(0), VOCABULARY).count() == 0
    (row,) = collect_records(score_documents(docs, VOCABULARY, F.lit(True)))
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0.0)
    assert row["score"] == pytest.approx(math.log10(PIECE_PROBABILITIES[b""]))
