"""Test error-correcting output codes and held-out accuracy on synthetic languages."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from paceline.llm import language_id
from paceline.llm.frames import balanced_sample
from paceline.llm.language_id import (
    LanguageModel,
    build_codebook,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import create_documents_df, generate_text
from tests.support import collect_column, collect_records

ALL_SYLLABLES = [
    consonant + vowel for consonant in "bdgklmnprstvжш" for vowel in "aeiouäé"
]
LANGUAGES = {
    f"l{seed}": random.Random(seed).sample(ALL_SYLLABLES, 20) for seed in range(9)
}


def create_corpus_df(spark, doc_ids):
    rows = ((n, f"l{n % 9}") for n in doc_ids)
    return create_documents_df(
        spark,
        ((n, generate_text(n, 8 + n % 40, LANGUAGES[lang]), lang) for n, lang in rows),
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases_df = create_documents_df(
        spark, [(1, None, "none"), (2, "123", "digits"), (3, "unlabelled", None)]
    )
    return train_language_model(
        create_corpus_df(spark, range(450)).union(edge_cases_df)
    )


def test_predicts_language_of_held_out_texts(spark, model):
    predictions = collect_records(
        identify_languages(create_corpus_df(spark, range(1000, 1300)), model)
    )

    assert model.languages == tuple(LANGUAGES)
    assert (
        np.mean([row["lang_pred"] == f"l{row['doc_id'] % 9}" for row in predictions])
        >= 0.99
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    mostly_l2 = (
        generate_text(0, 3_000, LANGUAGES["l1"])
        + " "
        + generate_text(0, 250_000, LANGUAGES["l2"])
    )
    docs = create_documents_df(
        spark, [(None, None), (1, ""), (1, "12 ?! ²"), (1, mostly_l2)]
    )

    predictions = [row[1:] for row in identify_languages(docs, model).collect()]
    assert predictions == [("und", 0.0, True)] * 3 + [("l2", pytest.approx(1), False)]
    assert identify_languages(docs.limit(0), model).count() == 0


@pytest.mark.parametrize(("rows", "answer"), [([], "und"), ([(1, "word", "xx")], "xx")])
def test_model_predicts_with_fewer_than_two_languages(spark, rows, answer):
    model = train_language_model(create_documents_df(spark, rows))

    predictions_df = identify_languages(create_documents_df(spark, [(1, "any")]), model)
    assert collect_column(predictions_df, "lang_pred") == [answer]


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 7, 20])
def test_codewords_differ_in_over_half_their_bits(languages):
    assert all(
        np.mean(left != right) > 0.5
        for left, right in combinations(build_codebook(languages), 2)
    )


def test_decoding_corrects_single_bit_errors_and_downweights_unreliable_bits():
    codewords = build_codebook(4)
    model = LanguageModel(
        tuple("abcd"), codewords, np.zeros(0), np.ones_like(codewords)
    )
    for error_mask in np.eye(7):
        assert model.decode(3 * codewords[2] * (1 - 2 * error_mask)).argmax() == 2

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    tied_margins = 3 * codewords[0]
    tied_margins[differing_bits[:2]] *= -1
    assert model.decode(tied_margins)[0] == pytest.approx(model.decode(tied_margins)[1])
    model.reliability[1, differing_bits[2:]] = 0.5
    assert model.decode(tied_margins).argmax() == 1


def test_tie_is_ambiguous_and_resolves_to_first_language():
    zero_weight_model = LanguageModel(
        ("a", "b"), build_codebook(2), np.zeros((2**16, 1)), np.ones((2, 1))
    )

    assert zero_weight_model.predict("text", min_lead=0.1) == ("a", 0.5, True)


def test_ngrams_spanning_chunk_boundaries_are_counted_once(model, monkeypatch):
    expected = model.predict("bado жa", min_lead=0.5)
    monkeypatch.setattr(language_id, "_STRETCH_BYTES", 2)

    assert model.predict("bado жa", min_lead=0.5) == expected


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE WHEN id < 3 THEN 0 WHEN id > 9 THEN 1 END AS k"
    )

    sample = collect_records(balanced_sample(df, "k", 40), "id")
    assert [row["k"] for row in sample] == [0] * 3 + [1] * 20
    assert collect_records(balanced_sample(df.repartition(7), "k", 40), "id") == sample


def compute_expected_probabilities(model, text):
    """Return reference (probability, language) pairs from n-gram counts, most likely first."""
    normalized = b" %b " % b" ".join(
        re.findall(rb"[a-z\x80-\xff]+", text.lower().encode())
    )
    ngrams = [
        normalized[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalized) - n + 1)
    ]
    counts = Counter(
        int.from_bytes(ngram) * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
    )
    margins = sum(
        math.sqrt(n / len(ngrams)) * model.classifiers[bucket]
        for bucket, n in counts.items()
    )
    likelihoods = [
        math.prod(
            (1 + math.exp(-bit * margin)) ** -weight
            for bit, margin, weight in zip(bits, margins, weights)
        )
        for bits, weights in zip(model.codewords, model.reliability)
    ]
    return sorted(
        (
            (likelihood / sum(likelihoods), lang)
            for likelihood, lang in zip(likelihoods, model.languages)
        ),
        reverse=True,
    )


def test_predictions_match_reference_implementation(spark, model):
    texts = [
        generate_text(n, 1 + n % 6, ALL_SYLLABLES).title().replace("a ", "a, 1")
        for n in range(80)
    ]

    predictions = collect_records(
        identify_languages(create_documents_df(spark, enumerate(texts)), model),
        "doc_id",
    )
    for row, text in zip(predictions, texts, strict=True):
        (top_prob, lang), (second_prob, _), *_ = compute_expected_probabilities(
            model, text
        )
        assert (row["lang_pred"], row["ambiguous"]) == (
            lang,
            top_prob - second_prob < 0.5,
        )
        assert row["score"] == pytest.approx(top_prob, abs=1e-4)


def test_training_deduplicates_identical_rows(spark):
    baseline_model, duplicates_model = (
        train_language_model(create_corpus_df(spark, [0, 1] * copies))
        for copies in (1, 2)
    )

    assert (baseline_model.classifiers == duplicates_model.classifiers).all()
