"""Tests for the ordinal toxicity model on held-out texts. All toxic terms are synthetic."""

import random
import re

import numpy as np
import pytest

from paceline.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    _SparseFeatureMatrix,
    drop_toxic,
    score_toxicity,
    train_on_flags,
    train_on_grades,
)
from paceline.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
)
from tests.support import assert_same_rows, collect_column, collect_records

TERM_SEVERITY = {"zorp": 1, "quux": 1, "blergh": 2, "xyzzy": 3}
MODEL = ToxicityModel(
    {"zorp": 2.0, "xyzzy": 5.0}, grades=(0, 1, 3), thresholds=(1.0, 6.0)
)


def test_learns_grades_with_shared_weights_and_ascending_thresholds(spark):
    rng = random.Random(0)
    toxic_terms = [
        rng.sample(sorted(TERM_SEVERITY), rng.choice([0, 0, 0, 1, 1, 2]))
        for _ in range(1500)
    ]
    grades = [min(sum(map(TERM_SEVERITY.get, words)), 3) for words in toxic_terms]
    docs_df = create_documents_df(
        spark,
        ((n, " ".join([generate_text(n, 25), *w])) for n, w in enumerate(toxic_terms)),
    )

    model = train_on_grades(
        docs_df, create_df(spark, enumerate(grades[:1200]), "doc_id long, grade long")
    )
    held_out = collect_records(
        score_toxicity(docs_df.where("doc_id >= 1200"), model), "doc_id"
    )
    assert model.grades == (0, 1, 2, 3)
    assert list(model.thresholds) == sorted(model.thresholds)
    assert model.weights["zorp"] < model.weights["blergh"] < model.weights["xyzzy"]
    assert [row["grade"] for row in held_out] == grades[1200:]
    assert (
        np.abs(np.subtract([row["severity"] for row in held_out], grades[1200:])).mean()
        < 0.05
    )


def test_training_on_flags_infers_grades_and_is_robust_to_padding(spark):
    rng = random.Random(1)
    insults = [f"zorp{letter}" for letter in "abcdefgh"]
    toxic_terms = [
        rng.sample(insults, rng.randint(1, 7) * (n % 4 == 0)) for n in range(800)
    ]
    docs_df = create_documents_df(
        spark,
        ((n, " ".join([generate_text(n, 40), *w])) for n, w in enumerate(toxic_terms)),
    )
    flags = [(n, int(bool(words))) for n, words in enumerate(toxic_terms)]
    flags += [(0, None), (None, 1), (-1, 1)]
    labels_df = create_df(spark, flags, "doc_id long, toxic long")
    padding = generate_text(-1, 20_000)
    mild_text = "ZORPA, zorpb!"
    texts = [
        f"{padding} {mild_text}",
        padding,
        mild_text,
        " ".join(insults),
        *EDGE_CASE_TEXTS,
    ]

    model = train_on_flags(docs_df, labels_df, TrainingConfig(max_examples=600))
    padded_row, *other_rows = collect_records(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model), "doc_id"
    )
    assert padded_row["toxic"]
    assert [row["grade"] for row in other_rows] == [0, 1, 3] + [0] * len(
        EDGE_CASE_TEXTS
    )


def test_detects_rare_terms_without_their_cooccurring_frequent_term(spark):
    rng = random.Random(2)
    rare_terms = [f"quux{letter}" for letter in "abcdef"]
    toxic_terms = [
        ["zorp", *rng.sample(rare_terms, 4)] * (n % 4 == 0) for n in range(400)
    ]
    docs_df = create_documents_df(
        spark,
        ((n, " ".join([generate_text(n, 25), *w])) for n, w in enumerate(toxic_terms)),
    )
    grades = ((n, int(bool(words))) for n, words in enumerate(toxic_terms))

    model = train_on_grades(
        docs_df, create_df(spark, grades, "doc_id long, grade long")
    )
    unseen_df = create_documents_df(
        spark, enumerate([" ".join(rare_terms), generate_text(-1, 2000)])
    )
    assert collect_column(score_toxicity(unseen_df, model), "toxic", "doc_id") == [
        True,
        False,
    ]


def test_detects_toxic_terms_with_unseen_suffixes(spark):
    rng = random.Random(3)
    inflections = [f"blergh{suffix}" for suffix in "s ed er ers ing y ish ly".split()]
    toxic_terms = [rng.sample(inflections, 2) * (n % 4 == 0) for n in range(400)]
    # Toxic texts are longer here, which must not cause neutral words to receive weights.
    texts = (
        " ".join([generate_text(n, 200 if words else 20), *words])
        for n, words in enumerate(toxic_terms)
    )
    grades_df = create_df(
        spark, enumerate(map(len, toxic_terms)), "doc_id long, grade long"
    )

    model = train_on_grades(create_documents_df(spark, enumerate(texts)), grades_df)
    unseen_df = create_documents_df(
        spark,
        enumerate(["Blerghest blerghness", generate_text(-1, 2000), "bler bleak"]),
    )
    assert collect_column(score_toxicity(unseen_df, model), "toxic", "doc_id") == [
        True,
        False,
        False,
    ]
    assert all(feature.startswith("bler") for feature in model.weights)


def test_stem_weight_applies_per_distinct_word_with_short_suffix(spark):
    model = ToxicityModel({"zörp-": 1.0, "zörps": 10.0, "ugh": 100.0})
    docs_df = create_documents_df(
        spark, enumerate(["zörp", "zörps zörps", "zörpiest zörpy", "zörpiness ugh"])
    )

    evidence_df = docs_df.select(
        "doc_id", model.evidence(docs_df.text).alias("evidence")
    )
    assert collect_column(evidence_df, "evidence", "doc_id") == [0, 11, 2, 100]


def test_severity_is_expected_grade_and_repeated_words_count_once(spark):
    (row,) = collect_records(
        score_toxicity(create_documents_df(spark, [(1, "Zorp zorp")]), MODEL)
    )

    p_above_0, p_above_1 = 1 / (1 + np.exp([1.0 - 2.0, 6.0 - 2.0]))
    assert (row["toxic"], row["grade"]) == (True, 1)
    assert (row["p_toxic"], row["severity"]) == pytest.approx(
        (p_above_0, p_above_0 + 2 * p_above_1)
    )


def test_drop_toxic_respects_reject_grade_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark, [(1, "zorp xyzzy"), (1, "zorp"), (None, None), (None, None)]
    )

    assert_same_rows(drop_toxic(docs_df, MODEL), docs_df.where("text IS NULL"))
    assert drop_toxic(docs_df, MODEL, reject_grade=2).count() == 3


@pytest.mark.parametrize("flags", [[], [(1, 1)]])
def test_severity_is_zero_with_fewer_than_two_grades(spark, flags):
    docs_df = create_documents_df(spark, [(1, "zorp")])

    model = train_on_flags(docs_df, create_df(spark, flags, "doc_id long, toxic long"))
    assert collect_column(score_toxicity(docs_df, model), "severity") == [0.0]
    assert score_toxicity(docs_df.limit(0), model).count() == 0


def test_conflicting_labels_resolve_to_highest_grade(spark):
    docs_df = create_documents_df(
        spark, ((n, "zorp" if n % 4 == 0 else "calm") for n in range(200))
    )
    grades = [(n, 0) for n in range(200)] + [(n, 2) for n in range(0, 200, 4)]

    model = train_on_grades(
        docs_df, create_df(spark, grades, "doc_id long, grade long")
    )
    assert (model.grades, list(model.weights)) == ((0, 2), ["zorp"])


def test_evidence_matches_brute_force_window_scan(spark):
    rng = random.Random(4)
    words = ["zorp", "zorps", "zorpiest", "quux", "ugh", *["calm"] * 12]
    model = ToxicityModel(
        {"zorp-": 1.5, "zorps": 2.0, "quux": 0.25, "ugh": 4.0}, window_words=6
    )
    texts = [", ".join(rng.choices(words, k=length)).title() for length in range(60)]

    def compute_max_evidence(tokens):
        windows = (
            set(tokens[start : start + 6]) for start in range(0, len(tokens) + 1, 3)
        )
        return max(
            sum(model.weights.get(f, 0) for w in window for f in extract_features(w))
            for window in windows
        )

    def extract_features(word):
        return [
            word,
            *(
                word[:-suffix_len] + "-"
                for suffix_len in range(1, 5)
                if len(word) - suffix_len >= 4
            ),
        ]

    docs_df = create_documents_df(spark, enumerate(texts))
    actual = collect_column(
        docs_df.select("doc_id", model.evidence(docs_df.text).alias("e")), "e", "doc_id"
    )
    assert actual == [
        compute_max_evidence(re.findall(r"\w+", text.lower())) for text in texts
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(5)
    features = rng.random((40, 5)) < 0.4
    grades = np.arange(40) % 4
    examples = _SparseFeatureMatrix(
        list("abcde"), np.ones(5), *np.nonzero(features), grades
    )
    point = rng.uniform(0.2, 2, 3 + 5)

    def compute_loss(params):
        thresholds = np.array([-np.inf, *np.cumsum(params[:3]), np.inf])
        evidence = features @ params[3:]
        upper, lower = (
            1 / (1 + np.exp(evidence - thresholds[grades + offset]))
            for offset in (1, 0)
        )
        return -np.log(upper - lower).sum()

    numeric_grad = [
        (compute_loss(point + step) - compute_loss(point - step)) / 2e-6
        for step in 1e-6 * np.eye(8)
    ]
    analytic_grad = examples._gradient(np.cumsum(point[:3]), point[3:], grades)
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-5)


def test_concatenated_texts_are_flagged_only_if_one_is_toxic(spark, medium_tables):
    docs_df, labels_df = (
        read_table(spark, medium_tables, name) for name in ("documents", "labels")
    )
    model = train_on_flags(docs_df, labels_df)
    rng = random.Random(6)
    scored = collect_records(
        docs_df.join(score_toxicity(docs_df, model), "doc_id"), "p_toxic", "doc_id"
    )
    flags = dict(labels_df.select("doc_id", "toxic").collect())
    clean_texts = [
        row["text"]
        for row in scored
        if flags.get(row["doc_id"]) == 0 and not row["toxic"]
    ]
    concatenated = [
        " ".join(" ".join(rng.sample(clean_texts, 200)).split()[:20_000])
        for _ in range(30)
    ]
    texts = [*concatenated, f"{concatenated[0]} {scored[-1]['text']} {concatenated[1]}"]

    predictions = collect_column(
        score_toxicity(create_documents_df(spark, enumerate(texts)), model),
        "toxic",
        "doc_id",
    )
    assert predictions == [False] * 30 + [True]
