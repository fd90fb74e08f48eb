"""Tests for minimal perfect hashing, and for source divergence against a pure-Python reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paceline.llm.divergence import (
    compute_smoothed_probabilities,
    compute_source_divergence,
)
from paceline.llm.perfect_hash import PerfectHash, build_shard, hash_keys, assign_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows

COLUMNS = ["lang", "source", "part", "item", "value", "rank"]


def compute_expected_divergence(rows, top_terms):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        lowercased = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercased)
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_probs(lang, counts):
        vocabulary = [term for term, n in doc_freqs[lang].items() if n >= 3]
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    for (lang, source), counts in term_counts.items():
        counts_by_source = {
            other_source: other_counts
            for (other_lang, other_source), other_counts in term_counts.items()
            if other_lang == lang
        }
        p, baseline = compute_smoothed_probs(lang, counts), compute_smoothed_probs(
            lang, sum(counts_by_source.values(), Counter())
        )
        pairs = {
            other_source: sum(
                (p[t] - q) ** 2 // q
                for t, q in compute_smoothed_probs(lang, other_counts).items()
            )
            for other_source, other_counts in counts_by_source.items()
            if other_source != source
        }
        terms = {
            t: (p[t] - q) ** 2 // q
            for t, q in baseline.items()
            if counts[t] and p[t] > q
        }
        for part, scores, limit in (("pair", pairs, None), ("term", terms, top_terms)):
            ranked = sorted(
                scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )
            for rank, (item, value) in enumerate(ranked[:limit], 1):
                yield dict(zip(COLUMNS, (lang, source, part, item, value, rank)))


@settings(deadline=None, database=None)
@given(st.sets(st.text(max_size=4), min_size=1, max_size=300), st.integers(1, 9))
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(words, num_shards):
    keys = pa.array(sorted(words))
    shard_ids = assign_shards(hash_keys(keys), num_shards)
    built_shards = [
        (shard, *build_shard(keys.filter(shard_ids == shard)))
        for shard in set(shard_ids.tolist())
    ]
    rows = [
        {"shard": n, "pilots": pilots, "keys": shard_keys.to_pylist()}
        for n, pilots, shard_keys in built_shards
    ]
    perfect_hash = PerfectHash.join(pa.Table.from_pylist(rows), num_shards)

    assert sorted(perfect_hash.slots_of(keys)) == list(range(len(keys)))
    assert set(perfect_hash.slots_of(pa.array([f"{word}12345" for word in words]))) == {
        -1
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0])
def test_divergence_matches_reference_implementation(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("paceline.llm.term_counts.MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr("paceline.llm.term_counts.SHARD_TERMS", 100)
    rng = random.Random(0)
    texts = [
        generate_text(n, rng.randint(0, 80)).title().replace("a ", "a_1")
        for n in range(400)
    ]
    groups = [
        (lang, s)
        for lang in ("en", "", None)
        for s in ("hot",) * 4 + ("é", "z", "", None)
    ]
    rows = [
        (n % 7 or None, t, *rng.choice(groups))
        for n, t in enumerate(texts + EDGE_CASE_TEXTS * 6)
    ]
    rows += [rows[0]] * 3 + [
        (1, None, "en", "silent"),
        (2, "once", "xx", "a"),
        (3, "", "xx", "b"),
    ]
    rows += [(4, "alone", "yy", "a")] * 3
    docs = create_documents_df(spark, rows).withColumns(
        dict.fromkeys(["term", "shard"], F.lit(0))
    )

    divergence_df = compute_source_divergence(docs.repartition(3), top_terms=25)
    assert divergence_df.columns == COLUMNS
    assert_same_rows(divergence_df, list(compute_expected_divergence(rows, 25)))


def test_smoothed_probabilities_are_exact_for_counts_in_the_trillions():
    counts = np.array([[3 * 10**12, 0]])

    expected = [1 + 10**9 * (3 * 10**12 + 1) // (10**13 + 2), 1]
    assert compute_smoothed_probabilities(
        counts, np.array([[10**13]]), 2
    ).tolist() == [expected]


def test_empty_input_returns_no_rows(spark):
    assert compute_source_divergence(create_documents_df(spark, [])).count() == 0


def test_pilot_values_stay_small_across_key_sets():
    key_sets = (pa.array([f"{seed} {i}" for i in range(400)]) for seed in range(150))

    assert max(build_shard(keys)[0].max() for keys in key_sets) < 2000
