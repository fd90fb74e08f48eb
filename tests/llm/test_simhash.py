"""Test SimHash fingerprints and connected components against an all-pairs reference."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from paceline.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    create_df,
)
from tests.support import assert_same_rows, collect_records


def plain_fingerprint(text, size=4):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[k : k + size] for k in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_components_match_all_pairs_comparison(spark):
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS)
    for i in range(200):
        words = generate_text(i % 8, 150).split()
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = f"EDIT{i}"
        texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    roots = find_connected_components(fingerprints, edges)

    expected = [
        {
            "doc_id": n,
            "fingerprint": f"{fingerprints[n]:016x}",
            "component_id": root,
            "kept": n == root,
        }
        for n, root in roots.items()
    ]
    assert any(
        hamming_distance(fingerprints[n], fingerprints[root]) > 4
        for n, root in roots.items()
    )
    assert_same_rows(
        find_near_duplicates(create_documents_df(spark, enumerate(texts))), expected
    )


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(1, 1024), (4, 1024), (4, 12), (7, 3)]
)
def test_connectivity_is_preserved_with_skewed_buckets_and_arbitrary_bit_flips(
    spark, max_distance, cell_size
):
    rng = random.Random(2)

    def flip_bits(centre, num_bits, positions):
        return centre ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    centres = [rng.getrandbits(64) for _ in range(150)]
    near_threshold = [
        flip_bits(centre, max_distance + n % 2, range(64))
        for n, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_bits(centres[0], rng.randint(0, 9), range(30, 64)) for _ in range(400)
    ]
    fingerprints = {value - 2**63 for value in centres + near_threshold + dense_cluster}
    expected_edges = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= max_distance
    ]

    config = SimHashConfig(max_distance=max_distance, cell_size=cell_size)
    edges = link_fingerprints(
        create_df(spark, zip(fingerprints), "fingerprint long"), config
    ).collect()
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )
    assert len(edges) < 8 * len(fingerprints)


@pytest.mark.parametrize("size", [1, 4])
def test_fingerprint_includes_shingles_spanning_chunk_boundaries(monkeypatch, size):
    monkeypatch.setattr("paceline.llm.simhash._STRETCH_BYTES", 7)

    for text in (generate_text(seed, seed) for seed in range(30)):
        fingerprint = SimHashConfig(shingle_words=size).fingerprint(text.encode())
        assert fingerprint % 2**64 == plain_fingerprint(text, size)


def test_drop_near_duplicates_preserves_columns_and_distinguishes_null_id_rows(spark):
    rows = [
        (2, generate_text(1, 50)),
        (1, generate_text(1, 50)),
        (None, generate_text(1, 50)),
        (None, generate_text(2, 50)),
    ]
    docs = create_documents_df(spark, [*rows, (7, None), (8, "")])

    assert_same_rows(
        drop_near_duplicates(docs), [collect_records(docs)[i] for i in (1, 3, 4)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_identical_rows_are_kept_or_dropped_together(spark):
    docs = create_documents_df(
        spark, [(1, generate_text(1, 50)), (2, generate_text(1, 50))] * 2
    )

    assert [
        row["component_id"] for row in collect_records(find_near_duplicates(docs))
    ] == [1] * 4
    assert_same_rows(drop_near_duplicates(docs), docs.where("doc_id = 1"))
