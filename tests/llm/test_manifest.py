"""Test the manifest against a reference Merkle tree, and check that updates use path copying."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from paceline.llm.manifest import FIELDS, Manifest, build_manifest, verify_manifest
from paceline.llm.merkle_tree import Node
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df
from tests.support import assert_same_rows, configured, collect_records

OUTPUT_COLUMNS = [
    "doc_id",
    "leaf",
    "subroot",
    "root",
    "siblings",
    "folded_root",
    "verified",
]


def sha256_hex(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    values = [row[name] for name in FIELDS]
    return sha256_hex(
        "-" if v is None else f"{len(str(v).encode())}:{v}" for v in values
    )


def build_merkle_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(
            [sha256_hex(levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)]
        )
    return levels


def iter_siblings(levels, index):
    for level in levels[:-1]:
        group_start = index - index % 16
        yield level[group_start:index], level[index + 1 : group_start + 16]
        index //= 16


def compute_expected_verification(rows, edits_by_id):
    """Yield the expected ``verify_manifest`` output for ``rows``, given the edited rows by ID."""
    rows_by_source = defaultdict(list)
    for row in sorted(
        rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"], leaf_of(r))
    ):
        rows_by_source[row["source"]].append(row)
    sources = sorted(
        rows_by_source, key=lambda source: (source is not None, (source or "").encode())
    )
    subtrees = [
        build_merkle_levels([*map(leaf_of, rows_by_source[source])])
        for source in sources
    ]
    top_tree = build_merkle_levels([subtree[-1][0] for subtree in subtrees])
    for source_index, (source, subtree) in enumerate(zip(sources, subtrees)):
        for leaf_index, row in enumerate(rows_by_source[source]):
            path = [
                *iter_siblings(subtree, leaf_index),
                *iter_siblings(top_tree, source_index),
            ]
            digest = leaf_of(edits_by_id.get(row["doc_id"], row))
            for left, right in path:
                digest = sha256_hex([*left, digest, *right])
            proof = ["".join(left + right) for left, right in path]
            root = top_tree[-1][0]
            values = (
                row["doc_id"],
                leaf_of(row),
                subtree[-1][0],
                root,
                proof,
                digest,
                digest == root,
            )
            yield dict(zip(OUTPUT_COLUMNS, values))


def create_corpus_df(spark, rows):
    extra_columns = dict.fromkeys(
        ["tree", "block", "digest", "position", "edit"], F.lit("extra")
    )
    return create_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text"), **extra_columns}
    )


@pytest.mark.parametrize("block_levels", [1, 3])
def test_proofs_and_updated_roots_match_reference_merkle_tree(spark, block_levels):
    source_sizes = {None: 17, "": 1, "hot": 530, "é": 16, "😀": 256, "￿": 257}
    source_sizes |= {f"small {n}": 1 + n % 2 for n in range(11)}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (n * 37 % 1201 - 600, f"Text {n}", "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [(1000 + n, text, None, "hot") for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(None, "a", "en", "hot"), (None, "b", "en", "hot"), rows[40], rows[40]]
    docs = create_corpus_df(spark, rows).repartition(5)
    edited_df = docs.where("doc_id % 3 != 0").withColumn("text", F.lower("text"))

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_records(
            verify_manifest(build_manifest(docs, block_levels), edited_df)
        )
    expected = compute_expected_verification(
        collect_records(docs),
        {row["doc_id"]: row for row in collect_records(edited_df)},
    )
    assert_same_rows(
        [{name: row[name] for name in OUTPUT_COLUMNS} for row in actual], list(expected)
    )
    for row in actual:
        assert len(row["copied"]) == (
            0 if row["verified"] else len(row["siblings"]) + 1
        )


def test_leaf_update_copies_only_the_path_to_the_root():
    digests = [sha256_hex(str(n)) for n in range(300)]
    tree = Node.grow(digests, 3)

    def collect_node_ids(node):
        return {id(node)}.union(*map(collect_node_ids, node.children))

    updated_tree = tree.with_leaf(290, sha256_hex("new"))
    assert updated_tree == Node.grow(
        [*digests[:290], sha256_hex("new"), *digests[291:]], 3
    )
    assert tree == Node.grow(digests, 3)
    assert len(collect_node_ids(updated_tree) - collect_node_ids(tree)) == 4


def test_saved_single_row_manifest_uses_leaf_hash_as_root(spark, tmp_path):
    docs = create_corpus_df(spark, [(7, "", "en", None)])
    build_manifest(docs).write(str(tmp_path))
    manifest = Manifest.read(spark, str(tmp_path))

    assert manifest.root() == sha256_hex("1:7-2:en1:00:")
    assert verify_manifest(manifest, docs).first().verified
    assert (
        not verify_manifest(manifest, docs.withColumn("source", F.lit("")))
        .first()
        .verified
    )


def test_empty_manifest_has_no_root(spark):
    manifest = build_manifest(create_corpus_df(spark, []))

    assert manifest.root() is None
    assert (
        verify_manifest(manifest, create_corpus_df(spark, [(1, "unknown")])).count()
        == 0
    )
