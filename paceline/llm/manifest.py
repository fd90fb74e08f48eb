"""Merkle manifest for a corpus: a root hash over all rows and an inclusion proof for each row.

Each source has a 16-ary tree over its rows, ordered by ``doc_id``, and a top-level tree combines
the per-source subroots. To avoid loading a whole tree in one task, leaves are partitioned into
aligned blocks a few levels deep. The block roots are partitioned the same way, forming successive
tiers. Proofs are then propagated down the tiers using one row per block.

Each edited row creates a new tree version by path copying. Its ancestors, both within its block and
in higher tiers, are copied in that block's task, so versions are never shuffled to the root.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.llm.frames import save_table
from paceline.llm.merkle_tree import DIGEST_CHARS, FAN_OUT, Node, Proof, tree_height
from paceline.scale.joins import prepare_for_skew_join
from paceline.scale.ordered import SlicedRows, group_total, running_sum
from paceline.shipping import ship_package

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK_LEVELS = 3

_BLOCK_KEY_COLUMNS = ["tree", "block"]
_PROOF_SCHEMA = "subroot string, root string, siblings array<string>, slots array<int>"


@dataclass(frozen=True)
class Manifest:
    """Leaf digests and positions (``leaves``), and the proof for each block root (``blocks``)."""

    leaves: DataFrame
    blocks: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load a manifest that ``write`` saved to ``folder``."""
        return cls(
            *(spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "blocks"))
        )

    def write(self, folder: str) -> None:
        """Save the manifest as two Parquet tables in a new folder."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.blocks.write.parquet(f"{folder}/blocks")

    def root(self) -> str | None:
        """Return the Merkle root digest, or ``None`` if the manifest is empty."""
        return next((row.root for row in self.blocks.select("root").take(1)), None)

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return each leaf's proof and the tree version produced by editing only that leaf.

        The output columns are ``doc_id``, ``leaf``, ``subroot``, ``root``, the proof (``siblings``
        and ``slots``), and ``copied``, the path from the new leaf to the new root. All other nodes
        are shared with the manifest. ``copied`` is empty if the row is absent from ``edits`` or is
        unchanged. Edits are joined to leaves on ``doc_id``, and unmatched edits are ignored.
        Multiple edits for one id are deduplicated by keeping the lowest digest.
        """
        edits_by_id = edits.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        edits_by_id = prepare_for_skew_join(
            edits_by_id.agg(F.min(leaf_digest()).alias("edit")), "doc_id"
        )
        schema = f"doc_id long, leaf string, {_PROOF_SCHEMA}, copied array<string>"
        return _apply_per_block(
            self.leaves.join(edits_by_id, "doc_id", "left"),
            self.blocks,
            _iter_leaf_versions,
            schema,
        )


def build_manifest(docs: DataFrame, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Build the manifest for ``docs`` using blocks of ``16 ** block_levels`` leaves.

    Block size does not affect the digests. Every row becomes a leaf, including duplicates. Nulls
    hash differently from empty values. Null sources and ids sort first, and ties on id are broken
    by digest. Text of any length is hashed in full on the map side and is never shuffled. Columns
    outside ``FIELDS`` are ignored. Empty input produces a manifest with no leaves or root.
    """
    if block_levels < 1:
        raise ValueError("a block needs at least one level")
    tree_key = F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("tree")
    leaves = docs.select(
        tree_key, F.col("doc_id").cast("long"), leaf_digest().alias("digest")
    )
    lower_tiers, subroots = _build_tiers(
        _rank_nodes(leaves, "doc_id", "digest"), block_levels
    )
    sources = subroots.select(
        F.lit("").alias("tree"), "digest", F.struct(*_BLOCK_KEY_COLUMNS).alias("below")
    )
    sources = sources.withColumn("subroot", F.col("digest"))
    upper_tiers, root = _build_tiers(_rank_nodes(sources, "below"), block_levels)

    empty_proof_exprs = (
        "CAST(array() AS array<string>) AS siblings",
        "CAST(array() AS array<int>) AS slots",
    )
    proofs = root.selectExpr(
        *_BLOCK_KEY_COLUMNS,
        "string(NULL) AS subroot",
        "digest AS root",
        *empty_proof_exprs,
    )
    for tier in reversed([*lower_tiers[1:], *upper_tiers]):
        proofs = _apply_per_block(
            tier, proofs, _propagate_proofs, f"tree string, block long, {_PROOF_SCHEMA}"
        )
    return Manifest(lower_tiers[0], save_table(proofs, "manifest-blocks"))


def verify_manifest(manifest: Manifest, edits: DataFrame) -> DataFrame:
    """Return ``Manifest.versions`` with ``folded_root`` and ``verified`` columns added.

    ``folded_root`` is the new version's root for an edited row, or the root recomputed from the
    proof for an unchanged row. ``verified`` is true if it matches the manifest root.
    """
    proof_root = compute_root_from_proof(
        F.col("leaf"), F.col("siblings"), F.col("slots")
    )
    folded_root = F.coalesce(F.try_element_at("copied", F.lit(-1)), proof_root)
    versions = manifest.versions(edits).withColumn("folded_root", folded_root)
    return versions.withColumn("verified", F.col("folded_root") == F.col("root"))


def leaf_digest() -> Column:
    """Hash a row's ``FIELDS`` with SHA-256, each encoded as ``<bytes>:<value>`` (``-`` if null)."""
    values = (F.col(name).cast("string") for name in FIELDS)
    length_prefixed = (
        F.concat(F.octet_length(v).cast("string"), F.lit(":"), v) for v in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, siblings: Column, slots: Column) -> Column:
    """Recompute the Merkle root from a leaf and its proof, without reading the manifest."""

    def hash_parent(digest: Column, level: Column) -> Column:
        sibling_bytes = level["others"].cast("binary")
        insert_pos = level["slot"] * DIGEST_CHARS + 1
        return F.sha2(
            F.overlay(sibling_bytes, digest.cast("binary"), insert_pos, F.lit(0)), 256
        )

    return F.aggregate(
        F.arrays_zip(siblings.alias("others"), slots.alias("slot")), leaf, hash_parent
    )


def _rank_nodes(nodes: DataFrame, *order_by: str) -> DataFrame:
    """Add each node's zero-based ``position`` and its tree's ``size``. Scales to any tree size."""
    nodes_with_id = save_table(
        nodes.withColumn("tie", F.monotonically_increasing_id()), "manifest-nodes"
    )
    ranked = SlicedRows.of(nodes_with_id, ["tree"], [*order_by, "tie"]).scan(
        position=running_sum(F.lit(1)), size=group_total(F.lit(1))
    )
    return ranked.rows.withColumn("position", F.col("position") - 1).drop("tie")


def _build_tiers(nodes: DataFrame, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """Build tiers of blocks bottom-up from ``nodes``. Return the tiers and each tree's root."""
    ship_package(nodes.sparkSession)
    width, tiers = FAN_OUT**levels, []
    while True:
        block_exprs = (
            f"position DIV {width} AS block",
            f"least(size, {width}) AS width",
        )
        tiers.append(nodes.selectExpr("*", *block_exprs))
        schema = "tree string, block long, size long, digest string"
        block_roots = save_table(
            tiers[-1]
            .groupBy(*_BLOCK_KEY_COLUMNS)
            .applyInArrow(_compute_block_root, schema),
            "manifest-tier",
        )
        if block_roots.where("block > 0").isEmpty():
            return tiers, block_roots
        position_exprs = (
            "block AS position",
            f"(size + {width - 1}) DIV {width} AS size",
        )
        nodes = block_roots.selectExpr(
            "tree", "digest", "struct(tree, block) AS below", *position_exprs
        )


def _apply_per_block(
    nodes: DataFrame,
    proofs: DataFrame,
    func: Callable[..., Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each block's nodes, its subtree and the proof for its root."""
    ship_package(nodes.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(block: pa.Table, proof_table: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        (block_proof,) = proof_table.to_pylist()
        return pa.Table.from_pylist(
            list(func(block.to_pylist(), _build_block_tree(block), block_proof)),
            arrow_schema,
        )

    return (
        nodes.groupBy(*_BLOCK_KEY_COLUMNS)
        .cogroup(proofs.groupBy(*_BLOCK_KEY_COLUMNS))
        .applyInArrow(process_block, schema)
    )


def _build_block_tree(block: pa.Table) -> Node:
    return Node.grow(
        block["digest"].to_pylist(), tree_height(block["width"][0].as_py())
    )


def _compute_block_root(block: pa.Table) -> pa.Table:
    digest = _build_block_tree(block.sort_by("position")).digest
    return (
        block.select([*_BLOCK_KEY_COLUMNS, "size"])
        .slice(0, 1)
        .append_column("digest", [[digest]])
    )


def _iter_proofs(tree: Node, top: dict) -> Iterator[dict]:
    for proof in tree.proofs(Proof(top["siblings"], top["slots"])):
        yield {"subroot": top["subroot"], "root": top["root"], **proof._asdict()}


def _propagate_proofs(nodes: list[dict], tree: Node, top: dict) -> Iterator[dict]:
    for node, proof in zip(nodes, _iter_proofs(tree, top)):
        yield node["below"] | proof | {"subroot": node.get("subroot", top["subroot"])}


def _iter_leaf_versions(leaves: list[dict], tree: Node, top: dict) -> Iterator[dict]:
    block_proof = Proof(top["siblings"], top["slots"])
    for index, (leaf, proof) in enumerate(zip(leaves, _iter_proofs(tree, top))):
        copied_path = []
        if leaf["edit"] not in (None, leaf["digest"]):
            edited_tree = tree.with_leaf(index, leaf["edit"])
            copied_path = edited_tree.path(index) + block_proof.copy_ancestors(
                edited_tree.digest
            )
        yield {
            "doc_id": leaf["doc_id"],
            "leaf": leaf["digest"],
            "copied": copied_path,
        } | proof
