"""A persistent Merkle tree over one aligned block of a manifest.

Nodes are immutable. Replacing a leaf uses path copying to create a new root, which shares all
unchanged nodes with the original tree (Driscoll, Sarnak, Sleator and Tarjan, 1989).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

FAN_OUT = 16
DIGEST_CHARS = 64


class Proof(NamedTuple):
    """An inclusion proof: concatenated sibling digests and a child index per level, bottom-up."""

    siblings: tuple[str, ...] = ()
    slots: tuple[int, ...] = ()

    def copy_ancestors(self, digest: str) -> list[str]:
        """Recompute the ancestor digests bottom-up, with the node replaced by ``digest``."""
        ancestors = []
        for siblings, slot in zip(self.siblings, self.slots):
            digest = _hash(
                siblings[: slot * DIGEST_CHARS]
                + digest
                + siblings[slot * DIGEST_CHARS :]
            )
            ancestors.append(digest)
        return ancestors


class Node(NamedTuple):
    """A Merkle tree node. ``height`` is the number of levels above the block's leaves."""

    digest: str
    height: int = 0
    children: tuple[Node, ...] = ()

    @classmethod
    def above(cls, children: Sequence[Node]) -> Node:
        """Create the parent node of ``children``."""
        digest = _hash("".join([child.digest for child in children]))
        return cls(digest, children[0].height + 1, tuple(children))

    @classmethod
    def grow(cls, digests: Sequence[str], height: int) -> Node:
        """Build a tree of the given height from leaf digests. A lone node also gets a parent."""
        level = [cls(digest) for digest in digests]
        for _ in range(height):
            level = [
                cls.above(level[i : i + FAN_OUT]) for i in range(0, len(level), FAN_OUT)
            ]
        (root,) = level
        return root

    def with_leaf(self, index: int, digest: str) -> Node:
        """Return a new tree with the leaf at ``index`` replaced."""
        if not self.children:
            return Node(digest)
        slot, offset = divmod(index, FAN_OUT ** (self.height - 1))
        new_child = self.children[slot].with_leaf(offset, digest)
        return Node.above(
            (*self.children[:slot], new_child, *self.children[slot + 1 :])
        )

    def path(self, index: int) -> list[str]:
        """Return the digests from the leaf at ``index`` up to this node."""
        if not self.children:
            return [self.digest]
        slot, offset = divmod(index, FAN_OUT ** (self.height - 1))
        return [*self.children[slot].path(offset), self.digest]

    def proofs(self, node_proof: Proof) -> Iterator[Proof]:
        """Yield each leaf's inclusion proof in order, given the proof for this node."""
        if not self.children:
            yield node_proof
        digests = [child.digest for child in self.children]
        for slot, child in enumerate(self.children):
            siblings = "".join(digests[:slot] + digests[slot + 1 :])
            yield from child.proofs(
                Proof((siblings, *node_proof.siblings), (slot, *node_proof.slots))
            )


def tree_height(num_leaves: int) -> int:
    """Return the minimum height of a tree with ``num_leaves`` leaves."""
    height = 0
    while FAN_OUT**height < num_leaves:
        height += 1
    return height


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
