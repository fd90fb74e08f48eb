"""Subword segmentation lattices for a unigram vocabulary (Kudo, 2018)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from paceline.llm.workers import get_bytes_and_offsets, offsets

# Word-start marker used by vocabularies. The lattice represents it as a space.
WORD_START = "▁"
END_PIECE = 0


@dataclass(frozen=True)
class Vocabulary:
    """UTF-8 subword pieces and the natural logs of their normalised probabilities.

    The first piece is the empty end-of-text token. Every single byte is also a piece (byte
    fallback), so every word has a segmentation.
    """

    pieces: tuple[bytes, ...]
    log_probs: np.ndarray

    @classmethod
    def from_scores(cls, scores: Mapping[str, float]) -> Vocabulary:
        """Normalise per-piece log scores, adding the end and byte pieces at the minimum score."""
        min_weight = np.exp(min(scores.values(), default=0))
        required_pieces = [b"", *(bytes([byte]) for byte in range(256))]
        weights = defaultdict(float, dict.fromkeys(required_pieces, min_weight))
        for piece, score in scores.items():
            weights[piece.replace(WORD_START, " ").encode()] += np.exp(score)
        weight_array = np.array(list(weights.values()))
        return cls(tuple(weights), np.log(weight_array / weight_array.sum()))

    @classmethod
    def from_sentencepiece(cls, path: str) -> Vocabulary:
        """Load pieces and scores from a SentencePiece model file.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces,
        so the ranks are converted to probabilities using Zipf's law.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in range(model.vocab_size())
            if not (
                model.is_control(piece_id)
                or model.is_unknown(piece_id)
                or model.is_byte(piece_id)
            )
        }
        if all(score.is_integer() for score in scores.values()):
            ranked = sorted(scores, key=scores.get, reverse=True)
            scores = {
                piece: -np.log(rank) for rank, piece in enumerate(ranked, start=1)
            }
        return cls.from_scores(scores)

    def updated(self, counts: np.ndarray, prior_count: float) -> Vocabulary:
        """Re-estimate weights from ``counts`` and return the new vocabulary.

        The current weights act as a prior worth ``prior_count`` pseudo-counts in total.
        """
        weights = counts + prior_count * np.exp(self.log_probs)
        return replace(self, log_probs=np.log(weights / weights.sum()))


class Lattice:
    """Segmentation lattices for a batch of words, processed one byte position at a time.

    Each word has a node before its leading space and one after each byte. An edge is a piece that
    spans the bytes between two nodes. The empty word marks end of text and has only the end piece.
    Nodes are visited in order of position in the word, and edges are grouped by target node.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        word_bytes, word_offsets = get_bytes_and_offsets(words)
        lengths = np.diff(word_offsets)
        # Each node stores its incoming byte. A word's start node has none and uses sentinel 256.
        prefixes = np.tile([256, ord(" ")], len(lengths))
        node_bytes = np.insert(
            word_bytes.astype(np.int32), np.repeat(word_offsets[:-1], 2), prefixes
        )
        node_offsets = offsets(lengths + 2)
        position = np.arange(len(node_bytes)) - np.repeat(
            node_offsets[:-1], lengths + 2
        )
        position = position.astype(np.min_scalar_type(position.max(initial=0)))

        self._vocabulary = vocabulary
        self._last_nodes = node_offsets[1:] - 1
        self._nodes = np.argsort(position, kind="stable")[len(lengths) :]
        self._steps = offsets(np.bincount(position)[1:])
        self._edges, self._sources, self._pieces = _find_edges(
            node_bytes, self._nodes, vocabulary
        )
        self._pieces[self._edges[np.flatnonzero(lengths == 0)]] = END_PIECE

    def log_likelihoods(self) -> np.ndarray:
        """Return each word's natural log probability, marginalised over all segmentations."""
        return self._forward()[self._last_nodes]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the count of each word."""
        forward = self._forward()
        targets = np.repeat(self._nodes, np.diff(self._edges))
        weights = self._vocabulary.log_probs[self._pieces]
        edge_counts = np.exp(forward[self._sources] + weights - forward[targets])
        node_counts = np.zeros_like(forward)
        node_counts[self._last_nodes] = word_counts
        for high, low in pairwise(self._edges[self._steps[::-1]]):
            edge_counts[low:high] *= node_counts[targets[low:high]]
            node_counts[self._sources[low:high]] += edge_counts[low:high]
        return np.bincount(self._pieces, edge_counts, len(self._vocabulary.pieces))

    def _forward(self) -> np.ndarray:
        """Return the log of the total probability of all paths into each node."""
        forward = np.zeros(len(self._nodes) + len(self._last_nodes))
        weights = self._vocabulary.log_probs[self._pieces]
        for start, end in pairwise(self._steps):
            low, high = self._edges[start], self._edges[end]
            path_log_probs = forward[self._sources[low:high]] + weights[low:high]
            node_log_probs = np.logaddexp.reduceat(
                path_log_probs, self._edges[start:end] - low
            )
            forward[self._nodes[start:end]] = node_log_probs
        return forward


def _find_edges(
    node_bytes: np.ndarray, nodes: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each node's incoming-edge offsets, and each edge's source node and piece id."""
    transitions, piece_by_state = _build_suffix_trie(vocabulary.pieces)
    active = np.arange(len(nodes))
    states = np.zeros(len(nodes), np.int32)
    sources = nodes
    in_degrees = np.zeros(len(nodes), np.int32)
    matches = []
    while len(active):
        states = transitions[states * 257 + node_bytes[sources]]
        valid = np.flatnonzero(states)
        active = active[valid]
        states = states[valid]
        sources = sources[valid] - 1
        pieces = piece_by_state[states]
        terminal = np.flatnonzero(pieces)
        targets = active[terminal]
        matches.append(
            (targets, in_degrees[targets], sources[terminal], pieces[terminal])
        )
        in_degrees[targets] += 1
    edge_offsets = offsets(in_degrees)
    edge_sources = np.empty(edge_offsets[-1], np.int64)
    edge_pieces = np.empty(edge_offsets[-1], np.int32)
    for targets, rank, sources, pieces in matches:
        indices = edge_offsets[targets] + rank
        edge_sources[indices], edge_pieces[indices] = sources, pieces
    return edge_offsets, edge_sources, edge_pieces


@lru_cache(maxsize=1)
def _build_suffix_trie(pieces: tuple[bytes, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Build a trie of reversed pieces.

    Returns the transition table, indexed by state and byte, and each state's piece id (0 if none).
    """
    children: dict[int, int] = {}
    final_states = []
    for piece in pieces:
        state = 0
        for byte in reversed(piece):
            state = children.setdefault(state * 257 + byte, len(children) + 1)
        final_states.append(state)
    transitions = np.zeros((len(children) + 1) * 257, np.int32)
    transitions[list(children)] = list(children.values())
    piece_by_state = np.zeros(len(children) + 1, np.int32)
    piece_by_state[final_states] = np.arange(len(pieces))
    return transitions, piece_by_state
