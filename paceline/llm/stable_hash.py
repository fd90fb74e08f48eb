"""LSH with 2-stable projections (Datar et al., 2004) and multi-probe querying (Lv et al.).

Points lie on the unit sphere. Each hash is ``floor((a . x + b) / width)`` for a Gaussian ``a``, and
a table's hashes are combined into a bucket id. A neighbour outside a query's own bucket is most
likely one bin away in the hashes where the query is close to a bin edge.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_PERTURBATION_STEPS = np.array([-1, 0, 1])
# Lookup table for interpolating the standard normal CDF.
_GRID = np.linspace(-8, 8, 4097)
_NORMAL_CDF = np.array([math.erfc(-z / math.sqrt(2)) / 2 for z in _GRID])
_MIN_SPREAD = 1e-6


@dataclass(frozen=True)
class StableHashes:
    """Hash functions for a set of LSH tables. Arrays are indexed by table and then by hash."""

    directions: np.ndarray
    shifts: np.ndarray
    multipliers: np.ndarray
    width: float

    @classmethod
    def draw(
        cls, dimensions: int, tables: int, buckets: float, width: float, seed: int
    ) -> StableHashes:
        """Sample enough hashes per table that unrelated points collide at rate ``1 / buckets``."""
        ratio = width / math.sqrt(2)
        boundary_prob = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
        collision_prob = math.erf(ratio / math.sqrt(2)) - boundary_prob
        shape = tables, max(
            math.ceil(math.log(max(buckets, 1)) / -math.log(collision_prob)), 1
        )
        rng = np.random.default_rng(seed)
        multipliers = rng.integers(-(2**63), 2**63, shape) | 1
        return cls(
            rng.normal(size=(*shape, dimensions)), rng.random(shape), multipliers, width
        )

    def first_table(self) -> StableHashes:
        """Return the hash functions of the first table only."""
        return StableHashes(
            self.directions[:1], self.shifts[:1], self.multipliers[:1], self.width
        )

    def buckets(self, points: np.ndarray) -> np.ndarray:
        """Return each point's bucket id in each table."""
        hashes = np.floor(self._project(points) + self.shifts).astype(np.int64)
        return (hashes * self.multipliers).sum(axis=-1)

    def probes(
        self, points: np.ndarray, cosines: np.ndarray, n_probes: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``n_probes`` buckets per point and table, with their hit probabilities.

        Buckets are ranked by the likelihood that a displacement of the neighbour's distance lands
        in them, so the point's own bucket comes first. That likelihood is a product over the
        hashes, so pruning to the top ``n_probes`` perturbations after each hash is lossless. A hit
        probability is the exact probability that the bucket contains a given point on the sphere
        with that cosine similarity.
        """
        projected = self._project(points)
        cosines = cosines[:, None, None]
        hashes = np.floor(projected + self.shifts)
        lower_edges = hashes - self.shifts
        step_scores = self._step_chances(lower_edges - projected, 2 - 2 * cosines)
        step_probs = self._step_chances(
            lower_edges - cosines * projected, 1 - cosines**2
        )
        terms = (
            hashes.astype(np.int64)[..., None] + _PERTURBATION_STEPS
        ) * self.multipliers[..., None]

        scores = hit_probs = np.ones((*projected.shape[:2], 1), np.float32)
        buckets = np.zeros(scores.shape, np.int64)
        for i in range(projected.shape[2]):
            scores = _extend_perturbations(np.multiply, scores, step_scores[:, :, i])
            top_idx = np.argsort(-scores, kind="stable")[..., :n_probes]
            top_idx += np.arange(0, scores.size, scores.shape[2]).reshape(
                *scores.shape[:2], 1
            )
            scores = scores.take(top_idx)
            hit_probs = _extend_perturbations(
                np.multiply, hit_probs, step_probs[:, :, i]
            ).take(top_idx)
            buckets = _extend_perturbations(np.add, buckets, terms[:, :, i]).take(
                top_idx
            )
        return buckets, hit_probs

    def _project(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.directions, (1, 2)) / self.width

    def _step_chances(
        self, lower_edges: np.ndarray, variance: np.ndarray
    ) -> np.ndarray:
        """Return the zero-mean normal probability mass in the previous, current and next bin."""
        std = np.maximum(np.sqrt(np.maximum(variance, 0)), _MIN_SPREAD) / self.width
        edges = lower_edges[..., None] + np.append(
            _PERTURBATION_STEPS, _PERTURBATION_STEPS[-1] + 1
        )
        return np.diff(np.interp(edges / std[..., None], _GRID, _NORMAL_CDF)).astype(
            np.float32
        )


def _extend_perturbations(
    combine: np.ufunc, acc: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Combine every accumulated perturbation with every step of the next hash."""
    return combine(steps[..., None], acc[..., None, :]).reshape(*acc.shape[:2], -1)
