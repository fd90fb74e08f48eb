"""Sharded minimal perfect hashing by hash and displace (Belazzougui, Botelho and Dietzfelbinger).

Keys are hashed into shards, and within a shard into small buckets. Each bucket stores a pilot value
that maps its keys to unique slots, so that n keys fill exactly n slots. Unknown strings also map to
a slot, so the keys are stored in slot order and compared on lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from paceline.llm.workers import offsets

_KEYS_PER_BUCKET = 2
_MAX_PILOT = 2**20
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def hash_keys(keys: pa.Array) -> np.ndarray:
    """Hash each key to two 64-bit words: the first selects its shard, the second its bucket."""
    as_bytes = keys.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, as_bytes)), "<u8"
    ).reshape(-1, 2)


def assign_shards(hashes: np.ndarray, n_shards: np.ndarray | int) -> np.ndarray:
    """Return the shard index of each hashed key, in ``[0, n_shards)``."""
    return _reduce_to_range(hashes[:, 0], n_shards)


def build_shard(keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Build a shard from distinct keys, returning its pilots and the keys in slot order.

    Buckets are placed in descending size order, since only small ones fit into a nearly full table.
    Singleton buckets take the remaining slots, which are encoded directly as negative pilots.
    """
    hashes, n_keys = hash_keys(keys), len(keys)
    pilots = np.zeros(n_keys // _KEYS_PER_BUCKET + 1, np.int32)
    buckets = _reduce_to_range(hashes[:, 1], len(pilots))
    bucket_sizes = np.bincount(buckets)[buckets]
    slot_to_key = np.full(n_keys, -1)
    for bucket_size in range(bucket_sizes.max(initial=0), 1, -1):
        key_idx = np.flatnonzero(bucket_sizes == bucket_size)
        pending = key_idx[np.argsort(buckets[key_idx], kind="stable")].reshape(
            -1, bucket_size
        )
        for pilot, placed in _place(pending, hashes, slot_to_key):
            pilots[buckets[placed]] = pilot
    singletons = np.flatnonzero(bucket_sizes == 1)
    free_slots = np.flatnonzero(slot_to_key < 0)
    slot_to_key[free_slots], pilots[buckets[singletons]] = singletons, ~free_slots
    return pilots, keys.take(slot_to_key)


def _place(
    pending: np.ndarray, hashes: np.ndarray, slot_to_key: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Try successive pilots, yielding each with the buckets that it places without collisions.

    Each row of ``pending`` holds one bucket's key indices. Updates ``slot_to_key`` in place.
    """
    for pilot in range(_MAX_PILOT):
        if not len(pending):
            return
        slots = _compute_slots(
            hashes[pending.ravel()], np.full(pending.size, pilot), len(slot_to_key)
        )
        is_first_in_slot = np.zeros(pending.size, bool)
        is_first_in_slot[np.unique(slots, return_index=True)[1]] = True
        fits = (
            (is_first_in_slot & (slot_to_key[slots] < 0))
            .reshape(pending.shape)
            .all(axis=1)
        )
        slot_to_key[slots.reshape(pending.shape)[fits]] = pending[fits]
        yield pilot, pending[fits]
        pending = pending[~fits]
    raise ValueError("the keys of a perfect hash must be distinct")


@dataclass(frozen=True)
class PerfectHash:
    """Concatenated shards, with each shard's start offsets into ``pilots`` and ``keys``."""

    pilots: np.ndarray
    keys: pa.Array
    first_pilots: np.ndarray
    first_slots: np.ndarray

    @classmethod
    def join(cls, shards: pa.Table, n_shards: int) -> PerfectHash:
        """Build from rows of ``shard``, ``pilots`` and ``keys``. Missing shards are empty."""
        shards = shards.sort_by("shard")

        def compute_offsets(name: str) -> np.ndarray:
            sizes = np.zeros(n_shards, np.int64)
            sizes[shards["shard"].to_numpy()] = pc.list_value_length(
                shards[name]
            ).to_numpy()
            return offsets(sizes)

        pilots, keys = (
            shards[name].combine_chunks().flatten() for name in ("pilots", "keys")
        )
        return cls(
            pilots.to_numpy(), keys, compute_offsets("pilots"), compute_offsets("keys")
        )

    def __len__(self) -> int:
        return len(self.keys)

    def slots_of(self, strings: pa.Array) -> np.ndarray:
        """Return the slot of each string, or -1 if it is not a key."""
        hashes = hash_keys(strings)
        shard = assign_shards(hashes, len(self.first_slots) - 1)
        n_buckets = np.diff(self.first_pilots)[shard]
        n_slots = np.diff(self.first_slots)[shard]
        bucket = self.first_pilots[shard] + _reduce_to_range(hashes[:, 1], n_buckets)
        pilots = self.pilots.take(bucket, mode="clip")
        local_slots = np.where(
            pilots < 0, ~pilots, _compute_slots(hashes, pilots, n_slots)
        )
        slots = np.minimum(self.first_slots[shard] + local_slots, len(self) - 1)
        is_key = pc.equal(self.keys.take(slots), strings).to_numpy(zero_copy_only=False)
        return np.where(is_key, slots, -1)


def _compute_slots(
    hashes: np.ndarray, pilots: np.ndarray, n_slots: np.ndarray | int
) -> np.ndarray:
    mixed = hashes[:, 0] + pilots.astype(np.uint64) * _GOLDEN
    mixed = ((mixed ^ (mixed >> 30)) * _MIX_1) ^ hashes[:, 1]
    mixed = (mixed ^ (mixed >> 27)) * _MIX_2
    return _reduce_to_range(mixed ^ (mixed >> 31), n_slots)


def _reduce_to_range(words: np.ndarray, limit: np.ndarray | int) -> np.ndarray:
    return (words % np.maximum(limit, 1).astype(np.uint64)).astype(np.int64)
