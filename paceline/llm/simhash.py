"""Near-duplicate detection with SimHash, joining on deletion variants of fingerprint segments.

Fingerprints are split into ``d // 2 + 1`` segments, so any pair within Hamming distance ``d`` has a
segment that differs in at most one bit. Each segment value is indexed under its single-bit wildcard
variants, and an equi-join on the variants matches values that are equal or one bit apart.

Documents are never compared pairwise. Fingerprints are deduplicated, those that share a segment
value are grouped into cells of bounded size, and the join pairs cells. Each cell pair is verified
as one block of full Hamming distances, and only a spanning forest of the matches is emitted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from paceline.llm.frames import text_key, exclude_rows
from paceline.llm.workers import Batches, map_batches
from paceline.scale.components import connected_components
from paceline.scale.joins import (
    broadcast_if_small,
    salted_lookup_join,
    prepare_for_skew_join,
)
from paceline.session import checkpoint

BITS = 64

_WHITE_SPACE = re.compile(rb"\s")
_STRETCH_BYTES = 2**18
_LINKS_PER_FOREST = 2**19
# Blocks of up to this many pairs are prefiltered in the join, which eliminates nearly all of them.
_SCREENED_PAIRS = 64


@dataclass(frozen=True)
class SimHashConfig:
    """Configuration for SimHash fingerprinting and matching.

    Attributes:
        shingle_words: Words per shingle. A shorter text is a single shingle.
        max_distance: Maximum Hamming distance between matching fingerprints.
        seed: Seed for the XXH64 shingle hash.
        cell_size: Approximate maximum number of fingerprints per cell. Does not affect results.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    cell_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.cell_size < 1
            or not 0 <= self.max_distance < BITS
        ):
            raise ValueError("sizes must be positive, and max_distance from 0 to 63")

    def fingerprint(self, text: bytes) -> int:
        """Return a signed 64-bit integer of the bits set in over half of the shingle hashes."""
        bit_counts = np.zeros(BITS, np.int64)
        n_shingles = 0
        for chunk in self._shingles(text):
            digests = b"".join(map(xxh64_digest, chunk, repeat(self.seed)))
            bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
            bit_counts += bits.sum(axis=0, dtype=np.uint32)
            n_shingles += len(bits)
        return int.from_bytes(
            np.packbits(2 * bit_counts > n_shingles).tobytes(), "big", signed=True
        )

    def _shingles(self, text: bytes) -> Iterator[Iterator[bytes]]:
        """Yield ASCII-lowercased shingles, one chunk of the text at a time."""
        words: list[bytes] = []
        start, is_short = 0, True
        while start < len(text):
            separator = _WHITE_SPACE.search(text, start + _STRETCH_BYTES)
            end = separator.start() if separator else len(text)
            words += text[start:end].lower().split()
            if len(words) >= self.shingle_words:
                yield map(
                    b" ".join, zip(*(words[k:] for k in range(self.shingle_words)))
                )
                words, is_short = words[len(words) - self.shingle_words + 1 :], False
            start = end
        if is_short and words:
            yield iter([b" ".join(words)])


def find_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, hex ``fingerprint``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``.
    Null, empty and blank texts have fingerprint zero and are matched like any other. Duplicate rows
    get identical results. A row with a null id is kept only if all ids in its component are null.
    Long texts are not truncated. Empty input returns an empty result.
    """
    return _assign_components(docs, config).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` marks as kept."""
    return exclude_rows(docs, _assign_components(docs, config).where("NOT kept"))


def link_fingerprints(
    fingerprints: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges between distinct fingerprints that preserve the match graph's connectivity."""
    cells = checkpoint(_bucket_fingerprints(fingerprints, config))
    zeros = _expand_wildcard_variants(cells, wildcard_was=0)
    ones = _expand_wildcard_variants(cells, wildcard_was=1)

    def is_match(left: Column, right: Column) -> Column:
        return F.bit_count(left.bitwiseXOR(right)).between(1, config.max_distance)

    is_large = F.size("members_0").cast("long") * F.size("members_1") > _SCREENED_PAIRS
    has_match = F.exists(
        "members_0", lambda a: F.exists("members_1", lambda b: is_match(a, b))
    )
    is_canonical_pair = (F.col("wildcard") >= 0) | (F.col("cell_0") <= F.col("cell_1"))
    blocks = (
        zeros.join(ones, ["wildcard", "variant"])
        .where(is_canonical_pair & (is_large | has_match))
        .repartition("wildcard", "variant", "cell_0", "cell_1")
        .select("members_0", "members_1")
    )
    verify = partial(_verify_blocks, max_distance=config.max_distance)
    return map_batches(blocks, verify, "fingerprint long, linked long")


def _assign_components(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    def fingerprint_rows(batches: Batches) -> Batches:
        for batch in batches:
            fingerprints = [
                config.fingerprint(text.as_py() or b"") for text in batch["text"]
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), text_key(), F.col("text").cast("binary")
    )
    schema = "doc_id long, text_key long, fingerprint long"
    rows = checkpoint(map_batches(texts, fingerprint_rows, schema))
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(link_fingerprints(distinct, config)).toDF(
        "fingerprint", "root"
    )
    with_root = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    min_ids = with_root.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = with_root.join(prepare_for_skew_join(min_ids, "root"), "root").select(
        "fingerprint", "component_id"
    )
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return salted_lookup_join(rows, components, "fingerprint").withColumn(
        "kept", is_kept
    )


def _bucket_fingerprints(fingerprints: DataFrame, config: SimHashConfig) -> DataFrame:
    """Group fingerprints into ``members`` by the segment ``value`` in bits ``low`` to ``high``.

    Skewed values are salted across as many cells as needed.
    """
    n_segments = config.max_distance // 2 + 1
    segments = []
    for low, end in pairwise(BITS * k // n_segments for k in range(n_segments + 1)):
        mask = F.shiftleft(
            F.shiftrightunsigned(F.lit(-1).cast("long"), BITS - end + low), low
        )
        value = F.col("fingerprint").bitwiseAND(mask).alias("value")
        segments.append(
            F.struct(F.lit(low).alias("low"), F.lit(end - 1).alias("high"), value)
        )
    exploded = fingerprints.select("fingerprint", F.inline(F.array(*segments)))
    n_cells = F.ceil(F.count("*") / config.cell_size).alias("cells")
    hot_keys = broadcast_if_small(
        exploded.groupBy("low", "value").agg(n_cells).where("cells > 1")
    )
    cell = F.pmod(F.xxhash64("fingerprint"), F.coalesce("cells", F.lit(1))).alias(
        "cell"
    )
    return (
        exploded.join(hot_keys, ["low", "value"], "left")
        .groupBy("low", "high", "value", cell)
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _expand_wildcard_variants(cells: DataFrame, wildcard_was: int) -> DataFrame:
    """Build one join side by exploding cells into variants whose masked bit was ``wildcard_was``.

    Values one bit apart therefore match exactly once. Equal values match on an extra unmasked
    variant, marked by a negative ``wildcard``.
    """
    wildcards = F.array_append(F.sequence("low", "high"), -1 - F.col("low"))
    mask = F.expr("IF(wildcard < 0, 0L, shiftleft(1L, wildcard))")
    is_bit_set = F.col("value").bitwiseAND(mask) != 0
    return (
        cells.withColumn("wildcard", F.explode(wildcards))
        .where((F.col("wildcard") < 0) | (is_bit_set == bool(wildcard_was)))
        .select(
            "wildcard",
            F.col("value").bitwiseAND(F.bitwise_not(mask)).alias("variant"),
            F.col("cell").alias(f"cell_{wildcard_was}"),
            F.col("members").alias(f"members_{wildcard_was}"),
        )
    )


def _verify_blocks(batches: Batches, max_distance: int) -> Batches:
    edges, n_buffered = [], 0
    for batch in batches:
        for cell_pair in zip(*batch.columns):
            left, right = (cell.values.to_numpy() for cell in cell_pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_idx, right_idx = np.nonzero(distances <= max_distance)
            edges.append(np.stack([left[left_idx], right[right_idx]]))
            n_buffered += len(left_idx) + 1
            if n_buffered >= _LINKS_PER_FOREST:
                yield _build_spanning_forest(np.hstack(edges))
                edges, n_buffered = [], 0
    if edges:
        yield _build_spanning_forest(np.hstack(edges))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_child = nodes != nodes[parent]
    return pa.record_batch(
        {"fingerprint": nodes[is_child], "linked": nodes[parent][is_child]}
    )
