"""Approximate nearest neighbour search by inner product, using multi-probe p-stable LSH.

An extra coordinate maps all vectors onto a sphere, where maximising the inner product is equivalent
to minimising the distance (Bachrach et al., 2014). An initial search of one hash table gives each
query a score threshold, a lower bound on its k-th best score, adding probes until the bound is
tight. The main search then probes all tables in order of estimated success probability, until a
neighbour at the threshold would be found with the target recall. The probe count thus adapts to
each query, and only a small multiple of k rows per query pass the threshold at any dataset size.
These candidates are merged and ranked by their exact scores.

Buckets are grouped into cells, and a query is shuffled only to the cells that it probes. A cell
with too many rows or queries is salted on both sides to split it into tiles. A query that cannot
reach the target recall falls back to a brute-force scan of every cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.frames import save_table
from paceline.llm.stable_hash import StableHashes
from paceline.llm.workers import Batches, map_batches, offsets
from paceline.scale.joins import broadcast_if_small

_INITIAL_PROBES = 32
_PROBE_GROWTH = 4
# The initial search stops at this estimated recall for rows above the score threshold.
_INITIAL_SEARCH_RECALL = 0.4
# Maximum number of elements in one working array of a task.
_WORKING_SIZE = 2**20
# Error tolerance for matrix product scores, relative to the product of the norms.
_ROUNDING_TOLERANCE = 1e-12
_TILE_KEY_COLUMNS = ["cell", "row_part", "visit_part"]
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for nearest neighbour search.

    Attributes:
        k: Number of neighbours per query.
        recall: Minimum probability of finding each true neighbour.
        tables: Number of hash tables. Each costs one shuffle of the vectors but saves probes.
        width: Bin width of each hash function, for points on the unit sphere.
        bucket_rows: Expected unrelated rows in a query's own bucket; sets the hashes per table.
        max_probes: Maximum probes per table before a query falls back to a brute-force scan.
        tile_rows: Approximate limit on the rows, and on the queries, that a task holds at a time.
    """

    k: int = 20
    recall: float = 0.93
    tables: int = 4
    width: float = 3.0
    bucket_rows: int = 128
    max_probes: int = 2**15
    tile_rows: int = 2**14
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id, and gets all other rows if there are fewer than k. Ties go to the smaller id. Rows
    with a null id are dropped, as are null vectors, zero vectors and vectors with a null or
    non-finite element. Shorter vectors are zero-padded. Duplicate ids count once, with their best
    score. Empty input returns an empty result.
    """
    queries = _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
    rows = save_table(
        _drop_excess_duplicates(_filter_valid_vectors(vectors), config.k), "vectors"
    )
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    stats = F.count("*"), F.max(F.size("embedding")), F.sqrt(F.max(squared_norm))
    n_rows, dimensions, radius = rows.agg(*stats).first()
    hashes = StableHashes.draw(
        (dimensions or 0) + 1,
        config.tables,
        n_rows / config.bucket_rows,
        config.width,
        config.seed,
    )
    index = _LSHIndex(
        hashes, radius or 1.0, math.ceil(2 * (n_rows + 1) / config.tile_rows), config
    )

    top_k = _find_initial_candidates(
        replace(index, hashes=hashes.first_table()), rows, queries
    )
    candidates = index.candidates(
        rows, index.visits(_with_score_thresholds(queries, top_k, config.k))
    )
    return _select_top_k(candidates.unionByName(top_k.drop("rank")), config.k)


def _find_initial_candidates(
    index: _LSHIndex, rows: DataFrame, queries: DataFrame
) -> DataFrame:
    """Find each query's initial top k, adding probes each round to raise its score threshold."""
    k, n_probes = index.search.k, _INITIAL_PROBES
    probes = index.visits(
        queries.withColumn("floor", F.lit(None).cast("double")), n_probes
    )
    top_k = save_table(_select_top_k(index.candidates(rows, probes), k), "scouted")
    while (n_probes := n_probes * _PROBE_GROWTH) <= index.search.max_probes:
        active_queries = _with_score_thresholds(
            queries.join(probes, "query_id", "semi"), top_k, k
        )
        if (probes := index.visits(active_queries, n_probes)).isEmpty():
            break
        candidates = index.candidates(rows, probes).unionByName(top_k.drop("rank"))
        top_k = save_table(_select_top_k(candidates, k), "scouted")
    return top_k


def _with_score_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    thresholds = top_k.where(F.col("rank") == k).select(
        "query_id", F.col("score").alias("floor")
    )
    return queries.join(thresholds, "query_id", "left")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")


def _drop_excess_duplicates(vectors: DataFrame, k: int) -> DataFrame:
    """Keep the k + 1 smallest ids per distinct vector; larger ids always lose the tie-break."""
    rank = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    ranked = vectors.withColumn("place", rank)
    return ranked.where(F.col("place") <= k + 1).drop("place").distinct()


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    by_query = candidates.repartition("query_id")
    merged = by_query.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return merged.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


@dataclass(frozen=True)
class _LSHIndex:
    """LSH index over vectors of norm at most ``radius``, with ``cells`` cells per hash table."""

    hashes: StableHashes
    radius: float
    cells: int
    search: SearchConfig

    def visits(self, queries: DataFrame, n_probes: int | None = None) -> DataFrame:
        """Return the buckets to probe for each query, given its score threshold in ``floor``.

        Pass ``n_probes`` to use a fixed number of probes during the initial search.
        """
        schema = f"{queries.schema.toDDL()}, cell long, buckets array<long>"
        partitioned = queries.repartition(
            self.cells * len(self.hashes.shifts), "query_id"
        )
        return save_table(
            map_batches(partitioned, partial(self._visit, n_probes), schema), "probes"
        )

    def candidates(self, rows: DataFrame, visits: DataFrame) -> DataFrame:
        """Return each query's top rows per probed cell that meet its score threshold."""
        bucketed = map_batches(
            rows, self._place, f"{rows.schema.toDDL()}, cell long, bucket long"
        )

        def count_splits(df: DataFrame, name: str) -> DataFrame:
            n_splits = F.ceil(F.count("*") / self.search.tile_rows)
            return df.groupBy("cell").agg(n_splits.alias(name))

        splits = count_splits(bucketed, "row_part").join(
            count_splits(visits, "visit_part"), "cell"
        )
        splits = broadcast_if_small(splits)

        def add_salt(
            df: DataFrame, key: str, salt_col: str, replica_col: str
        ) -> DataFrame:
            salt = F.pmod(F.xxhash64(key), F.col(salt_col)).alias(salt_col)
            replicas = F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1)).alias(
                replica_col
            )
            return df.join(splits, "cell").select(*df.columns, salt, replicas)

        row_tiles = add_salt(bucketed, "vec_id", "row_part", "visit_part").groupBy(
            *_TILE_KEY_COLUMNS
        )
        query_tiles = add_salt(visits, "query_id", "visit_part", "row_part").groupBy(
            *_TILE_KEY_COLUMNS
        )
        rerank = partial(_rerank, dimensions=self._dimensions, k=self.search.k)
        return row_tiles.cogroup(query_tiles).applyInArrow(
            lambda left, right: rerank(left, right),
            "query_id long, vec_id long, score double",
        )

    @property
    def _dimensions(self) -> int:
        return self.hashes.directions.shape[-1] - 1

    def _cells_of(self, buckets: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return tables * self.cells + (buckets >> 32) % self.cells

    def _place(self, batches: Batches) -> Batches:
        for batch in batches:
            scaled = _to_matrix(batch["embedding"], self._dimensions) / self.radius
            extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
            for table, buckets in enumerate(
                self.hashes.buckets(np.c_[scaled, extra_coord]).T
            ):
                with_cell = batch.append_column(
                    "cell", pa.array(self._cells_of(buckets, table))
                )
                yield with_cell.append_column("bucket", pa.array(buckets))

    def _visit(self, n_probes: int | None, batches: Batches) -> Batches:
        for batch in batches:
            vectors = _to_matrix(batch["embedding"], self._dimensions)
            norms = np.maximum(np.linalg.norm(vectors, axis=1), np.finfo(float).tiny)
            points = np.c_[vectors / norms[:, None], np.zeros(len(batch))]
            cosines = (
                batch["floor"].fill_null(-math.inf).to_numpy() / norms / self.radius
            )
            if n_probes is None:
                yield from self._probe_enough(batch, points, cosines)
            else:
                yield from self._probe_further(
                    batch, points, np.maximum(cosines, 0), n_probes
                )

    def _probe_further(
        self,
        queries: pa.RecordBatch,
        points: np.ndarray,
        cosines: np.ndarray,
        n_probes: int,
    ) -> Batches:
        """Generate ``n_probes`` probes for each query still below the initial recall target."""
        is_active = np.ones(len(queries), bool)
        if (prev_n_probes := n_probes // _PROBE_GROWTH) >= _INITIAL_PROBES:
            for chunk in self._parts(np.arange(len(queries)), prev_n_probes):
                _, hit_probs = self.hashes.probes(
                    points[chunk], cosines[chunk], prev_n_probes
                )
                is_active[chunk] = hit_probs.sum(axis=(1, 2)) < _INITIAL_SEARCH_RECALL
        for chunk in self._parts(np.flatnonzero(is_active), n_probes):
            buckets, _ = self.hashes.probes(points[chunk], cosines[chunk], n_probes)
            yield self._visits(
                queries.take(chunk), buckets, np.full(len(chunk), n_probes)
            )

    def _probe_enough(
        self, queries: pa.RecordBatch, points: np.ndarray, cosines: np.ndarray
    ) -> Batches:
        """Extend each query's probe sequence to the target recall, or fall back to a full scan."""
        is_done = np.zeros(len(queries), bool)
        n_probes = _INITIAL_PROBES
        while n_probes <= self.search.max_probes:
            for chunk in self._parts(
                np.flatnonzero(~is_done & (cosines > 0)), n_probes
            ):
                buckets, hit_probs = self.hashes.probes(
                    points[chunk], cosines[chunk], n_probes
                )
                meets_recall = (
                    1 - (1 - hit_probs.cumsum(axis=2)).prod(axis=1)
                    >= self.search.recall
                )
                is_done[chunk] = meets_recall[:, -1]
                probe_counts = np.where(
                    meets_recall[:, -1], meets_recall.argmax(axis=1) + 1, 0
                )
                yield self._visits(queries.take(chunk), buckets, probe_counts)
            n_probes *= _PROBE_GROWTH
        if len(fallback := queries.filter(~is_done)):
            for cell in range(self.cells):
                with_cell = fallback.append_column(
                    "cell", pa.repeat(cell, len(fallback))
                )
                yield with_cell.append_column(
                    "buckets", pa.nulls(len(fallback), pa.list_(pa.int64()))
                )

    def _parts(self, query_idx: np.ndarray, n_probes: int) -> Iterator[np.ndarray]:
        size_per_query = len(self.hashes.shifts) * (
            3 * n_probes + min(n_probes, self.cells) * self._dimensions
        )
        step = max(_WORKING_SIZE // size_per_query, 1)
        return (
            query_idx[start : start + step] for start in range(0, len(query_idx), step)
        )

    def _visits(
        self, queries: pa.RecordBatch, buckets: np.ndarray, probe_counts: np.ndarray
    ) -> pa.RecordBatch:
        """Group each query's first ``probe_counts`` probes into one row per query and cell."""
        is_probed = np.arange(buckets.shape[2]) < probe_counts[:, None, None]
        query_idx, table_idx, probe_idx = np.nonzero(
            np.broadcast_to(is_probed, buckets.shape)
        )
        probed = buckets[query_idx, table_idx, probe_idx]
        n_cells = self.cells * buckets.shape[1]
        group_keys = query_idx * n_cells + self._cells_of(probed, table_idx)
        groups, sizes = np.unique(group_keys, return_counts=True)
        rows = queries.take(groups // n_cells).append_column(
            "cell", pa.array(groups % n_cells)
        )
        lists = pa.ListArray.from_arrays(
            offsets(sizes), probed[np.argsort(group_keys, kind="stable")]
        )
        return rows.append_column("buckets", lists)


def _rerank(held: pa.Table, visits: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's top-k candidates from the buckets that it probes in one tile.

    ``held`` contains the indexed vectors and ``visits`` the query probes. A matrix product selects
    a shortlist, whose scores are then recomputed by summing in coordinate order, so that a pair
    has the same score in every table and on every machine.
    """
    if not len(held) or not len(visits):
        return _CANDIDATE_SCHEMA.empty_table()
    held = held.sort_by("bucket")
    rows, queries = (
        _to_matrix(t["embedding"].combine_chunks(), dimensions) for t in (held, visits)
    )
    ids = held["vec_id"].to_numpy()
    thresholds = np.full(len(visits), -math.inf)
    if "floor" in visits.column_names:
        thresholds = visits["floor"].fill_null(-math.inf).to_numpy().copy()
    row_norms = np.linalg.norm(rows, axis=1)
    tolerance = np.linalg.norm(queries, axis=1) * _ROUNDING_TOLERANCE
    candidates = [(np.zeros(0, np.int64), ids[:0], np.zeros(0))]
    n_buffered = 0
    for query_chunk, row_slice in _iter_probed_buckets(
        held["bucket"].to_numpy(), visits["buckets"], dimensions
    ):
        approx_scores = queries[query_chunk] @ rows[row_slice].T
        cutoff = thresholds[query_chunk]
        if approx_scores.shape[1] > k + 1:
            cutoff = np.maximum(
                cutoff, np.partition(approx_scores, -k - 1, axis=1)[:, -k - 1]
            )
        cutoff = cutoff - tolerance[query_chunk] * row_norms[row_slice].max()
        query_idx, row_idx = np.nonzero(approx_scores >= cutoff[:, None])
        query_idx = query_chunk[query_idx]
        row_idx = row_slice.start + row_idx
        scores = (queries[query_idx] * rows[row_idx]).cumsum(axis=1)[:, -1].copy()
        candidates.append((query_idx, ids[row_idx], scores))
        if (n_buffered := n_buffered + len(query_idx)) > _WORKING_SIZE:
            candidates = [_top_k_per_query(candidates, k + 1)]
            n_buffered = 0
    query_idx, vec_ids, scores = _top_k_per_query(candidates, k + 1)
    query_ids = visits["query_id"].to_numpy()[query_idx]
    return pa.table([query_ids, vec_ids, scores], _CANDIDATE_SCHEMA).filter(
        query_ids != vec_ids
    )


def _iter_probed_buckets(
    buckets: np.ndarray, probes: pa.ChunkedArray, dimensions: int
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield query indices and the slice of sorted ``buckets`` they probe; null probes scan all."""

    def iter_chunks(
        indices: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, slice]]:
        step = max(4 * _WORKING_SIZE // ((end - start) * dimensions), 1)
        for offset in range(0, len(indices), step):
            yield indices[offset : offset + step], slice(start, end)

    probes = probes.combine_chunks()
    yield from iter_chunks(np.flatnonzero(probes.is_null()), 0, len(buckets))
    order = np.argsort(probed := probes.flatten().to_numpy())
    probed = probed[order]
    query_idx = probes.value_parent_indices().to_numpy()[order]
    bucket_ids, starts, sizes = np.unique(
        buckets, return_index=True, return_counts=True
    )
    lows = np.searchsorted(probed, bucket_ids)
    highs = np.searchsorted(probed, bucket_ids, "right")
    for low, high, start, end in zip(lows, highs, starts, starts + sizes):
        yield from iter_chunks(query_idx[low:high], start, end)


def _top_k_per_query(
    candidates: list[tuple[np.ndarray, ...]], k: int
) -> tuple[np.ndarray, ...]:
    """Merge batches of (query indices, ids, scores) and keep the top ``k`` per query."""
    query_idx, ids, scores = map(np.concatenate, zip(*candidates))
    order = np.lexsort((ids, -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[top_idx], ids[top_idx], scores[top_idx]


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded or truncated to ``dimensions`` columns.

    Truncation is safe because coordinates that no indexed vector has cannot affect a score.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=0), dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]
