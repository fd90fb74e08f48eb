"""Test nearest-neighbour search against brute force on varied distributions and edge cases."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paceline.llm.neighbours import SearchConfig, find_nearest_neighbours
from paceline.llm.queries import neighbour_search
from paceline.llm.stable_hash import StableHashes
from paceline.sources.tables import read_table
from tests.support import collect_records


def create_embeddings_df(spark, rows):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float32()))]
    df = spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))
    return df.withColumns(
        dict.fromkeys(["cell", "floor", "query_id", "place"], F.lit("extra"))
    )


def compute_recall(neighbours_df, vectors, k=20):
    """Assert that all scores and their ordering are correct, then return recall@k."""
    matrix = np.asarray(vectors, np.float32).astype(float)
    hits = 0
    query_ids = range(0, len(matrix), 20)
    rows = collect_records(neighbours_df, "query_id", "rank")
    assert [(r["query_id"], r["rank"]) for r in rows] == list(
        product(query_ids, range(1, k + 1))
    )
    for i, query_id in enumerate(query_ids):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        scores[query_id] = -math.inf
        neighbours = [(-row["score"], row["vec_id"]) for row in rows[i * k : i * k + k]]
        assert neighbours == sorted(
            {(-scores[vec_id], vec_id) for _, vec_id in neighbours}
        )
        hits += len(
            set(np.argsort(-scores, kind="stable")[:k])
            & {vec_id for _, vec_id in neighbours}
        )
    return hits / len(rows)


def generate_vectors(kind, count=3000):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(count, 24))
    if kind == "clustered":
        return rng.normal(size=(30, 24))[rng.integers(0, 30, count)] + 0.2 * noise
    if kind == "uneven lengths":
        return noise * rng.lognormal(sigma=2, size=(count, 1))
    noise[::3] = noise[0] * 2 + (kind == "near copies") * 1e-4 * noise[::3]
    return noise


@pytest.mark.parametrize(
    "kind", ["clustered", "uneven lengths", "copies", "near copies"]
)
def test_recall_is_at_least_90_percent_with_exact_scores(spark, kind):
    vectors = generate_vectors(kind)
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))

    config = SearchConfig(
        bucket_rows=30, tile_rows=100 if kind == "near copies" else 2000
    )
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), config
    )
    assert compute_recall(neighbours_df, vectors) >= 0.9


def test_recall_on_embeddings_table(spark, medium_tables):
    rows = collect_records(read_table(spark, medium_tables, "embeddings"), "vec_id")

    neighbours_df = neighbour_search(spark, medium_tables)
    assert compute_recall(neighbours_df, [row["embedding"] for row in rows]) >= 0.9


def test_falls_back_to_exact_search_when_probes_are_insufficient(spark):
    vectors = generate_vectors("copies", 400)
    embeddings_df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))

    config = SearchConfig(max_probes=0, tile_rows=200)
    neighbours_df = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 20 = 0"), config
    )
    assert compute_recall(neighbours_df, vectors) == 1


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-2.0]),
        (3, [3.0, 1.0, 5.0]),
        (-4, [3.0, 9.0]),
        (-4, [3.0, 9.0]),
    ]
    embeddings_df = create_embeddings_df(
        spark, [*rows, (None, [9.0]), *enumerate(invalid_vectors, 10)]
    )

    neighbours = collect_records(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.where("vec_id = 1 OR vec_id > 9")
        ),
        "rank",
    )
    assert [[*row.values()] for row in neighbours] == [
        [1, 1, -4, 3],
        [1, 2, 3, 3],
        [1, 3, 2, -2],
    ]
    assert find_nearest_neighbours(embeddings_df.limit(0), embeddings_df).count() == 0
    assert find_nearest_neighbours(embeddings_df, embeddings_df.limit(0)).count() == 0


def test_probes_start_at_query_bucket_and_probabilities_match_hit_rates():
    hashes = StableHashes.draw(dimensions=3, tables=4000, buckets=8, width=3.0, seed=0)
    query = np.eye(3)[:1]
    neighbour = np.array([[0.8, 0.6, 0.0]])
    cosine = np.array([0.8])

    buckets, probabilities = hashes.probes(query, cosine, 5)
    assert (buckets[..., 0] == hashes.buckets(query)).all()
    assert (buckets == hashes.probes(query, cosine, 3**5)[0][..., :5]).all()
    hit_rates = (buckets == hashes.buckets(neighbour)[..., None]).mean(axis=(0, 1))
    assert hit_rates == pytest.approx(probabilities.mean(axis=(0, 1)), abs=0.02)
    assert sorted(hit_rates, reverse=True) == hit_rates.tolist()
