"""Test exact deduplication against a dict-based reference, regardless of range boundaries."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from paceline.llm.exact_dedup import find_exact_duplicates
from paceline.llm.ranges import RangePartitioner
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_same_rows, collect_column, collect_records


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_duplicate_groups_match_brute_force_on_skewed_data(spark, keep, choose):
    common_prefix = "the same long opening of many texts " * 3
    texts = [common_prefix + generate_text(i % 150, 4) for i in range(400)]
    texts += ["Hot Text", "hot text"] * 100
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "ÄB", "Äb", "äb"], start=-20))
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)

    expected = [
        {
            "doc_id": doc_id,
            "keep_id": choose(ids),
            "group_size": len(ids),
            "kept": doc_id == choose(ids),
            "text_sha256": hashlib.sha256(content).hexdigest(),
        }
        for content, ids in groups.items()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(create_documents_df(spark, rows), keep=keep), expected
    )


def test_keeps_one_of_identical_rows_and_orders_null_ids_last(spark):
    rows = [(5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]

    result = collect_records(find_exact_duplicates(create_documents_df(spark, rows)))
    row_counts = Counter((row["doc_id"], row["keep_id"], row["kept"]) for row in result)
    assert row_counts == Counter(
        [
            (5, 5, True),
            (5, 5, False),
            (None, 5, False),
            (None, None, True),
            (None, None, False),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).count() == 0


def test_range_partitions_are_ordered_and_balanced(spark):
    keys_df = spark.range(4000).select((F.col("id") * F.col("id")).alias("key"))

    partitioner = RangePartitioner.sample(keys_df, F.col("key"), 7)
    range_ids = collect_column(partitioner.partition(keys_df, "key"), "range", "key")
    assert range_ids == sorted(range_ids)
    assert set(range_ids) == set(range(7))
    assert max(Counter(range_ids).values()) < 2 * 4000 / 7


def test_sample_by_size_balances_bytes_instead_of_row_counts(spark):
    df = spark.range(20_000).selectExpr("id AS key", "if(id < 1000, 200, 1) AS size")

    partitioner = RangePartitioner.sample_by_size(
        df, F.col("key"), F.col("size"), range_size=20_000, least=2
    )
    totals = (
        partitioner.partition(df, "key").groupBy("range").agg(F.sum("size")).collect()
    )
    assert len(totals) == 11
    assert all(10_000 < total < 30_000 for _, total in totals)
