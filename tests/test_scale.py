"""Tests for distributed alternatives to single-partition windows, and for the main query plans."""

import random
import statistics

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paceline.queries import athletes, cleaning, club, loading
from paceline.scale import ordered
from paceline.scale.components import connected_components
from paceline.scale.crowding import (
    MAX_LISTED_ACCOUNTS,
    join_athlete_lookup,
    split_skewed_accounts,
)
from paceline.scale.medians import exact_medians
from paceline.scale.ranking import with_cumulative_count
from tests.support import (
    SKEW_CONF,
    assert_same_rows,
    collect_column,
    configured,
    get_executed_plan,
    collect_records,
)


@pytest.fixture
def many_slices(spark):
    with configured(spark, SKEW_CONF):
        yield


@pytest.mark.usefixtures("many_slices")
def test_sliced_scans_match_window_functions(spark):
    df = spark.range(500).selectExpr(
        "id",
        "if(id < 450, 0, id % 7) AS key",
        "if(id % 97 = 60, hash(id) % 50, NULL) AS value",
    )
    value = F.col("value")
    scans = {
        "previous": ordered.previous_row(value),
        "next": ordered.next_row(value),
        "sum": ordered.running_sum(F.zeroifnull(value)),
        "min": ordered.running_min(value),
        "max": ordered.max_before(value),
        "latest": ordered.last_non_null(value),
        "earliest": ordered.first_non_null(value),
        "total": ordered.group_total(value),
    }
    unsliced, sliced = (
        rows_cls.of(df, ["key"], ["id"])
        for rows_cls in (ordered.OrderedRows, ordered.SlicedRows)
    )

    assert max(collect_column(sliced.frame.groupBy("_slice").count(), "count")) < 125
    assert_same_rows(sliced.scan(**scans).rows, unsliced.scan(**scans).rows)


@pytest.mark.usefixtures("many_slices")
def test_cumulative_count_handles_ties_of_any_size(spark):
    df = spark.range(400).selectExpr(
        "id % 3 AS club", "if(id < 200, 0, id % 23) AS load"
    )

    ranked = collect_records(with_cumulative_count(df, F.col("club"), F.col("load")))
    assert len(ranked) == 400
    for row in ranked:
        loads = [other["load"] for other in ranked if other["club"] == row["club"]]
        assert row["group_size"] == len(loads)
        assert row["at_or_below"] == sum(load <= row["load"] for load in loads)


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize("crowded_accounts", [2, MAX_LISTED_ACCOUNTS + 1])
def test_skewed_accounts_are_split_and_lookup_matches_left_join(
    spark, crowded_accounts
):
    df = spark.range(crowded_accounts * 4 + 3).selectExpr(
        "id", "string(id DIV 4) AS athlete_id"
    )
    roster_df = spark.range(1, 2_000).selectExpr(
        "string(id) AS athlete_id", "id % 7 AS club_id"
    )

    assert [split_df.count() for split_df in split_skewed_accounts(df)] == [
        3,
        crowded_accounts * 4,
    ]
    assert_same_rows(
        join_athlete_lookup(df, roster_df), df.join(roster_df, "athlete_id", "left")
    )


def test_medians_are_exact_for_small_and_large_groups(spark):
    rng = random.Random(0)
    groups = {
        f"{size} values": [rng.expovariate(1) for _ in range(size)]
        for size in (1, 2, 10_000, 40_001)
    }
    groups["two heaps"] = [1.0, 9.0] * 10_000
    groups["all equal"] = [3.0] * 12_000
    rows = [
        {"group": name, "value": value}
        for name, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows)).repartition(5)

    medians = collect_records(exact_medians(df, ["group"], "value", "median"))
    assert {row["group"]: row["median"] for row in medians} == {
        name: statistics.median(values) for name, values in groups.items()
    }


def test_connected_components_resolve_long_chains(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (101, 102),
        (102, 100),
        (100, 101),
        (200, 200),
    ]

    components = collect_records(
        connected_components(spark.createDataFrame(edges, "a int, b int"))
    )
    expected_roots = dict.fromkeys(range(1, 40), 0) | {101: 100, 102: 100}
    assert {row["node"]: row["root"] for row in components} == expected_roots


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (loading.load_activities, 0),
        (cleaning.clean_activities, 1),
        (cleaning.threshold_history, 1),
        (athletes.weekly_volume, 2),
        (athletes.readiness_scores, 2),
        (athletes.overreach_episodes, 2),
    ],
)
def test_query_has_expected_shuffle_count(spark, small_tables, query, shuffles):
    assert get_executed_plan(query(spark, small_tables)).count("Exchange") == shuffles


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_tables):
    assert "notes" not in get_executed_plan(
        loading.load_activities(spark, small_tables)
    )
    assert "hr_mean" not in get_executed_plan(
        athletes.weekly_volume(spark, small_tables)
    )
    assert "GreaterThan(start_time" in get_executed_plan(
        club.recent_form(spark, small_tables)
    )
