"""Tests for exact and approximate comparisons between athletes."""

import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest

from paceline.operators import club, cohort, previews
from paceline.operators.fitness import fitness_curves
from tests.support import (
    activities,
    make_activity,
    timestamp_at,
    collect_column,
    make_daily_workouts,
    collect_records,
)


@pytest.fixture(scope="module")
def big_club():
    rng = random.Random(0)
    return [
        make_activity(
            f"athlete {index}",
            timestamp_at(days=rng.randrange(40)),
            load=rng.choice(
                [None, 0.0, 50.0, rng.lognormvariate(4, 1), rng.lognormvariate(4, 1)]
            ),
        )
        for index in range(4_000)
        for _ in range(rng.randint(1, 5))
    ]


def assert_quantile(estimate, values, quantile, rank_error):
    sorted_values = sorted(values)
    assert (
        bisect_left(sorted_values, estimate - 1e-9) / len(sorted_values)
        <= quantile + rank_error
    )
    assert (
        bisect_right(sorted_values, estimate + 1e-9) / len(sorted_values)
        >= quantile - rank_error
    )


def test_outliers_require_high_trend_and_nonzero_cohort_variance(spark):
    daily_loads = {"hard": 200.0, **dict.fromkeys("abcde", 50.0)}
    rows = [
        row
        for athlete_id, load in daily_loads.items()
        for row in make_daily_workouts(athlete_id, [load] * 7)
    ]
    rows += make_daily_workouts("a", [50.0, 50.0], first_day=7) + make_daily_workouts(
        "b", [50.0], first_day=7
    )

    scores = collect_records(cohort.cohort_zscores(activities(spark, rows)), "date")
    assert [row["athlete_id"] for row in scores if row["outlier"]] == ["hard"]
    assert [(row["cohort_size"], row["load_z"]) for row in scores[-3:]] == [
        (2, None),
        (2, None),
        (1, None),
    ]


def test_ramp_ranking_includes_rest_days_and_sorts_nulls_last(spark):
    histories = {
        "steady": [10.0] * 28,
        "four hard days": [10.0] * 14 + [30.0] * 4,
        "also steady": [20.0] * 28,
        "new": [0] * 27 + [10.0],
    }
    rows = [
        row
        for athlete_id, loads in histories.items()
        for row in make_daily_workouts(athlete_id, loads)
    ]

    ranking = collect_column(
        cohort.ramp_ranking(activities(spark, rows)), "athlete_id", "place"
    )
    assert ranking == ["also steady", "steady", "four hard days", "new"]


@pytest.mark.parametrize("partitions", [1, 32])
def test_leaderboard_and_percentiles_are_exact_regardless_of_partitioning(
    spark, partitions
):
    loads = {"a": 1.0, "b": 2.0, "c": 2.00000001, "d": 3.0, "e": 1e9}
    rows = [
        make_activity(athlete_id, timestamp_at(), load=load)
        for athlete_id, load in loads.items()
    ]
    sessions_df = activities(spark, rows).repartition(partitions)

    assert collect_column(
        club.leaderboard(sessions_df, size=3), "athlete_id", "place"
    ) == ["e", "d", "b"]
    assert collect_column(
        club.percentiles(sessions_df), "percentile", "athlete_id"
    ) == [20, 60, 60, 80, 100]


def test_recent_form_window_start_is_exclusive(spark):
    starts = [
        ("a", timestamp_at(days=14)),
        ("a", timestamp_at(days=7)),
        ("b", timestamp_at(seconds=1)),
        ("gone", timestamp_at()),
    ]
    form_df = club.recent_form(
        activities(
            spark, [make_activity(athlete_id, start) for athlete_id, start in starts]
        )
    )

    assert [tuple(row.values()) for row in collect_records(form_df, "athlete_id")] == [
        ("a", 50, 50, 0),
        ("b", 0, 50, -50),
    ]


def test_approx_percentiles_are_within_one_percentage_point(spark, big_club):
    estimates = collect_records(
        previews.approx_percentiles(activities(spark, big_club)), "season_load"
    )
    loads = [round(row["season_load"], 4) for row in estimates]
    percentiles = [row["percentile"] for row in estimates]

    assert percentiles == sorted(percentiles)
    assert percentiles == pytest.approx(
        [100 * bisect_right(loads, load) / 4_000 for load in loads], abs=1
    )


def test_approx_session_quantiles_are_within_rank_error(spark, big_club):
    estimates = collect_records(previews.session_quantiles(activities(spark, big_club)))

    assert len(estimates) == 4
    for row in estimates:
        month_sessions = (
            session
            for session in big_club
            if session["start_time"].month == row["month_start"].month
        )
        values = [
            session[row["measure"]]
            for session in month_sessions
            if session[row["measure"]]
        ]
        assert (row["sessions"], row["largest"]) == (len(values), max(values))
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            assert_quantile(row[column], values, quantile, 0.002)


def test_approx_fitness_bands_are_within_rank_error(spark, big_club):
    curves_df = fitness_curves(activities(spark, big_club))
    rows_by_week = defaultdict(list)
    for row in collect_records(curves_df):
        rows_by_week[row["date"] - timedelta(row["date"].weekday())].append(row)

    bands = collect_records(previews.fitness_bands(curves_df))
    assert len(bands) == len(rows_by_week)
    for band in bands:
        week_rows = rows_by_week[band["week_start"]]
        assert band["athletes"] == len({row["athlete_id"] for row in week_rows})
        for column, quantile in (("p10_ctl", 0.1), ("p50_ctl", 0.5), ("p90_ctl", 0.9)):
            assert_quantile(
                band[column], [row["ctl"] for row in week_rows], quantile, 0.01
            )


def test_approx_active_athlete_counts_are_within_five_percent(spark, big_club):
    sessions_df = activities(spark, big_club)
    roster_df = sessions_df.selectExpr("athlete_id", "1L AS club_id").distinct()

    estimates = collect_records(previews.active_athletes(sessions_df, roster_df))
    assert len(estimates) == 40
    for row in estimates:
        session_ages = [
            (session["athlete_id"], (row["date"] - session["start_time"].date()).days)
            for session in big_club
        ]
        assert row["sessions_28d"] == sum(0 <= age < 28 for _, age in session_ages)
        for window_days in (7, 28):
            active_ids = {
                athlete_id for athlete_id, age in session_ages if 0 <= age < window_days
            }
            assert row[f"active_{window_days}d"] == pytest.approx(
                len(active_ids), rel=0.05
            )
