"""Edge case tests for volume, zone, fitness, workload and training plan metrics."""

import random

import pytest

from paceline import DEFAULTS
from paceline.operators import club_settings, fitness, training_plan, volume, workload
from paceline.operators.readiness_grid import unpivot_grid, readiness_grid
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_daily_workouts,
    date_at,
    collect_records,
)

CLUB_SCHEMA = """club_id long, club_name string, week_anchor string,
    pmc struct<ctl_days: int, atl_days: int>,
    acwr struct<acute_days: int, chronic_days: int,
        flag_threshold: double, min_chronic_load: double>,
    zones struct<edges_pct_lthr: array<double>, labels: array<string>>"""


def test_weeks_start_on_anchor_day_and_gaps_are_zero_filled(spark):
    start_times = [
        timestamp_at(seconds=-1),
        timestamp_at(),
        timestamp_at(days=7, seconds=-1),
        timestamp_at(days=15),
    ]
    activities_df = activities(
        spark, [make_activity("a", start) for start in start_times]
    )

    weeks = collect_records(volume.weekly_volume(activities_df), "week_start")
    assert [
        (week["week_start"], week["load_run"], week["load_swim"]) for week in weeks
    ] == [
        (date_at(-7), 50, 0),
        (date_at(0), 100, 0),
        (date_at(7), 0, 0),
        (date_at(14), 50, 0),
    ]
    sunday_weeks_df = volume.weekly_volume(
        activities_df, DEFAULTS.merged({"week_anchor": "sun"})
    )
    assert collect_column(sunday_weeks_df, "load_total", "week_start") == [100, 50, 50]


def test_zone_lower_bound_is_inclusive(spark):
    labels_by_hr = {
        -1: None,
        0: "Z1",
        67.9: "Z1",
        68: "Z2",
        83: "Z3",
        94: "Z4",
        105: "Z5",
        200: None,
    }
    rows = [
        make_activity("a", timestamp_at(), hr_mean=float(hr), lthr=100.0)
        for hr in labels_by_hr
    ]
    rows += [
        make_activity("a", timestamp_at(), hr_mean=150.0, lthr=0.0),
        make_activity("a", timestamp_at(), lthr=100.0),
    ]

    zones_df = volume.session_zones(activities(spark, rows))
    assert collect_column(zones_df, "zone_label", "workout_id") == [
        *labels_by_hr.values(),
        None,
    ]


def test_weeks_are_aggregated_separately_per_iso_year(spark):
    rows = [
        make_activity("a", timestamp_at(days=day), load=load)
        for day, load in ((0, 1.0), (364, 2.0), (371, 4.0))
    ]

    weeks = collect_records(
        volume.season_over_season(activities(spark, rows)), "iso_year", "iso_week"
    )
    assert [tuple(week.values())[1:] for week in weeks] == [
        (2024, 1, 1.0, 1.0, None, None),
        (2025, 1, 2.0, 2.0, 1.0, 1.0),
        (2025, 2, 4.0, 6.0, None, 1.0),
    ]


@pytest.mark.parametrize(("ctl_days", "atl_days"), [(42, 7), (365, 1)])
def test_fitness_curves_match_reference_ewma_over_long_history(
    spark, ctl_days, atl_days
):
    rng = random.Random(0)
    loads = [
        80.0,
        *(rng.choice([0, rng.uniform(10, 200)]) for _ in range(5_000)),
        *[0] * 3_000,
        5.0,
    ]
    settings = DEFAULTS.merged({"pmc": {"ctl_days": ctl_days, "atl_days": atl_days}})
    ctl = brute_force.compute_ewma(loads, ctl_days)
    atl = brute_force.compute_ewma(loads, atl_days)
    tsb = [
        None,
        *(day_ctl - day_atl for day_ctl, day_atl in zip(ctl, atl, strict=True)),
    ]

    assert_same_rows(
        fitness.fitness_curves(
            activities(spark, make_daily_workouts("a", loads)), settings
        ),
        [
            {
                "athlete_id": "a",
                "date": date_at(day),
                "ctl": ctl[day],
                "atl": atl[day],
                "tsb": tsb[day],
            }
            for day in range(len(loads))
        ],
    )


def test_acwr_flag_requires_ratio_above_threshold_and_min_chronic_load(spark):
    histories = {
        "early spike": [50.0] * 14 + [700.0],
        "exactly 1.5": [5.0] * 21 + [9.0] * 7,
        "low baseline": [0.1] * 27 + [9.0],
        "baseline of 10": [1.0] + [0] * 26 + [39.0],
        "six days": [1.0] * 5 + [500.0],
    }
    rows = [
        row
        for name, loads in histories.items()
        for row in make_daily_workouts(name, loads)
    ]

    latest_by_athlete = {
        row["athlete_id"]: row
        for row in collect_records(workload.acwr_flags(activities(spark, rows)), "date")
    }
    assert {name for name, row in latest_by_athlete.items() if row["flag"]} == {
        "early spike",
        "baseline of 10",
    }
    assert latest_by_athlete["low baseline"]["acwr"] > 1.5
    assert (
        latest_by_athlete["six days"]["chronic"],
        latest_by_athlete["six days"]["flag"],
    ) == (None, False)


def test_readiness_requires_five_days_of_non_constant_tsb(spark):
    rows = make_daily_workouts("a", [50.0] * 7) + [
        make_activity("flat", timestamp_at(days=day), load=None) for day in (0, 9)
    ]

    scores = collect_column(
        fitness.readiness_scores(activities(spark, rows)),
        "readiness",
        "athlete_id",
        "date",
    )
    assert [score is not None for score in scores] == [False] * 5 + [True] * 2 + [
        False
    ] * 10


def test_grid_keeps_inactive_athletes_and_omits_dates_outside_all_timelines(spark):
    rows = make_daily_workouts("retired", [50.0] * 9) + make_daily_workouts(
        "new", [50.0] * 2, first_day=100
    )

    grid_df = readiness_grid(activities(spark, rows), days=3)
    assert grid_df.columns == [
        "athlete_id",
        *(date_at(day).isoformat() for day in (8, 100, 101)),
    ]
    cells = collect_column(unpivot_grid(grid_df), "readiness", "athlete_id", "date_no")
    assert [cell is not None for cell in cells] == [
        False,
        False,
        False,
        True,
        False,
        False,
    ]


def test_late_workout_revises_only_flags_evaluated_before_arrival(spark):
    late_workout = make_activity(
        "a", timestamp_at(days=20), load=600.0, received_at=timestamp_at(days=23)
    )
    activities_df = activities(
        spark, [*make_daily_workouts("a", [50.0] * 30), late_workout]
    )

    revisions = collect_records(workload.late_flag_revisions(activities_df), "date")
    assert [
        (row["date"], row["known_acwr"], row["final_flag"]) for row in revisions
    ] == [
        (date_at(20), pytest.approx(1.0), True),
        (date_at(21), pytest.approx(1.0), True),
    ]


def test_training_break_requires_fourteen_idle_days(spark):
    activities_df = activities(
        spark, [make_activity("a", timestamp_at(days=day)) for day in (0, 14, 29)]
    )

    (break_row,) = collect_records(workload.training_breaks(activities_df))
    assert (
        break_row["last_date"],
        break_row["return_date"],
        break_row["idle_days"],
    ) == (date_at(14), date_at(29), 14)


def test_full_allowances_reach_but_never_exceed_acwr_threshold(spark):
    history = make_daily_workouts("a", [60.0, 0, 40.0] * 10)
    schedule = collect_records(
        training_plan.safe_load_schedule(activities(spark, history)), "date"
    )
    scheduled_workouts = make_daily_workouts(
        "a", [day["allowance"] for day in schedule], first_day=30
    )

    days = collect_records(
        workload.acwr_flags(activities(spark, history + scheduled_workouts)), "date"
    )[30:]
    for planned, actual in zip(schedule, days, strict=True):
        assert planned["acwr"] == pytest.approx(actual["acwr"])
        assert not actual["flag"]
    assert max(day["acwr"] for day in days) == pytest.approx(1.5)


def test_allowance_accounts_for_load_leaving_chronic_window(spark):
    history = make_daily_workouts(
        "a", [1000.0] + [0] * 18 + [100.0]
    ) + make_daily_workouts("latest", [1.0], first_day=26)

    schedule = collect_records(
        training_plan.safe_load_schedule(activities(spark, history)), "date"
    )
    assert schedule[0]["allowance"] == pytest.approx(0.6 * 100)
    assert max(day["acwr"] for day in schedule) == pytest.approx(1.5)


def test_club_settings_match_equivalent_settings_file(spark):
    overrides = {
        "pmc": {"ctl_days": 10},
        "acwr": {"acute_days": 3, "chronic_days": 11, "min_chronic_load": 0},
    }
    clubs_df = spark.createDataFrame(
        [(1, "", None, (10, 0), (3, 11, -1.0, 0.0), None)], CLUB_SCHEMA
    )
    roster_df = spark.createDataFrame(
        [("member", 1), ("guest", 9)], "athlete_id string, club_id long"
    )
    loads = [random.Random(day).choice([0, 1.0, 9.0]) for day in range(60)]
    member_df, guest_df = (
        activities(spark, make_daily_workouts(name, loads, -20_000))
        for name in ("member", "guest")
    )

    def compute_expected(activities_df, settings):
        flags_df = workload.acwr_flags(activities_df, settings)
        return fitness.fitness_curves(activities_df, settings).join(
            flags_df, ["athlete_id", "date"]
        )

    assert_same_rows(
        club_settings.configured_load_model(
            member_df.union(guest_df), roster_df, clubs_df
        ),
        compute_expected(member_df, DEFAULTS.merged(overrides)).union(
            compute_expected(guest_df, DEFAULTS)
        ),
    )


def test_invalid_zone_settings_are_reported_and_fall_back_to_defaults(spark):
    zone_settings = [
        ([0.0, 1.0], ["all"]),
        ([0.0, None], ["all"]),
        ([0.0, 1.0, 1.0], ["easy", "hard"]),
        ([0.0, 1.0], None),
        None,
    ]
    clubs_df = spark.createDataFrame(
        [(n, "", "x", None, None, z) for n, z in enumerate(zone_settings)], CLUB_SCHEMA
    )
    roster_df = clubs_df.selectExpr("string(club_id) AS athlete_id", "club_id")
    activities_df = activities(
        spark,
        [
            make_activity(str(n), timestamp_at(), hr_mean=70.0, lthr=100.0)
            for n in range(6)
        ],
    )

    problems = collect_column(
        club_settings.unusable_zone_settings(clubs_df), "problem", "club_id"
    )
    assert problems == ["null_entry", "edges_not_rising", "labels_do_not_fit_edges"]
    labels = collect_column(
        club_settings.configured_zones(activities_df, roster_df, clubs_df),
        "zone_label",
        "athlete_id",
    )
    assert labels == ["all", *["Z2"] * 5]
