"""Hand-calculated test cases covering null handling, ties and boundary conditions."""

import datetime as dt

import pyarrow as pa
import pytest

from paceline.models.calibration import calibrate_source_load
from paceline.operators import (
    audit,
    club,
    cohort,
    migration,
    training_plan,
    volume,
    workload,
)
from paceline.operators.club_settings import configured_cleaning
from paceline.operators.deliveries import quality_profile
from tests.support import (
    activities,
    make_activity,
    timestamp_at,
    make_daily_workouts,
    export,
    exports,
    date_at,
    collect_records,
)

# EWMA smoothing factors applied to daily load for fitness (CTL) and fatigue (ATL).
SLOW, FAST = 2 / 43, 2 / 8


def near(value):
    return pytest.approx(value, abs=1e-9)


def create_df(spark, columns, *rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(columns.split(), r)) for r in rows])
    )


def values(df, *sort_cols):
    return [tuple(row.values()) for row in collect_records(df, *sort_cols)]


def create_roster_df(spark, **club_by_athlete):
    return create_df(spark, "athlete_id club_id", *club_by_athlete.items())


def plan(spark, *entries):
    rows = [(athlete_id, str(date_at(day)), load) for athlete_id, day, load in entries]
    entries = create_df(spark, "athlete_id week_start planned_load", *rows)
    return training_plan.load_training_plan(entries)


def test_time_in_zones_assigns_boundary_to_upper_zone_and_zero_fills_weeks(spark):
    rows = [
        make_activity("a", timestamp_at(days=-1)),
        make_activity("a", timestamp_at(), hr_mean=68.0, lthr=100.0),
        make_activity(
            "a", timestamp_at(days=6), hr_mean=67.9, lthr=100.0, duration_min=10.0
        ),
        make_activity("a", timestamp_at(days=14), hr_mean=200.0, lthr=100.0),
        make_activity("no threshold", timestamp_at(), hr_mean=150.0),
    ]

    assert values(volume.time_in_zones(activities(spark, rows)), "week_start") == [
        ("a", date_at(0), 10, 30, 0, 0, 0),
        ("a", date_at(7), 0, 0, 0, 0, 0),
        ("a", date_at(14), 0, 0, 0, 0, 0),
    ]


def test_load_trend_includes_rest_days_with_7_day_minimum_and_28_day_window(spark):
    rows = make_daily_workouts(
        "a", [70.0, 0, 0, 0, 0, 70.0] + [70.0] * 4 + [0] * 18 + [280.0]
    )

    trends = [
        row[3:] for row in values(cohort.load_trend(activities(spark, rows)), "date")
    ]
    assert trends[:3] == [(None, None), (None, None), (210 / 7, None)]
    assert trends[5:] == [(420 / 10, None), (630 / 28, 700 / 7)]


def test_weekly_load_keeps_null_load_weeks_and_omits_inactive_weeks(spark):
    rows = [
        make_activity("a", timestamp_at(microseconds=-1)),
        *[make_activity("a", timestamp_at())] * 2,
    ]
    rows.append(make_activity("a", timestamp_at(days=14), load=None))

    weekly_loads = values(volume.weekly_load(activities(spark, rows)), "week_start")
    assert weekly_loads == [
        (date_at(-7), "a", 50),
        (date_at(0), "a", 100),
        (date_at(14), "a", 0),
    ]


def test_volume_by_week_ending_includes_monday_end_date(spark):
    weekly_df = migration.volume_by_week_ending(
        activities(spark, make_daily_workouts("a", [1.0, 2.0, 4.0], -1))
    )

    assert values(weekly_df.select("week_end", "load_total"), "week_end") == [
        (date_at(0), 3),
        (date_at(7), 4),
    ]


def test_fitness_summary_interpolates_median_and_separates_iso_years(spark):
    rows = [
        ("a", 0, 1.0, None),
        ("a", 1, 2.0, 0.0),
        ("b", 5, 4.0, None),
        ("b", 6, 9.0, 0.0),
    ]
    rows.append(("c", 364, 7.0, None))
    curves_df = create_df(
        spark,
        "athlete_id date ctl tsb",
        *((a, date_at(d), c, t) for a, d, c, t in rows)
    )

    assert values(club.fitness_summary(curves_df), "week_start") == [
        (date_at(0), 2024, 1, 4, 3, 2),
        (dt.date(2024, 12, 30), 2025, 1, 7, 7, 1),
    ]


def test_nightly_season_totals_accumulate_by_received_date(spark):
    rows = [
        make_activity("a", timestamp_at(days=3), load=None),
        make_activity("a", timestamp_at(days=3)),
    ]
    rows.append(
        make_activity(
            "a", timestamp_at(), load=0.25, received_at=timestamp_at(days=9, hours=23)
        )
    )

    totals = values(club.nightly_season_totals(activities(spark, rows)), "night")
    assert totals == [("a", date_at(3), 50, 50, 2), ("a", date_at(9), 0.25, 50.25, 3)]


def test_quality_profile_counts_invalid_values_and_groups_null_and_empty_sources(spark):
    rows = [
        export(source=None, load="n/a", hr_mean="inf", ftp="", lthr="150", sport="RUN"),
        export(source="", start_time="never", sport=" run"),
    ]

    assert values(quality_profile(exports(spark, rows))) == [
        ("(none)", date_at(0), 2, 1, 2, 1, 0, 0, 1)
    ]


def test_monthly_summaries_ignore_nulls_for_latest_ftp_and_mean_heart_rate(spark):
    rows = [
        make_activity("a", timestamp_at(), ftp=200.0, hr_mean=100.0),
        make_activity("a", timestamp_at(), ftp=190.0, hr_mean=140.0),
        make_activity("a", timestamp_at(days=31, microseconds=-1), load=None),
        make_activity("a", timestamp_at(days=366)),
    ]

    assert values(volume.monthly_summaries(activities(spark, rows)), "month_start") == [
        ("a", "run", date_at(0), 3, 2, 90, 100, 120, 190),
        ("a", "run", date_at(366), 1, 1, 30, 50, None, None),
    ]


def test_zscores_are_computed_per_club(spark):
    loads = {"a": 10.0, "b": 20.0, "c": 30.0, "alone": 500.0, "clubless": 900.0}
    rows = [
        row
        for athlete, load in loads.items()
        for row in make_daily_workouts(athlete, [load] * 7)
    ]
    roster_df = create_roster_df(spark, a=1, b=1, c=1, alone=2, clubless=None)

    scores_df = cohort.per_club_zscores(activities(spark, rows), roster_df).where(
        "cohort_size > 0"
    )
    assert values(
        scores_df.select("athlete_id", "cohort_size", "load_z"), "athlete_id"
    ) == [
        ("a", 3, near(-1)),
        ("alone", 1, None),
        ("b", 3, near(0)),
        ("c", 3, near(1)),
    ]


def test_club_standings_tie_at_four_decimals_and_include_inactive_members(spark):
    rows = [
        make_activity("a", timestamp_at()),
        make_activity("b", timestamp_at(), load=50.00001),
        make_activity("guest", timestamp_at()),
    ]

    standings_df = club.club_standings(
        activities(spark, rows), create_roster_df(spark, a=1, b=1, c=1, d=2)
    )
    assert [row[3:] for row in values(standings_df, "athlete_id")] == [
        *[(3, 1, 100, pytest.approx(0.5))] * 2,
        (3, 3, near(100 / 3), 0),
        (1, 1, 100, None),
    ]


def test_leaderboard_history_breaks_ties_by_id_and_resets_previous_rank_after_gap(
    spark,
):
    rows = [
        ("a", 6, 5.0),
        ("b", 6, 5.0000001),
        ("b", 7, 99.0),
        ("a", 13, 1.0),
        ("b", 13, 2.0),
    ]
    rows += [("a", 20, 1.0), ("a", 27, 1.0)]
    curves_df = create_df(
        spark, "athlete_id date ctl", *((a, date_at(d), ctl) for a, d, ctl in rows)
    )

    assert values(club.leaderboard_history(curves_df, size=1).drop("ctl"), "date") == [
        (date_at(6), 1, "a", None, 1),
        (date_at(13), 1, "b", None, 1),
        (date_at(20), 1, "a", None, 2),
        (date_at(27), 1, "a", 1, 3),
    ]


def test_volume_rollup_counts_distinct_athletes_and_separates_null_club_from_grand_total(
    spark,
):
    rows = [
        make_activity("a", timestamp_at()),
        make_activity("a", timestamp_at(), sport="swim", load=None),
        make_activity("x", timestamp_at()),
    ]

    rollup_df = club.volume_rollup(
        activities(spark, rows), create_roster_df(spark, a=1)
    )
    assert {row for row in values(rollup_df) if row[0] != "sport"} == {
        ("month", 1, date_at(0), None, 2, 1, 60, 50),
        ("month", None, date_at(0), None, 1, 1, 30, 50),
        ("club", 1, None, None, 2, 1, 60, 50),
        ("club", None, None, None, 1, 1, 30, 50),
        ("all", None, None, None, 3, 2, 90, 100),
    }


def test_plan_adherence_ignores_zero_load_future_and_non_monday_entries(spark):
    entries = [
        ("a", 0, 100.0),
        ("a", 7, 100.0),
        ("a", 8, 9.0),
        ("a", 14, 0.0),
        ("a", 21, 9.0),
    ]
    activities_df = activities(
        spark,
        [
            make_activity("a", timestamp_at(days=2)),
            make_activity("a", timestamp_at(days=14)),
        ],
    )

    assert values(
        training_plan.plan_adherence(activities_df, plan(spark, *entries))
    ) == [("a", 2, 1, 1, 200, 50, 25)]


def test_fitness_projection_decays_until_planned_week_starts(spark):
    activities_df = activities(
        spark,
        [
            make_activity("a", timestamp_at(days=4)),
            make_activity("b", timestamp_at(days=5)),
        ],
    )

    projection_df = training_plan.fitness_projection(
        activities_df, plan(spark, ("a", 7, 70.0)), days=2
    )
    sunday, monday, *_ = values(projection_df, "athlete_id", "date")
    ctl = 50 * SLOW * (1 - SLOW) ** 2
    atl = 50 * FAST * (1 - FAST) ** 2
    assert sunday[1:5] == (date_at(6), 0, near(ctl), near(atl))
    assert monday[2:] == near(
        (10, ctl + (10 - ctl) * SLOW, atl + (10 - atl) * FAST, ctl - atl)
    )


def test_overreach_episode_lasts_while_load_spike_is_in_acute_window(spark):
    loads = [10.0] * 28 + [200.0] + [10.0] * 8 + [900.0]

    episodes_df = workload.overreach_episodes(
        activities(spark, make_daily_workouts("a", loads))
    )
    first, second = collect_records(episodes_df, "start_date")
    assert (first["start_date"], first["end_date"], first["days"]) == (
        date_at(28),
        date_at(34),
        7,
    )
    assert (first["peak_acwr"], first["load"]) == (near(260 / (470 / 4)), 260)
    assert (first["days_since_previous"], second["days_since_previous"]) == (None, 3)


def test_calibration_pairs_only_duplicates_with_positive_load_in_both_sources(spark):
    pairs = [
        ("run", 10.0, 21.0),
        ("run", 20.0, 41.0),
        ("run", 0.0, 9.0),
        ("swim", 5.0, 4.0),
    ]
    rows = [
        make_activity(
            "a", timestamp_at(days=day), sport=sport, source=source, load=load
        )
        for day, (sport, *loads) in enumerate(pairs)
        for source, load in zip(("garmin", "strava"), loads)
    ]

    assert values(calibrate_source_load(activities(spark, rows)), "sport") == [
        ("run", 2, -16, near(2), near(1), near(1)),
        ("swim", 1, 1, None, None, None),
    ]


def test_club_settings_fall_back_to_defaults_independently(spark):
    rows = [
        make_activity(athlete, timestamp_at(seconds=offset))
        for athlete in ("member", "guest")
        for offset in (0, 60)
    ]
    defaults = {"ftp": 0.0, "lthr": 150.0, "css_pace_s_per_100m": -1.0}
    dedup_config = {"overlap_tolerance_s": 60}
    clubs_df = create_df(
        spark, "club_id dedup athlete_defaults", (1, dedup_config, defaults)
    )

    cleaned_df = configured_cleaning(
        activities(spark, rows), create_roster_df(spark, member=1), clubs_df
    )
    assert values(cleaned_df.select("athlete_id", "ftp", "lthr"), "athlete_id") == [
        *[("guest", 230, 165)] * 2,
        ("member", 230, 150),
    ]


def test_migration_impact_reports_duplicate_missed_by_fixed_time_buckets(spark):
    rows = [
        make_activity("a", timestamp_at(seconds=39)),
        make_activity("a", timestamp_at(seconds=40)),
    ]
    rows.append(make_activity("b", timestamp_at(), load=70.0))

    assert values(
        migration.migration_impact(activities(spark, rows)), "athlete_id"
    ) == [
        ("a", 1, 50, 50, 2, 100, 100),
        ("b", 1, 70, 100, 1, 70, 50),
    ]


def test_outlier_detection_scores_against_median_and_requires_20_sessions(spark):
    loads = [30.0] * 10 + [90.0] * 9 + [300.0]
    rows = make_daily_workouts("a", loads) + make_daily_workouts("too few", loads[1:])

    assert values(audit.odd_sessions(activities(spark, rows))) == [
        (20, "a", "run", 10, 2, 1, near(0.6745 * 8))
    ]


def test_session_lineage_maps_duplicate_segment_to_first_row_of_session(spark):
    segment_start = timestamp_at(minutes=33)
    rows = [
        make_activity("a", segment_start, source="garmin"),
        make_activity("a", segment_start),
        make_activity("a", timestamp_at()),
    ]

    assert values(audit.session_lineage(activities(spark, rows)), "row_id") == [
        (1, "a", 2, 3, timestamp_at(), "copy"),
        (2, "a", 2, 3, timestamp_at(), "piece"),
        (3, "a", 3, 3, timestamp_at(), "head"),
    ]
