"""Tests for deduplication, session stitching and threshold filling, with and without skew."""

import random
from itertools import accumulate
from unittest.mock import patch

import pytest

from paceline.operators import audit, long_chains
from paceline.operators.cleaning import clean_activities
from paceline.operators.dedup import dedup_sessions, dedup_sessions_on_grid
from paceline.operators.repeats import as_submissions, merge_repeats
from paceline.operators.stitch import chunk_skewed_rows, stitch_sessions
from paceline.operators.thresholds import (
    fill_attributes,
    threshold_history,
    thresholds_as_of,
)
from tests import brute_force
from tests.support import (
    SKEW_CONF,
    activities,
    make_activity,
    assert_same_rows,
    timestamp_at,
    collect_column,
    configured,
    assign_ids,
    collect_records,
    generate_overlapping_history,
)

HISTORY = [
    *generate_overlapping_history(seed=1, athletes=3, rows_each=300),
    make_activity("lone", timestamp_at(), row_id=0),
]


@pytest.mark.parametrize("conf", [{}, SKEW_CONF], ids=["ordinary", "crowded"])
@pytest.mark.parametrize(
    ("job", "rule"),
    [
        (dedup_sessions, brute_force.dedup),
        (stitch_sessions, brute_force.stitch),
        (fill_attributes, brute_force.fill),
        (clean_activities, brute_force.clean),
    ],
)
def test_cleaning_overlapping_history_matches_brute_force(spark, conf, job, rule):
    with configured(spark, conf):
        assert_same_rows(job(activities(spark, HISTORY)), rule(assign_ids(HISTORY)))


@pytest.mark.parametrize(
    "job",
    [
        threshold_history,
        audit.session_lineage,
        audit.overlapping_sessions,
        audit.odd_sessions,
    ],
)
def test_skew_handling_does_not_change_results(spark, job):
    activities_df = activities(spark, HISTORY)
    expected = collect_records(job(activities_df))

    assert expected
    with configured(spark, SKEW_CONF):
        assert_same_rows(job(activities_df), expected)


def test_dedup_is_transitive_within_tolerance_but_not_across_grid_buckets(spark):
    activities_df = activities(
        spark,
        [make_activity("a", timestamp_at(seconds=s)) for s in (39, 41, 81, 121.000001)],
    )

    assert collect_column(dedup_sessions(activities_df), "copies", "start_time") == [
        3,
        1,
    ]
    assert collect_column(dedup_sessions_on_grid(activities_df), "copies") == [
        1,
        1,
        1,
        1,
    ]


def test_surviving_record_inherits_thresholds_but_not_heart_rate_from_duplicates(spark):
    rows = [
        make_activity("a", timestamp_at(), source="garmin", hr_mean=150.0, ftp=250.0),
        make_activity("a", timestamp_at(seconds=9)),
    ]

    (session,) = collect_records(dedup_sessions(activities(spark, rows)))
    assert (session["source"], session["hr_mean"], session["ftp"]) == (
        "strava",
        None,
        250.0,
    )


def test_gaps_accumulate_within_session(spark):
    starts_by_athlete = {
        "3 and 3": (0, 33, 66),
        "4 and 4": (0, 34, 68),
        "4 and -2": (0, 34, 62),
        "-1": (0, 29),
    }
    rows = [
        make_activity(athlete_id, timestamp_at(minutes=start))
        for athlete_id, starts in starts_by_athlete.items()
        for start in starts
    ]
    rows += [
        make_activity("swim between", timestamp_at(minutes=start)) for start in (0, 33)
    ]
    rows += [make_activity("swim between", timestamp_at(minutes=31), sport="swim")]

    fragment_counts = {}
    for session in collect_records(
        stitch_sessions(activities(spark, rows)), "start_time"
    ):
        fragment_counts.setdefault(session["athlete_id"], []).append(session["pieces"])
    assert fragment_counts == {
        "3 and 3": [3],
        "4 and 4": [2, 1],
        "4 and -2": [3],
        "-1": [1, 1],
        "swim between": [1, 1, 1],
    }


@pytest.mark.parametrize("conf", [{}, SKEW_CONF], ids=["ordinary", "crowded"])
def test_stitching_long_fragment_and_duplicate_chains_matches_brute_force(spark, conf):
    scenarios = {
        "endless": (1.0, 1.0),
        "pairs": (5.0, 1.0),
        "copies": (0.0, 2.0),
        "empty": (0.0, 0.0),
    }
    rows = assign_ids(
        make_activity(
            athlete_id,
            timestamp_at(minutes=n * interval_min),
            duration_min=duration_min,
            hr_mean=n % 7 * 30.0 or None,
        )
        for athlete_id, (interval_min, duration_min) in scenarios.items()
        for n in range(2_000)
    )
    with configured(spark, conf):
        assert_same_rows(
            stitch_sessions(activities(spark, rows)), brute_force.stitch(rows)
        )


def test_merging_repeats_incrementally_preserves_clean_sessions(spark):
    submissions_df = as_submissions(
        activities(spark, HISTORY).drop("workout_id", "received_at")
    )
    even_df = submissions_df.where("row_id % 2 = 0")
    odd_df = submissions_df.where("row_id % 2 = 1")
    incremental_df = merge_repeats(merge_repeats(odd_df).union(even_df))

    assert incremental_df.count() < len(HISTORY)
    assert_same_rows(incremental_df, merge_repeats(submissions_df))
    assert_same_rows(clean_activities(incremental_df), brute_force.clean(HISTORY))


def test_resubmitted_threshold_does_not_override_earlier_duplicate(spark):
    ftp_readings = [("manual", None), ("console", 200.0), ("manual", 210.0)]
    activities_df = activities(
        spark,
        [
            make_activity("a", timestamp_at(), source=source, ftp=ftp)
            for source, ftp in ftp_readings
        ],
    )
    merged_df = merge_repeats(
        as_submissions(activities_df.drop("workout_id", "received_at"))
    )

    assert collect_column(clean_activities(merged_df), "ftp") == [200.0]


def test_row_counts_and_load_totals_reconcile(spark):
    for row in collect_records(
        audit.audit_load_conservation(activities(spark, HISTORY))
    ):
        assert (
            row["raw_rows"]
            == row["dropped_copies"] + row["merged_pieces"] + row["sessions"]
        )
        reconciled_load = row["dropped_load"] + row["blanked_load"] + row["clean_load"]
        assert (row["raw_load"], row["weekly_load"]) == pytest.approx(
            (reconciled_load, row["clean_load"])
        )


def test_reverted_threshold_starts_new_validity_interval(spark):
    ftp_readings = [
        (0, 200.0),
        (1, 200.0),
        (2, 999.0),
        (2, 210.0),
        (3, None),
        (4, 200.0),
    ]
    activities_df = activities(
        spark,
        [
            make_activity("a", timestamp_at(days=day), ftp=ftp)
            for day, ftp in ftp_readings
        ],
    )

    history = collect_records(threshold_history(activities_df), "valid_from")
    assert [(row["threshold"], row["stamps"], row["valid_to"]) for row in history] == [
        (200.0, 2, timestamp_at(days=2)),
        (210.0, 1, timestamp_at(days=4)),
        (200.0, 1, None),
    ]


def test_overlap_is_reported_against_latest_ending_workout(spark):
    intervals = [(0, 100.0), (10, 20.0), (20, 90.0), (110, 5.0)]
    rows = [
        make_activity("a", timestamp_at(minutes=start), duration_min=duration)
        for start, duration in intervals
    ]

    overlaps = collect_records(
        audit.overlapping_sessions(activities(spark, rows)), "workout_id"
    )
    assert [(row["other_workout_id"], row["overlap_s"]) for row in overlaps] == [
        (1, 1200),
        (1, 4800),
    ]


@pytest.mark.parametrize("rows_per_sport", [20, 10**6])
def test_skewed_chain_is_split_into_bounded_chunks(spark, rows_per_sport):
    skewed_df = spark.range(450_000).selectExpr(
        "'gym' AS athlete_id",
        "id AS row_id",
        "timestamp_seconds(id * 120) AS start_time",
        f"if(id DIV {rows_per_sport} % 2 = 0, 'run', 'ride') AS sport",
        "1D AS duration_min",
    )

    chunks = collect_records(
        chunk_skewed_rows(skewed_df, 360_000).groupBy("_pack", "_leg").count()
    )
    assert max(chunk["count"] for chunk in chunks) <= 40_000
    assert all(chunk["_leg"] == 0 for chunk in chunks) == (rows_per_sport == 20)


def test_stitches_sessions_across_chunk_boundaries(spark):
    start_minutes = accumulate([2] * 45 + [1] * 70 + [2] * 20, initial=0)
    chain = [
        make_activity("a", timestamp_at(minutes=minute), duration_min=1.0)
        for minute in start_minutes
    ]
    six_month_chain = [
        make_activity("b", timestamp_at(days=60 * n), duration_min=60 * 1440.0)
        for n in range(3)
    ]
    rows = assign_ids(chain + six_month_chain)

    with configured(spark, SKEW_CONF):
        assert_same_rows(
            stitch_sessions(activities(spark, rows)), brute_force.stitch(rows)
        )


def test_long_chain_iterations_are_logarithmic_in_chunk_count(spark):
    rng, rows = random.Random(5), []
    for athlete_id, typical_gaps_s in (
        ("restless", [7, 50, 200]),
        ("steady", [0] * 150),
        ("wavering", [0, 1, 3, -2]),
    ):
        gaps_s = [100, *rng.choices([*typical_gaps_s, 360, 90], k=4000)]
        start_seconds = accumulate(60 + gap for gap in gaps_s)
        rows += [
            make_activity(athlete_id, timestamp_at(seconds=second), duration_min=1.0)
            for second in [0, *start_seconds]
        ]
    rows = assign_ids(rows)

    with configured(spark, SKEW_CONF):
        with patch.object(
            long_chains, "checkpoint", wraps=long_chains.checkpoint
        ) as checkpoint_spy:
            assert_same_rows(
                stitch_sessions(activities(spark, rows)), brute_force.stitch(rows)
            )
    # A chain spans 126 chunks of 32 rows, so it takes ceil(log2(126)) = 7 iterations.
    assert checkpoint_spy.call_count == 2 + 7


@pytest.mark.parametrize("conf", [{}, SKEW_CONF], ids=["ordinary", "crowded"])
def test_workouts_use_thresholds_as_of_start_time(spark, conf):
    ftp_by_day = {1: 200.0, 2: 200.0, 3: 0.0}
    ftp_readings = [
        make_activity("a", timestamp_at(days=day), ftp=ftp)
        for day, ftp in ftp_by_day.items()
    ]
    workouts = [
        make_activity("a", timestamp_at(days=day), ftp=999.0) for day in (0, 2, 3)
    ] + [make_activity("b", timestamp_at())]
    history_df = threshold_history(activities(spark, ftp_readings))

    with configured(spark, conf):
        actual = collect_records(
            thresholds_as_of(activities(spark, workouts), history_df), "workout_id"
        )
    assert [(row["ftp"], row["ftp_from"]) for row in actual] == [
        *[(200, timestamp_at(days=1))] * 2,
        (0, timestamp_at(days=3)),
        (230, None),
    ]
    assert {(row["lthr"], row["lthr_from"]) for row in actual} == {(165, None)}


def test_extreme_durations_preserve_end_time_order(spark):
    durations = [3e200, 2e200, 4e200, 1.0]
    rows = [
        make_activity("a", timestamp_at(days=day), duration_min=duration)
        for day, duration in enumerate(durations)
    ]

    overlaps = collect_records(
        audit.overlapping_sessions(activities(spark, rows)), "workout_id"
    )
    assert [row["other_workout_id"] for row in overlaps] == [1, 1, 3]
    assert [row["overlap_s"] for row in overlaps] == pytest.approx(
        [1.2e202, 1.8e202, 60]
    )
