"""Skewed accounts are cleaned by time range when their rows have safe split points."""

from unittest.mock import patch

import pytest

from paceline.operators.cleaning import clean_activities, clean_sessions_with_metadata
from paceline.operators.stretches import clean_by_time_range
from paceline.scale.crowding import SKEW_THRESHOLD_KEY
from paceline.scale.ordered import SlicedRows
from paceline.schema import SESSION_COLUMNS
from paceline.settings import DEFAULTS
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    timestamp_at,
    generate_month_boundary_history,
    configured,
    assign_ids,
    collect_records,
    generate_overlapping_history,
)


def test_skewed_account_with_split_points_avoids_sliced_scan(spark):
    # Duplicates and fragments that span midnight, and an account whose only FTP value occurs late.
    shared_account_rows = [
        row | {"athlete_id": "7 consoles"}
        for row in generate_month_boundary_history(2, 30, 14)
    ]
    late_ftp_rows = [
        make_activity("", timestamp_at(hours=3 * n), ftp=250.0 if n == 500 else None)
        for n in range(600)
    ]
    rows = [
        *generate_overlapping_history(5, 3, 700, rest_hours=1),
        *shared_account_rows,
        *late_ftp_rows,
    ]
    history = [row | {"row_id": row_id} for row_id, row in enumerate(rows)]

    with configured(spark, {SKEW_THRESHOLD_KEY: "500"}), patch.object(
        SlicedRows, "of"
    ) as mock_sliced_rows:
        sessions = collect_records(
            clean_sessions_with_metadata(activities(spark, history))
        )
    mock_sliced_rows.assert_not_called()
    assert_same_rows(sessions, clean_sessions_with_metadata(activities(spark, history)))
    sessions_without_metadata = [
        {name: session[name] for name in SESSION_COLUMNS} for session in sessions
    ]
    assert_same_rows(sessions_without_metadata, brute_force.clean(history))


@pytest.mark.parametrize("apart_min", [0.5, 61.0])
def test_time_range_cleaning_is_skipped_for_chain_without_split_points(
    spark, apart_min
):
    start_times = (timestamp_at(minutes=apart_min * i) for i in range(80))
    history = assign_ids(
        make_activity("a", start_time, duration_min=60.0) for start_time in start_times
    )
    with configured(spark, {SKEW_THRESHOLD_KEY: "50"}):
        assert clean_by_time_range(activities(spark, history), DEFAULTS) is None
    assert_same_rows(
        clean_activities(activities(spark, history)), brute_force.clean(history)
    )
