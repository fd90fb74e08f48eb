"""The store matches a full rebuild regardless of the order of updates, failures and maintenance."""

import re
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from paceline import DEFAULTS
from paceline.operators.volume import daily_summaries
from paceline.schema import REQUIRED_COLUMNS
from paceline.session import run_concurrently
from paceline.store import layout
from paceline.store.retention import clamp_retention_days
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    timestamp_at,
    collect_column,
    export,
    create_export_files_df,
    exports,
    assign_ids,
    collect_records,
)

HEADER = ",".join(REQUIRED_COLUMNS)


def build_expected_summaries(spark, sessions):
    return daily_summaries(activities(spark, sessions)).withColumn(
        "source", F.lit("compacted")
    )


def test_resent_rows_are_deduplicated_across_batches(spark, tmp_path):
    rows = assign_ids(
        [export(), export(), export(start_time="never"), export(load="7"), export()]
    )
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.RAW)

    for batch in (rows[:3], rows[1:], rows[::2]):
        store.add_exports(exports(spark, batch))
    assert collect_column(store.raw_rows(), "submissions", "load") == [1, 3]
    assert collect_column(store.read(layout.QUARANTINE), "reason") == ["bad_time"]


def test_restate_is_atomic_and_reversible(spark, tmp_path):
    rows = [
        make_activity("a", timestamp_at()),
        make_activity("a", timestamp_at(seconds=50)),
        make_activity("a", timestamp_at(days=200)),
    ]
    wide_tolerance_settings = DEFAULTS.merged({"dedup": {"overlap_tolerance_s": 60}})
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, rows))
    store.compact()

    def inject_failure(step):
        raise InterruptedError

    failing_store = TrainingStore(spark, str(tmp_path), on_step=inject_failure)
    for operation in (
        partial(failing_store.restate, wide_tolerance_settings),
        partial(failing_store.resize, 7),
    ):
        with pytest.raises(InterruptedError):
            operation()
    store.resize(4)
    for settings, session_count, version in (
        (DEFAULTS, 2, 2),
        (wide_tolerance_settings, 1, 3),
        (DEFAULTS, 2, 4),
    ):
        store.restate(settings)
        assert collect_column(store.summaries(), "sessions") == [session_count]
        assert store.tables.snapshot().version == version


def test_late_rows_are_reconciled_across_compaction_cutoff(spark, tmp_path):
    before_cutoff = timestamp_at(days=-9)
    near_cutoff = timestamp_at(minutes=-20)
    after_cutoff = timestamp_at(days=5)
    initial_rows = [
        make_activity("latest", timestamp_at(days=120)),
        make_activity("repeat", before_cutoff),
        make_activity("piece after the cutoff", near_cutoff),
        make_activity(
            "copy before the cutoff", timestamp_at(seconds=5), source="garmin"
        ),
        make_activity(
            "copy after the cutoff",
            timestamp_at(seconds=-5),
            source="garmin",
            ftp=300.0,
        ),
        make_activity("first stamp", before_cutoff, hr_mean=150.0),
        make_activity("carried stamp", before_cutoff, ftp=180.0, lthr=150.0),
    ]
    late_rows = [
        make_activity("repeat", before_cutoff),
        make_activity("forgotten", before_cutoff),
        make_activity("piece after the cutoff", near_cutoff + timedelta(minutes=35)),
        make_activity("copy before the cutoff", timestamp_at(seconds=-5)),
        make_activity("copy after the cutoff", timestamp_at(seconds=5)),
        make_activity("first stamp", after_cutoff, lthr=140.0),
        make_activity("carried stamp", after_cutoff),
    ]
    history = assign_ids(initial_rows + late_rows)
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, history[: len(initial_rows)]))
    store.compact()
    store.add_activities(activities(spark, history[len(initial_rows) :]))
    version = store.tables.snapshot().version
    store.compact()

    sessions = brute_force.clean(history)
    assert_same_rows(
        store.sessions(),
        [row for row in sessions if row["start_time"] >= timestamp_at()],
    )
    expected_df = build_expected_summaries(
        spark, [row for row in sessions if row["start_time"] < timestamp_at()]
    )
    assert_same_rows(store.summaries(), expected_df)
    assert store.tables.snapshot().version == version


def test_sessions_spanning_retention_cutoff_are_counted_once(spark, tmp_path):
    rows = [
        make_activity("a", timestamp_at(days=140)),
        make_activity("a", timestamp_at(minutes=-20), ftp=180.0),
        make_activity("a", timestamp_at(minutes=12)),
        make_activity("b", timestamp_at(seconds=-5)),
        make_activity("b", timestamp_at(seconds=5), source="garmin"),
        make_activity("c", timestamp_at(seconds=-5), source="garmin", ftp=300.0),
        make_activity("c", timestamp_at(seconds=5)),
    ]
    history = assign_ids(
        rows + [make_activity(athlete_id, timestamp_at(days=9)) for athlete_id in "abc"]
    )
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, history[: len(rows)]))
    store.apply_retention(90)
    expired_row = make_activity("a", timestamp_at(days=-1), row_id=99)
    store.add_activities(activities(spark, [*history[len(rows) :], expired_row]))

    retained_sessions = [
        row for row in brute_force.clean(history) if row["start_time"] >= timestamp_at()
    ]
    assert_same_rows(store.sessions(), retained_sessions)
    assert min(collect_column(store.read(layout.RAW), "start_time")) >= timestamp_at()
    (quarantined_row,) = collect_records(store.read(layout.QUARANTINE))
    assert (quarantined_row["start_time"], quarantined_row["reason"]) == (
        "2023-12-31 00:00:00Z",
        "overdue",
    )


def test_retention_period_is_clamped_to_minimum():
    assert [clamp_retention_days(days, DEFAULTS) for days in (0, 140, 365)] == [
        140,
        140,
        365,
    ]


@pytest.mark.parametrize("step", [layout.RAW, layout.SESSIONS])
def test_interrupted_run_completes_on_retry(spark, tmp_path, step):
    # Synthetic data: two fragments of one session, plus a malformed line and a malformed file.
    first_csv = f"{HEADER}\na,strava,2024-01-01 08:00:00,run,30,50\n"
    second_csv = f"{HEADER}\na,strava,2024-01-01 08:33:00,run,10,20\na,strava,2024-01"
    files_df = create_export_files_df(
        spark, [first_csv, second_csv, second_csv, "no header"]
    )
    open_store = partial(
        TrainingStore, spark, str(tmp_path), depth=ProcessingLevel.SESSIONS
    )
    open_store().add_files(files_df.where("file_id = 1"))

    def inject_failure(current_step):
        if current_step == step:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        open_store(on_step=inject_failure).add_files(files_df)
    store = open_store()
    assert collect_column(store.sessions(), "load") == [50]
    for _ in range(2):
        store.add_files(files_df)
        assert collect_column(store.sessions(), "load") == [70]
        tables = (layout.LEDGER, layout.QUARANTINE, layout.REJECTED_FILES)
        assert [store.read(name).count() for name in tables] == [2, 1, 1]


def test_concurrent_runs_do_not_lose_rows(spark, tmp_path):
    def ingest_file(run_id):
        files_df = create_export_files_df(
            spark, [f"{HEADER}\n{run_id},strava,2024-01-01 08:00:00,run,30,50"], run_id
        )
        TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.RAW).add_files(
            files_df
        )

    run_concurrently(spark, [partial(ingest_file, run_id) for run_id in range(3)])
    raw_df = TrainingStore(spark, str(tmp_path)).read(layout.RAW)
    assert collect_column(raw_df, "athlete_id", "athlete_id") == ["0", "1", "2"]


def test_store_persists_settings_and_rejects_mismatch(spark, tmp_path):
    settings = DEFAULTS.merged({"dedup": {"overlap_tolerance_s": 5}})
    activities_df = activities(spark, [make_activity("a", timestamp_at())])
    TrainingStore(
        spark, str(tmp_path), settings, depth=ProcessingLevel.RAW
    ).add_activities(activities_df)

    assert TrainingStore(spark, str(tmp_path)).settings == settings
    with pytest.raises(ValueError, match="other settings"):
        TrainingStore(spark, str(tmp_path), DEFAULTS).add_activities(activities_df)
