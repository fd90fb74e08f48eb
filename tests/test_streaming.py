"""Streaming jobs handle late-arriving workouts and replay batches idempotently after a crash."""

import os
import subprocess
import sys
import time
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark import cloudpickle

from paceline.operators.fitness import fitness_curves
from paceline.operators.workload import acwr_flags
from paceline.schema import REQUIRED_COLUMNS
from paceline.shipping import register_source
from paceline.sources.task_files import walk
from paceline.store import layout
from paceline.store.tables import TableSet
from paceline.store.training_store import ProcessingLevel, TrainingStore
from paceline.streaming import ingest, metrics
from paceline.streaming.inbox_source import NUM_SLICES, InboxReader, InboxSource
from paceline.streaming.publishing import (
    PUBLISHED_TABLE,
    UPDATES_TABLE,
    run_available_now,
    read_published,
)
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    timestamp_at,
    collect_column,
    make_daily_workouts,
    export,
    exports,
    date_at,
    collect_records,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that appends workouts, runs a streaming job on them and reads its output."""

    def run_batch(job, rows, build=activities, read=read_published):
        batch_df = build(spark, rows)
        batch_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "arrivals"))
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            str(tmp_path / "arrivals")
        )
        run_available_now(job(stream_df, str(tmp_path / "job")))
        return read(spark, str(tmp_path / "job"))

    return run_batch


@pytest.mark.parametrize("job", [metrics.fitness_state, metrics.weekly_volume])
def test_batch_replay_is_idempotent(feed, monkeypatch, job):
    original_change = TableSet.change

    def crash_after_publishing(tables, update_fn):
        original_change(tables, update_fn)
        raise InterruptedError("crashed before Spark saved its progress")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
        patch.setattr(TableSet, "change", crash_after_publishing)
        feed(job, make_daily_workouts("a", [50.0, 50.0]))
    assert collect_column(
        feed(job, make_daily_workouts("a", [50.0], first_day=2)), "sessions"
    ) == [3]


def test_fitness_state_handles_out_of_order_workouts(spark, feed):
    batches = [
        make_daily_workouts("a", [50.0], 10),
        make_daily_workouts("a", [70.0, 0, 20.0], 9),
        make_daily_workouts("a", [30.0] * 12),
    ]

    history = []
    for batch in batches:
        history += batch
        state_df = feed(metrics.fitness_state, batch)
        latest_df = state_df.selectExpr(
            "athlete_id", "last_date AS date", "ctl", "atl", "tsb"
        )
        assert_same_rows(
            latest_df,
            collect_records(fitness_curves(activities(spark, history)), "date")[-1:],
        )


def test_late_workouts_retract_invalidated_alerts(feed):
    loads_with_gap = [50.0] + [0] * 20 + [50.0] * 7

    initial_alerts_df = feed(
        metrics.overreach_alerts,
        make_daily_workouts("a", loads_with_gap)
        + make_daily_workouts("b", loads_with_gap),
    )
    assert set(collect_column(initial_alerts_df, "athlete_id")) == {"a", "b"}
    remaining_alerts_df = feed(
        metrics.overreach_alerts, make_daily_workouts("a", [50.0] * 20, first_day=1)
    )
    assert set(collect_column(remaining_alerts_df, "athlete_id")) == {"b"}


def test_recent_form_window_advances_for_inactive_athletes(spark, feed, tmp_path):
    feed(
        metrics.recent_form,
        [
            make_activity("gone", timestamp_at()),
            make_activity("fading", timestamp_at(days=6)),
        ],
    )
    form_df = feed(
        metrics.recent_form,
        [
            make_activity("new", timestamp_at(days=14)),
            make_activity("gone", timestamp_at(days=-1)),
        ],
    )

    assert collect_column(form_df, "delta", "athlete_id") == [-50, 50]
    assert (
        TableSet(spark, str(tmp_path / "job")).snapshot().read("in_window").count() == 2
    )
    assert spark.read.parquet(str(tmp_path / "job" / "in_window")).count() == 2


def test_late_workout_updates_plan_completion_time(spark, feed):
    training_plan_df = spark.sql(
        f"SELECT 'a' AS athlete_id, DATE '{date_at(0)}' AS week_start, 100D AS planned_load"
    )
    job = partial(metrics.plan_progress, plan=training_plan_df)

    for day, met_at in (
        (3, None),
        (5, timestamp_at(days=5)),
        (1, timestamp_at(days=3)),
    ):
        assert collect_column(
            feed(job, [make_activity("a", timestamp_at(days=day))]), "met_at"
        ) == [met_at]


def test_alerts_match_batch_flags_and_rewrite_only_affected_months(
    spark, feed, tmp_path
):
    spike = [20.0] * 20 + [200.0] * 3
    batches = [
        make_daily_workouts("a", spike, 100),
        make_daily_workouts("a", spike),
        make_daily_workouts("a", [10.0], 126),
    ]

    history, dirs_per_batch = [], []
    for batch in batches:
        history += batch
        expected_df = acwr_flags(activities(spark, history)).where("flag").drop("flag")
        assert_same_rows(feed(metrics.overreach_alerts, batch), expected_df)
        dirs_per_batch.append(
            TableSet(spark, str(tmp_path / "job")).snapshot().folders()
        )
    rewritten_months = {
        path[-6:] for path in dirs_per_batch[1] - dirs_per_batch[2] if "month" in path
    }
    assert rewritten_months == {"202404", "202405"}


def test_season_totals_count_duplicates_and_invalid_timestamps_but_skip_blank_ids(feed):
    first_batch = [
        export(),
        export(),
        export(athlete_id=""),
        export(athlete_id="A", load="n/a"),
    ]
    feed(metrics.season_totals, first_batch, exports)
    second_batch = [
        export(start_time="soon", load="2.5e1", received_at=timestamp_at(days=1))
    ]

    totals = collect_records(
        feed(metrics.season_totals, second_batch, exports), "athlete_id"
    )
    assert [[*row.values()] for row in totals] == [
        ["A", 0, 1, timestamp_at()],
        ["a", 125, 3, timestamp_at(days=1)],
    ]


def test_late_fragment_merges_two_streamed_sessions(spark, feed, tmp_path):
    store = TrainingStore(
        spark, str(tmp_path / "store"), depth=ProcessingLevel.SESSIONS
    )
    job = partial(ingest.ingest_activities, store=store)
    initial_rows = [
        make_activity("a", timestamp_at()),
        make_activity("a", timestamp_at(minutes=62)),
    ]

    for rows, expected_durations in (
        (initial_rows, [30, 30]),
        ([make_activity("a", timestamp_at(minutes=31))], [90]),
    ):
        assert (
            collect_column(
                feed(job, rows, read=lambda *_: store.sessions()), "duration_min"
            )
            == expected_durations
        )


def test_ingest_inbox_detects_old_empty_and_overwritten_files(spark, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    store = TrainingStore(spark, str(tmp_path / "store"), depth=ProcessingLevel.RAW)

    def upload(file_name, athlete_id):
        line = f"{athlete_id},strava,2024-01-01 08:00:00,run,30,50"
        (inbox / file_name).write_text(f"{','.join(REQUIRED_COLUMNS)}\n{line}")

    upload("today.csv", "first")
    ingest.ingest_inbox(spark, str(inbox), str(tmp_path), store)
    upload("today.csv", "reused")
    upload("old.csv", "old")
    os.utime(inbox / "old.csv", (0, time.time() - 30 * 86_400))
    (inbox / "empty.csv").touch()
    ingest.ingest_inbox(spark, str(inbox), str(tmp_path), store)

    assert collect_column(store.raw_rows(), "athlete_id", "athlete_id") == [
        "first",
        "old",
        "reused",
    ]
    assert collect_column(store.read(layout.REJECTED_FILES), "file_name") == [
        "empty.csv"
    ]


def test_watch_inbox_detects_old_empty_and_overwritten_files(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    store = TrainingStore(spark, str(tmp_path / "store"), depth=ProcessingLevel.RAW)

    def upload(file_name, athlete_id, age_days=0):
        line = f"{athlete_id},strava,2024-01-01 08:00:00,run,30,50"
        (staged_file := tmp_path / file_name).write_text(
            f"{','.join(REQUIRED_COLUMNS)}\n{line}"
        )
        os.utime(staged_file, (0, time.time() - age_days * 86_400))
        staged_file.replace(inbox / file_name)

    upload("today.csv", "first")
    query = ingest.watch_inbox(spark, str(inbox), str(tmp_path), store).start()
    try:
        query.processAllAvailable()
        upload("today.csv", "reused")
        upload("old.csv", "old", age_days=400)
        (inbox / "empty.csv").touch()
        # The first call may return based on a file listing taken before the uploads.
        for _ in range(2):
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_column(store.raw_rows(), "athlete_id", "athlete_id") == [
        "first",
        "old",
        "reused",
    ]
    assert collect_column(store.read(layout.REJECTED_FILES), "file_name") == [
        "empty.csv"
    ]


def test_offset_size_is_bounded_and_batch_reads_only_changed_slices(tmp_path):
    for i in range(2000):
        (tmp_path / f"{i}.csv").touch()
    reader = InboxReader(tmp_path.as_uri())
    start_offset = reader.latestOffset()

    (tmp_path / "new.csv").touch()
    (changed_partition,) = reader.partitions(start_offset, reader.latestOffset())
    uris = [uri for uri, *_ in reader.read(changed_partition)]
    assert len(start_offset) <= NUM_SLICES
    assert (tmp_path / "new.csv").as_uri() in uris and len(uris) < 40
    assert InboxReader(tmp_path.as_uri(), settle_s=3600).latestOffset() == {}


def test_season_totals_write_only_updated_athletes_and_recover_from_crash(
    spark, feed, tmp_path, monkeypatch
):
    tables = TableSet(spark, str(tmp_path / "job"))
    original_change = TableSet.change
    all_exports = [export(athlete_id=f"{i:02}") for i in range(50)]
    feed(metrics.season_totals, all_exports, exports)
    initial_snapshot = tables.snapshot()

    def crash_after_publishing(tables, update_fn):
        original_change(tables, update_fn)
        raise InterruptedError("crashed before Spark saved its progress")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="crashed"):
        patch.setattr(TableSet, "change", crash_after_publishing)
        feed(metrics.season_totals, all_exports[:2], exports)
    totals_df = feed(metrics.season_totals, all_exports[:1], exports)
    assert collect_column(totals_df, "row_count", "athlete_id") == [3, 2, *[1] * 48]
    assert (
        tables.snapshot().tables[PUBLISHED_TABLE]
        == initial_snapshot.tables[PUBLISHED_TABLE]
    )
    assert tables.snapshot().count(UPDATES_TABLE) == 3
    assert any(tmp_path.glob("job/progress/state/0/*/*.changelog"))

    totals_df = feed(metrics.season_totals, all_exports, exports)
    assert collect_column(totals_df, "row_count", "athlete_id") == [4, 3, *[2] * 48]
    assert not tables.snapshot().has(UPDATES_TABLE)


def test_inbox_source_works_without_package_installed(tmp_path):
    (tmp_path / "a.csv").touch()
    mock_spark, pickled_sources = Mock(), []
    mock_spark.dataSource.register = lambda source: pickled_sources.append(
        cloudpickle.dumps(source)
    )
    register_source(mock_spark, InboxSource, walk)

    script = (
        "import pickle, sys; sys.modules['paceline'] = None;"
        f"source = pickle.load(sys.stdin.buffer)(dict(uri={tmp_path.as_uri()!r}, settle_s=0));"
        "assert len(source.streamReader(None).latestOffset()) == 1"
    )
    subprocess.run([sys.executable, "-c", script], input=pickled_sources[0], check=True)
