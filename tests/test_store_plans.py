"""Store updates avoid unnecessary sorts and shuffles."""

import hashlib

import pytest

from paceline.scale import joins
from paceline.store import layout, seams
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests import brute_force
from tests.support import (
    activities,
    assert_same_rows,
    generate_month_boundary_history,
    configured,
    make_daily_workouts,
    plans_written,
)


def find_table_plan(plans, table):
    (plan,) = (plan for path, plan in plans.items() if f"/{table}/version=" in path)
    return plan


def create_store(spark, path, history):
    store = TrainingStore(spark, str(path))
    store.add_activities(activities(spark, history))
    return store


@pytest.mark.usefixtures("bucketed")
def test_resize_derives_bucket_and_shard_from_single_hash_modulo(spark, tmp_path):
    store = create_store(
        spark,
        tmp_path,
        [
            row
            for athlete_id in "abcdefgh"
            for row in make_daily_workouts(athlete_id, [50.0])
        ],
    )

    for num_shards, expected_conv_calls in ((7, 4), (8, 1)):
        with plans_written() as plans:
            store.resize(num_shards)
        assert find_table_plan(plans, layout.RAW).count("conv(") == expected_conv_calls
        for athlete_id, shard in (
            store.read(layout.RAW).select("athlete_id", layout.SHARD).collect()
        ):
            assert (
                shard
                == int(hashlib.md5(athlete_id.encode()).hexdigest(), 16) % num_shards
            )


def test_compaction_archives_old_rows_without_shuffle(spark, tmp_path):
    store = create_store(spark, tmp_path, make_daily_workouts("a", [50.0] * 80))

    with plans_written() as plans:
        store.compact(age_days=30)
    for table in (layout.ARCHIVE, layout.RAW, layout.SESSIONS):
        assert "hashpartitioning" not in find_table_plan(plans, table)
    snapshot = store.tables.snapshot()
    for table, expected_count in (
        (layout.ARCHIVE, 49),
        (layout.RAW, 31),
        (layout.SESSIONS, 31),
    ):
        assert snapshot.count(table) == snapshot.read(table).count() == expected_count


@pytest.mark.parametrize("is_small", [True, False])
def test_update_uses_sort_merge_join_only_when_affected_months_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch, is_small
):
    history = generate_month_boundary_history(seed=4, athletes=20, months=6)
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, history[20:]))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1_000 if is_small else 10)

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with plans_written() as plans:
            store.add_activities(activities(spark, history[:20]))
    assert ("SortMergeJoin" not in find_table_plan(plans, layout.SESSIONS)) == is_small
    assert_same_rows(store.sessions(), brute_force.clean(history))


def test_initial_load_aggregates_rows_before_sorting_boundaries(spark, tmp_path):
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)

    with plans_written() as plans:
        history_df = activities(
            spark, generate_month_boundary_history(seed=5, athletes=60, months=6)
        )
        store.add_activities(history_df, keep_repeats=True)
    plan_below_sorts = find_table_plan(plans, layout.SEAMS).rpartition("Sort ")[2]
    assert all(
        "HashAggregate" in branch for branch in plan_below_sorts.split("FileScan")[:2]
    )
    raw_df = store.read(layout.RAW)
    sessions_df = store.read(layout.SESSIONS)
    per_row_boundaries = seams.compute_row_boundaries(
        raw_df, store.settings
    ), seams.compute_session_boundaries(sessions_df)
    assert_same_rows(
        store.read(layout.SEAMS).drop(layout.SHARD),
        seams.merge_boundaries(*per_row_boundaries),
    )
