"""The partition count scales with the row count, keeping task size bounded."""

import pytest

from paceline.operators.cleaning import clean_activities
from paceline.operators.training_plan import planned_workouts
from paceline.scale.sizing import TASK_ROWS_KEY
from paceline.store.training_store import ProcessingLevel, TrainingStore
from paceline.streaming.metrics import plan_progress
from paceline.streaming.publishing import run_available_now, read_published
from tests import brute_force
from tests.support import (
    activities,
    assert_same_rows,
    collect_column,
    configured,
    make_daily_workouts,
    assign_ids,
    get_executed_plan,
    plans_written,
)

# Spark would not automatically broadcast production-sized tables.
NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def cores(spark):
    """Yield the number of cores, with the target task size set to ten rows."""
    with configured(spark, {TASK_ROWS_KEY: "10"}):
        yield spark.sparkContext.defaultParallelism


def make_ten_day_history(num_athletes):
    return assign_ids(
        row
        for n in range(num_athletes)
        for row in make_daily_workouts(f"athlete {n}", [50.0] * 10)
    )


def is_repartitioned(plan, num_partitions):
    return f", {num_partitions}), REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("waves", [2, 5])
def test_cleaning_partitions_scale_with_row_count(spark, cores, waves):
    history = make_ten_day_history(waves * cores)
    sessions_df = clean_activities(activities(spark, history))
    assert is_repartitioned(get_executed_plan(sessions_df), waves * cores)
    assert_same_rows(sessions_df, brute_force.clean(history))


def test_incremental_update_partitions_scale_with_reprocessed_rows(
    spark, cores, tmp_path
):
    history = make_ten_day_history(5 * cores)
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, history[30 * cores :]))

    with plans_written() as plans:
        store.add_activities(activities(spark, history[: 30 * cores]))
    assert any(is_repartitioned(plan, 3 * cores) for plan in plans.values())
    assert_same_rows(store.sessions(), brute_force.clean(history))


def test_compaction_partitions_scale_with_stored_sessions(spark, cores, tmp_path):
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, make_ten_day_history(3 * cores)))

    with plans_written() as plans:
        store.compact(age_days=2)
    assert any(is_repartitioned(plan, 3 * cores) for plan in plans.values())
    assert store.summaries().count() == 7 * 3 * cores


def test_plan_progress_partitions_scale_with_planned_workouts(spark, cores, tmp_path):
    workouts_df = activities(spark, make_ten_day_history(4 * cores))
    week_exprs = "date'2024-01-01' AS week_start", "175D AS planned_load"
    training_plan_df = workouts_df.selectExpr("athlete_id", *week_exprs).distinct()
    workouts_df.write.parquet(input_dir := str(tmp_path / "arrivals"))
    stream_df = spark.readStream.schema(workouts_df.schema).parquet(input_dir)
    job_dir = str(tmp_path / "job")

    with plans_written() as plans:
        run_available_now(plan_progress(stream_df, job_dir, training_plan_df))
    assert any(is_repartitioned(query_plan, 3 * cores) for query_plan in plans.values())
    assert (
        collect_column(read_published(spark, job_dir), "pct_of_plan")
        == [200.0] * 4 * cores
    )


def test_training_plan_is_not_broadcast_even_when_files_are_small(spark, tmp_path):
    workouts_df = activities(spark, make_ten_day_history(3))
    week_exprs = "date'2024-01-01' AS week_start", "175D AS planned_load"
    workouts_df.selectExpr("athlete_id", *week_exprs).distinct().write.parquet(
        path := f"{tmp_path}/plan"
    )

    planned_df = planned_workouts(workouts_df, spark.read.parquet(path))
    assert "Broadcast" not in get_executed_plan(planned_df)
    assert collect_column(planned_df, "planned_load") == [175.0] * 21
