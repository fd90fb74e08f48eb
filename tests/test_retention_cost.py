"""Retention aggregates expired sessions map-side, before any shuffle."""

from paceline.store import layout
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests.support import (
    activities,
    collect_column,
    configured,
    make_daily_workouts,
    plans_written,
)


def test_expired_sessions_are_aggregated_before_shuffle(spark, tmp_path):
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)
    store.add_activities(activities(spark, make_daily_workouts("a", [50.0] * 241)))

    no_automatic_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with configured(spark, no_automatic_broadcast), plans_written() as plans:
        store.apply_retention(horizon_days=140)
    (plan,) = (
        plan for path, plan in plans.items() if f"/{layout.CARRIED_DAYS}/" in path
    )
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan
    carried_days_df = store.read(layout.CARRIED_DAYS)
    assert sum(collect_column(carried_days_df, "load")) == 28 * 50.0
    assert sum(collect_column(carried_days_df, "season_load")) == 72 * 50.0
