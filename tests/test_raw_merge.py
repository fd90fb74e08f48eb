"""Merging raw rows aggregates only candidate duplicates."""

import pytest
from pyspark.sql import functions as F

from paceline.operators.repeats import as_submissions, merge_repeats
from paceline.schema import REQUIRED_COLUMNS, SESSION_COLUMNS
from paceline.store import layout, raw
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests.support import (
    activities,
    assert_same_rows,
    collect_column,
    configured,
    make_daily_workouts,
    assign_ids,
    plans_written,
    generate_overlapping_history,
)


def test_unique_rows_skip_aggregation(spark, tmp_path, monkeypatch):
    merge_input_counts = []

    def count_and_merge(submissions_df):
        merge_input_counts.append(submissions_df.count())
        return merge_repeats(submissions_df)

    monkeypatch.setattr(raw, "merge_repeats", count_and_merge)
    workouts = make_daily_workouts("a", [50.0] * 30)
    history = assign_ids([workouts[0], *workouts, workouts[1]])
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.RAW)
    for batch in (history[:15], history[15:]):
        store.add_activities(activities(spark, batch))
    assert merge_input_counts == [2, 2]
    assert (
        collect_column(store.raw_rows(), "submissions", "start_time")
        == [2, 2] + [1] * 28
    )


@pytest.mark.parametrize("digests", [150, 2**62])
def test_merges_only_true_duplicates_with_colliding_or_many_digests(
    spark, tmp_path, monkeypatch, digests
):
    def compute_bounded_digest(columns):
        digest = layout.row_digest(columns)
        return F.pmod(digest, F.lit(digests)) if columns == REQUIRED_COLUMNS else digest

    monkeypatch.setattr(raw, "row_digest", compute_bounded_digest)
    monkeypatch.setattr(raw, "MAX_BROADCAST_BYTES", 0)
    history = generate_overlapping_history(seed=3, athletes=3, rows_each=40)
    history += [row | {"row_id": -row["row_id"], "ftp": 222.0} for row in history[::7]]
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.RAW)
    for batch in (history[:60], history[40:130], history[100:]):
        store.add_activities(activities(spark, batch))

    columns = [*SESSION_COLUMNS, "submissions"]
    submissions_df = as_submissions(activities(spark, history).select(*raw.SUBMISSION))
    assert_same_rows(
        store.raw_rows().select(*columns),
        merge_repeats(submissions_df).select(*columns),
    )
    assert raw.read_submissions(store.tables.snapshot()).count() == len(history)


def test_raw_rows_are_shuffled_once_regardless_of_duplicate_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw, "MAX_BROADCAST_BYTES", 64)
    workouts = make_daily_workouts("a", [50.0] * 200)
    history = assign_ids(workouts + workouts[::5])
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.RAW)
    store.add_activities(activities(spark, history[:100]))

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with plans_written() as plans:
            store.add_activities(activities(spark, history[100:]))
    shuffles = [
        line
        for plan in plans.values()
        for line in plan.splitlines()
        if "Exchange" in line
    ]
    assert not any("xxhash64" in shuffle for shuffle in shuffles)
    assert (
        collect_column(store.raw_rows(), "submissions", "start_time")
        == [2, 1, 1, 1, 1] * 40
    )
    assert raw.read_submissions(store.tables.snapshot()).count() == len(history)
