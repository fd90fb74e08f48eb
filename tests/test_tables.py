"""Tests for versioned tables: upserts, failed transactions, concurrent writes and cleanup."""

from collections import defaultdict

import pyarrow as pa
import pytest

from paceline.store.tables import TableSet
from tests.support import collect_records


def make_upsert(**values):
    """Return a callback that upserts the given name-value pairs, partitioned by name length."""

    def apply_upsert(txn):
        columns = {
            "name": [*values],
            "value": [*values.values()],
            "size": [*map(len, values)],
        }
        txn.upsert(
            "values", txn.spark.createDataFrame(pa.table(columns)), ["name"], "size"
        )

    return apply_upsert


def content(snapshot):
    return {
        row["name"]: row["value"] for row in collect_records(snapshot.read("values"))
    }


def test_upsert_rewrites_only_affected_partitions_and_preserves_old_snapshots(
    spark, tmp_path
):
    tables = TableSet(spark, str(tmp_path))
    tables.change(make_upsert(a=0, b=0, long=0))
    initial_snapshot = tables.snapshot()

    for value in (1, 2):
        tables.change(make_upsert(a=value))
    latest_snapshot = tables.snapshot()
    assert (
        len(latest_snapshot.folders()),
        len(latest_snapshot.folders() & initial_snapshot.folders()),
    ) == (2, 1)
    assert len(latest_snapshot.read("values", {4}).inputFiles()) == 1
    assert content(initial_snapshot) == {"a": 0, "b": 0, "long": 0}
    tables.tidy()
    assert content(latest_snapshot) == {"a": 2, "b": 0, "long": 0}
    assert len(list(tmp_path.rglob("*.parquet"))) == 2


def test_failed_transaction_does_not_commit_or_block_later_writes(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    tables.change(make_upsert(a=1))

    def fail_before_commit(txn):
        make_upsert(a=2)(txn)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        tables.change(fail_before_commit)
    TableSet(spark, str(tmp_path)).change(make_upsert(b=3))
    assert content(tables.snapshot()) == {"a": 1, "b": 3}


def test_commit_conflict_retries_on_latest_snapshot(spark, tmp_path):
    slow_writer = TableSet(spark, str(tmp_path))
    fast_writer = TableSet(spark, str(tmp_path))
    attempted_versions = []

    def upsert_with_conflict(txn):
        attempted_versions.append(txn.version)
        make_upsert(slow=1)(txn)
        if len(attempted_versions) == 1:
            fast_writer.change(make_upsert(fast=2))

    slow_writer.change(upsert_with_conflict)
    assert attempted_versions == [1, 2]
    assert content(slow_writer.snapshot()) == {"slow": 1, "fast": 2}


def test_cleanup_removes_only_files_written_by_current_process(
    spark, tmp_path, monkeypatch
):
    def overwrite():
        TableSet(spark, str(tmp_path)).change(
            lambda txn: txn.overwrite("n", spark.range(1))
        )

    overwrite()
    monkeypatch.setattr("paceline.store.tables._written_here", defaultdict(set))
    overwrite()
    overwrite()

    reopened_tables = TableSet(spark, str(tmp_path))
    reopened_tables.tidy()
    remaining_dirs = sorted(tmp_path.glob("n/*/part=*"))
    assert [path.parent.name for path in remaining_dirs] == ["version=1", "version=3"]
    assert reopened_tables.unused_folders() == [str(remaining_dirs[0])]


def test_partition_listing_uses_at_most_one_task_per_core(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    context = spark.sparkContext
    df = spark.range(300).selectExpr("id", "int(id) AS cell")
    tables.change(lambda txn: txn.overwrite("cells", df, "cell"))
    original_conf = spark.conf.getAll

    context.setLocalProperty("spark.jobGroup.id", "listing")
    try:
        stored_df = tables.snapshot().read("cells")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    (job_id,) = tracker.getJobIdsForGroup("listing")
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks <= context.defaultParallelism
    assert (stored_df.count(), spark.conf.getAll) == (300, original_conf)
