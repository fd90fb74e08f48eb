"""Store I/O scales with the size of an update, not the length of the history."""

import hashlib

import pytest
from pyspark.sql import functions as F

from paceline.store import layout, ledger
from paceline.store.tables import TableSet, parse_partition
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    to_export_csv,
    assert_same_rows,
    timestamp_at,
    generate_month_boundary_history,
    collect_column,
    configured,
    folders_read,
    assign_ids,
)


def make_club_history(athletes, days):
    """Build an activity per athlete every three days, with a new LTHR value every 30 days."""
    return [
        make_activity(
            athlete_id,
            timestamp_at(days=day, hours=8),
            hr_mean=150.0,
            lthr=None if day % 30 else 140 + day / 30,
        )
        for athlete_id in map("athlete {}".format, range(athletes))
        for day in range(0, days, 3)
    ]


def get_partition_months(partition_dirs, table):
    return {
        parse_partition(path)[0]
        for path in partition_dirs
        if path.startswith(f"{table}/")
    }


def count_spark_jobs(spark, action):
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", job_group := f"counted {id(action)}")
    try:
        action()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    return len(context.statusTracker().getJobIdsForGroup(job_group))


def test_bucket_count_grows_with_store_and_preserves_shard_assignment(spark, tmp_path):
    history = assign_ids(make_club_history(athletes=30, days=30))
    store = TrainingStore(
        spark, str(tmp_path), shards=3, depth=ProcessingLevel.SESSIONS
    )

    bucket_counts = []
    with configured(spark, {layout.BUCKET_ROWS_KEY: "1"}):
        for rows in (history[:20], history[20:290], history[290:]):
            store.add_activities(activities(spark, rows))
            bucket_counts.append(store.tables.snapshot().facts[layout.BUCKETS])
    assert bucket_counts == [3, 12, 12]
    assert_same_rows(store.sessions(), brute_force.clean(history))
    for athlete_id, shard in (
        store.read(layout.RAW).select("athlete_id", layout.SHARD).collect()
    ):
        assert shard == int(hashlib.md5(athlete_id.encode()).hexdigest(), 16) % 3


def test_incremental_updates_match_full_rebuild_across_month_boundaries(
    spark, tmp_path
):
    history = generate_month_boundary_history(seed=1, athletes=400, months=8)
    store = TrainingStore(
        spark, str(tmp_path), shards=1, depth=ProcessingLevel.SESSIONS
    )

    for start, end in ((0, -1500), (-1500, -900), (-900, -400), (-400, None)):
        store.add_activities(activities(spark, history[start:end]))
        assert_same_rows(store.sessions(), brute_force.clean(history[:end]))


def test_ledger_files_read_stay_constant_as_batches_accumulate(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    file_counts = []

    for batch_id in range(60):
        with folders_read() as scanned_dirs:
            tables.change(
                lambda txn: ledger.enter(
                    txn, ledger.build_batch_entry(spark, str(batch_id), 1)
                )
            )
        file_counts.append(
            sum(len(list(tmp_path.glob(f"{path}/*.parquet"))) for path in scanned_dirs)
        )
    assert file_counts[5] == file_counts[59] == 1
    fingerprints = collect_column(tables.snapshot().read(layout.LEDGER), "fingerprint")
    assert sorted(map(int, fingerprints)) == [*range(60)]


def test_large_ledger_is_partitioned_and_lookup_reads_one_partition(spark, tmp_path):
    tables = TableSet(spark, str(tmp_path))
    entries_df = spark.range(500).select(
        F.col("id").cast("string").alias("fingerprint")
    )

    def check_lookups(txn):
        with folders_read() as scanned_dirs:
            assert ledger.is_in_ledger(txn, "7")
        assert (len(scanned_dirs), len(txn.folders())) == (1, 16)
        assert not ledger.is_in_ledger(txn, "500")
        assert ledger.LedgerTable(txn, layout.LEDGER).unseen(entries_df).isEmpty()

    with configured(spark, {ledger.PREFIX_ROWS_KEY: "100"}):
        tables.change(
            lambda txn: ledger.enter(txn, entries_df.where("fingerprint != '7'"))
        )
        tables.change(
            lambda txn: ledger.enter(txn, entries_df.where("fingerprint = '7'"))
        )
    tables.change(check_lookups)


def test_repeated_inbox_loads_leave_one_file_per_ledger_table(spark, tmp_path):
    (inbox := tmp_path / "inbox").mkdir()
    store = TrainingStore(spark, str(tmp_path / "store"), depth=ProcessingLevel.RAW)

    for day in range(3):
        # Synthetic data: each nightly batch includes a malformed line and a malformed file.
        rows = [
            make_activity("a", timestamp_at(days=day, hours=hour)) for hour in range(9)
        ]
        (inbox / f"{day}.csv").write_text(to_export_csv(rows) + "a,strava,soon")
        (inbox / f"{day}.txt").write_text(f"night {day}")
        store.add_inbox(str(inbox), block_bytes=200)
    snapshot = store.tables.snapshot()
    ledger_tables = (
        layout.LEDGER,
        layout.RECEIPTS,
        layout.QUARANTINE,
        layout.REJECTED_FILES,
    )
    assert [snapshot.count(name) for name in (*ledger_tables, layout.RAW)] == [
        3,
        6,
        3,
        3,
        27,
    ]
    assert [len(snapshot.read(name).inputFiles()) for name in ledger_tables] == [1] * 4
