"""Queries that replay recorded exports into a new store and return its resulting state."""

from __future__ import annotations

import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.dates import micros_to_timestamp, month_start, to_utc_date
from paceline.functions.numbers import sum_or_zero
from paceline.functions.zones import zone_columns
from paceline.operators import linked_accounts as links
from paceline.operators.cleaning import clean_activities
from paceline.operators.club import with_percentile
from paceline.operators.export_files import with_file_metadata
from paceline.operators.loading import load_activities
from paceline.operators.timeline import latest_day
from paceline.operators.workload import WORKLOAD_COLUMNS
from paceline.plans import nightly, reconcile, reports, upkeep
from paceline.schema import SESSION_COLUMNS
from paceline.session import checkpoint, get_unique_work_dir
from paceline.sources.filesystem import Folder
from paceline.sources.output import Output
from paceline.sources.replay import (
    write_inbox_files,
    write_nightly_exports,
    split_into_nightly_batches,
    split_into_batches,
)
from paceline.sources.tables import read_table
from paceline.store import layout
from paceline.store.housekeeping import Housekeeping
from paceline.store.training_store import DEFAULT_SHARDS, ProcessingLevel, TrainingStore

NUM_UPDATES = 2
SEASON_RUNS = 3
RETENTION_DAYS = 90
RESIZED_SHARD_COUNT = 7
REVISED_SETTINGS = {
    "dedup": {"overlap_tolerance_s": 60},
    "athlete_defaults": {"lthr": 160},
    "pmc": {"ctl_days": 28},
    "acwr": {"flag_threshold": 1.3},
}

_ATHLETE_ID_TABLES = (layout.STATUS, layout.QUARANTINE)


def store_raw_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after upserting the exports, with exact duplicates merged."""
    store = _build_initial_store(
        spark, data_dir, ProcessingLevel.RAW, keep_repeats=False
    )
    store.add_exports(read_table(spark, data_dir, "export_rows"))
    origin = F.when(F.col("feed") == layout.TYPED_FEED, "store").otherwise("export")
    raw_df = store.raw_rows().withColumn("feed", origin)
    return raw_df.withColumnsRenamed({"feed": "origin", "line": "row_id"})


def store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sessions of an existing store after several incremental updates."""
    return _build_updated_store(spark, data_dir).sessions()


def incremental_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize drift between an updated store and a full rebuild, and save the mismatched keys."""
    report = reconcile.check_drift(
        _build_updated_store(spark, data_dir), _load_full_history(spark, data_dir)
    )
    Output.fresh(spark, "drift").write_table("drifting_keys", report.drifting_keys)
    return report.summary


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past training days whose metrics changed because of late-arriving exports."""
    stored_df = read_table(spark, data_dir, "stored_activities")
    before_df = clean_activities(stored_df)
    after_df = clean_activities(_load_full_history(spark, data_dir))
    return reconcile.restated_days(before_df, after_df, through=latest_day(stored_df))


def safe_store_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean sessions after ingesting an inbox incrementally over several runs.

    This also exercises failure recovery: the last run is interrupted after writing its raw rows,
    and then restarted.
    """
    work_dir = get_unique_work_dir(spark, "inbox-drill")

    def run_ingestion(**options: object) -> TrainingStore:
        store = TrainingStore(
            spark, f"{work_dir}/store", depth=ProcessingLevel.SESSIONS, **options
        )
        store.add_inbox(f"{work_dir}/inbox")
        return store

    def inject_failure(step: str) -> None:
        raise InterruptedError(f"stopped after writing {step}")

    *earlier_batches, last_batch_df = split_into_batches(
        read_table(spark, data_dir, "export_files"), "file_id", SEASON_RUNS
    )
    for batch_df in earlier_batches:
        write_inbox_files(batch_df, f"{work_dir}/inbox")
        run_ingestion()
    write_inbox_files(last_batch_df, f"{work_dir}/inbox")
    with suppress(InterruptedError):
        run_ingestion(on_step=inject_failure)
    return run_ingestion().sessions()


def production_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's status after adding the latest night's exports to processed history."""
    store, latest_exports_df = _build_store_before_latest_night(spark, data_dir)
    return nightly.production_night(store.path, latest_exports_df, DEFAULT_SHARDS)


def night_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics changed by the latest nightly batch in a long, compacted history."""
    store, latest_exports_df = _build_store_before_latest_night(spark, data_dir)
    store.compact()
    return nightly.night_change_set(TrainingStore(spark, store.path), latest_exports_df)


def store_resize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's old and new shard and status after resharding between nightly runs."""
    store, latest_exports_df = _build_store_before_latest_night(spark, data_dir)
    shard_mapping_df = upkeep.resize_store(spark, store.path, RESIZED_SHARD_COUNT)
    store.add_exports(latest_exports_df)
    raw_counts_df = (
        store.raw_rows().groupBy("athlete_id").agg(F.count("*").alias("raw_rows"))
    )
    total_columns = ["changed_rows", "raw_rows", "season_load", "sessions"]
    return (
        nightly.athlete_status(store)
        .withColumnRenamed(layout.SHARD, "new_shard")
        .join(raw_counts_df, "athlete_id")
        .join(shard_mapping_df, "athlete_id", "left")
        .fillna({"changed_rows": 0})
        .select(
            "athlete_id",
            "old_shard",
            "new_shard",
            *total_columns,
            *nightly.STATUS_FIGURES,
            "ramp",
        )
    )


def store_settings_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted store's weekly status after recomputing all history with new settings."""
    store = _build_initial_store(spark, data_dir, ProcessingLevel.METRICS)
    store.compact()
    settings_dir = Folder(spark, get_unique_work_dir(spark, "settings"))
    settings_dir.write_text("club.json", json.dumps(REVISED_SETTINGS))
    return nightly.weekly_status(
        upkeep.restate_store(spark, store.path, settings_dir.join("club.json"))
    )


def store_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five dashboard panels from a store that was compacted after each update."""
    store = TrainingStore(spark, get_unique_work_dir(spark, "store"))
    for batch_df in split_into_nightly_batches(
        read_table(spark, data_dir, "export_rows"), NUM_UPDATES
    ):
        store.add_exports(batch_df)
        store.compact()
    return reports.stacked_panels(reports.store_dashboard(spark, store.path))


def season_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status and overdue rows per athlete after a season of nightly runs with retention."""
    work_dir = get_unique_work_dir(spark, "season")
    exports_df = read_table(spark, data_dir, "export_rows")
    nightly_exports = write_nightly_exports(
        exports_df.drop("notes"), f"{work_dir}/nights"
    )
    housekeeping = Housekeeping(retention_days=RETENTION_DAYS)
    for run_number in range(1, SEASON_RUNS + 1):
        store = TrainingStore(spark, f"{work_dir}/store")
        available_exports = nightly_exports[
            : len(nightly_exports) * run_number // SEASON_RUNS
        ]
        nightly.run_nights(store, available_exports, housekeeping, multiline=True)
    if not nightly_exports:
        store.add_exports(exports_df)
    return nightly.retention_account(store)


def production_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly volume, zone time and fitness after running the nightly job over a season."""
    work_dir = get_unique_work_dir(spark, "season")
    inbox_dirs = []
    for batch_df in split_into_nightly_batches(
        read_table(spark, data_dir, "export_files"), SEASON_RUNS
    ):
        inbox_dirs.append(f"{work_dir}/inbox-{len(inbox_dirs) + 1}")
        write_inbox_files(batch_df, inbox_dirs[-1])
    store = nightly.production_season(
        spark, inbox_dirs, f"{work_dir}/store", DEFAULT_SHARDS
    )
    return nightly.weekly_status(store).drop("sessions")


def season_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a store's current metrics after a season of updates with periodic compaction."""
    store = TrainingStore(spark, get_unique_work_dir(spark, "store"))
    nightly.run_season(
        store,
        split_into_nightly_batches(
            read_table(spark, data_dir, "export_rows"), SEASON_RUNS
        ),
    )
    return nightly.current_season(store)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a store's old sessions and return the resulting daily summaries."""
    store = _build_initial_store(spark, data_dir, ProcessingLevel.SESSIONS)
    store.compact()
    return _select_summaries(store)


def compaction_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily summaries after merging late-arriving exports into a compacted period."""
    store = _build_initial_store(spark, data_dir, ProcessingLevel.SESSIONS)
    store.compact()
    store.add_exports(read_table(spark, data_dir, "export_rows"))
    return _select_summaries(store)


def apply_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that remain after applying the retention policy."""
    store = _build_initial_store(spark, data_dir, ProcessingLevel.SESSIONS)
    store.apply_retention(RETENTION_DAYS)
    return store.raw_rows().select(F.col("line").alias("row_id"), *SESSION_COLUMNS)


def fitness_after_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return post-cutoff fitness and workload, using only retained sessions and saved state."""
    store = _build_initial_store(spark, data_dir, ProcessingLevel.METRICS)
    store.apply_retention(RETENTION_DAYS)
    snapshot = store.tables.snapshot()
    cutoff_date = to_utc_date(
        micros_to_timestamp(snapshot.facts.get(layout.EXPIRED_BEFORE))
    )
    daily_df = snapshot.read(layout.DAILY).where(F.col("date") > cutoff_date)
    return daily_df.select("athlete_id", "date", "ctl", "atl", "tsb", *WORKLOAD_COLUMNS)


def erase_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a compacted store's club-wide results after erasing athletes not on the roster."""
    store = _build_updated_store(spark, data_dir)
    store.compact()
    stored_ids_df = layout.union_by_name(
        store.read(name).select("athlete_id") for name in _ATHLETE_ID_TABLES
    )
    unmatched_ids_df = stored_ids_df.subtract(
        read_table(spark, data_dir, "athletes").select("athlete_id")
    )
    files_to_delete_df = upkeep.erase_athletes(spark, store.path, unmatched_ids_df)
    Output.fresh(spark, "erasure").write_table("files_to_delete", files_to_delete_df)

    results = store.results()
    ramps_df = results["ramp"].selectExpr("athlete_id", "ramp", "place AS ramp_place")
    percentiles_df = with_percentile(
        store.read(layout.STATUS).select("athlete_id", "season_load"), F.lit(0)
    )
    score_columns = ["load", "load_trend", "cohort_size", "load_z", "outlier"]
    return (
        results["cohort_z"]
        .join(ramps_df.join(percentiles_df, "athlete_id"), "athlete_id")
        .select(
            "athlete_id",
            "date",
            *score_columns,
            "ramp",
            "ramp_place",
            "season_load",
            "percentile",
        )
    )


def merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's status after merging their linked accounts under one athlete ID."""
    workouts_df = read_table(spark, data_dir, "workouts")
    null_column_exprs = "string(NULL) AS source", "double(NULL) AS css_pace_s_per_100m"
    store = TrainingStore(spark, get_unique_work_dir(spark, "store"))
    store.add_activities(
        workouts_df.selectExpr("*", "workout_id AS row_id", *null_column_exprs)
    )
    account_groups_df = checkpoint(links.linked_accounts(workouts_df))
    pre_merge_counts_df = (
        store.read(layout.STATUS)
        .join(account_groups_df, "athlete_id")
        .groupBy(F.col("group_id").alias("athlete_id"))
        .agg(F.count("*").alias("accounts"), F.sum("sessions").alias("sessions_before"))
    )
    id_mapping_df = account_groups_df.selectExpr(
        "athlete_id AS old_id", "group_id AS new_id"
    )
    status_df = nightly.athlete_status(
        upkeep.merge_accounts(spark, store.path, id_mapping_df)
    )
    total_columns = [
        "accounts",
        "sessions_before",
        "sessions",
        "season_load",
        "percentile",
    ]
    merged_df = with_percentile(status_df, F.lit(0)).join(
        pre_merge_counts_df, "athlete_id"
    )
    return merged_df.select(
        "athlete_id", *total_columns, *nightly.STATUS_FIGURES, "ramp"
    )


def withdraw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session and its change type after removing truncated files from a store."""
    store, _ = _build_store_from_inbox(spark, data_dir)
    truncated_files_df = read_table(spark, data_dir, "export_files").where(
        ~F.col("csv_text").endswith("\n")
    )
    return upkeep.withdraw_exports(
        spark, store.path, with_file_metadata(truncated_files_df)
    )


def store_housekeeping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize a store's tables after housekeeping with retention and redelivery of all files."""
    store, inbox_dir = _build_store_from_inbox(spark, data_dir)
    report = upkeep.housekeep_store(spark, store.path, RETENTION_DAYS)
    Output.fresh(spark, "housekeeping").write_table("tables", report.tables)
    write_inbox_files(read_table(spark, data_dir, "export_files"), f"{inbox_dir}/again")
    store.add_inbox(inbox_dir)

    snapshot = store.tables.snapshot()
    cutoff_date = to_utc_date(
        micros_to_timestamp(snapshot.facts.get(layout.EXPIRED_BEFORE))
    )
    tables = {
        "raw": snapshot.read(layout.RAW).select(
            to_utc_date("start_time").alias("date"), "load"
        ),
        "fitness": snapshot.read(layout.DAILY)
        .where(F.col("date") > cutoff_date)
        .select("date", "ctl"),
        "ledger": snapshot.read(layout.LEDGER).select(),
        "quarantine": snapshot.read(layout.QUARANTINE).select(),
    }
    entries_df = layout.union_by_name(
        df.withColumn("holding", F.lit(name)) for name, df in tables.items()
    )
    total = F.when(F.count("date") > 0, sum_or_zero(F.coalesce("load", "ctl")))
    by_month = entries_df.groupBy("holding", month_start("date").alias("month_start"))
    return by_month.agg(F.count("*").alias("entries"), total.alias("total"))


def _build_store_from_inbox(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingStore, str]:
    """Ingest all export files over several runs, and return the store and its inbox path."""
    work_dir = get_unique_work_dir(spark, "inbox-store")
    store = TrainingStore(spark, f"{work_dir}/store")
    inbox_dir = f"{work_dir}/inbox"
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "export_files"), "file_id", NUM_UPDATES
    ):
        write_inbox_files(batch_df, inbox_dir)
        store.add_inbox(inbox_dir)
    return store, inbox_dir


def _build_initial_store(
    spark: SparkSession,
    data_dir: str,
    depth: ProcessingLevel,
    keep_repeats: bool = True,
) -> TrainingStore:
    store = TrainingStore(spark, get_unique_work_dir(spark, "store"), depth=depth)
    stored_df = read_table(spark, data_dir, "stored_activities")
    store.add_activities(stored_df, keep_repeats=keep_repeats)
    return store


def _build_updated_store(spark: SparkSession, data_dir: str) -> TrainingStore:
    store = _build_initial_store(spark, data_dir, ProcessingLevel.METRICS)
    for batch_df in split_into_nightly_batches(
        read_table(spark, data_dir, "export_rows"), NUM_UPDATES
    ):
        store.add_exports(batch_df)
    return store


def _build_store_before_latest_night(
    spark: SparkSession, data_dir: str
) -> tuple[TrainingStore, DataFrame]:
    """Return a store with all but the latest night processed, along with that night's exports."""
    exports_df = read_table(spark, data_dir, "export_rows")
    latest_received_at = micros_to_timestamp(
        exports_df.select(F.unix_micros(F.max("received_at"))).first()[0]
    )
    is_latest_batch = F.col("received_at") == latest_received_at
    store_path = _build_initial_store(
        spark, data_dir, ProcessingLevel.RAW, keep_repeats=False
    ).path
    store = TrainingStore(spark, store_path, depth=ProcessingLevel.METRICS)
    store.add_exports(exports_df.where(~is_latest_batch))
    return store, exports_df.where(is_latest_batch)


def _load_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored rows and loaded exports, with a ``row_id`` that sorts stored rows first."""
    source_dfs = [
        read_table(spark, data_dir, "stored_activities"),
        load_activities(read_table(spark, data_dir, "export_rows")),
    ]
    stored_df, exports_df = (
        df.select(
            F.struct(F.lit(source_index), "row_id").alias("row_id"), *SESSION_COLUMNS
        )
        for source_index, df in enumerate(source_dfs)
    )
    return stored_df.union(exports_df)


def _select_summaries(store: TrainingStore) -> DataFrame:
    metric_columns = [
        "duration_min",
        "load",
        "hr_mean",
        *zone_columns(store.settings.zones),
    ]
    return store.summaries().select(
        "athlete_id", "sport", "date", "sessions", *metric_columns, "ftp", "lthr"
    )
