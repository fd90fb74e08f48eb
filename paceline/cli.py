"""Training-load analytics on Spark: batch reports and training store maintenance."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from paceline.operators.export_files import load_files
from paceline.operators.results import run_summary
from paceline.plans import nightly, rebuild, reconcile, reports, upkeep
from paceline.session import build_session
from paceline.settings import Settings, load_settings
from paceline.sources.csv_files import CSV_DIALECT, read_exports
from paceline.sources.inbox import read_inbox
from paceline.sources.output import Output
from paceline.store.housekeeping import COMPACTION_AGE_DAYS, Housekeeping
from paceline.store.training_store import TrainingStore
from paceline.streaming.ingest import ingest_inbox, watch_inbox

Command = Callable[[SparkSession, Namespace], int | None]

_CLI_OPTIONS = {
    "activities": {"required": True, "help": "CSV file or folder of activity exports"},
    "multiline": {
        "action": "store_true",
        "help": "quoted CSV fields may hold line breaks",
    },
    "plan": {"required": True, "help": "CSV file or folder with the training plan"},
    "inbox": {"required": True, "help": "folder of uploaded export files"},
    "days": {
        "required": True,
        "nargs": "+",
        "help": "a file or folder per night, oldest first",
    },
    "store": {"required": True, "help": "folder of the training store"},
    "out": {"required": True, "help": "output folder"},
    "settings": {"help": "JSON or YAML file with settings to lay over the defaults"},
    "shards": {"type": int, "help": "number of athlete shards in the store"},
    "age-days": {
        "type": int,
        "default": COMPACTION_AGE_DAYS,
        "help": "age to compact from",
    },
    "horizon-days": {"type": int, "required": True, "help": "days of raw rows to keep"},
    "keep-days": {
        "type": int,
        "help": "days of raw rows to keep; by default all are kept",
    },
    "every": {
        "type": int,
        "default": Housekeeping.every_nights,
        "help": "nights per clean-up",
    },
    "to": {"type": int, "required": True, "help": "the new number of athlete shards"},
    "follow": {
        "type": int,
        "metavar": "SECONDS",
        "help": "stay up, and look again so often",
    },
    "csv-store": {
        "required": True,
        "help": "folder of a store that was kept as CSV and JSON",
    },
    "athletes": {
        "required": True,
        "nargs": "+",
        "help": "the athlete ids, spelled exactly",
    },
    "renames": {
        "required": True,
        "help": "CSV file with the columns old_id and new_id",
    },
    "fingerprints": {
        "required": True,
        "nargs": "+",
        "help": "the SHA-256 of each file, in hex",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    return (
        options.command(SparkSession.getActiveSession() or build_session(), options)
        or 0
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="paceline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(name: str, command: Command, *options: str) -> None:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_CLI_OPTIONS[option])

    add("report", _run_report, "activities", "multiline", "out", "settings")
    add("dashboard", _run_dashboard, "activities", "multiline", "out", "settings")
    add(
        "weekly-report",
        _run_weekly_report,
        "activities",
        "plan",
        "multiline",
        "out",
        "settings",
    )
    add("update", _update, "store", "inbox", "shards", "settings")
    add("watch", _run_watch, "store", "inbox", "follow", "shards", "settings")
    add(
        "night",
        _run_night,
        "store",
        "activities",
        "multiline",
        "out",
        "shards",
        "settings",
    )
    add("season", _run_season, "store", "days", "shards", "settings")
    housekeeping = "every", "age-days", "keep-days"
    add("nights", _run_nights, "store", "days", "multiline", *housekeeping, "settings")
    add("compact", _run_compact, "store", "age-days")
    add("retain", _run_retain, "store", "horizon-days")
    add("housekeep", _run_housekeep, "store", "keep-days")
    add("import", _run_import, "csv-store", "store", "settings")
    add("erase", _run_erase, "store", "athletes")
    add("merge", _run_merge, "store", "renames")
    add("withdraw", _run_withdraw, "store", "fingerprints")
    add("resize", _run_resize, "store", "to")
    add("restate", _run_restate, "store", "settings")
    add("store-dashboard", _run_store_dashboard, "store", "out")
    add("export", _run_export, "store", "out")
    add("drift", _run_drift, "store", "inbox", "out")
    add("unused", _run_unused, "store")
    return parser


def _run_report(spark: SparkSession, options: Namespace) -> None:
    """Write the eight result tables as CSV and print a summary."""
    summary_df = reports.batch_report(
        spark,
        options.activities,
        options.out,
        options.settings,
        multiline=options.multiline,
    )
    summary_df.show(truncate=False, vertical=True)


def _run_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the five panels of the club dashboard as Parquet tables."""
    exports_df = _load_exports(spark, options)
    output = Output(spark, options.out)
    rebuild_result = rebuild.full_rebuild(
        exports_df, output, load_settings(options.settings)
    )
    reports.club_dashboard(rebuild_result, output)


def _run_weekly_report(spark: SparkSession, options: Namespace) -> None:
    """Write each athlete's weekly planned vs. actual training as CSV."""
    exports_df = _load_exports(spark, options)
    output = Output(spark, options.out)
    plan_df = reports.read_training_plan(
        spark, options.plan, output, multiline=options.multiline
    )
    reports.coach_weekly_report(
        exports_df, plan_df, output, load_settings(options.settings)
    )


def _update(spark: SparkSession, options: Namespace) -> None:
    """Ingest new inbox data into a store and print a summary."""
    store = TrainingStore(
        spark, options.store, _load_optional_settings(options), shards=options.shards
    )
    store.add_inbox(options.inbox)
    run_summary(store.results()).show(truncate=False, vertical=True)


def _run_watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest new inbox data as a stream that resumes from its checkpoint."""
    store = TrainingStore(
        spark, options.store, _load_optional_settings(options), shards=options.shards
    )
    if options.follow is None:
        ingest_inbox(spark, options.inbox, options.store, store)
    else:
        writer = watch_inbox(
            spark, options.inbox, options.store, store, settle_s=options.follow
        )
        writer.trigger(
            processingTime=f"{options.follow} seconds"
        ).start().awaitTermination()


def _run_night(spark: SparkSession, options: Namespace) -> None:
    """Ingest one nightly batch into a store and write all statuses and changed days as CSV."""
    exports_df = _load_exports(spark, options)
    settings = _load_optional_settings(options)
    status_df = nightly.production_night(
        options.store, exports_df, options.shards, settings
    )
    changes_df = TrainingStore(spark, options.store).changes()
    Output(spark, options.out).export({"status": status_df, "changes": changes_df})


def _run_season(spark: SparkSession, options: Namespace) -> None:
    """Ingest a season's files into a store, one nightly batch at a time."""
    settings = _load_optional_settings(options)
    nightly.production_season(
        spark, options.days, options.store, options.shards, settings
    )


def _run_nights(spark: SparkSession, options: Namespace) -> None:
    """Ingest a season's new nightly batches, with periodic compaction and retention."""
    store = TrainingStore(spark, options.store, _load_optional_settings(options))
    housekeeping = Housekeeping(options.every, options.age_days, options.keep_days)
    nightly.run_nights(store, options.days, housekeeping, multiline=options.multiline)


def _run_compact(spark: SparkSession, options: Namespace) -> None:
    """Roll up a store's old sessions into daily summaries."""
    TrainingStore(spark, options.store).compact(options.age_days)


def _run_retain(spark: SparkSession, options: Namespace) -> None:
    """Drop a store's raw rows that are older than the retention period."""
    TrainingStore(spark, options.store).apply_retention(options.horizon_days)


def _run_housekeep(spark: SparkSession, options: Namespace) -> None:
    """Merge a store's small files, then print table sizes and directories pending deletion."""
    report = upkeep.housekeep_store(spark, options.store, options.keep_days)
    report.tables.show(report.tables.count(), truncate=False)
    for folder in report.uncleared:
        print(folder)


def _run_import(spark: SparkSession, options: Namespace) -> None:
    """Import a store saved as CSV and JSON, and print a summary."""
    settings = _load_optional_settings(options)
    store = upkeep.import_csv_store(spark, options.csv_store, options.store, settings)
    run_summary(store.results()).show(truncate=False, vertical=True)


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    """Erase athletes from a store and print the superseded files that still contain their rows."""
    for (path,) in upkeep.erase_athletes(
        spark, options.store, options.athletes
    ).toLocalIterator():
        print(path)


def _run_merge(spark: SparkSession, options: Namespace) -> None:
    """Merge athlete accounts in a store using an old_id to new_id mapping."""
    upkeep.merge_accounts(
        spark, options.store, spark.read.options(**CSV_DIALECT).csv(options.renames)
    )


def _run_withdraw(spark: SparkSession, options: Namespace) -> None:
    """Retract ingested export files from a store and print the number of affected sessions."""
    changes_df = upkeep.withdraw_exports(
        spark, options.store, map(str.lower, options.fingerprints)
    )
    changes_df.groupBy("change_kind").count().show()


def _run_resize(spark: SparkSession, options: Namespace) -> int:
    """Reshard a store; exit with status 1 if resharding changed any result."""
    report_df = upkeep.resize_store(spark, options.store, options.to)
    return 0 if report_df.where("changed_rows > 0").isEmpty() else 1


def _run_restate(spark: SparkSession, options: Namespace) -> None:
    """Recompute a store's full history using a settings file or the defaults."""
    TrainingStore(spark, options.store).restate(load_settings(options.settings))


def _run_store_dashboard(spark: SparkSession, options: Namespace) -> None:
    """Write the five panels of the club dashboard from a store's saved results."""
    Output(spark, options.out).write_tables(
        reports.store_dashboard(spark, options.store)
    )


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Write a store's eight result tables as CSV."""
    Output(spark, options.out).export(TrainingStore(spark, options.store).results())


def _run_drift(spark: SparkSession, options: Namespace) -> int:
    """Compare a store with a full rebuild from its inbox; exit with status 1 on any drift."""
    store = TrainingStore(spark, options.store)
    history = load_files(read_inbox(spark, options.inbox), store.settings)
    report = reconcile.check_drift(store, history)
    Output(spark, options.out).write_csv("drifting_keys", report.drifting_keys)
    report.summary.show()
    return 0 if report.drifting_keys.isEmpty() else 1


def _run_unused(spark: SparkSession, options: Namespace) -> None:
    """List the directories that a store's current version no longer references."""
    for folder in TrainingStore(spark, options.store).tables.unused_folders():
        print(folder)


def _load_exports(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_exports(spark, options.activities, multiline=options.multiline)


def _load_optional_settings(options: Namespace) -> Settings | None:
    """Load the settings file if given, or return None so the store keeps its current settings."""
    return load_settings(options.settings) if options.settings else None
