"""Queries that ingest raw exports and training plan files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import deliveries, export_files, loading
from paceline.plans.reports import read_training_plan
from paceline.session import get_unique_work_dir
from paceline.sources.inbox import read_inbox
from paceline.sources.output import Output
from paceline.sources.replay import write_inbox_files
from paceline.sources.tables import read_table
from paceline.store.ledger import validate_and_register_files
from paceline.store.tables import TableSet

SHARD_COUNTS = (4, 7, 32)


def load_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw export rows from multiple sources into typed activities with UTC timestamps."""
    return loading.load_activities(read_table(spark, data_dir, "export_rows"))


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine export rows lacking an athlete ID or valid start time, recording the reason."""
    rejected_df = loading.rejected_rows(read_table(spark, data_dir, "export_rows"))
    quarantine_df = Output.fresh(spark, "exports").write_table(
        "quarantine", rejected_df
    )
    return quarantine_df.select(
        "row_id", "received_at", "athlete_id", "source", "start_time", "reason"
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read CSV exports with varying headers and report invalid files in a separate table."""
    work_dir = get_unique_work_dir(spark, "exports")
    write_inbox_files(read_table(spark, data_dir, "export_files"), f"{work_dir}/inbox")
    files_df = read_inbox(spark, f"{work_dir}/inbox")
    invalid_df = export_files.invalid_files(files_df).hint("rebalance")
    Output(spark, work_dir).write_table("invalid_files", invalid_df)
    return export_files.parse_file_records(files_df)


def build_export_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and validate each submitted file, and register new content in the ledger."""
    ledger = TableSet(spark, get_unique_work_dir(spark, "ledger"))
    return validate_and_register_files(
        ledger, read_table(spark, data_dir, "export_files")
    ).select(
        "file_id",
        "file_name",
        "fingerprint",
        "size_bytes",
        "missing_columns",
        "first_file_id",
        "status",
        "records",
    )


def load_training_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training plan from CSV and return one planned load per athlete and week."""
    output = Output.fresh(spark, "plan")
    csv_path = output.write_csv("plan", read_table(spark, data_dir, "training_plans"))
    return read_training_plan(spark, csv_path, output, multiline=True)


def localize_start_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Localize watch timestamps to each athlete's home time zone and flag DST gaps and overlaps."""
    exports_df = read_table(spark, data_dir, "export_rows")
    return loading.home_zone_times(exports_df, read_table(spark, data_dir, "athletes"))


def profile_export_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, invalid numbers and unknown sports by source and month."""
    return deliveries.quality_profile(read_table(spark, data_dir, "export_rows"))


def compute_ingest_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the watermark and late-arriving row count for each nightly batch."""
    return deliveries.watermarks(read_table(spark, data_dir, "export_rows"))


def assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each athlete a deterministic shard for each count in ``SHARD_COUNTS``."""
    return deliveries.shard_assignment(
        read_table(spark, data_dir, "export_rows"), SHARD_COUNTS
    )
