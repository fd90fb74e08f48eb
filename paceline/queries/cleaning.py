"""Queries that clean raw activities and audit the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import (
    audit,
    cleaning,
    club_settings,
    dedup,
    migration,
    stitch,
    thresholds,
)
from paceline.schema import THRESHOLD_COLUMNS
from paceline.sources.tables import read_table


def dedup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sessions by source priority, coalescing thresholds across duplicates."""
    return dedup.dedup_sessions(read_table(spark, data_dir, "stored_activities"))


def dedup_sessions_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sessions within fixed time buckets, for validating a migration."""
    return dedup.dedup_sessions_on_grid(
        read_table(spark, data_dir, "stored_activities")
    )


def migration_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare athlete metrics before and after migrating from bucketed dedup and percentiles."""
    return migration.migration_impact(read_table(spark, data_dir, "stored_activities"))


def stitch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the fragments of workouts that a watch split into multiple rows."""
    return stitch.stitch_sessions(read_table(spark, data_dir, "stored_activities"))


def fill_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each activity's missing thresholds with the athlete's last known values."""
    columns = ["row_id", "athlete_id", "start_time", *THRESHOLD_COLUMNS]
    activities = read_table(spark, data_dir, "stored_activities").select(
        *columns, "sport"
    )
    return thresholds.fill_attributes(activities).select(*columns)


def clean_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, merge fragments and fill thresholds to return one row per session."""
    return cleaning.clean_activities(read_table(spark, data_dir, "stored_activities"))


def configured_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sessions using each club's deduplication tolerance and default thresholds."""
    names = ("stored_activities", "athletes", "club_settings")
    return club_settings.configured_cleaning(
        *(read_table(spark, data_dir, name) for name in names)
    )


def session_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw row to its cleaned session."""
    return audit.session_lineage(read_table(spark, data_dir, "stored_activities"))


def load_conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and load totals between the raw store and the weekly report."""
    return audit.audit_load_conservation(
        read_table(spark, data_dir, "stored_activities")
    )


def threshold_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's threshold history (SCD Type 2) for point-in-time lookups."""
    return thresholds.threshold_history(
        read_table(spark, data_dir, "stored_activities")
    )


def thresholds_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each workout to the threshold history as of its start time."""
    workouts = read_table(spark, data_dir, "workouts")
    return thresholds.thresholds_as_of(workouts, threshold_history(spark, data_dir))


def overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workouts that start during another workout by the same athlete."""
    return audit.overlapping_sessions(read_table(spark, data_dir, "workouts"))


def detect_odd_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workouts whose load per minute is an outlier for the athlete and sport."""
    return audit.odd_sessions(read_table(spark, data_dir, "workouts"))
