"""Queries that replay a table through a streaming job and return its final output.

The stream is stopped after each batch and resumed from its checkpoint for the next.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paceline.queries.athletes import read_workouts_and_plan
from paceline.session import checkpoint, get_unique_work_dir
from paceline.sources.replay import (
    write_inbox_files,
    split_into_nightly_batches,
    split_into_batches,
)
from paceline.sources.tables import read_table
from paceline.store.training_store import ProcessingLevel, TrainingStore
from paceline.streaming import ingest, metrics
from paceline.streaming.publishing import run_available_now, read_published

NUM_BATCHES = 3

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV exports from an inbox, ingesting each activity into the raw table exactly once."""
    work_dir = get_unique_work_dir(spark, "stream")
    store = TrainingStore(spark, f"{work_dir}/store", depth=ProcessingLevel.RAW)
    for batch_df in split_into_batches(
        read_table(spark, data_dir, "export_files"), "file_id", NUM_BATCHES
    ):
        write_inbox_files(batch_df, f"{work_dir}/inbox")
        ingest.ingest_inbox(spark, f"{work_dir}/inbox", work_dir, store)
    raw_df = store.raw_rows().withColumnsRenamed(
        {"feed": "file_id", "line": "record_no"}
    )
    return raw_df.drop("submissions")


def stream_clean_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain clean sessions from a stream of raw rows, updating them as duplicates arrive."""
    store = TrainingStore(
        spark, get_unique_work_dir(spark, "store"), depth=ProcessingLevel.SESSIONS
    )
    activities_df = read_table(spark, data_dir, "stored_activities")
    _replay(activities_df, partial(ingest.ingest_activities, store=store))
    return store.sessions()


def stream_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a running season load per athlete directly from the raw exports."""
    return _replay_and_read_output(
        read_table(spark, data_dir, "export_rows"), metrics.season_totals
    )


def stream_weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate weekly minutes, load and zone time per athlete and sport."""
    return _replay_and_read_output(
        read_table(spark, data_dir, "workouts"), metrics.weekly_volume
    )


def stream_fitness_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each athlete's fitness, fatigue and form, matching a full recompute."""
    state_df = _replay_and_read_output(
        read_table(spark, data_dir, "workouts"), metrics.fitness_state
    )
    return state_df.select(
        "athlete_id", "first_date", "last_date", "sessions", "ctl", "atl", "tsb"
    )


def stream_overreach_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overreach alerts that remain valid after processing late-arriving workouts."""
    return _replay_and_read_output(
        read_table(spark, data_dir, "workouts"), metrics.overreach_alerts
    )


def stream_recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the dashboard's seven-day comparison, handling out-of-order workouts."""
    return _replay_and_read_output(
        read_table(spark, data_dir, "workouts"), metrics.recent_form
    )


def stream_plan_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned week's progress and the time its planned load was reached."""
    workouts_df, plan_df = read_workouts_and_plan(spark, data_dir)
    return _replay_and_read_output(
        workouts_df, partial(metrics.plan_progress, plan=checkpoint(plan_df))
    )


def _replay_and_read_output(df: DataFrame, job: StreamingJob) -> DataFrame:
    return read_published(df.sparkSession, _replay(df, job))


def _replay(df: DataFrame, job: StreamingJob) -> str:
    """Stream ``df`` through ``job`` in arrival order, and return the job's directory."""
    spark = df.sparkSession
    work_dir = get_unique_work_dir(spark, "stream")
    for batch_df in split_into_nightly_batches(df.drop("notes"), NUM_BATCHES):
        batch_df.write.mode("append").parquet(f"{work_dir}/arrivals")
        stream_df = spark.readStream.schema(batch_df.schema).parquet(
            f"{work_dir}/arrivals"
        )
        run_available_now(job(stream_df, f"{work_dir}/job"))
    return f"{work_dir}/job"
