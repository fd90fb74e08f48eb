"""Streaming ingestion into a training store.

The store identifies deliveries by content, so replaying a micro-batch is idempotent. No watermark
is used to drop late rows: exports can arrive months late and must still be included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from paceline.store.training_store import TrainingStore
from paceline.streaming.inbox_source import stream_inbox
from paceline.streaming.publishing import create_batch_writer


def watch_inbox(
    spark: SparkSession,
    inbox_dir: str,
    path: str,
    store: TrainingStore,
    settle_s: float = 0,
) -> DataStreamWriter:
    """Return a writer that ingests ``inbox_dir`` into ``store``, checkpointing under ``path``.

    The stream also picks up empty files, old files, and known file names with new content.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.tables.tidy()
        store.add_listed(batch_df)

    return create_batch_writer(
        stream_inbox(spark, inbox_dir, settle_s), path, process_batch
    )


def ingest_inbox(
    spark: SparkSession, inbox_dir: str, path: str, store: TrainingStore
) -> None:
    """Run ``watch_inbox`` until all available files are processed, then stop the query."""
    query = watch_inbox(spark, inbox_dir, path, store).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def ingest_activities(
    activities: DataFrame, path: str, store: TrainingStore
) -> DataStreamWriter:
    """Return a writer that ingests typed raw rows into ``store``, checkpointing under ``path``."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        store.tables.tidy()
        store.add_activities(batch_df)

    return create_batch_writer(activities, path, process_batch)
