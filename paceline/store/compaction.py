"""Compaction: roll up old sessions into daily summaries and archive their raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import micros_to_month_key
from paceline.operators.volume import summary_aggregates
from paceline.session import run_concurrently
from paceline.settings import Settings
from paceline.store import layout
from paceline.store.layout import (
    BUCKET,
    MONTH,
    PartitionSet,
    starts_before,
    union_by_name,
)
from paceline.store.sessions import build_summaries
from paceline.store.tables import Transaction


def compact(txn: Transaction, cutoff_us: int, settings: Settings) -> None:
    """Summarise the sessions that start before the cutoff and archive their raw rows.

    Only the months from the previous cutoff to this one are rewritten, and metrics are unaffected.
    The archive keeps row-level detail for reconciling late-arriving rows. The cutoff only advances.
    """
    live_since_us = layout.get_periods(txn.facts)[0].since_us
    if live_since_us is not None and live_since_us >= cutoff_us:
        return
    first_month = (
        layout.FIRST_MONTH
        if live_since_us is None
        else micros_to_month_key(live_since_us)
    )
    partitions = PartitionSet.between(txn, first_month, micros_to_month_key(cutoff_us))
    is_old = starts_before(cutoff_us)
    old_rows = txn.read(layout.RAW, partitions).where(is_old)
    archive = union_by_name([txn.read_if_there(layout.ARCHIVE, partitions), old_rows])
    # Shuffle when merging with archived rows, so that a partition does not gain a file on each run.
    is_first_write = not txn.holds(layout.ARCHIVE, partitions)
    old_sessions = txn.read(layout.SESSIONS, partitions).where(is_old)
    summaries = build_summaries(old_sessions, settings, txn.count(layout.SESSIONS))
    if txn.holds(layout.SUMMARIES, partitions):
        existing_summaries = txn.read(layout.SUMMARIES, partitions).drop(*layout.PLACE)
        summaries = _merge_summaries(existing_summaries, summaries, settings)
    run_concurrently(
        txn.spark,
        [
            lambda: txn.swap(
                layout.ARCHIVE,
                partitions,
                archive,
                MONTH,
                BUCKET,
                as_read=is_first_write,
            ),
            lambda: layout.save(txn, layout.SUMMARIES, summaries, partitions),
            lambda: layout.trim(txn, layout.RAW, partitions, ~is_old),
            lambda: layout.trim(txn, layout.SESSIONS, partitions, ~is_old),
        ],
    )
    txn.facts[layout.COMPACTED_BEFORE] = cutoff_us


def _merge_summaries(
    older: DataFrame, newer: DataFrame, settings: Settings
) -> DataFrame:
    """Merge two sets of summaries, re-aggregating the day split by the previous cutoff."""
    combined = older.withColumn("half", F.lit(1)).unionByName(
        newer.withColumn("half", F.lit(2))
    )
    weighted_hr_sum = F.sum(F.col("hr_mean") * F.col("hr_sessions"))
    return combined.groupBy("athlete_id", "sport", "date", "source").agg(
        *summary_aggregates(settings.zones),
        F.try_divide(weighted_hr_sum, F.sum("hr_sessions")).alias("hr_mean"),
        F.max_by("ftp", "half").alias("ftp"),
        F.max_by("lthr", "half").alias("lthr"),
    )
