"""Identify final sessions: those before a cutoff that no row at or after it can change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import MINUTE_US, SECOND_US
from paceline.scale.joins import prepare_for_skew_join
from paceline.settings import Settings
from paceline.store.layout import starts_before

_ATHLETE_SPORT = ["athlete_id", "sport"]


def with_finality(sessions: DataFrame, cutoff_us: int, settings: Settings) -> DataFrame:
    """Return the sessions that start before the cutoff, with an ``is_final`` flag.

    A later row may duplicate a session's row that starts just before the cutoff. That session and
    the athlete's subsequent ones stay open, as does the preceding session if another segment could
    still be stitched onto it.
    """
    old_sessions = sessions.where(starts_before(cutoff_us))
    start_us = F.unix_micros("start_time")
    first_open_us = F.min(F.when(_dedup_deadline_us(settings) >= cutoff_us, start_us))
    limit = F.coalesce(first_open_us, F.lit(cutoff_us)).alias("limit")
    athlete_limits = old_sessions.groupBy("athlete_id").agg(limit)
    latest = F.max(
        F.struct(
            start_us.alias("start"),
            "sport",
            _stitch_deadline_us(settings).alias("reach"),
        )
    )
    open_boundaries = (
        old_sessions.join(
            prepare_for_skew_join(athlete_limits, "athlete_id"), "athlete_id"
        )
        .where(start_us < F.col("limit"))
        .groupBy("athlete_id", "limit")
        .agg(
            F.when(latest["reach"] >= F.col("limit"), latest["start"]).alias(
                "open_from"
            )
        )
    )
    is_final = F.coalesce(start_us < F.coalesce("open_from", "limit"), F.lit(False))
    joined = old_sessions.join(
        prepare_for_skew_join(open_boundaries, "athlete_id"), "athlete_id", "left"
    )
    return joined.select(*old_sessions.columns, is_final.alias("is_final"))


def exclude_finalized_rows(raw_rows: DataFrame, final_sessions: DataFrame) -> DataFrame:
    """Filter out the raw rows of ``final_sessions``, including duplicates and stitched segments."""
    last_starts = final_sessions.groupBy(*_ATHLETE_SPORT).agg(
        F.max("last_row_start").alias("last_row_start")
    )
    is_open = F.col("last_row_start").isNull() | (
        F.col("start_time") > F.col("last_row_start")
    )
    joined = raw_rows.join(
        prepare_for_skew_join(last_starts, "athlete_id"), _ATHLETE_SPORT, "left"
    )
    return joined.where(is_open).drop("last_row_start")


def _stitch_deadline_us(settings: Settings) -> Column:
    """Return an upper bound on the start time of a row that can be stitched onto a session."""
    minutes = F.greatest("duration_min", F.lit(0.0)) + settings.stitch.max_gap_min
    return F.unix_micros("start_time") + minutes * MINUTE_US + SECOND_US


def _dedup_deadline_us(settings: Settings) -> Column:
    """Return the latest start time at which a row can duplicate one of a session's rows."""
    return (
        F.unix_micros("last_row_start") + settings.dedup.overlap_tolerance_s * SECOND_US
    )
