"""Computes metrics under the conventions a club's legacy reports may use, to validate a migration.

Those conventions label a week by the anchor day that ends it, deduplicate within fixed time
buckets, and rank season loads in 100 buckets.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.numbers import percent, sum_or_zero
from paceline.operators.cleaning import clean_activities
from paceline.operators.club import with_percentile
from paceline.operators.dedup import dedup_sessions_on_grid
from paceline.operators.stitch import stitch_sessions
from paceline.operators.volume import weekly_volume
from paceline.scale.ranking import with_cumulative_count
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, WEEKDAYS, Settings

_TOP_BUCKET = 99


def volume_by_week_ending(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate volume into weeks ending on the anchor day, with that date as ``week_end``."""
    start_weekday = WEEKDAYS[
        (WEEKDAYS.index(settings.week_anchor.upper()) + 1) % len(WEEKDAYS)
    ]
    weeks = weekly_volume(sessions, replace(settings, week_anchor=start_weekday))
    shifted = weeks.withColumn(
        "week_start", F.date_add("week_start", len(WEEKDAYS) - 1)
    )
    return shifted.withColumnRenamed("week_start", "week_end")


def migration_impact(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare each athlete's session count, season load and percentile to their ``old_`` values."""

    def aggregate_totals(sessions: DataFrame, prefix: str) -> DataFrame:
        return sessions.groupBy("athlete_id").agg(
            F.count("*").alias(f"{prefix}sessions"),
            sum_or_zero("load").alias(f"{prefix}season_load"),
        )

    old_sessions = stitch_sessions(
        checkpoint(dedup_sessions_on_grid(activities, settings)), settings
    )
    new_sessions = clean_activities(activities, settings)
    totals = checkpoint(
        aggregate_totals(new_sessions, "").join(
            aggregate_totals(old_sessions, "old_"), "athlete_id"
        )
    )
    min_load, max_load = (
        totals.select(agg_fn("old_season_load")).scalar() for agg_fn in (F.min, F.max)
    )
    scaled_load = F.zeroifnull(
        F.try_divide(F.col("old_season_load") - min_load, max_load - min_load)
    )
    bucketed = with_cumulative_count(
        totals, F.lit(0), F.floor(scaled_load * _TOP_BUCKET)
    ).select(
        *totals.columns, percent("at_or_below", "group_size").alias("old_percentile")
    )
    metrics = ("sessions", "season_load", "percentile")
    ranked = with_percentile(bucketed, F.lit(0))
    return ranked.select("athlete_id", *metrics, *(f"old_{name}" for name in metrics))
