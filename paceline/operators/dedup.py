"""Deduplicates records of the same session whose start times are seconds apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import SECOND_US
from paceline.functions.numbers import first_non_null
from paceline.operators.repeats import THRESHOLD_ROW_ID_COLUMNS
from paceline.scale.crowding import Ordering, apply_per_athlete
from paceline.scale.ordered import previous_row, running_sum
from paceline.schema import SESSION_COLUMNS, THRESHOLD_COLUMNS
from paceline.settings import DEFAULTS, Settings

# Sources from most to least trusted. All other sources share the lowest priority.
PREFERRED_SOURCES = ("strava", "garmin")

DUPLICATE_GROUP_KEY = ["athlete_id", "sport", "copy_group"]


def dedup_sessions(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the preferred source's row per duplicate group, filling null thresholds from the rest.

    Rows with the same athlete and sport are duplicates if they start within the tolerance of each
    other, either directly or transitively.
    """

    def deduplicate(df: DataFrame, ordering: Ordering) -> DataFrame:
        return merge_duplicates(
            label_duplicates(df, settings.dedup.overlap_tolerance_s, ordering)
        )

    return apply_per_athlete(activities, deduplicate).select(
        "row_id", *SESSION_COLUMNS, "copies"
    )


def dedup_sessions_on_grid(
    activities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate rows within fixed time buckets, preferring sources in byte order.

    Duplicates on opposite sides of a bucket boundary are both kept. Use this only to validate a
    migration against results produced that way; otherwise use ``dedup_sessions``.
    """
    time_bucket = F.floor(
        F.unix_seconds("start_time") / settings.dedup.overlap_tolerance_s
    )
    sort_keys = [F.col("source").isNull(), F.col("source"), F.col("start_time")]
    deduplicated = merge_duplicates(
        activities.withColumn("copy_group", time_bucket), sort_keys
    )
    return deduplicated.select("row_id", *SESSION_COLUMNS, "copies")


def label_duplicates(
    df: DataFrame, tolerance_s: Column | int, ordering: Ordering
) -> DataFrame:
    """Add ``copy_group``, the duplicate group number within each athlete and sport."""
    gap_us = F.unix_micros("start_time") - F.unix_micros("_previous.start_time")
    is_duplicate = gap_us <= F.lit(tolerance_s).cast("long") * SECOND_US
    return (
        ordering.of(df, ["athlete_id", "sport"], ["start_time", "row_id"])
        .scan(_previous=previous_row("start_time"))
        .scan(copy_group=running_sum(F.when(is_duplicate, 0).otherwise(1)))
        .rows.drop("_previous")
    )


def dedup_sort_keys() -> list[Column]:
    """Return sort keys that put the preferred duplicate first, without the arrival tiebreaker."""
    source_rank = F.array_position(F.lit(list(PREFERRED_SOURCES)), F.col("source"))
    infinity = F.lit(float("inf"))
    return [
        F.when(source_rank > 0, source_rank).otherwise(len(PREFERRED_SOURCES) + 1),
        F.col("start_time"),
        F.coalesce("duration_min", infinity),
        F.coalesce("load", infinity),
    ]


def merge_duplicates(
    labelled: DataFrame, sort_keys: Sequence[Column] | None = None
) -> DataFrame:
    """Reduce each duplicate group to its preferred row, adding ``copies`` and ``last_row_start``.

    Each threshold takes the first non-null value in sort order. Partial aggregation reduces
    groups of any size before the shuffle.
    """
    sort_keys = sort_keys or dedup_sort_keys()
    excluded_columns = {
        *DUPLICATE_GROUP_KEY,
        *THRESHOLD_COLUMNS,
        *THRESHOLD_ROW_ID_COLUMNS.values(),
    }
    value_columns = [name for name in labelled.columns if name not in excluded_columns]

    def merge_threshold(name: str) -> Column:
        tiebreaker = (
            THRESHOLD_ROW_ID_COLUMNS[name]
            if THRESHOLD_ROW_ID_COLUMNS[name] in labelled.columns
            else "row_id"
        )
        return first_non_null(name, F.struct(*sort_keys, tiebreaker)).alias(name)

    groups = labelled.groupBy(*DUPLICATE_GROUP_KEY).agg(
        F.min_by(F.struct(*value_columns), F.struct(*sort_keys, "row_id")).alias(
            "best"
        ),
        *map(merge_threshold, THRESHOLD_COLUMNS),
        F.count("*").alias("copies"),
        F.max("start_time").alias("last_row_start"),
    )
    return groups.select(
        *DUPLICATE_GROUP_KEY, "best.*", *THRESHOLD_COLUMNS, "copies", "last_row_start"
    )
