"""The cleaning pipeline: deduplicate rows, merge fragments and fill missing thresholds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.cleaning_pass import clean_in_one_pass
from paceline.operators.dedup import merge_duplicates, label_duplicates
from paceline.operators.repeats import THRESHOLD_ROW_ID_COLUMNS
from paceline.operators.stitch import as_fragments, merge_fragments
from paceline.operators.stretches import clean_by_time_range
from paceline.operators.thresholds import fill_thresholds
from paceline.scale.crowding import Ordering, apply_per_athlete
from paceline.scale.ordered import OrderedRows
from paceline.schema import SESSION_COLUMNS, THRESHOLD_COLUMNS
from paceline.settings import DEFAULTS, AthleteDefaults, Settings


def clean_activities(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per session. Input order and repeated rows do not affect the result."""
    return clean_sessions_with_metadata(activities, settings).select(*SESSION_COLUMNS)


def clean_sessions_with_metadata(
    activities: DataFrame,
    settings: Settings = DEFAULTS,
    most_rows: int | None = None,
    total_rows: int = 0,
) -> DataFrame:
    """Return cleaned sessions with the metadata a store needs to split their history later.

    ``stamps`` holds the thresholds before filling, and ``last_row_start`` is the latest start time
    among the session's duplicates and fragments. See ``apply_per_athlete`` for ``most_rows`` and
    ``total_rows``.
    """

    def clean(df: DataFrame, ordering: Ordering) -> DataFrame:
        if ordering is OrderedRows:
            return clean_in_one_pass(df, settings)
        if (sessions := clean_by_time_range(df, settings)) is not None:
            return sessions
        return clean_timelines(
            df,
            ordering,
            tolerance_s=settings.dedup.overlap_tolerance_s,
            max_gap_min=settings.stitch.max_gap_min,
            defaults=settings.athlete_defaults,
        )

    provenance = [
        name for name in THRESHOLD_ROW_ID_COLUMNS.values() if name in activities.columns
    ]
    raw = activities.select("row_id", *SESSION_COLUMNS, *provenance)
    return apply_per_athlete(raw, clean, most_rows, total_rows)


def clean_timelines(
    df: DataFrame,
    ordering: Ordering,
    *,
    tolerance_s: Column | int,
    max_gap_min: float,
    defaults: AthleteDefaults,
) -> DataFrame:
    """Deduplicate, stitch and fill thresholds. Tolerance and defaults may be per-athlete columns."""
    deduped = merge_duplicates(label_duplicates(df, tolerance_s, ordering))
    merged = merge_fragments(
        as_fragments(deduped.drop("copy_group", "copies")), max_gap_min, ordering
    )
    metadata = {
        "stamps": F.struct(*THRESHOLD_COLUMNS),
        "last_row_start": F.element_at("parts", -1)["last_row_start"],
    }
    stitched = merged.withColumns(metadata).drop("parts", "pieces", "hr_pull")
    return fill_thresholds(stitched, defaults, ordering).select(
        *SESSION_COLUMNS, *metadata
    )
