"""Athletes' thresholds over time. Only some rows record threshold values."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.scale.crowding import Ordering, apply_per_athlete
from paceline.scale.ordered import (
    OrderedRows,
    first_non_null,
    group_total,
    last_non_null,
    next_row,
    previous_row,
    running_sum,
)
from paceline.schema import THRESHOLD_COLUMNS, TIMELINE_ORDER
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, AthleteDefaults, Settings


def fill_attributes(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Forward-fill each athlete's thresholds.

    Rows before the first recorded value are backfilled, and athletes with none get the defaults.
    """
    defaults = settings.athlete_defaults
    return apply_per_athlete(
        activities, lambda df, ordering: fill_thresholds(df, defaults, ordering)
    )


def fill_thresholds(
    rows: DataFrame, defaults: AthleteDefaults, ordering: Ordering
) -> DataFrame:
    """Fill thresholds like ``fill_attributes``, as one step of a larger per-athlete pipeline."""
    filled = _forward_and_backward_fill(
        ordering.of(rows, ["athlete_id"], TIMELINE_ORDER)
    )
    return filled.withColumns(
        {
            name: F.coalesce(name, F.lit(getattr(defaults, name)))
            for name in THRESHOLD_COLUMNS
        }
    )


def threshold_history(activities: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per athlete, threshold and validity interval.

    ``valid_to`` is exclusive, and null for the current value. If several values share a timestamp,
    the last one ingested is used.
    """
    readings = activities.select(
        "athlete_id", "start_time", "row_id", *THRESHOLD_COLUMNS
    )
    return apply_per_athlete(
        readings.dropna(how="all", subset=THRESHOLD_COLUMNS), _build_validity_intervals
    )


def _build_validity_intervals(rows: DataFrame, ordering: Ordering) -> DataFrame:
    by_attribute = F.map_from_arrays(
        F.lit(list(THRESHOLD_COLUMNS)), F.array(*THRESHOLD_COLUMNS)
    )
    readings = (
        rows.select("*", F.explode(by_attribute).alias("attribute", "stamp"))
        .where(F.col("stamp").isNotNull())
        .groupBy("athlete_id", "attribute", "start_time")
        .agg(F.max_by("stamp", "row_id").alias("threshold"))
    )
    changes = (
        ordering.of(readings, ["athlete_id", "attribute"], ["start_time"])
        .scan(
            before=previous_row("threshold"),
            position=running_sum(F.lit(1)),
            all_stamps=group_total(F.lit(1)),
        )
        .where(~F.col("threshold").eqNullSafe(F.col("before.threshold")))
        .scan(after=next_row("start_time", "position"))
        .rows
    )
    next_position = F.coalesce("after.position", F.col("all_stamps") + 1)
    return changes.select(
        "athlete_id",
        "attribute",
        F.col("start_time").alias("valid_from"),
        F.col("after.start_time").alias("valid_to"),
        "threshold",
        F.col("before.threshold").alias("previous_threshold"),
        (next_position - F.col("position")).alias("stamps"),
    )


def thresholds_as_of(
    workouts: DataFrame, history: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join workouts to ``threshold_history``, returning each value and when it took effect.

    Workouts before an athlete's first value use that value. If there is none, the default applies
    with a null date. Workouts and changes are unioned into one timeline to avoid a range join.
    """
    value = F.struct("threshold", "valid_from")
    changes = history.select(
        "athlete_id",
        F.col("valid_from").alias("start_time"),
        F.lit(False).alias("is_workout"),
        *(
            F.when(F.col("attribute") == name, value).alias(name)
            for name in THRESHOLD_COLUMNS
        ),
    )
    workout_cols = ["workout_id", "athlete_id", "start_time"]
    lookups = workouts.select(*workout_cols, F.lit(True).alias("is_workout"))

    def fill_workout_thresholds(rows: DataFrame, ordering: Ordering) -> DataFrame:
        timeline = ordering.of(
            rows, ["athlete_id"], ["start_time", "is_workout", "workout_id"]
        )
        return _forward_and_backward_fill(timeline).where("is_workout")

    timelines = lookups.unionByName(checkpoint(changes), allowMissingColumns=True)
    defaults = asdict(settings.athlete_defaults)
    return apply_per_athlete(timelines, fill_workout_thresholds).select(
        *workout_cols,
        *(
            F.nvl(f"{name}.threshold", F.lit(defaults[name])).alias(name)
            for name in THRESHOLD_COLUMNS
        ),
        *(
            F.col(f"{name}.valid_from").alias(f"{name.split('_')[0]}_from")
            for name in THRESHOLD_COLUMNS
        ),
    )


def _forward_and_backward_fill(timeline: OrderedRows) -> DataFrame:
    """Forward-fill each threshold column, then backfill with the athlete's first value."""
    scans, filled_cols = {}, {}
    for name in THRESHOLD_COLUMNS:
        scans[f"_latest_{name}"] = last_non_null(F.col(name))
        scans[f"_first_{name}"] = first_non_null(F.col(name))
        filled_cols[name] = F.coalesce(f"_latest_{name}", f"_first_{name}")
    return timeline.scan(**scans).rows.withColumns(filled_cols).drop(*scans)
