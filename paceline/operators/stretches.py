"""Cleans a skewed account in time ranges, each processed like a separate, non-skewed account.

Ranges are split at boundaries that no duplicate group or session can span. Most days have one,
even on a shared console. Only thresholds cross these boundaries, and they are filled afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.functions.numbers import first_non_null, last_non_null
from paceline.operators.cleaning_pass import clean_in_one_pass, first_cuts
from paceline.operators.timeline import athlete_window
from paceline.scale.crowding import get_skew_threshold
from paceline.scale.joins import broadcast_if_small
from paceline.scale.sizing import repartition_by_row_count
from paceline.schema import THRESHOLD_COLUMNS
from paceline.session import checkpoint
from paceline.settings import AthleteDefaults, Settings

# A range's ID is the day on which it starts. An account's first range uses this sentinel.
_FIRST_RANGE_ID = -(2**30)
_DAY_KEY = ["athlete_id", "_day"]
_RANGE_KEY = ["athlete_id", "_stretch"]


def clean_by_time_range(df: DataFrame, settings: Settings) -> DataFrame | None:
    """Return the same result as ``clean_timelines``, or ``None`` if any range is still skewed."""
    skew_threshold = get_skew_threshold(df.sparkSession)
    with_day = df.withColumn("_day", F.unix_date(to_utc_date("start_time")))
    aggregates = F.sum("count"), F.expr(
        f"bool_or(count > {skew_threshold} OR _day IS NULL)"
    )
    row_count, has_skewed_or_null_day = (
        with_day.groupBy(*_DAY_KEY).count().agg(*aggregates).first()
    )
    if has_skewed_or_null_day:
        return None

    boundaries = _apply_per_subgroup(
        with_day, "_day", row_count, partial(first_cuts, settings=settings)
    )
    preceding_days = athlete_window("_day").rowsBetween(Window.unboundedPreceding, -1)
    prev_range_id = F.nvl(
        F.expr("max(nvl2(cut, _day, NULL))").over(preceding_days),
        F.lit(_FIRST_RANGE_ID),
    )
    boundaries = broadcast_if_small(boundaries.withColumn("going_on", prev_range_id))
    unpivot_expr = (
        "stack(2, going_on, rows_before, _day, rows_after) AS (_stretch, rows)"
    )
    range_sizes = (
        boundaries.selectExpr("athlete_id", unpivot_expr)
        .groupBy(*_RANGE_KEY)
        .agg(F.sum("rows").alias("rows"))
    )
    if not range_sizes.where(F.col("rows") > skew_threshold).isEmpty():
        return None

    range_id = F.expr("if(start_time >= cut, _day, going_on) AS _stretch")
    with_range_id = with_day.join(boundaries, _DAY_KEY).select(*df.columns, range_id)
    clean = partial(clean_in_one_pass, settings=settings, fills_ahead_only=True)
    sessions = checkpoint(
        _apply_per_subgroup(with_range_id, "_stretch", row_count, clean)
    )
    return _fill_thresholds_across_ranges(sessions, settings.athlete_defaults).drop(
        "_stretch"
    )


def _apply_per_subgroup(
    df: DataFrame,
    subgroup_col: str,
    row_count: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform``, treating each (athlete, ``subgroup_col``) pair as a separate account."""
    composite_key = F.concat_ws(" ", F.col(subgroup_col).cast("string"), "athlete_id")
    result = transform(
        repartition_by_row_count(
            df.withColumn("athlete_id", composite_key).drop(subgroup_col),
            row_count,
            "athlete_id",
        )
    )
    subgroup_id = F.substring_index("athlete_id", " ", 1)
    original_id = F.substr("athlete_id", F.length(subgroup_id) + 2).cast(
        df.schema["athlete_id"].dataType
    )
    return result.withColumns(
        {subgroup_col: subgroup_id.cast("int"), "athlete_id": original_id}
    )


def _fill_thresholds_across_ranges(
    sessions: DataFrame, defaults: AthleteDefaults
) -> DataFrame:
    """Fill the leading null thresholds of each range from a lookup with one row per range."""
    sort_key = F.struct("start_time", "sport")
    window = athlete_window("_stretch")
    preceding_ranges = window.rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates, fill_values = [], []
    for name in THRESHOLD_COLUMNS:
        aggregates.append(
            first_non_null(f"stamps.{name}", sort_key).alias(f"first_{name}")
        )
        aggregates.append(
            last_non_null(f"stamps.{name}", sort_key).alias(f"last_{name}")
        )
        latest = F.last(f"last_{name}", ignorenulls=True).over(preceding_ranges)
        earliest = F.first(f"first_{name}", ignorenulls=True).over(all_ranges)
        fill_values.append(
            F.coalesce(latest, earliest, F.lit(getattr(defaults, name))).alias(name)
        )
    ranges = sessions.groupBy(*_RANGE_KEY).agg(*aggregates)
    fill_lookup = broadcast_if_small(
        ranges.select(*_RANGE_KEY, F.struct(*fill_values).alias("given"))
    )
    filled_cols = {
        name: F.coalesce(name, f"given.{name}") for name in THRESHOLD_COLUMNS
    }
    return (
        sessions.join(fill_lookup, _RANGE_KEY)
        .withColumns(filled_cols)
        .select(*sessions.columns)
    )
