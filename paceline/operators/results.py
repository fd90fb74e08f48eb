"""The eight named results of a run, and the two wide tables that most are selected from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.zones import zone_columns
from paceline.operators.club import FITNESS_DECIMALS
from paceline.operators.cohort import TREND_DAYS, compute_trend
from paceline.operators.daily_pass import recent_load, build_dense_timeline
from paceline.operators.fitness import READINESS_DAYS, with_baselines
from paceline.operators.volume import volume_columns
from paceline.operators.workload import WORKLOAD_COLUMNS, with_workload_from_sums
from paceline.schema import SESSION_COLUMNS
from paceline.settings import Settings

Results = dict[str, DataFrame]

_DAY_KEY = ("athlete_id", "date")
_WEEK_KEY = ("athlete_id", "week_start")
RESULT_KEYS = {
    "activities": ("athlete_id", "start_time", "sport"),
    "volume": _WEEK_KEY,
    "zones": _WEEK_KEY,
    "pmc": _DAY_KEY,
    "acwr": _DAY_KEY,
    "cohort_z": _DAY_KEY,
    "ramp": ("athlete_id",),
    "readiness": _DAY_KEY,
}


def lookback_days(settings: Settings) -> int:
    """Return the longest rolling-window lookback. Form (TSB) lags by a day, so it needs one extra."""
    return max(
        settings.acwr.acute_days,
        settings.acwr.chronic_days,
        TREND_DAYS,
        READINESS_DAYS + 1,
    )


def daily_metrics(
    days: DataFrame, settings: Settings, since: Column | None = None
) -> DataFrame:
    """Compute all daily metrics on each athlete's dense timeline from their training days.

    Input that is already partitioned by athlete is not shuffled. If ``since`` is given, only days
    on or after that date are returned.
    """
    acwr_settings = settings.acwr
    day_number = F.col("_day_number")
    window_lengths = acwr_settings.acute_days, acwr_settings.chronic_days, TREND_DAYS
    acute, chronic, trend = (F.col(recent_load(length)) for length in window_lengths)
    timeline = build_dense_timeline(days, settings.pmc, window_lengths)
    curves = timeline.withColumn("tsb", F.col("eve_ctl") - F.col("eve_atl"))
    scored = with_baselines(
        with_workload_from_sums(curves, acute, chronic, day_number, acwr_settings)
    )
    metrics = scored.select(
        *(name for name in days.columns if name in timeline.columns),
        *(
            "ctl",
            "atl",
            "tsb",
            *WORKLOAD_COLUMNS,
            "tsb_baseline",
            "tsb_spread",
            "readiness",
        ),
        compute_trend(trend, day_number).alias("load_trend"),
    )
    return metrics if since is None else metrics.where(F.col("date") >= since)


def athlete_results(
    sessions: DataFrame,
    daily: DataFrame,
    weekly: DataFrame,
    settings: Settings,
    *extra_cols: str,
) -> Results:
    """Return the six results computed independently per athlete, each including ``extra_cols``."""
    return {
        "activities": sessions.select(*SESSION_COLUMNS, *extra_cols),
        "volume": weekly.select(*_WEEK_KEY, *volume_columns(settings), *extra_cols),
        "zones": _weeks_with_zones(weekly).select(
            *_WEEK_KEY, *zone_columns(settings.zones), *extra_cols
        ),
        "pmc": daily.select(*_DAY_KEY, "ctl", "atl", "tsb", *extra_cols),
        "acwr": daily.select(*_DAY_KEY, *WORKLOAD_COLUMNS, *extra_cols),
        "readiness": daily.select(
            *_DAY_KEY, "tsb", "tsb_baseline", "tsb_spread", "readiness", *extra_cols
        ),
    }


def run_summary(results: Results) -> DataFrame:
    """Return a one-row summary for the coach: volume processed, peak fitness and flag count."""
    peak = F.struct(-F.round("ctl", FITNESS_DECIMALS), "athlete_id", "date", "ctl")
    aggregates = {
        "activities": [
            F.count("*").alias("rows"),
            F.count_distinct("athlete_id").alias("athletes"),
        ],
        "volume": [F.count("*").alias("rows"), F.avg("load_total").alias("mean_load")],
        "pmc": [F.min(peak).alias("peak")],
        "acwr": [F.count_if("flag").alias("flags")],
    }
    one_row = results["activities"].sparkSession.range(1)
    totals = one_row.select(
        *(
            results[name].select(F.struct(*exprs)).scalar().alias(name)
            for name, exprs in aggregates.items()
        )
    )
    return totals.selectExpr(
        "activities.rows AS activities",
        "activities.athletes",
        "volume.rows AS weekly_rows",
        "volume.mean_load AS mean_weekly_load",
        "pmc.peak.ctl AS peak_ctl",
        "pmc.peak.athlete_id AS peak_athlete_id",
        "pmc.peak.date AS peak_date",
        "acwr.flags AS overreach_flags",
    )


def _weeks_with_zones(weekly: DataFrame) -> DataFrame:
    """Keep each athlete's weeks from the first to the last one with heart-rate data."""
    hr_week = F.when(F.col("hr_sessions") > 0, F.col("week_start"))
    first, last = (
        agg(hr_week).over(Window.partitionBy("athlete_id")) for agg in (F.min, F.max)
    )
    flagged = weekly.withColumn("has_zones", F.col("week_start").between(first, last))
    return flagged.where("has_zones")
