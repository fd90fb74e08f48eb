"""Aggregates minutes and load by week, month, sport and heart-rate zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import iso_year, month_start, to_utc_date, week_start
from paceline.functions.numbers import last_non_null, sum_or_zero
from paceline.functions.zones import (
    has_heart_rate,
    heart_rate_ratio,
    zone_columns,
    zone_number,
)
from paceline.operators.timeline import athlete_window, fill_gaps
from paceline.scale.sizing import repartition_by_row_count
from paceline.settings import DEFAULTS, Settings, Zones

# ISO weeks are keyed as year * 100 + week, so the same week a year earlier is the key minus 100.
_WEEK_KEYS_PER_YEAR = 100


def session_week(settings: Settings) -> Column:
    """Return a session's ``week_start``. All weekly reports share this anchor."""
    return week_start(to_utc_date("start_time"), settings.week_anchor).alias(
        "week_start"
    )


def with_summary_columns(sessions: DataFrame, zones: Zones) -> DataFrame:
    """Add the daily summary columns, treating each row as a single-session summary.

    Weekly totals aggregate sessions and summaries the same way, so compaction does not change them.
    """
    zone_minutes = {
        name: F.when(F.col("zone_no") == zone_no, F.col("duration_min"))
        for zone_no, name in enumerate(zone_columns(zones), start=1)
    }
    counts = {
        "sessions": F.lit(1).cast("long"),
        "hr_sessions": has_heart_rate().cast("long"),
    }
    with_zone = sessions.withColumn(
        "zone_no", zone_number(heart_rate_ratio(), zones.edges_pct_lthr)
    )
    return with_zone.withColumns(
        {"date": to_utc_date("start_time"), **counts, **zone_minutes}
    ).drop("zone_no")


def summary_aggregates(zones: Zones) -> list[Column]:
    """Return the aggregate expressions that sum the summary columns."""
    counts = [F.sum(name).alias(name) for name in ("sessions", "hr_sessions")]
    measure_cols = ["duration_min", "load", *zone_columns(zones)]
    return counts + [sum_or_zero(name).alias(name) for name in measure_cols]


def daily_summaries(
    sessions: DataFrame, settings: Settings = DEFAULTS, max_rows: int = 0
) -> DataFrame:
    """Aggregate to one row per athlete, sport and day, preserving load, volume and zone time.

    The output is nearly as large as the input. Pass ``max_rows``, an upper bound on the total row
    count, to limit the rows per task.
    """
    key_cols = ["athlete_id", "sport", "date"]
    summaries = with_summary_columns(sessions, settings.zones)
    summaries = (
        repartition_by_row_count(summaries, max_rows, *key_cols)
        if max_rows
        else summaries
    )
    return summaries.groupBy(*key_cols).agg(
        *summary_aggregates(settings.zones),
        F.avg("hr_mean").alias("hr_mean"),
        F.max_by("ftp", "start_time").alias("ftp"),
        F.max_by("lthr", "start_time").alias("lthr"),
    )


def volume_columns(settings: Settings) -> list[str]:
    """Return the names of the minutes and load columns of weekly volume."""
    return [
        f"{metric}_{sport}"
        for sport in (*settings.sports, "total")
        for metric in ("mins", "load")
    ]


def weekly_totals(
    summaries: DataFrame, settings: Settings, *passthrough_cols: str
) -> DataFrame:
    """Aggregate volume by sport and minutes by zone per athlete and week, including empty weeks.

    ``passthrough_cols`` must be constant per athlete, and are kept in the output.
    """
    sums = {
        "mins_total": sum_or_zero("duration_min"),
        "load_total": sum_or_zero("load"),
    }
    for sport in settings.sports:
        is_sport = F.col("sport") == sport
        sums[f"mins_{sport}"] = sum_or_zero(F.when(is_sport, F.col("duration_min")))
        sums[f"load_{sport}"] = sum_or_zero(F.when(is_sport, F.col("load")))
    sums |= {name: sum_or_zero(name) for name in zone_columns(settings.zones)}
    sums["hr_sessions"] = F.sum("hr_sessions")
    weeks = summaries.groupBy(
        "athlete_id",
        week_start("date", settings.week_anchor).alias("week_start"),
        *passthrough_cols,
    ).agg(*(total.alias(name) for name, total in sums.items()))
    return fill_gaps(weeks, "week_start", 7, list(sums)).drop("idle_days")


def weekly_volume(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return minutes and load by sport for every week from an athlete's first to their last."""
    weeks = weekly_totals(with_summary_columns(sessions, settings.zones), settings)
    return weeks.select("athlete_id", "week_start", *volume_columns(settings))


def time_in_zones(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return weekly minutes by zone, from an athlete's first to last week with heart-rate data."""
    weeks = weekly_totals(
        with_summary_columns(sessions.where(has_heart_rate()), settings.zones), settings
    )
    return weeks.select("athlete_id", "week_start", *zone_columns(settings.zones))


def session_zones(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep sessions with a heart rate, adding ``hr_ratio`` and ``zone_label`` (null if in no zone)."""
    zone_no = zone_number(F.col("hr_ratio"), settings.zones.edges_pct_lthr)
    return (
        sessions.where(has_heart_rate())
        .withColumn("hr_ratio", heart_rate_ratio())
        .withColumn(
            "zone_label", F.get(F.lit(list(settings.zones.labels)), zone_no - 1)
        )
    )


def weekly_load(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Sum ``load`` per week and athlete, for the weeks in which they trained."""
    weeks = sessions.groupBy(session_week(settings), "athlete_id")
    return weeks.agg(sum_or_zero("load").alias("load"))


def weekly_sport_totals(
    sessions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate session count, minutes, load and zone time per athlete, week and sport."""
    weeks = with_summary_columns(sessions, settings.zones).groupBy(
        "athlete_id", session_week(settings), "sport"
    )
    return weeks.agg(*summary_aggregates(settings.zones)).drop("hr_sessions")


def monthly_summaries(workouts: DataFrame) -> DataFrame:
    """Return one summary per athlete, sport and month, with the month's last non-null FTP."""
    day = to_utc_date("start_time")
    active_days_bitmask = F.bit_or(
        F.call_function("shiftleft", F.lit(1), F.dayofmonth(day) - 1)
    )
    return workouts.groupBy(
        "athlete_id", "sport", month_start(day).alias("month_start")
    ).agg(
        F.count("*").alias("sessions"),
        F.bit_count(active_days_bitmask).cast("long").alias("active_days"),
        sum_or_zero("duration_min").alias("duration_min"),
        sum_or_zero("load").alias("load"),
        F.avg("hr_mean").alias("hr_mean"),
        last_non_null("ftp", F.struct("start_time", "workout_id")).alias("ftp"),
    )


def season_over_season(sessions: DataFrame) -> DataFrame:
    """Compare each ISO week's load and year-to-date load with the same week of the prior year."""
    day = to_utc_date("start_time")
    weeks = (
        sessions.groupBy(
            "athlete_id",
            iso_year(day).alias("iso_year"),
            F.weekofyear(day).alias("iso_week"),
        )
        .agg(sum_or_zero("load").alias("load"))
        .repartition("athlete_id")
    )
    ytd_window = athlete_window("iso_week").partitionBy("athlete_id", "iso_year")
    weeks = weeks.withColumn("year_to_date", F.sum("load").over(ytd_window))

    week_key = F.col("iso_year") * _WEEK_KEYS_PER_YEAR + F.col("iso_week")
    prior_year_window = athlete_window(week_key).rangeBetween(
        -2 * _WEEK_KEYS_PER_YEAR, -_WEEK_KEYS_PER_YEAR
    )
    prior_row = F.last(F.struct("iso_year", "iso_week", "load", "year_to_date")).over(
        prior_year_window
    )
    in_prior_year = F.col("then.iso_year") == F.col("iso_year") - 1
    in_same_week = in_prior_year & (F.col("then.iso_week") == F.col("iso_week"))
    return weeks.withColumn("then", prior_row).select(
        *weeks.columns,
        F.when(in_same_week, F.col("then.load")).alias("prior_load"),
        F.when(in_prior_year, F.col("then.year_to_date")).alias("prior_year_to_date"),
    )
