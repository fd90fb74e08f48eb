"""Compares athletes with each other: load trends, z-scores and the ramp ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.functions.numbers import COMPARE_DECIMALS, exceeds, sum_or_zero, z_score
from paceline.operators.timeline import athlete_window, latest_day, training_days
from paceline.scale.ranking import with_global_row_number

TREND_DAYS = 28
MIN_TREND_DAYS = 7
OUTLIER_Z = 1.5
RAMP_DAYS = 14


def with_trend(days: DataFrame, window_days: int = TREND_DAYS) -> DataFrame:
    """Add ``load_trend``: the rolling mean of daily load over the trailing calendar days.

    Rest days count as 0, and days before the athlete's first row are excluded.
    """
    window = athlete_window(F.unix_date("date"))
    trailing = window.rangeBetween(1 - window_days, 0)
    sums = days.withColumns(
        {
            "_first_date": F.first("date").over(window),
            "_recent_load": F.sum("load").over(trailing),
        }
    )
    trend = compute_trend(
        F.col("_recent_load"), F.datediff("date", "_first_date") + 1, window_days
    )
    return sums.withColumn("load_trend", trend).drop("_first_date", "_recent_load")


def compute_trend(
    window_load: Column, day_number: Column, window_days: int = TREND_DAYS
) -> Column:
    """Compute the load trend from the window's total load and the athlete's 1-based day number."""
    trend = window_load / F.least(day_number, F.lit(window_days))
    return F.when(day_number >= MIN_TREND_DAYS, trend)


def load_trend(sessions: DataFrame, window_days: int = TREND_DAYS) -> DataFrame:
    """Return each training day's load trend over calendar days and over training days only."""
    trailing = athlete_window(F.unix_date("date")).rowsBetween(1 - window_days, 0)
    active_trend = F.when(
        F.count("*").over(trailing) >= MIN_TREND_DAYS, F.avg("load").over(trailing)
    )
    return with_trend(training_days(sessions), window_days).select(
        "athlete_id",
        "date",
        "load",
        "load_trend",
        active_trend.alias("active_day_trend"),
    )


def cohort_zscores(sessions: DataFrame) -> DataFrame:
    """Compute each training day's trend z-score against all athletes who trained that day."""
    trends = with_trend(training_days(sessions))
    return score_against_cohort(trends, cohort_statistics(trends, "date"))


def cohort_statistics(trends: DataFrame, *keys: str) -> DataFrame:
    """Compute the count, mean and sample standard deviation of ``load_trend`` per cohort."""
    return trends.groupBy(*keys).agg(
        F.count("load_trend").alias("cohort_size"),
        F.avg("load_trend").alias("cohort_mean"),
        F.stddev_samp("load_trend").alias("cohort_sd"),
    )


def pooled_statistics(partial_stats: DataFrame, key: str) -> DataFrame:
    """Combine partial ``cohort_statistics`` into one row per cohort. Expects few partials each."""
    size = F.col("cohort_size")
    mean = F.col("cohort_mean")
    window = Window.partitionBy(key)
    pooled_mean = F.try_divide(
        F.sum(size * mean).over(window), F.sum(size).over(window)
    )
    within_sum_squares = (size - 1) * F.zeroifnull("cohort_sd") ** 2
    total_sum_squares = F.sum(within_sum_squares + size * (mean - F.col("centre")) ** 2)
    return (
        partial_stats.withColumn("centre", pooled_mean)
        .groupBy(key)
        .agg(
            F.sum(size).alias("cohort_size"),
            F.max("centre").alias("cohort_mean"),
            F.sqrt(F.try_divide(total_sum_squares, F.sum(size) - 1)).alias("cohort_sd"),
        )
    )


def score_against_cohort(trends: DataFrame, daily_stats: DataFrame) -> DataFrame:
    """Compute ``cohort_zscores`` from precomputed trends and per-date cohort statistics.

    A window partitioned by date would put a whole day in one task. The statistics are broadcast
    instead, since they have one row per calendar date regardless of club size.
    """
    trends = trends.select("athlete_id", "date", "load", "load_trend")
    return _with_zscores(trends.join(F.broadcast(daily_stats), "date", "left")).select(
        *trends.columns, "cohort_size", "cohort_mean", "cohort_sd", "load_z", "outlier"
    )


def per_club_zscores(sessions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Compute cohort z-scores for multiple clubs, scoring each athlete against their own club."""
    members = athletes.where(F.col("club_id").isNotNull()).select(
        "athlete_id", "club_id"
    )
    trends = with_trend(training_days(sessions)).join(members, "athlete_id")
    cohort_keys = ["club_id", "date"]
    scored = _with_zscores(
        trends.join(cohort_statistics(trends, *cohort_keys), cohort_keys)
    )
    return scored.select(
        "athlete_id",
        "date",
        "club_id",
        "load_trend",
        "cohort_size",
        "load_z",
        "outlier",
    )


def ramp_ranking(sessions: DataFrame) -> DataFrame:
    """Rank all athletes by the ratio of their load in the last two weeks to the prior two weeks."""
    return rank_by_ramp(
        sessions.withColumn("date", to_utc_date("start_time")), latest_day(sessions)
    )


def rank_by_ramp(
    loads: DataFrame, end_date: Column, max_athletes: int | None = None
) -> DataFrame:
    """Compute ``ramp_ranking`` as of ``end_date`` from rows with ``date`` and ``load``.

    Rest days count as 0. Athletes with no load in the prior period have a null ramp and rank last.
    """

    def mean_daily_load(offset_days: int) -> Column:
        in_period = F.col("age").between(offset_days, offset_days + RAMP_DAYS - 1)
        return sum_or_zero(F.when(in_period, F.col("load"))) / RAMP_DAYS

    ramps = (
        loads.withColumn("age", F.datediff(end_date, "date"))
        .groupBy("athlete_id")
        .agg(
            mean_daily_load(0).alias("recent_load"),
            mean_daily_load(RAMP_DAYS).alias("prior_load"),
        )
        .withColumn("ramp", F.try_divide("recent_load", "prior_load"))
    )
    sort_keys = [
        F.col("ramp").isNull(),
        -F.round("ramp", COMPARE_DECIMALS),
        "athlete_id",
    ]
    return with_global_row_number(ramps, sort_keys, max_athletes)


def _with_zscores(df: DataFrame) -> DataFrame:
    scored = df.withColumn("load_z", z_score("load_trend", "cohort_mean", "cohort_sd"))
    return scored.withColumn("outlier", exceeds(F.col("load_z"), OUTLIER_Z))
