"""Exact rollups for the club dashboard, independent of partitioning and arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import (
    DAY_US,
    micros_to_timestamp,
    iso_year,
    month_start,
    to_utc_date,
    week_start,
)
from paceline.functions.numbers import percent, sum_or_zero
from paceline.operators.fitness import latest_fitness
from paceline.operators.timeline import athlete_window, training_days
from paceline.scale.medians import exact_medians
from paceline.scale.ranking import with_cumulative_count
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, Settings

LEADERBOARD_SIZE = 10
FORM_DAYS = 7
# Round to this many decimals before ranking, so floating-point error in a sum cannot change a rank.
FITNESS_DECIMALS = 6
SEASON_LOAD_DECIMALS = 4


def leaderboard(
    sessions: DataFrame, settings: Settings = DEFAULTS, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top athletes, ranked by fitness on each athlete's last training day."""
    return rank_by_fitness(latest_fitness(training_days(sessions), settings.pmc), size)


def rank_by_fitness(
    latest_curves: DataFrame, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Build the ``leaderboard`` from one row per athlete with their ``last_date`` and curves."""
    columns = ["athlete_id", "last_date", "ctl", "atl", "tsb"]
    entries = latest_curves.select(
        F.struct(_fitness_sort_key(), *columns).alias("entry")
    )
    top_entries = entries.orderBy("entry").limit(size)
    sorted_entries = top_entries.agg(F.sort_array(F.collect_list("entry")).alias("all"))
    return sorted_entries.select(F.posexplode("all").alias("position", "entry")).select(
        (F.col("position") + 1).cast("long").alias("place"),
        *(f"entry.{name}" for name in columns),
    )


def leaderboard_history(
    curves: DataFrame, settings: Settings = DEFAULTS, size: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the leaderboard for the last day of each week, with each athlete's previous rank.

    Spark applies the limit on the row number within each task, before the shuffle by date.
    """
    is_last_day_of_week = (
        F.datediff("date", week_start("date", settings.week_anchor)) == 6
    )
    rank_window = Window.partitionBy("date").orderBy(_fitness_sort_key(), "athlete_id")
    top_entries = (
        curves.where(is_last_day_of_week)
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= size)
    )
    history_window = athlete_window("date")
    was_listed_last_week = F.lag("date").over(history_window) == F.date_sub("date", 7)
    previous_place = F.when(was_listed_last_week, F.lag("place").over(history_window))
    return top_entries.select(
        "date",
        F.col("place").cast("long"),
        "athlete_id",
        "ctl",
        previous_place.cast("long").alias("previous_place"),
        F.count("*").over(history_window).alias("weeks_listed"),
    )


def season_loads(sessions: DataFrame) -> DataFrame:
    """Return each athlete's total load as ``season_load``."""
    return sessions.groupBy("athlete_id").agg(sum_or_zero("load").alias("season_load"))


def with_percentile(totals: DataFrame, group_key: Column) -> DataFrame:
    """Add the cumulative count and ``percentile`` of each ``season_load`` within its group."""
    ranked = with_cumulative_count(
        totals, group_key, F.round("season_load", SEASON_LOAD_DECIMALS)
    )
    return ranked.withColumn("percentile", percent("at_or_below", "group_size"))


def percentiles(sessions: DataFrame) -> DataFrame:
    """Return each athlete's exact season load percentile. Ties share the higher percentile."""
    ranked = with_percentile(checkpoint(season_loads(sessions)), F.lit(0))
    return ranked.select("athlete_id", "season_load", "percentile")


def club_standings(sessions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Return each rostered athlete's rank, percentile and share of season load in their club."""
    members = checkpoint(
        athletes.where(F.col("club_id").isNotNull())
        .join(season_loads(sessions), "athlete_id", "left")
        .select(
            "athlete_id", "club_id", F.zeroifnull("season_load").alias("season_load")
        )
    )
    totals = members.groupBy("club_id").agg(F.sum("season_load").alias("club_load"))
    ranked = with_percentile(members, F.col("club_id")).join(totals, "club_id")
    return ranked.select(
        *members.columns,
        F.col("group_size").alias("club_size"),
        (F.col("group_size") - F.col("at_or_below") + 1).alias("club_rank"),
        "percentile",
        F.try_divide("season_load", "club_load").alias("load_share"),
    )


def fitness_by_week(curves: DataFrame, settings: Settings) -> DataFrame:
    """Return ``week_start`` and ``ctl`` for every athlete-day.

    ``opens_week`` flags one row per athlete and week: the first day of the week, or the athlete's
    first day, where ``tsb`` is still null. Counting the flags gives a distinct athlete count
    without a shuffle.
    """
    week = week_start("date", settings.week_anchor)
    is_first_in_week = (F.col("date") == week) | F.col("tsb").isNull()
    return curves.select(
        week.alias("week_start"), "ctl", is_first_in_week.alias("opens_week")
    )


def fitness_summary(
    curves: DataFrame, settings: Settings = DEFAULTS, *, is_materialized: bool = False
) -> DataFrame:
    """Compute the mean and exact median fitness over each week's athlete-days.

    The median takes two passes, so the input is checkpointed unless it is already materialized.
    """
    days = fitness_by_week(curves, settings)
    weeks = exact_medians(
        days if is_materialized else checkpoint(days),
        ["week_start"],
        "ctl",
        "median_ctl",
        mean_ctl=F.avg("ctl"),
        athletes=F.count_if("opens_week"),
    )
    return weeks.select(
        "week_start",
        iso_year("week_start").alias("iso_year"),
        F.weekofyear("week_start").alias("iso_week"),
        "mean_ctl",
        "median_ctl",
        "athletes",
    )


def nightly_season_totals(workouts: DataFrame) -> DataFrame:
    """Return each athlete's running season totals for every date their workouts were received."""
    nightly_totals = workouts.groupBy(
        "athlete_id", to_utc_date("received_at").alias("night")
    ).agg(sum_or_zero("load").alias("night_load"), F.count("*").alias("arrived"))
    running_window = athlete_window("night")
    return nightly_totals.select(
        "athlete_id",
        "night",
        "night_load",
        F.sum("night_load").over(running_window).alias("season_load"),
        F.sum("arrived").over(running_window).alias("sessions"),
    )


def latest_start(sessions: DataFrame) -> int | None:
    """Return the latest start time across all athletes, in microseconds since the Unix epoch."""
    return sessions.select(F.unix_micros(F.max("start_time"))).first()[0]


def starts_within(days: int, now_us: int | None) -> Column:
    """Return a predicate for sessions starting after ``now_us`` minus ``days`` * 24 hours."""
    return F.col("start_time") > micros_to_timestamp(
        None if now_us is None else now_us - days * DAY_US
    )


def recent_form(sessions: DataFrame, now_us: int | None = None) -> DataFrame:
    """Compare load in the last seven days with the prior seven, for athletes active in either.

    ``now_us`` defaults to the club's latest start time. Filtering on it as a literal lets Spark
    prune old files from the scan.
    """
    now_us = latest_start(sessions) if now_us is None else now_us
    is_last_week = starts_within(FORM_DAYS, now_us)
    return (
        sessions.where(starts_within(2 * FORM_DAYS, now_us))
        .groupBy("athlete_id")
        .agg(
            sum_or_zero(F.when(is_last_week, F.col("load"))).alias("last7"),
            sum_or_zero(F.when(~is_last_week, F.col("load"))).alias("prior7"),
        )
        .withColumn("delta", F.col("last7") - F.col("prior7"))
    )


def volume_rollup(sessions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Roll up volume and distinct athlete counts by club, month and sport.

    Includes subtotals and a grand total. ``grain`` gives each row's aggregation level. Athletes
    without a club form one group.
    """
    month = month_start(to_utc_date("start_time")).alias("month_start")
    volume_aggs = [sum_or_zero(name).alias(name) for name in ("duration_min", "load")]
    per_athlete = sessions.groupBy("athlete_id", month, "sport").agg(
        F.count("*").alias("sessions"), *volume_aggs
    )
    grain = F.get(
        F.lit(["sport", "month", "club", "all"]), F.bit_count(F.grouping_id())
    )
    rollup_keys = ["club_id", "month_start", "sport"]
    return (
        per_athlete.join(athletes.select("athlete_id", "club_id"), "athlete_id", "left")
        .rollup(*rollup_keys)
        .agg(
            grain.alias("grain"),
            F.sum("sessions").alias("sessions"),
            F.count_distinct("athlete_id").alias("athletes"),
            *volume_aggs,
        )
        .select("grain", *rollup_keys, "sessions", "athletes", "duration_min", "load")
    )


def _fitness_sort_key() -> Column:
    return -F.round("ctl", FITNESS_DECIMALS)
