"""Acute-to-chronic workload ratio (ACWR), used to flag athletes who ramp up too fast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.functions.numbers import COMPARE_DECIMALS, exceeds, sum_or_zero
from paceline.operators.fitness import with_fitness
from paceline.operators.timeline import (
    athlete_window,
    daily_load,
    fill_gaps,
    repartition_by_athlete,
    trailing_days_window,
    training_days,
)
from paceline.settings import DEFAULTS, Settings, WorkloadRule

WORKLOAD_COLUMNS = ("acute", "chronic", "acwr", "flag")

MIN_BREAK_DAYS = 14
COMEBACK_DAYS = 14
# Number of full days between the end of a day and when the coach reads its flag.
READING_DELAY_DAYS = 1


def with_workload(timeline: DataFrame, rule: WorkloadRule) -> DataFrame:
    """Add ``acute``, ``chronic``, ``acwr`` and ``flag`` to a gap-filled daily ``load`` timeline.

    Chronic load is the mean daily load, scaled to the length of the acute window. It is available
    after the first full acute window, so that an early spike can be flagged.
    """
    acute = F.sum("load").over(trailing_days_window(rule.acute_days))
    chronic = _chronic_load(
        F.sum("load").over(trailing_days_window(rule.chronic_days)), rule
    )
    return _with_acwr_flag(timeline, acute, chronic, rule)


def with_workload_from_sums(
    daily_df: DataFrame,
    acute: Column,
    chronic_sum: Column,
    day_number: Column,
    rule: WorkloadRule,
) -> DataFrame:
    """Add the ``with_workload`` columns from precomputed window sums and day numbers."""
    return _with_acwr_flag(
        daily_df, acute, _chronic_load_on_day(day_number, chronic_sum, rule), rule
    )


def acwr_flags(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the ACWR and its flag for every day from an athlete's first session to their last."""
    daily_df = with_workload(daily_load(sessions), settings.acwr)
    return daily_df.select("athlete_id", "date", *WORKLOAD_COLUMNS)


def load_model(daily_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Expand training days to a gap-filled timeline with fitness curves and ACWR."""
    return with_workload(with_fitness(daily_df, settings.pmc), settings.acwr)


def overreach_episodes(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Group consecutive flagged days into episodes, with their length and severity."""
    flagged = load_model(training_days(sessions), settings).where("flag")
    # Gaps and islands: date minus row number is constant across consecutive days.
    episode_key = F.unix_date("date") - F.row_number().over(athlete_window("date"))
    episodes = (
        flagged.withColumn("run", episode_key)
        .groupBy("athlete_id", "run")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("days"),
            F.max("acwr").alias("peak_acwr"),
            F.sum("load").alias("load"),
            F.min("tsb").alias("lowest_tsb"),
        )
    )
    gap_days = F.datediff(
        "start_date", F.lag("end_date").over(athlete_window("start_date"))
    )
    return episodes.withColumn("days_since_previous", gap_days.cast("long")).drop("run")


def training_breaks(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return completed long breaks, with fitness before and after and the comeback flag count."""
    window = athlete_window("date")
    last_trained_ctl = F.last(
        F.when(F.col("sessions") > 0, F.col("ctl")), ignorenulls=True
    )
    daily_df = load_model(training_days(sessions), settings).withColumns(
        {
            "returns_tomorrow": F.lead("sessions").over(window) > 0,
            "ctl_before": last_trained_ctl.over(window),
            "comeback_flags": F.count_if("flag").over(
                window.rowsBetween(1, COMEBACK_DAYS)
            ),
        }
    )
    return daily_df.where(
        (F.col("idle_days") >= MIN_BREAK_DAYS) & F.col("returns_tomorrow")
    ).select(
        "athlete_id",
        F.date_sub("date", "idle_days").alias("last_date"),
        F.date_add("date", 1).alias("return_date"),
        F.col("idle_days").cast("long"),
        "ctl_before",
        F.col("ctl").alias("ctl_after"),
        "comeback_flags",
    )


def late_flag_revisions(
    workouts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return days whose flag changed after the coach read it, due to late-arriving workouts.

    The load as of a date is a rolling sum of on-time load, plus the late load that had arrived
    by then. Only late workouts are exploded across the dates they affect.
    """
    rule = settings.acwr
    arrivals = workouts.select(
        "athlete_id",
        "load",
        to_utc_date("start_time").alias("date"),
        F.date_sub(to_utc_date("received_at"), READING_DELAY_DAYS).alias("known_from"),
    )
    is_late = F.col("known_from") > F.col("date")
    daily_df = arrivals.groupBy("athlete_id", "date").agg(
        sum_or_zero("load").alias("load"),
        sum_or_zero(F.when(~is_late, F.col("load"))).alias("prompt_load"),
    )
    timeline = fill_gaps(
        repartition_by_athlete(daily_df), "date", 1, ["load", "prompt_load"]
    )
    final_df = with_workload(timeline, rule)
    joined = final_df.withColumnsRenamed(
        {"acwr": "final_acwr", "flag": "final_flag"}
    ).withColumns(
        {
            "prompt_acute": F.sum("prompt_load").over(
                trailing_days_window(rule.acute_days)
            ),
            "prompt_chronic": F.sum("prompt_load").over(
                trailing_days_window(rule.chronic_days)
            ),
            "chronic_scale": _chronic_load(F.lit(1.0), rule),
        }
    )
    joined = joined.join(
        _late_load(arrivals.where(is_late), rule), ["athlete_id", "date"]
    )
    as_of_df = _with_acwr_flag(
        joined,
        F.col("prompt_acute") + F.col("late_acute"),
        (F.col("prompt_chronic") + F.col("late_chronic")) * F.col("chronic_scale"),
        rule,
    )
    return as_of_df.where(F.col("flag") != F.col("final_flag")).select(
        "athlete_id",
        "date",
        F.col("acwr").alias("known_acwr"),
        F.col("flag").alias("known_flag"),
        "final_acwr",
        "final_flag",
        "missing_sessions",
    )


def _late_load(late_workouts: DataFrame, rule: WorkloadRule) -> DataFrame:
    """Sum the late load received and count the sessions missing as of each incomplete date."""
    day_offsets = F.sequence(
        F.lit(0), F.lit(max(rule.acute_days, rule.chronic_days) - 1)
    )
    late_totals = late_workouts.groupBy("athlete_id", "date", "known_from").agg(
        F.count("*").alias("sessions"), F.sum("load").alias("load")
    )
    exploded = (
        repartition_by_athlete(late_totals)
        .withColumn("age", F.explode(day_offsets))
        .withColumn("date", F.date_add("date", "age"))
    )
    has_arrived = F.col("known_from") <= F.col("date")

    def sum_arrived_load(window_days: int) -> Column:
        return sum_or_zero(
            F.when(has_arrived & (F.col("age") < window_days), F.col("load"))
        )

    daily_df = exploded.groupBy("athlete_id", "date").agg(
        sum_arrived_load(rule.acute_days).alias("late_acute"),
        sum_arrived_load(rule.chronic_days).alias("late_chronic"),
        F.sum(F.when(~has_arrived, F.col("sessions"))).alias("missing_sessions"),
    )
    return daily_df.where(F.col("missing_sessions") > 0)


def _chronic_load(chronic_sum: Column, rule: WorkloadRule) -> Column:
    return _chronic_load_on_day(
        F.row_number().over(athlete_window("date")), chronic_sum, rule
    )


def _chronic_load_on_day(
    day_number: Column, chronic_sum: Column, rule: WorkloadRule
) -> Column:
    daily_mean = chronic_sum / F.least(day_number, F.lit(rule.chronic_days))
    return F.when(day_number >= rule.acute_days, daily_mean * rule.acute_days)


def _with_acwr_flag(
    df: DataFrame, acute: Column, chronic: Column, rule: WorkloadRule
) -> DataFrame:
    has_baseline = F.round("chronic", COMPARE_DECIMALS) >= rule.min_chronic_load
    return (
        df.withColumns({"acute": acute, "chronic": chronic})
        .withColumn("acwr", F.try_divide("acute", "chronic"))
        .withColumn("flag", exceeds(F.col("acwr"), rule.flag_threshold) & has_baseline)
    )
