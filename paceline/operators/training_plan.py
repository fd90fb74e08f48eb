"""Loads the coaches' weekly plan, compares it with actual training, and builds projections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.arrays import array_sum
from paceline.functions.dates import to_utc_date, week_start
from paceline.functions.numbers import percent, sum_or_zero
from paceline.functions.parsing import parse_date
from paceline.operators.fitness import (
    CARRYOVER_COLUMNS,
    curve_spans,
    apply_decay,
    impulse,
    with_fitness,
)
from paceline.operators.loading import has_athlete
from paceline.operators.timeline import latest_day
from paceline.operators.volume import session_week, weekly_load
from paceline.scale.crowding import Ordering, apply_per_athlete
from paceline.scale.ordered import running_sum
from paceline.schema import PLAN_COLUMNS, require_columns
from paceline.settings import DEFAULTS, Settings

ATHLETE_WEEK_KEY = ["athlete_id", "week_start"]
PROJECTION_DAYS = 28
SCHEDULE_DAYS = 14
# A plan counts as met once the load, rounded to this many decimals, reaches it.
PROGRESS_DECIMALS = 4


def load_training_plan(plan_lines: DataFrame) -> DataFrame:
    """Deduplicate valid plan lines, keeping the maximum planned load per athlete and date.

    Dates that are not a week start are left unchanged, so they match no training week.
    """
    require_columns(plan_lines.columns, PLAN_COLUMNS, "training plan")
    parsed = plan_lines.withColumn("week_start", parse_date(F.col("week_start")))
    return (
        parsed.where(has_athlete() & F.col("week_start").isNotNull())
        .groupBy(*ATHLETE_WEEK_KEY)
        .agg(
            F.max("planned_load").alias("planned_load"), F.count("*").alias("plan_rows")
        )
        .withColumn("is_monday", F.weekday("week_start") == 0)
    )


def rejected_plan_lines(plan_lines: DataFrame) -> DataFrame:
    """Return the lines that ``load_training_plan`` rejects, with the ``reason``."""
    reason = F.when(~has_athlete(), "no_athlete").when(
        parse_date(F.col("week_start")).isNull(), "bad_date"
    )
    return plan_lines.withColumn("reason", reason).where(F.col("reason").isNotNull())


def with_plan_comparison(weeks: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``planned_load`` and ``pct_of_plan`` to athlete-weeks that have an ``actual_load``."""
    joined = weeks.join(plan.select(*PLAN_COLUMNS), ATHLETE_WEEK_KEY, "left")
    return joined.withColumn("pct_of_plan", percent("actual_load", "planned_load"))


def plan_vs_actual(
    sessions: DataFrame, plan: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and planned load for each week in which an athlete trained."""
    weeks = weekly_load(sessions, settings).withColumnRenamed("load", "actual_load")
    return with_plan_comparison(weeks, plan)


def plan_adherence(
    sessions: DataFrame, plan: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each athlete's plan adherence to date, including planned weeks they skipped."""
    plan_to_date = plan.where(
        (F.col("week_start") == week_start("week_start", settings.week_anchor))
        & (F.col("planned_load") > 0)
        & (F.col("week_start") <= latest_day(sessions))
    )
    is_planned = F.col("planned_load").isNotNull()
    has_training = F.col("load").isNotNull()
    return (
        plan_to_date.join(weekly_load(sessions, settings), ATHLETE_WEEK_KEY, "full")
        .groupBy("athlete_id")
        .agg(
            F.count_if(is_planned).alias("planned_weeks"),
            F.count_if(~has_training).alias("missed_weeks"),
            F.count_if(~is_planned).alias("unplanned_weeks"),
            sum_or_zero("planned_load").alias("planned_load"),
            sum_or_zero(F.when(is_planned, F.col("load"))).alias("actual_load"),
        )
        .withColumn("pct_of_plan", percent("actual_load", "planned_load"))
    )


def planned_workouts(
    workouts: DataFrame, plan: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum load per athlete and start time, and join it to weeks with a positive planned load.

    Hints a sort-merge join: the plan compresses so well that Spark would broadcast it by file size.
    """
    by_start_time = workouts.groupBy("athlete_id", session_week(settings), "start_time")
    targets = plan.where(F.col("planned_load") > 0).select(*PLAN_COLUMNS).hint("merge")
    return by_start_time.agg(sum_or_zero("load").alias("load")).join(
        targets, ATHLETE_WEEK_KEY
    )


def plan_progress(workouts: DataFrame) -> DataFrame:
    """Compute weekly progress from ``planned_workouts``. ``met_at`` is when the plan was reached."""

    def compute_progress(df: DataFrame, ordering: Ordering) -> DataFrame:
        ordered_rows = ordering.of(df, ATHLETE_WEEK_KEY, ["start_time"])
        is_met = F.round("load_so_far", PROGRESS_DECIMALS) >= F.col("planned_load")
        return (
            ordered_rows.scan(load_so_far=running_sum(F.col("load")))
            .rows.groupBy(*PLAN_COLUMNS)
            .agg(
                F.sum("load").alias("actual_load"),
                percent(F.sum("load"), "planned_load").alias("pct_of_plan"),
                F.min(F.when(is_met, F.col("start_time"))).alias("met_at"),
            )
        )

    return apply_per_athlete(workouts, compute_progress)


def fitness_projection(
    sessions: DataFrame,
    plan: DataFrame,
    settings: Settings = DEFAULTS,
    days: int = PROJECTION_DAYS,
) -> DataFrame:
    """Project each athlete's curves past the club's latest day, assuming they follow the plan.

    The full history is aggregated into the curve values on the latest day, which seed the projection.
    """
    history = _with_age(sessions).withColumn("load", F.zeroifnull("load"))
    initial_state = history.groupBy("athlete_id", "today").agg(
        *(
            F.sum(apply_decay(impulse(history, curve, span), span, F.col("age"))).alias(
                CARRYOVER_COLUMNS[curve]
            )
            for curve, span in curve_spans(settings.pmc).items()
        )
    )
    is_today = F.col("date") == F.col("today")
    upcoming_plan = plan.where(
        F.col("week_start") > F.date_sub(latest_day(sessions), 7)
    )
    projection_days = (
        initial_state.withColumn(
            "date", F.explode(F.sequence("today", F.date_add("today", days)))
        )
        .withColumn("week_start", week_start("date", settings.week_anchor))
        .join(upcoming_plan, ATHLETE_WEEK_KEY, "left")
        .select(
            "athlete_id",
            "today",
            "date",
            F.lit(0).alias("sessions"),
            F.when(is_today, 0.0)
            .otherwise(F.zeroifnull("planned_load") / 7)
            .alias("load"),
            *(
                F.when(is_today, F.col(name)).alias(name)
                for name in CARRYOVER_COLUMNS.values()
            ),
        )
    )
    projected = with_fitness(projection_days, settings.pmc).where(~is_today)
    return projected.select("athlete_id", "date", "load", "ctl", "atl", "tsb")


def safe_load_schedule(
    sessions: DataFrame, settings: Settings = DEFAULTS, days: int = SCHEDULE_DAYS
) -> DataFrame:
    """Compute each athlete's maximum load per upcoming day that stays within the flag threshold.

    Covers athletes with a full chronic window of history and a session in it. Each day assumes
    that all earlier allowances were used. An allowance must be safe for as long as it remains in
    the acute window, while older load drops out of the chronic window. As a result, only load from
    before the schedule can push ``acwr`` above the threshold.
    """
    acwr_settings = settings.acwr
    window_ratio = acwr_settings.chronic_days / acwr_settings.acute_days
    if window_ratio <= acwr_settings.flag_threshold:
        raise ValueError(
            "these windows can never reach the flag threshold, so no load is too much"
        )
    max_age = acwr_settings.chronic_days - 2
    loads_by_age = [
        sum_or_zero(F.when(F.col("age") == age, F.col("load")))
        for age in range(max_age, -1, -1)
    ]
    histories = (
        _with_age(sessions)
        .groupBy("athlete_id", "today")
        .agg(
            F.array(*loads_by_age).alias("loads"),
            ((F.max("age") >= max_age) & (F.min("age") <= max_age)).alias("is_covered"),
        )
        .where("is_covered")
    )

    def sum_last_n(loads: Column, n: int) -> Column:
        return array_sum(F.slice(loads, F.size(loads) - n + 1, n))

    def append_next_allowance(loads: Column, _: Column) -> Column:
        def compute_headroom(day_offset: int) -> Column:
            chronic = sum_last_n(loads, acwr_settings.chronic_days - 1 - day_offset)
            acute = sum_last_n(loads, acwr_settings.acute_days - 1 - day_offset)
            return (acwr_settings.flag_threshold * chronic - window_ratio * acute) / (
                window_ratio - acwr_settings.flag_threshold
            )

        min_headroom = F.array_min(
            F.array(*map(compute_headroom, range(acwr_settings.acute_days)))
        )
        return F.array_append(loads, F.greatest(min_headroom, F.lit(0.0)))

    day_offsets = F.sequence(F.lit(1), F.lit(days))
    scheduled = histories.withColumn(
        "loads", F.aggregate(day_offsets, F.col("loads"), append_next_allowance)
    )
    loads_to_date = F.slice("loads", 1, F.col("ahead") + max_age + 1)
    acwr = F.try_divide(
        window_ratio * sum_last_n(loads_to_date, acwr_settings.acute_days),
        sum_last_n(loads_to_date, acwr_settings.chronic_days),
    )
    return scheduled.withColumn("ahead", F.explode(day_offsets)).select(
        "athlete_id",
        F.date_add("today", "ahead").alias("date"),
        F.element_at(loads_to_date, -1).alias("allowance"),
        acwr.alias("acwr"),
    )


def _with_age(sessions: DataFrame) -> DataFrame:
    """Add ``today``, the club's latest day, and each session's ``age`` in days."""
    with_today = sessions.withColumn("today", latest_day(sessions))
    return with_today.withColumn("age", F.datediff("today", to_utc_date("start_time")))
