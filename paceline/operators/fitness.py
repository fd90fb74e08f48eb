"""Fitness (ctl), fatigue (atl) and form (tsb), and readiness derived from form.

Both curves are exponential moving averages that start from 0:
``today = yesterday + (load - yesterday) * 2 / (span + 1)``. Form is yesterday's fitness minus
yesterday's fatigue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.arrays import array_scan_sql
from paceline.functions.numbers import sum_or_zero, z_score
from paceline.operators.timeline import (
    repartition_by_athlete,
    trailing_days_window,
    training_days,
    with_rest_days,
)
from paceline.settings import DEFAULTS, FitnessSpans, Settings

READINESS_DAYS = 21
MIN_READINESS_DAYS = 5

# Optional columns holding the contribution of pruned history to each curve on that day.
CARRYOVER_COLUMNS = {"ctl": "carried_ctl", "atl": "carried_atl"}


def curve_spans(spans: FitnessSpans) -> dict[str, Column | int]:
    """Map each curve's column name to its span."""
    return {"ctl": spans.ctl_days, "atl": spans.atl_days}


def apply_decay(value: Column, span: Column | int, days: Column | int) -> Column:
    """Decay a curve value exponentially over ``days`` without load."""
    return value * F.pow(F.lit(1 - 2 / (span + 1)), F.lit(days))


def impulse(days: DataFrame, curve: str, span: Column | int) -> Column:
    """Return a row's same-day contribution to a curve: its weighted load plus any carryover."""
    weighted_load = F.col("load") * (2 / (span + 1))
    return (
        weighted_load + F.zeroifnull(CARRYOVER_COLUMNS[curve])
        if CARRYOVER_COLUMNS[curve] in days.columns
        else weighted_load
    )


def with_curves(days: DataFrame, spans: Mapping[str, Column | int]) -> DataFrame:
    """Add a curve per span to rows of ``date`` and ``load``, which need not include rest days.

    The recurrence runs over each athlete's training days, with at most one row per calendar day.
    ``eve_<curve>`` is the previous day's value, and ``next_date`` is the date of the next row.
    """
    columns = [
        "date",
        *(name for name in days.columns if name not in ("athlete_id", "date")),
    ]
    weights = [
        F.lit(2 / (span + 1)).alias(f"weight_{curve}") for curve, span in spans.items()
    ]
    histories = (
        repartition_by_athlete(days)
        .groupBy("athlete_id", *weights)
        .agg(F.sort_array(F.collect_list(F.struct(*columns))).alias("days"))
    )
    state_exprs = {}
    for curve in spans:
        decay = f"(1 - weight_{curve})"
        previous_value = (
            f"state.{curve} * pow({decay}, datediff(days[i].date, state.date) - 1)"
        )
        carryover = (
            f" + nvl(days[i].{CARRYOVER_COLUMNS[curve]}, 0)"
            if CARRYOVER_COLUMNS.get(curve) in columns
            else ""
        )
        state_exprs[curve] = (
            f"nvl({previous_value} * {decay}, 0) + days[i].load * weight_{curve}{carryover}"
        )
        state_exprs[f"eve_{curve}"] = previous_value
    initial_fields = ", ".join(f"double(NULL) AS {name}" for name in state_exprs)
    updated_fields = ", ".join(
        f"{expr} AS {name}" for name, expr in state_exprs.items()
    )
    states = array_scan_sql(
        "days",
        f"struct(date(NULL) AS date, {initial_fields})",
        f"struct(days[i].date AS date, {updated_fields})",
    )
    zipped = f"arrays_zip(days, {states}, slice(days.date, 2, size(days)))"
    exploded = histories.selectExpr(
        "athlete_id", f"inline({zipped}) AS (day, state, next_date)"
    )
    return exploded.selectExpr(
        "athlete_id", "day.*", *(f"state.{name}" for name in state_exprs), "next_date"
    )


def with_fitness(days: DataFrame, spans: FitnessSpans) -> DataFrame:
    """Expand training days into a dense daily timeline with ``ctl``, ``atl`` and ``tsb``.

    The curves are computed on training days only, then decayed across rest days.
    """
    curves = curve_spans(spans)
    idle_days = F.col("idle_days")
    timeline = with_rest_days(with_curves(days, curves), F.col("next_date"))
    previous_values, current_values = {}, {}
    for curve, span in curves.items():
        previous_value = F.when(
            idle_days > 0, apply_decay(F.col(curve), span, idle_days - 1)
        )
        previous_values[f"eve_{curve}"] = previous_value.otherwise(
            F.col(f"eve_{curve}")
        )
        current_value = F.when(
            idle_days > 0, apply_decay(F.col(f"eve_{curve}"), span, 1)
        )
        current_values[curve] = current_value.otherwise(F.col(curve))
    current_values["tsb"] = F.col("eve_ctl") - F.col("eve_atl")
    temp_columns = ["next_date", *previous_values, *CARRYOVER_COLUMNS.values()]
    return (
        timeline.withColumns(previous_values)
        .withColumns(current_values)
        .drop(*temp_columns)
    )


def fitness_curves(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return daily ``ctl``, ``atl`` and ``tsb`` from each athlete's first session to their last."""
    curves = with_fitness(training_days(sessions), settings.pmc)
    return curves.select("athlete_id", "date", "ctl", "atl", "tsb")


def latest_fitness(
    days: DataFrame, spans: FitnessSpans, *extra_aggs: Column
) -> DataFrame:
    """Compute each athlete's curves on their ``last_date`` without building the full timeline.

    Rows may be unordered and share dates. ``last_load`` and the carryover columns, which hold the
    curve values on the day before ``last_date``, are enough to resume the calculation.
    ``extra_aggs`` are additional aggregates over the athlete's rows.
    """
    curves = curve_spans(spans)
    age_days = F.datediff("last_date", "date")
    carryover_aggs = []
    for curve, span in curves.items():
        decayed_impulse = apply_decay(impulse(days, curve, span), span, age_days - 1)
        carryover_aggs.append(
            F.sum(F.when(age_days > 0, decayed_impulse)).alias(CARRYOVER_COLUMNS[curve])
        )
    state = (
        days.withColumn(
            "last_date", F.max("date").over(Window.partitionBy("athlete_id"))
        )
        .groupBy("athlete_id", "last_date")
        .agg(
            sum_or_zero(F.when(age_days == 0, F.col("load"))).alias("last_load"),
            *carryover_aggs,
            *extra_aggs,
        )
    )
    columns = {}
    for curve, span in curves.items():
        previous_value = F.zeroifnull(CARRYOVER_COLUMNS[curve])
        columns[curve] = previous_value + (F.col("last_load") - previous_value) * (
            2 / (span + 1)
        )
    return state.withColumns(
        {
            **columns,
            "tsb": F.col(CARRYOVER_COLUMNS["ctl"]) - F.col(CARRYOVER_COLUMNS["atl"]),
        }
    )


def with_readiness(curves: DataFrame) -> DataFrame:
    """Add ``readiness``, the z-score of each day's form over the athlete's trailing three weeks."""
    window = trailing_days_window(READINESS_DAYS)
    rolling_stats = curves.withColumns(
        {
            "_days": F.count("tsb").over(window),
            "tsb_baseline": F.sum("tsb").over(window),
            "tsb_spread": F.stddev_samp("tsb").over(window),
        }
    )
    return with_baselines(rolling_stats)


def with_baselines(rolling_stats: DataFrame) -> DataFrame:
    """Compute the ``with_readiness`` columns from precomputed rolling statistics of form.

    Expects the count (``_days``), sum (``tsb_baseline``) and standard deviation (``tsb_spread``).
    """
    has_baseline = F.col("_days") >= MIN_READINESS_DAYS
    baselines = rolling_stats.withColumns(
        {
            "tsb_baseline": F.when(has_baseline, F.try_divide("tsb_baseline", "_days")),
            "tsb_spread": F.when(has_baseline, F.col("tsb_spread")),
        }
    )
    readiness = z_score("tsb", "tsb_baseline", "tsb_spread")
    return baselines.withColumn("readiness", readiness).drop("_days")


def readiness_scores(sessions: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return daily readiness with the underlying form, baseline and standard deviation."""
    return with_readiness(fitness_curves(sessions, settings)).drop("ctl", "atl")
