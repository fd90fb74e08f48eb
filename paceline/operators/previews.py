"""Fast approximate metrics for very large clubs, using sketches that merge before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import month_start, to_utc_date
from paceline.operators.club import SEASON_LOAD_DECIMALS, fitness_by_week, season_loads
from paceline.operators.timeline import latest_day, training_days
from paceline.settings import DEFAULTS, Settings

PERCENTILE_STEPS = 200
# Quantile sketches have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# 2^14 registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_percentiles(sessions: DataFrame) -> DataFrame:
    """Estimate season-load percentiles to within a point from a fixed set of sketched quantiles."""
    totals = season_loads(sessions).withColumn(
        "level", F.round("season_load", SEASON_LOAD_DECIMALS)
    )
    probabilities = [step / PERCENTILE_STEPS for step in range(1, PERCENTILE_STEPS + 1)]
    quantiles = totals.select(
        F.percentile_approx("level", probabilities, QUANTILE_ACCURACY)
    ).scalar()
    quantile_rank = F.size(
        F.filter("ladder", lambda quantile: quantile <= F.col("level"))
    )
    return totals.withColumn("ladder", quantiles).select(
        "athlete_id",
        "season_load",
        (quantile_rank * 100.0 / PERCENTILE_STEPS).alias("percentile"),
    )


def fitness_bands(curves: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of fitness over each week's athlete-days."""
    weeks = fitness_by_week(curves, settings).groupBy("week_start")
    return weeks.agg(
        F.count("*").alias("athlete_days"),
        F.avg("ctl").alias("mean_ctl"),
        *_approx_quantiles("ctl", p10_ctl=0.1, p50_ctl=0.5, p90_ctl=0.9),
        F.count_if("opens_week").alias("athletes"),
    )


def session_quantiles(sessions: DataFrame) -> DataFrame:
    """Return approximate quantiles and maxima of positive load and duration by sport and month."""
    return (
        sessions.withColumn("month_start", month_start(to_utc_date("start_time")))
        .unpivot(["sport", "month_start"], ["load", "duration_min"], "measure", "value")
        .where(F.col("value") > 0)
        .groupBy("sport", "month_start", "measure")
        .agg(
            F.count("*").alias("sessions"),
            F.max("value").alias("largest"),
            *_approx_quantiles("value", p50=0.5, p90=0.9, p99=0.99),
        )
    )


def active_athletes(sessions: DataFrame, athletes: DataFrame) -> DataFrame:
    """Estimate 7-day and 28-day active athletes per club and date, with exact session counts.

    Daily HyperLogLog sketches per club are merged into 7-day windows, and four of those into 28.
    """
    members = athletes.where(F.col("club_id").isNotNull()).select(
        "athlete_id", "club_id"
    )
    daily_sketches = (
        training_days(sessions)
        .join(members, "athlete_id")
        .groupBy("club_id", "date")
        .agg(
            F.hll_sketch_agg(F.xxhash64("athlete_id"), DISTINCT_SKETCH_BITS).alias(
                "seen"
            ),
            F.sum("sessions").alias("sessions"),
        )
    )

    def merge_sketches(
        df: DataFrame, day_offsets: range, *extra_aggs: Column
    ) -> DataFrame:
        shifted = df.withColumn("shift", F.explode(F.lit(list(day_offsets))))
        return shifted.groupBy(
            "club_id", F.date_add("date", "shift").alias("date")
        ).agg(
            F.hll_union_agg("seen").alias("seen"),
            F.sum("sessions").alias("sessions"),
            *extra_aggs,
        )

    active_7d = F.max(F.when(F.col("shift") == 0, F.hll_sketch_estimate("seen"))).alias(
        "active_7d"
    )
    sketches_28d = merge_sketches(
        merge_sketches(daily_sketches, range(7)), range(0, 28, 7), active_7d
    )
    return sketches_28d.where(F.col("date") <= latest_day(sessions)).select(
        "club_id",
        "date",
        F.zeroifnull("active_7d").alias("active_7d"),
        F.hll_sketch_estimate("seen").alias("active_28d"),
        F.col("sessions").alias("sessions_28d"),
    )


def _approx_quantiles(column: str, **probabilities: float) -> list[Column]:
    quantiles = F.percentile_approx(
        column, list(probabilities.values()), QUANTILE_ACCURACY
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
