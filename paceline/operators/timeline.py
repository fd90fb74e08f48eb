"""Daily load per athlete, the basis of all fitness and workload metrics.

Sessions are aggregated by day before any sort. After that, an athlete has at most one row per
calendar day, however large the account, so windows partitioned by athlete are safe from skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.functions.numbers import sum_or_zero
from paceline.scale.sizing import compute_task_count
from paceline.session import get_shuffle_partitions

_WINDOW_UNITS = 2**32
# Daily rows go through fewer sorts than raw rows, so a task can handle this many times more.
_DAYS_PER_ROW = 4


def training_days(sessions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate ``sessions``, ``load`` and any ``extra_aggs`` per athlete and UTC training day."""
    return sessions.groupBy("athlete_id", to_utc_date("start_time").alias("date")).agg(
        F.count("*").alias("sessions"), sum_or_zero("load").alias("load"), *extra_aggs
    )


def daily_load(sessions: DataFrame) -> DataFrame:
    """Return each athlete's daily load from their first session to their last, 0 on rest days."""
    return with_rest_days(repartition_by_athlete(training_days(sessions))).drop(
        "idle_days"
    )


def count_timeline_days(days: DataFrame) -> int:
    """Count the days from each athlete's first ``date`` to their last, summed over all athletes."""
    length = (F.datediff(F.max("date"), F.min("date")) + 1).alias("length")
    return days.groupBy("athlete_id").agg(length).agg(F.sum("length")).first()[0] or 0


def estimate_timeline_partitions(spark: SparkSession, total_days: int) -> int:
    """Estimate the partition count for timelines with ``total_days`` days, including rest days."""
    return compute_task_count(spark, total_days // _DAYS_PER_ROW)


def repartition_by_athlete(days: DataFrame, total_days: int = 0) -> DataFrame:
    """Repartition by athlete before building the timelines.

    The partition count is explicit so that Spark does not coalesce partitions based on the size of
    this narrow input, which is many times smaller than the output. Pass the timelines'
    ``total_days`` to bound the number of days per task.
    """
    spark = days.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_timeline_partitions(spark, total_days)
    )
    return days.repartition(num_partitions, "athlete_id")


def with_rest_days(days: DataFrame, next_date: Column | None = None) -> DataFrame:
    """Add a row with zero sessions and load for every day between an athlete's training days."""
    return fill_gaps(days, "date", 1, ["sessions", "load"], next_date)


def fill_gaps(
    df: DataFrame,
    period_col: str,
    step_days: int,
    zero_fill_cols: Sequence[str],
    next_period: Column | None = None,
) -> DataFrame:
    """Add the periods that are missing between an athlete's rows.

    Added rows have 0 in ``zero_fill_cols`` and forward-fill the other columns from the previous
    input row. ``idle_days`` counts the days since that row, and is 0 on input rows. Pass
    ``next_period`` if the input already has it, to avoid a sort.
    """
    if next_period is None:
        next_period = F.lead(period_col).over(athlete_window(period_col))
    days_to_next = F.datediff(next_period, period_col)
    exploded = df.withColumn(
        "_reach", F.coalesce(days_to_next - 1, F.lit(0))
    ).withColumn(
        "idle_days", F.explode(F.sequence(F.lit(0), "_reach", F.lit(step_days)))
    )
    filled_cols = {
        name: F.expr(f"if(idle_days = 0, `{name}`, 0)") for name in zero_fill_cols
    }
    return exploded.withColumns(
        {period_col: F.date_add(period_col, "idle_days"), **filled_cols}
    ).drop("_reach")


def athlete_window(*order_by: Column | str) -> WindowSpec:
    """Return a window over each athlete's daily or weekly rows, sorted by ``order_by``."""
    return Window.partitionBy("athlete_id").orderBy(*order_by)


def trailing_days_window(length: Column | int) -> WindowSpec:
    """Return a window of ``length`` days ending on the row's date. Requires a dense timeline.

    Window frame bounds must be constant. When the length varies by athlete, dates are therefore
    scaled by that length, so that every frame has the same width.
    """
    if not isinstance(length, Column):
        return athlete_window("date").rowsBetween(1 - length, 0)
    scaled_date = F.call_function(
        "div", F.unix_date("date") * F.lit(_WINDOW_UNITS) + 2**62, length
    )
    return athlete_window(scaled_date).rangeBetween(1 - _WINDOW_UNITS, 0)


def latest_day(sessions: DataFrame) -> Column:
    """Return the latest UTC start date across all athletes, as a scalar subquery."""
    return sessions.select(to_utc_date(F.max("start_time"))).scalar()
