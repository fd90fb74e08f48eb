"""Streaming metrics. Each function returns a writer that publishes one metric under ``path``.

Workouts are assigned by start time however late they arrive, so no period is ever finalized. State
never expires and is therefore stored on disk: season totals use RocksDB, keyed by athlete. The
other metrics use Parquet tables, and each micro-batch writes only the affected athletes or months.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paceline.functions.dates import month_key
from paceline.functions.numbers import sum_or_zero
from paceline.functions.parsing import parse_number
from paceline.functions.shards import compute_shard_id
from paceline.operators import club, training_plan
from paceline.operators.fitness import CARRYOVER_COLUMNS, latest_fitness
from paceline.operators.loading import has_athlete
from paceline.operators.timeline import training_days, with_rest_days
from paceline.operators.training_plan import ATHLETE_WEEK_KEY
from paceline.operators.volume import weekly_sport_totals
from paceline.operators.workload import with_workload
from paceline.session import run_concurrently
from paceline.settings import DEFAULTS, Settings
from paceline.store.layout import MONTH, SHARD, union_by_name, with_month
from paceline.store.tables import Transaction, collect_partitions
from paceline.store.training_store import DEFAULT_SHARDS
from paceline.streaming.publishing import (
    PUBLISHED_TABLE,
    read_current_rows,
    publish_rows,
    create_idempotent_writer,
    create_upsert_writer,
)

_ATHLETE_DAY_KEY = ["athlete_id", "date"]


@dataclass(frozen=True)
class MonthRanges:
    """A union of inclusive month ranges, each defined by its first and last ``month_key``."""

    spans: Sequence[tuple[int, int]]

    @classmethod
    def between(cls, df: DataFrame, start_col: str, end_col: str) -> MonthRanges:
        """Return the month ranges in ``df``, collecting at most one range per start month."""
        ranges_df = df.groupBy(month_key(start_col)).agg(F.max(month_key(end_col)))
        return cls(ranges_df.collect())

    def __contains__(self, month: int) -> bool:
        return any(start <= month <= end for start, end in self.spans)


def season_totals(exports: DataFrame, path: str) -> DataStreamWriter:
    """Maintain running totals per athlete from raw export text, without deduplication."""
    by_athlete = exports.where(has_athlete()).groupBy("athlete_id")
    totals_df = by_athlete.agg(
        sum_or_zero(parse_number(F.col("load"))).alias("season_load"),
        F.count("*").alias("row_count"),
        F.max("received_at").alias("last_received_at"),
    )
    return create_upsert_writer(totals_df, path, ["athlete_id"])


def weekly_volume(
    workouts: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Aggregate sessions, minutes, load and zone time per athlete, week and sport."""

    def update_tables(txn: Transaction, batch_df: DataFrame) -> None:
        weekly_df = with_month(weekly_sport_totals(batch_df, settings))
        _merge_sums(
            txn, PUBLISHED_TABLE, weekly_df, [*ATHLETE_WEEK_KEY, "sport", MONTH]
        )

    return create_idempotent_writer(workouts, path, update_tables)


def fitness_state(
    workouts: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Maintain fitness, fatigue and form as of each athlete's latest day, in one state row each.

    The curves are linear in the loads, so a late workout is added with the decayed weight for its
    date and the state does not drift.
    """

    def update_tables(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = training_days(batch_df).withColumn("first_date", F.col("date"))
        if txn.has(PUBLISHED_TABLE):
            state_df = read_current_rows(txn).join(daily_df, "athlete_id", "semi")
            daily_df = union_by_name([*_state_to_daily_loads(state_df), daily_df])
        history_aggs = F.min("first_date").alias("first_date"), F.sum("sessions").alias(
            "sessions"
        )
        new_state_df = latest_fitness(daily_df, settings.pmc, *history_aggs)
        publish_rows(txn, new_state_df, ["athlete_id"])

    return create_idempotent_writer(workouts, path, update_tables)


def overreach_alerts(
    workouts: DataFrame, path: str, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Publish flagged athlete-days, retracting alerts invalidated by late-arriving workouts.

    Each batch computes only the days whose windows it changes or that it adds to a timeline.
    """
    window_days = max(settings.acwr.acute_days, settings.acwr.chronic_days)

    def update_tables(txn: Transaction, batch_df: DataFrame) -> None:
        daily_df = with_month(training_days(batch_df))
        ranges_df = txn.scratch(
            _get_affected_ranges(daily_df, txn.read_if_there("timelines"), window_days)
        )
        timelines_df = _with_shard(
            ranges_df.select("athlete_id", "first_date", "last_date")
        )
        months, *_ = run_concurrently(
            txn.spark,
            [
                lambda: MonthRanges.between(ranges_df, "seen_from", "until"),
                lambda: _merge_sums(
                    txn, "training_days", daily_df, [*_ATHLETE_DAY_KEY, MONTH]
                ),
                lambda: txn.upsert("timelines", timelines_df, ["athlete_id"], SHARD),
            ],
        )
        bounds_df = ranges_df.select(
            "athlete_id", F.explode(F.array("seen_from", "until")).alias("date")
        )
        history_df = (
            union_by_name([txn.read("training_days", months), bounds_df])
            .join(ranges_df, "athlete_id")
            .where("date BETWEEN seen_from AND until")
            .groupBy(*_ATHLETE_DAY_KEY, "since")
            .agg(
                F.count("sessions").alias("sessions"), sum_or_zero("load").alias("load")
            )
        )
        alerts_df = with_workload(with_rest_days(history_df), settings.acwr).where(
            "flag AND date >= since"
        )
        if txn.has(PUBLISHED_TABLE):
            existing_df = txn.read(PUBLISHED_TABLE, months).join(
                ranges_df, "athlete_id", "left"
            )
            alerts_df = union_by_name(
                [
                    alerts_df,
                    existing_df.where("(date BETWEEN since AND until) IS NOT TRUE"),
                ]
            )
        alerts_df = with_month(
            alerts_df.select(*_ATHLETE_DAY_KEY, "acute", "chronic", "acwr")
        )
        txn.swap(PUBLISHED_TABLE, months, alerts_df, MONTH)

    return create_idempotent_writer(workouts, path, update_tables)


def recent_form(workouts: DataFrame, path: str) -> DataStreamWriter:
    """Compare seven-day windows as of the latest start time, retaining only workouts in them."""

    def update_tables(txn: Transaction, batch_df: DataFrame) -> None:
        now_us = max(
            {txn.facts.get("now_us"), club.latest_start(batch_df)} - {None},
            default=None,
        )
        existing_df = txn.read_if_there("in_window")
        candidates_df = union_by_name(
            [existing_df, batch_df.select("athlete_id", "start_time", "load")]
        )
        in_window_df = candidates_df.where(
            club.starts_within(2 * club.FORM_DAYS, now_us)
        )
        txn.overwrite("in_window", in_window_df)
        txn.overwrite(PUBLISHED_TABLE, club.recent_form(txn.read("in_window"), now_us))
        txn.facts["now_us"] = now_us

    return create_idempotent_writer(workouts, path, update_tables)


def plan_progress(
    workouts: DataFrame, path: str, plan: DataFrame, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Track each planned week's progress against a static ``plan``, and when the plan was met."""

    def update_tables(txn: Transaction, batch_df: DataFrame) -> None:
        planned_df = with_month(
            training_plan.planned_workouts(batch_df, plan, settings)
        )
        staged_df, stats = txn.stage(planned_df, months=F.collect_set(MONTH))
        txn.top_up("planned_workouts", stats["months"], staged_df, MONTH)
        same_months_df = txn.read("planned_workouts", stats["months"])
        affected_df = same_months_df.join(
            staged_df.select(*ATHLETE_WEEK_KEY).distinct(), ATHLETE_WEEK_KEY, "semi"
        )
        progress_df = with_month(training_plan.plan_progress(affected_df))
        txn.upsert(PUBLISHED_TABLE, progress_df, ATHLETE_WEEK_KEY, MONTH)

    return create_idempotent_writer(workouts, path, update_tables)


def _merge_sums(
    txn: Transaction, table_name: str, df: DataFrame, key: Sequence[str]
) -> None:
    """Add a batch's sums to the stored totals. The last ``key`` column is the partition column."""
    columns, partitions = df.columns, set()
    if txn.has(table_name):
        partitions = collect_partitions(df, key[-1])
        sum_exprs = [F.sum(c).alias(c) for c in columns if c not in key]
        df = (
            txn.read(table_name, partitions)
            .unionByName(df)
            .groupBy(*key)
            .agg(*sum_exprs)
        )
    txn.swap(table_name, partitions, df.select(*columns), key[-1])


def _with_shard(df: DataFrame) -> DataFrame:
    return df.withColumn(SHARD, compute_shard_id("athlete_id", DEFAULT_SHARDS))


def _get_affected_ranges(
    daily_df: DataFrame, timelines_df: DataFrame | None, window_days: int
) -> DataFrame:
    """Return the timeline bounds and date range to recompute for each athlete in ``daily_df``.

    The range runs from ``since`` to ``until``, and its lookback starts at ``seen_from``.
    """
    batch_bounds_df = daily_df.groupBy("athlete_id").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    if timelines_df is None:
        bounds_df = batch_bounds_df.withColumns(
            {"first_date": F.col("first"), "last_date": F.col("last")}
        )
    else:
        bounds_df = batch_bounds_df.join(timelines_df, "athlete_id", "left")
    first_date = F.least("first", "first_date")
    last_date = F.greatest("last", "last_date")
    recompute_from = F.least("first", F.date_add("last_date", 1))
    return bounds_df.select(
        "athlete_id",
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        F.greatest(first_date, F.date_sub(recompute_from, window_days)).alias(
            "seen_from"
        ),
        recompute_from.alias("since"),
        F.least(
            last_date, F.date_add(F.greatest("last", "first_date"), window_days)
        ).alias("until"),
    )


def _state_to_daily_loads(state_df: DataFrame) -> list[DataFrame]:
    """Split fitness state into the last day's load and a previous-day row holding the carryover."""
    last_day_df = state_df.selectExpr(
        "athlete_id", "first_date", "sessions", "last_date AS date", "last_load AS load"
    )
    carryover_df = state_df.where(F.col("first_date") < F.col("last_date")).selectExpr(
        "athlete_id",
        "date_sub(last_date, 1) AS date",
        "0D AS load",
        *CARRYOVER_COLUMNS.values(),
    )
    return [last_day_df, carryover_df]
