"""Keeps the store's daily, weekly and club-wide figures in step with its sessions."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import (
    DAY_US,
    micros_to_timestamp,
    micros_to_month_key,
    month_key,
    to_utc_date,
    week_start,
)
from paceline.functions.numbers import sum_or_zero
from paceline.functions.zones import zone_columns
from paceline.operators import cohort
from paceline.operators.fitness import CARRYOVER_COLUMNS
from paceline.operators.results import (
    RESULT_KEYS,
    Results,
    athlete_results,
    daily_metrics,
    lookback_days,
)
from paceline.operators.timeline import (
    athlete_window,
    count_timeline_days,
    estimate_timeline_partitions,
)
from paceline.operators.volume import with_summary_columns, weekly_totals
from paceline.operators.workload import WORKLOAD_COLUMNS
from paceline.scale.joins import fits_broadcast
from paceline.scale.sizing import compute_task_count
from paceline.scale.steps import evaluate_once
from paceline.session import run_concurrently
from paceline.settings import Settings
from paceline.store import layout
from paceline.store.layout import BUCKET, PartitionSet, filter_retained, union_by_name
from paceline.store.sessions import Repair, read_session_tallies
from paceline.store.tables import Transaction, Snapshot

# Running totals in the daily table, and what each adds up. Retention carries them by these names.
SEASON_TOTALS = {
    "season_load": "load",
    "season_min": "duration_min",
    "season_sessions": "sessions",
}
# The daily figures that a change set reports, and how far apart two numbers must be to differ.
PUBLISHED_METRICS = (
    "sessions",
    "load",
    "ctl",
    "atl",
    "tsb",
    *WORKLOAD_COLUMNS,
    "readiness",
)
MIN_CHANGE = 1e-6

_ATHLETE_DAY = ["athlete_id", "date"]
_RANGE_DATE_COLUMNS = ("eve", "since", "last_day", "old_last_day")
_DATE_BYTES = 4
_STATUS_METRICS = ("ctl", "atl", "tsb", "acwr", "flag", "season_load")
# Sums of the same numbers in another order differ by less than this.
_SUM_TOLERANCE = 1e-11


@dataclass(frozen=True)
class RecomputeRanges:
    """For each athlete with a changed day, the days whose figures are worked out again.

    Attributes:
        rows: They start with the week ``since`` and end on the athlete's new ``last_day``. ``eve``
            is the last day that no rolling window sees from there, and ``old_last_day`` the last
            that is saved.
        read: The cells from the eves on.
        written: The cells from those weeks on, up to the old or new last day.
        last_change: The latest changed day, counted from 1970.
        roster_changed: Whether an athlete came or went, or an athlete's last day moved back.
        all_days: The days from the eves on, summed over the athletes.
    """

    rows: DataFrame
    read: PartitionSet
    written: PartitionSet
    last_change: int | None
    roster_changed: bool
    all_days: int


def rebuild_metrics(draft: Transaction, settings: Settings) -> None:
    """Write all figures of all athletes afresh."""
    tallies = _read_all_totals(draft, settings, PartitionSet.between(draft))
    weeks = filter_retained(weekly_totals(tallies, settings), draft.facts, settings)

    def figures(training_days: DataFrame) -> DataFrame:
        return daily_metrics(_with_season_totals(training_days), settings)

    def save_days() -> None:
        month_ends = draft.read(layout.SEAMS).selectExpr(
            "athlete_id", "last_day AS date"
        )
        all_days = max(count_timeline_days(month_ends), draft.count(layout.SESSIONS))
        tasks = estimate_timeline_partitions(draft.spark, all_days)
        days = layout.apply_by_bucket(
            draft, _aggregate_training_days(tallies), tasks, figures
        )
        # After retention, an athlete's last day may be one that the table does not keep.
        if has_expired := layout.EXPIRED_BEFORE in draft.facts:
            days = draft.scratch(days)
        layout.save(
            draft,
            layout.DAILY,
            filter_retained(days, draft.facts, settings),
            is_dealt=True,
        )
        kept = draft.read(layout.DAILY)
        status = _build_athlete_status(
            _get_last_training_days(days if has_expired else kept)
        )
        saves = [
            lambda: layout.save(draft, layout.STATUS, status),
            lambda: rebuild_cohorts(draft, kept),
        ]
        run_concurrently(draft.spark, saves)

    save_weeks = partial(layout.save, draft, layout.WEEKLY, weeks)
    run_concurrently(
        draft.spark, [save_days, save_weeks, partial(update_ramp, draft, settings)]
    )


def changed_spans(
    draft: Transaction, repair: Repair, settings: Settings
) -> RecomputeRanges:
    """Compare a repair's sessions with those it replaces, day by day.

    A span starts no later than the old or the new last day, since rest days come and go with it.
    """
    amounts = [
        "sessions",
        "hr_sessions",
        "duration_min",
        "load",
        *zone_columns(settings.zones),
    ]
    old = repair.inside(read_session_tallies(draft.base, settings, repair.cells))
    sides = [
        side.selectExpr(*_ATHLETE_DAY, "sport", *amounts, f"{sign} AS sign")
        for side, sign in (
            (old, -1),
            (with_summary_columns(repair.sessions, settings.zones), 1),
        )
    ]
    differs = " OR ".join(
        f"abs(sum(sign * nvl({name}, 0))) > {_SUM_TOLERANCE}" for name in amounts
    )
    days = (
        union_by_name(sides)
        .groupBy(*_ATHLETE_DAY, "sport")
        .agg(
            F.expr(f"if({differs}, date, NULL) AS change"),
            F.expr("max(if(sign = 1, date, NULL)) AS new"),
        )
    )
    months = repair.plan.where("reopened_rows > 0")
    ends = months.selectExpr(
        "athlete_id", "last_day AS old", "if(reopened, NULL, last_day) AS new"
    )
    since = week_start(
        F.least("first_change", "old_last_day", "last_day"), settings.week_anchor
    )
    spans = (
        union_by_name([days, ends])
        .groupBy("athlete_id")
        .agg(
            F.min("change").alias("first_change"),
            F.max("change").alias("last_change"),
            F.max("old").alias("old_last_day"),
            F.max("new").alias("last_day"),
        )
        .where("first_change IS NOT NULL")
        .withColumns(
            {"since": since, "eve": F.date_sub(since, lookback_days(settings) + 1)}
        )
    )
    spans, seen = draft.stage(
        layout.with_bucket(draft, spans),
        eves=PartitionSet.seen(month_key("eve")),
        starts=PartitionSet.seen(month_key("since")),
        ends=PartitionSet.seen(month_key(F.greatest("old_last_day", "last_day"))),
        last_change=F.unix_date(F.max("last_change")),
        roster_changed=F.expr("bool_or((last_day >= old_last_day) IS NOT TRUE)"),
        all_days=F.sum(F.datediff("last_day", "eve")),
        size_bytes=F.sum(
            F.octet_length("athlete_id") + _DATE_BYTES * len(_RANGE_DATE_COLUMNS)
        ),
    )
    rows = spans.select("athlete_id", *_RANGE_DATE_COLUMNS)
    return RecomputeRanges(
        F.broadcast(rows) if fits_broadcast(seen["size_bytes"]) else rows,
        PartitionSet.spanning(seen["eves"] + seen["ends"]),
        PartitionSet.spanning(seen["starts"] + seen["ends"]),
        seen["last_change"],
        bool(seen["roster_changed"]),
        seen["all_days"] or 0,
    )


def update_metrics(
    draft: Transaction, spans: RecomputeRanges, settings: Settings
) -> None:
    """Replace the figures within ``spans``, and refresh the club-wide results that follow them.

    No figure depends on later training, and the saved figures of one day stand for all before it.
    An ordinary night therefore reads and writes the last month or two, however long the history.
    """
    if spans.last_change is None:
        nothing = draft.read(layout.DAILY, ())
        draft.overwrite(layout.CHANGES, compute_change_set(nothing, nothing))
        return
    tallies = _read_totals_from_baseline(draft, spans, settings)
    since = F.col("since")
    saved = {
        name: draft.read(name, spans.written).join(spans.rows, "athlete_id", "left")
        for name in (layout.DAILY, layout.WEEKLY, layout.STATUS)
    }

    def replace(
        name: str, rows: DataFrame, is_unchanged: str, is_dealt: bool = False
    ) -> None:
        kept = (
            saved[name]
            .where(f"since IS NULL OR {is_unchanged}")
            .drop(*_RANGE_DATE_COLUMNS)
        )
        rows = filter_retained(rows, draft.facts, settings)
        layout.save(draft, name, rows, spans.written, kept, is_dealt=is_dealt)

    def figures(training_days: DataFrame) -> DataFrame:
        return daily_metrics(_with_season_totals(training_days), settings, since).drop(
            "since"
        )

    def save_days() -> None:
        training_days = draft.scratch(_aggregate_training_days(tallies, "since"))
        days = layout.apply_by_bucket(
            draft, training_days, _compute_range_task_count(draft, spans), figures
        )
        # After retention, an athlete's last day may be one that the table does not keep.
        if has_expired := layout.EXPIRED_BEFORE in draft.facts:
            days = draft.scratch(days)
        replace(layout.DAILY, days, "date < since", is_dealt=True)
        written = days if has_expired else draft.read(layout.DAILY, spans.written)
        marked = written.join(spans.rows, "athlete_id").where("date >= since")
        before = saved[layout.DAILY].where("date >= since")
        after = filter_retained(marked, draft.facts, settings)
        changes = compute_change_set(
            before, after, F.expr("(date <= old_last_day) IS NOT TRUE")
        )
        saves = [
            lambda: update_cohorts(draft, spans.written),
            lambda: replace(
                layout.STATUS,
                _build_athlete_status(marked.where("date = last_day")),
                "false",
            ),
            lambda: draft.overwrite(layout.CHANGES, changes),
        ]
        run_concurrently(draft.spark, saves)

    def save_weeks() -> None:
        weeks = weekly_totals(tallies, settings, "since").where("week_start >= since")
        replace(layout.WEEKLY, weeks.drop("since"), "week_start < since")

    last_change = None if spans.roster_changed else spans.last_change
    save_ramp = partial(update_ramp, draft, settings, last_change)
    run_concurrently(draft.spark, [save_days, save_weeks, save_ramp])


def rebuild_cohorts(draft: Transaction, days: DataFrame) -> None:
    """Write the cohort statistics of all days. Each bucket keeps the part of its own athletes."""
    draft.overwrite(
        layout.COHORTS, _compute_cohort_stats(layout.with_bucket(draft, days)), BUCKET
    )


def update_cohorts(draft: Transaction, cells: PartitionSet) -> None:
    """Work out again each bucket's part of the cohort statistics, over a span of its months."""
    ends = ", ".join(
        f"{bucket}, array({m[0]}, {m[-1]})" for bucket, m in cells.months.items()
    )
    span = F.expr(f"map({ends})")[F.col(BUCKET)]
    kept = draft.read(layout.COHORTS, cells).where(
        ~month_key("date").between(span[0], span[1])
    )
    redone = _compute_cohort_stats(draft.read(layout.DAILY, cells))
    draft.swap(layout.COHORTS, cells, kept.unionByName(redone), BUCKET)


def update_ramp(
    draft: Transaction, settings: Settings, last_change: int | None = None
) -> None:
    """Rank the club by its last two fortnights, unless the ``last_change`` lies before them."""
    months = draft.read(layout.SEAMS).where("last_day IS NOT NULL")
    latest = (
        months.select(F.unix_date("last_day").alias("day"))
        .orderBy(F.desc("day"))
        .first()
    )
    last_day = latest.day if latest else 0
    first_day = last_day - 2 * cohort.RAMP_DAYS
    if last_change is None or last_change > first_day:
        cells = PartitionSet.between(
            draft,
            micros_to_month_key(first_day * DAY_US),
            micros_to_month_key(last_day * DAY_US),
        )
        recent = _read_all_totals(draft, settings, cells).select(*_ATHLETE_DAY, "load")
        loads = union_by_name([recent, months.select("athlete_id")])
        until = F.date_from_unix_date(F.lit(last_day))
        most_athletes = draft.count(layout.SEAMS)
        draft.overwrite(layout.RAMP, cohort.rank_by_ramp(loads, until, most_athletes))


def compute_change_set(
    before: DataFrame, after: DataFrame, is_new: Column | bool = False
) -> DataFrame:
    """The athlete-days that were inserted, updated or deleted, with their figures afterwards.

    ``is_new`` marks days of ``after`` that ``before`` is known to lack. They are not looked up.
    """
    differs = " OR ".join(
        f"nvl(abs(double(old.{name}) - double(new.{name})) > {MIN_CHANGE},"
        f" isnull(old.{name}) != isnull(new.{name}))"
        for name in PUBLISHED_METRICS
    )
    kind = (
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete'"
        f" WHEN {differs} THEN 'update' END"
    )
    figures, is_new = F.struct(*PUBLISHED_METRICS), F.lit(is_new)
    old = before.select(*_ATHLETE_DAY, figures.alias("old"))
    new, added = (
        after.where(part).select(*_ATHLETE_DAY, figures.alias("new"))
        for part in (~is_new, is_new)
    )
    days = union_by_name([old.join(new, _ATHLETE_DAY, "full"), added])
    judged = days.withColumn("change_kind", evaluate_once(F.expr(kind))).where(
        "change_kind IS NOT NULL"
    )
    return judged.select(*_ATHLETE_DAY, "change_kind", "new.*")


def read_saved_results(saved: Snapshot, settings: Settings) -> Results:
    """The eight named results. Z-scores follow on reading from the saved cohort statistics."""
    sessions, days, weeks = map(
        saved.read, (layout.SESSIONS, layout.DAILY, layout.WEEKLY)
    )
    results = athlete_results(sessions, days, weeks, settings)
    if saved.has(layout.CARRIED_DAYS):
        # Zone weeks start with an athlete's first heart rate, even if that has expired.
        carried = saved.read(layout.CARRIED_DAYS)
        expired = carried.selectExpr(
            "athlete_id", "date - 7 AS week_start", "hr_sessions"
        )
        zones = athlete_results(
            sessions, days, union_by_name([weeks, expired]), settings
        )["zones"]
        results["zones"] = filter_retained(zones, saved.facts, settings)
    by_date = cohort.pooled_statistics(saved.read(layout.COHORTS), "date")
    results["cohort_z"] = cohort.score_against_cohort(
        days.where("sessions > 0"), by_date
    )
    results["ramp"] = saved.read(layout.RAMP)
    return {name: results[name] for name in RESULT_KEYS}


def _read_all_totals(
    saved: Snapshot, settings: Settings, cells: PartitionSet
) -> DataFrame:
    """The tallies of a span of months per bucket, with the carried days if it reaches that far."""
    if layout.EXPIRED_BEFORE not in saved.facts:
        return read_session_tallies(saved, settings, cells)
    cut_month = micros_to_month_key(saved.facts[layout.EXPIRED_BEFORE])
    from_the_start = {
        bucket: range(layout.FIRST_MONTH, months[-1] + 1)
        for bucket, months in cells.months.items()
        if months[0] <= cut_month
    }
    tallies = read_session_tallies(
        saved, settings, PartitionSet({**cells.months, **from_the_start})
    )
    return union_by_name([tallies, saved.read(layout.CARRIED_DAYS, from_the_start)])


def _read_totals_from_baseline(
    draft: Transaction, spans: RecomputeRanges, settings: Settings
) -> DataFrame:
    """The tallies after each athlete's eve, and their saved eve as one that stands for all before.

    An eve before the retention cutoff is not saved. All carried days then stand in for it.
    """
    carried = (f"{curve} AS {name}" for curve, name in CARRYOVER_COLUMNS.items())
    nothing_else = ("0L AS sessions", "0L AS hr_sessions", "true AS is_saved_day")
    days = draft.read(layout.DAILY, spans.read)
    stand_ins = days.selectExpr(*_ATHLETE_DAY, *SEASON_TOTALS, *carried, *nothing_else)
    has_expired = F.col("eve") < to_utc_date(
        micros_to_timestamp(draft.facts.get(layout.EXPIRED_BEFORE))
    )
    is_wanted = F.when(F.col("is_saved_day"), F.expr("date = eve"))
    return (
        union_by_name([_read_all_totals(draft, settings, spans.read), stand_ins])
        .join(spans.rows, "athlete_id")
        .where(is_wanted.otherwise(F.expr("date > eve") | has_expired))
    )


def _compute_range_task_count(draft: Transaction, spans: RecomputeRanges) -> int:
    """The tasks for the days of some spans. All but the smallest updates use every core."""
    spark = draft.spark
    first_wave = min(
        compute_task_count(spark, spans.all_days), spark.sparkContext.defaultParallelism
    )
    return max(first_wave, estimate_timeline_partitions(spark, spans.all_days))


def _aggregate_training_days(tallies: DataFrame, *constants: str) -> DataFrame:
    carried = [
        name
        for name in (*CARRYOVER_COLUMNS.values(), *SEASON_TOTALS)
        if name in tallies.columns
    ]
    return tallies.groupBy(*_ATHLETE_DAY, *constants).agg(
        F.sum("sessions").alias("sessions"),
        *(sum_or_zero(name).alias(name) for name in ("load", "duration_min", *carried)),
    )


def _with_season_totals(days: DataFrame) -> DataFrame:
    totals = {}
    for name, amount in SEASON_TOTALS.items():
        added = F.col(amount) + (F.col(name) if name in days.columns else 0.0)
        totals[name] = F.sum(added).over(athlete_window("date"))
    return days.withColumns(totals).drop("duration_min")


def _get_last_training_days(days: DataFrame) -> DataFrame:
    last = F.max_by(
        F.struct("date", "season_sessions", *_STATUS_METRICS), "date"
    ).alias("last")
    return (
        days.where("sessions > 0")
        .groupBy("athlete_id")
        .agg(last)
        .select("athlete_id", "last.*")
    )


def _build_athlete_status(last_days: DataFrame) -> DataFrame:
    """Each athlete's figures and totals, from their row for their last day."""
    named = ("bigint(season_sessions) AS sessions", "date AS last_date")
    return last_days.selectExpr("athlete_id", *named, *_STATUS_METRICS)


def _compute_cohort_stats(days: DataFrame) -> DataFrame:
    return cohort.cohort_statistics(days.where("sessions > 0"), "date", BUCKET)
