"""Drops raw rows past the retention period, carrying each athlete's state across the cutoff.

Retention is incremental. Each run aggregates the stored days of the newly expired months into the
carryover state, and writes only that state and the cutoff month. No metrics are
recomputed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import micros_to_timestamp, micros_to_month_key
from paceline.functions.numbers import sum_or_zero
from paceline.functions.zones import zone_columns
from paceline.operators.fitness import (
    CARRYOVER_COLUMNS,
    curve_spans,
    apply_decay,
    impulse,
)
from paceline.operators.results import lookback_days
from paceline.operators.volume import with_summary_columns, summary_aggregates
from paceline.scale.joins import broadcast_if_small, prepare_for_skew_join
from paceline.schema import NUMBER_COLUMNS
from paceline.session import run_concurrently
from paceline.settings import Settings
from paceline.store import layout, seams
from paceline.store.finality import exclude_finalized_rows, with_finality
from paceline.store.layout import (
    MONTH,
    PartitionSet,
    starts_before,
    union_by_name,
    with_month,
)
from paceline.store.metrics import SEASON_TOTALS
from paceline.store.raw import RawRows
from paceline.store.sessions import (
    Repair,
    prepare_repair,
    read_session_tallies,
    build_summaries,
)
from paceline.store.tables import Transaction

# Raw rows are retained for at least this many fitness (CTL) spans, plus a margin in days.
_MIN_FITNESS_SPANS = 3
_MARGIN_DAYS = 14


def clamp_retention_days(requested_days: int, settings: Settings) -> int:
    """Return the requested retention period, extended if needed to cover the metric lookback."""
    lookback = max(
        _MIN_FITNESS_SPANS * settings.pmc.ctl_days, settings.acwr.chronic_days
    )
    return max(requested_days, lookback + _MARGIN_DAYS)


def expire_before_cutoff(
    draft: Transaction, cutoff_us: int, settings: Settings
) -> None:
    """Delete the raw rows, sessions, summaries and metrics before the cutoff.

    The few sessions at the cutoff that a later row could still extend or replace are retained with
    their raw rows. The carryover state is written in the same commit, so every version has either
    the original data or its carryover. The cutoff never moves backward.
    """
    if cutoff_us <= draft.facts.get(layout.EXPIRED_BEFORE, cutoff_us - 1):
        return
    cutoff_month = micros_to_month_key(cutoff_us)
    is_expired = starts_before(cutoff_us)
    partitions = PartitionSet.between(draft, last=cutoff_month)
    repair = _plan_repair_at_cutoff(draft, cutoff_us, settings)
    old_sessions = draft.scratch(with_finality(repair.sessions, cutoff_us, settings))
    finalized = old_sessions.where("is_final")
    pending = old_sessions.where("NOT is_final").drop("is_final")
    expiring = [
        repair.outside(read_session_tallies(draft, settings, partitions)),
        with_summary_columns(finalized, settings.zones),
    ]
    totals = union_by_name([*expiring, draft.read_if_there(layout.CARRIED_DAYS)])
    retained = pending.unionByName(repair.sessions.where(~is_expired))
    carryover_tables = {
        layout.CARRIED_DAYS: _build_carryover_days(totals, settings),
        layout.SEAMS: _merge_expired_boundaries(
            repair, cutoff_month, finalized, retained
        ),
        layout.SPARED_ROWS: exclude_finalized_rows(
            repair.raw.where(is_expired), finalized
        ),
        layout.SPARED_SESSIONS: pending,
    }
    writes = [
        partial(layout.save, draft, name, rows)
        for name, rows in carryover_tables.items()
    ]

    duplicates = draft.read(layout.REPEATS, partitions)
    pending_duplicates = exclude_finalized_rows(
        repair.inside(duplicates.where(is_expired)), finalized
    )
    writes.append(
        partial(
            layout.save,
            draft,
            layout.REPEATS,
            pending_duplicates,
            partitions,
            duplicates.where(~is_expired),
        )
    )

    draft.facts[layout.EXPIRED_BEFORE] = cutoff_us
    if (
        compacted_before := draft.facts.get(layout.COMPACTED_BEFORE, cutoff_us)
    ) > cutoff_us:
        cutoff_month_sessions = with_month(repair.sessions).where(
            F.col(MONTH) == cutoff_month
        )
        summaries = build_summaries(
            cutoff_month_sessions.where(~is_expired & starts_before(compacted_before)),
            settings,
        )
        writes.append(
            partial(layout.save, draft, layout.SUMMARIES, summaries, partitions)
        )
    else:
        draft.facts.pop(layout.COMPACTED_BEFORE, None)
        draft.drop(layout.ARCHIVE)
        draft.drop(layout.SUMMARIES)

    for name in (layout.RAW, layout.ARCHIVE, layout.SESSIONS):
        writes.append(partial(layout.trim, draft, name, partitions, ~is_expired))
    for name in filter(
        draft.has, (layout.DAILY, layout.WEEKLY, layout.COHORTS, layout.CHANGES)
    ):
        table = draft.tables[name]
        is_retained = layout.is_retained(table.columns, draft.facts, settings)
        writes.append(
            partial(
                layout.trim,
                draft,
                name,
                partitions if table.partition_by else None,
                is_retained,
            )
        )
    run_concurrently(draft.spark, writes)


def _plan_repair_at_cutoff(
    draft: Transaction, cutoff_us: int, settings: Settings
) -> Repair:
    """Plan a repair of the cutoff month and any months not separated from it by a safe split point.

    This simulates inserting a row at the cutoff for every athlete with rows near it.
    """
    cutoff_month = micros_to_month_key(cutoff_us)
    is_near_cutoff = (F.col(MONTH) == cutoff_month) | (
        (F.col(MONTH) < cutoff_month) & (F.col("reach_us") >= cutoff_us)
    )
    null_cols = (F.lit(None).cast("double").alias(name) for name in NUMBER_COLUMNS)
    cutoff_time = micros_to_timestamp(cutoff_us).alias("start_time")
    probe_rows = (
        draft.read(layout.SEAMS)
        .where(is_near_cutoff)
        .select("athlete_id", cutoff_time, *null_cols)
    )
    return prepare_repair(
        draft, RawRows(draft), probe_rows, None, settings, moves_stamps=False
    )


def _merge_expired_boundaries(
    repair: Repair, cutoff_month: int, finalized: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return the boundary records, with those of expired sessions merged into one per athlete."""
    is_expired = (F.col(MONTH) <= cutoff_month) & ~F.col("reopened")
    return seams.merge_boundaries(
        seams.invalidate_seams(repair.plan.where(~is_expired)),
        seams.compute_session_boundaries(retained),
        seams.to_expired_seams(repair.plan.where(is_expired)),
        seams.to_expired_seams(seams.compute_session_boundaries(finalized)),
    )


def _build_carryover_days(totals: DataFrame, settings: Settings) -> DataFrame:
    """Summarize each athlete's expired sessions in a bounded number of rows.

    Days within the lookback window of the last expired session are kept, one row per sport.
    Earlier days are collapsed into a single day with no sessions, which holds their contribution
    to the fitness curves and season totals, and their count of heart-rate sessions.
    """
    baseline_date = F.col("edge")
    baseline_agg = F.date_sub(F.max("date"), lookback_days(settings)).alias("edge")
    baselines = totals.groupBy("athlete_id").agg(baseline_agg)
    totals = totals.join(
        broadcast_if_small(prepare_for_skew_join(baselines, "athlete_id")), "athlete_id"
    )
    is_collapsed = F.col("date") <= baseline_date
    carryover_cols = [*CARRYOVER_COLUMNS.values(), *SEASON_TOTALS]
    measures = ["duration_min", "load", *zone_columns(settings.zones)]
    days = totals.withColumns(
        {name: F.lit(0.0) for name in carryover_cols if name not in totals.columns}
    )
    days = days.fillna(0.0, [*carryover_cols, *measures])

    carryover_exprs = {
        name: F.col(name) + F.col(measure) for name, measure in SEASON_TOTALS.items()
    }
    for curve, span in curve_spans(settings.pmc).items():
        carryover_exprs[CARRYOVER_COLUMNS[curve]] = apply_decay(
            impulse(days, curve, span), span, F.datediff(baseline_date, "date")
        )
    collapsed = days.select(
        "athlete_id",
        F.when(~is_collapsed, F.col("sport")).alias("sport"),
        F.greatest("date", baseline_date).alias("date"),
        *(
            F.when(is_collapsed, value).alias(name)
            for name, value in carryover_exprs.items()
        ),
        *(
            F.when(is_collapsed, 0).otherwise(F.col(c)).alias(c)
            for c in ("sessions", *measures)
        ),
        "hr_sessions",
    )
    return collapsed.groupBy("athlete_id", "sport", "date").agg(
        *summary_aggregates(settings.zones),
        *(sum_or_zero(name).alias(name) for name in carryover_cols),
    )
