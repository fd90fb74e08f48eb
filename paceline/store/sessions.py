"""Updates the cleaned sessions after raw rows have changed.

Sessions are never patched in place. Every month affected by a change is recomputed from its raw
rows, so updates applied in any order produce the same state as a full rebuild.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.cleaning import clean_sessions_with_metadata
from paceline.operators.volume import daily_summaries, with_summary_columns
from paceline.scale.joins import fits_broadcast
from paceline.session import run_concurrently
from paceline.settings import Settings
from paceline.store import layout, seams
from paceline.store.layout import (
    MONTH,
    PartitionSet,
    Period,
    read_tables,
    union_by_name,
)
from paceline.store.raw import RawRows
from paceline.store.tables import Transaction, Snapshot


@dataclass(frozen=True)
class Repair:
    """A repair ``plan``, its affected partitions (``cells``), and their ``raw`` rows and sessions.

    ``is_small`` is true if the plan is small enough to broadcast.
    """

    plan: DataFrame
    cells: PartitionSet
    raw: DataFrame
    sessions: DataFrame
    is_small: bool

    def inside(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows in the athlete-months being recomputed."""
        return seams.join_repair_plan(stored_df, self.plan, "semi", self.is_small)

    def outside(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows outside the athlete-months being recomputed."""
        return seams.join_repair_plan(stored_df, self.plan, "anti", self.is_small)


def rebuild_sessions(txn: Transaction, raw_rows: RawRows, settings: Settings) -> None:
    """Rebuild the sessions, summaries and month boundaries (seams) for all athletes."""
    raw_df = seeded_df = raw_rows.read()
    expired_df = None
    if layout.EXPIRED_BEFORE in txn.facts:
        expired_df = txn.read(layout.SEAMS).where(F.col(MONTH) == seams.EXPIRED_MONTH)
        seeded_df = union_by_name([raw_df, seams.build_expired_seeds(expired_df)])
    sessions = _clean_sessions(
        seeded_df, settings, raw_rows.most_rows(), raw_rows.most_rows()
    )
    writes = []
    # Without a cutoff, one table stores every session uncompacted, so no scratch copy is needed.
    if len(periods := layout.get_periods(txn.facts)) == 1:
        layout.save(txn, layout.SESSIONS, sessions)
        sessions = txn.read(layout.SESSIONS)
    else:
        sessions = txn.scratch(sessions)
        for period in periods:
            period_df = _to_storage_format(period, sessions, settings)
            writes.append(partial(layout.save, txn, period.sessions, period_df))
    boundaries = seams.merge_boundaries(
        *seams.build_partial_boundaries(raw_df, sessions, settings), expired_df
    )
    run_concurrently(
        txn.spark, [partial(layout.save, txn, layout.SEAMS, boundaries), *writes]
    )


def prepare_repair(
    txn: Transaction,
    raw_rows: RawRows,
    changed_df: DataFrame,
    buckets: PartitionSet | None,
    settings: Settings,
    moves_stamps: bool = True,
) -> Repair:
    """Recompute the sessions affected by the changed raw rows in ``buckets`` (``None`` for all)."""
    plan = seams.plan_repair(
        txn.read(layout.SEAMS, buckets), changed_df, settings, moves_stamps
    )
    plan, stats = txn.stage(
        layout.with_bucket(txn, plan),
        cells=PartitionSet.seen(F.col(MONTH), F.col("reopened")),
        most_rows=F.max("reopened_rows"),
        all_rows=F.expr("sum(if(reopened, rows, 0))"),
        size_bytes=seams.plan_size_bytes(),
    )
    partitions = PartitionSet.of(stats["cells"])
    can_broadcast = fits_broadcast(stats["size_bytes"])
    raw_df = seams.join_repair_plan(
        raw_rows.read(partitions), plan, "semi", can_broadcast
    )
    seeded_df = union_by_name([raw_df, seams.build_repair_seeds(plan)])
    sessions = _clean_sessions(
        seeded_df, settings, stats["most_rows"] or 0, stats["all_rows"] or 0
    )
    return Repair(plan, partitions, raw_df, txn.scratch(sessions), can_broadcast)


def build_repair_writes(
    txn: Transaction, repair: Repair, settings: Settings
) -> list[Callable[[], None]]:
    """Return independent writes that persist a repair, using each period's storage format."""

    def save_period(period: Period) -> None:
        stored_df = txn.read_if_there(period.sessions, repair.cells)
        unaffected_df = None if stored_df is None else repair.outside(stored_df)
        period_df = _to_storage_format(period, repair.sessions, settings)
        layout.save(txn, period.sessions, period_df, repair.cells, unaffected_df)

    def save_boundaries() -> None:
        parts = [
            seams.invalidate_seams(repair.plan),
            seams.compute_session_boundaries(repair.sessions),
        ]
        layout.save(txn, layout.SEAMS, seams.merge_boundaries(*parts), repair.cells)

    affected_periods = [
        period for period in layout.get_periods(txn.facts) if period.meets(repair.cells)
    ]
    return [
        save_boundaries,
        *(partial(save_period, period) for period in affected_periods),
    ]


def read_session_tallies(
    snapshot: Snapshot, settings: Settings, partitions: PartitionSet | None = None
) -> DataFrame:
    """Read both full and compacted sessions from the given partitions, with summary columns."""
    full_sessions = read_tables(
        snapshot, [layout.SESSIONS, layout.SPARED_SESSIONS], partitions
    )
    is_compacted = snapshot.holds(layout.SUMMARIES, partitions)
    summaries = snapshot.read(layout.SUMMARIES, partitions) if is_compacted else None
    return union_by_name(
        [with_summary_columns(full_sessions, settings.zones), summaries]
    )


def build_summaries(
    sessions: DataFrame, settings: Settings, max_rows: int = 0
) -> DataFrame:
    """Build daily summaries, tagged as compacted to distinguish them from recorded sessions."""
    return daily_summaries(sessions, settings, max_rows).withColumn(
        "source", F.lit("compacted")
    )


def _clean_sessions(
    raw_df: DataFrame, settings: Settings, max_rows: int, total_rows: int
) -> DataFrame:
    sessions = clean_sessions_with_metadata(raw_df, settings, max_rows, total_rows)
    return sessions.where(F.col("sport") != seams.SEED_SPORT)


def _to_storage_format(
    period: Period, sessions: DataFrame, settings: Settings
) -> DataFrame:
    period_df = sessions.where(period.holds())
    return (
        build_summaries(period_df, settings)
        if period.sessions == layout.SUMMARIES
        else period_df
    )
