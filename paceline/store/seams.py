"""Boundary records (seams): one small row per athlete and month, used to scope reprocessing.

Deduplication and fragment stitching only link rows that are close in time. If no earlier row can
link to a month's first row, that is a *safe split point*, and the months on either side can be
cleaned independently. Thresholds are forward-filled across it, but only up to the next recorded
value (stamp). A change therefore reopens the months between the surrounding split points, plus
those up to the next recorded threshold if it could have altered one. No other months are read.

A boundary record describes the month's raw rows (``rows``, ``first_us``, ``reach_us``,
``stamped_*``) and sessions (``last_day``, ``first_*`` and ``last_*`` thresholds). The raw row
statistics may be overestimates after deletions, which can reopen extra months but never too few.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import MINUTE_US, SECOND_US, to_utc_date
from paceline.schema import THRESHOLD_COLUMNS
from paceline.settings import Settings
from paceline.store.layout import (
    ATHLETE_MONTH,
    FIRST_MONTH,
    MONTH,
    union_by_name,
    with_month,
)

# Sentinel sport that no loaded row has, so seed rows are never deduplicated or stitched with one.
SEED_SPORT = "<seed>"
# Month key of the single boundary record that summarizes an athlete's expired sessions.
EXPIRED_MONTH = FIRST_MONTH
_MONTH_BYTES = 4

# Maps each boundary column to the aggregate function used to merge records.
_ROW_AGGREGATES = {"rows": "sum", "first_us": "min", "reach_us": "max"}
_ROW_AGGREGATES |= {f"stamped_{name}": "bool_or" for name in THRESHOLD_COLUMNS}
_SESSION_AGGREGATES = {"last_day": "max"}
_SESSION_AGGREGATES |= {f"first_{name}": "min" for name in THRESHOLD_COLUMNS}
_SESSION_AGGREGATES |= {f"last_{name}": "max" for name in THRESHOLD_COLUMNS}

_ATHLETE_WINDOW = "OVER (PARTITION BY athlete_id)"
_STRETCH_WINDOW = "OVER (PARTITION BY athlete_id, stretch)"
_MONTH_WINDOW_SPEC = f"PARTITION BY athlete_id ORDER BY {MONTH}"
_CUMULATIVE_WINDOW = (
    f"OVER ({_MONTH_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
_PRECEDING_WINDOW = (
    f"OVER ({_MONTH_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def compute_row_boundaries(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return a partial boundary record for each raw row.

    A session never ends after its last fragment, so no duplicate or fragment lies past ``reach_us``.
    """
    dedup_window_us = settings.dedup.overlap_tolerance_s * SECOND_US
    stitch_window_us = (
        f"(greatest(duration_min, 0) + {settings.stitch.max_gap_min}D) * {MINUTE_US}"
    )
    return with_month(raw).selectExpr(
        *ATHLETE_MONTH,
        "1L AS rows",
        "unix_micros(start_time) AS first_us",
        f"unix_micros(start_time) + greatest({stitch_window_us}, {dedup_window_us}) + {SECOND_US} AS reach_us",
        *(f"{name} IS NOT NULL AS stamped_{name}" for name in THRESHOLD_COLUMNS),
    )


def compute_session_boundaries(sessions: DataFrame) -> DataFrame:
    """Return a partial boundary record for each session. Requires the ``stamps`` lineage column."""
    threshold_exprs = (
        f"if(stamps.{name} IS NULL, NULL, struct(start_time, sport, stamps.{name} AS value))"
        f" AS {prefix}_{name}"
        for prefix in ("first", "last")
        for name in THRESHOLD_COLUMNS
    )
    dated_sessions = with_month(sessions).withColumn(
        "last_day", to_utc_date("start_time")
    )
    return dated_sessions.selectExpr(*ATHLETE_MONTH, "last_day", *threshold_exprs)


def merge_boundaries(*partials: DataFrame | None, **extra_aggregates: str) -> DataFrame:
    """Merge partial boundary records into one per athlete and month."""
    aggregates = (_ROW_AGGREGATES | _SESSION_AGGREGATES | extra_aggregates).items()
    by_month = union_by_name(partials).groupBy(*ATHLETE_MONTH)
    return by_month.agg(
        *(F.expr(f"{agg_fn}({name}) AS {name}") for name, agg_fn in aggregates)
    )


def build_partial_boundaries(
    raw: DataFrame, sessions: DataFrame, settings: Settings
) -> list[DataFrame]:
    """Pre-aggregate a full history into partial boundary records, so no task sorts its whole input.

    Spark uses sort aggregation for structs. Sessions of one sport never share a start time, so
    within a sport it is enough to order the thresholds, which allows hash aggregation on scalars.
    """
    row_aggs = (
        F.expr(f"{agg_fn}({name}) AS {name}")
        for name, agg_fn in _ROW_AGGREGATES.items()
    )
    threshold_aggs = []
    for name, (prefix, agg_fn) in product(
        THRESHOLD_COLUMNS, {"first": "min", "last": "max"}.items()
    ):
        start = f"if(stamps.{name} IS NULL, NULL, start_time)"
        fields = f"{agg_fn}({start}) AS start_time, sport, {agg_fn}_by(stamps.{name}, {start}) AS value"
        threshold_aggs.append(
            F.expr(
                f"nvl2({agg_fn}({start}), struct({fields}), NULL) AS {prefix}_{name}"
            )
        )
    by_sport = with_month(sessions).groupBy(*ATHLETE_MONTH, "sport")
    return [
        compute_row_boundaries(raw, settings).groupBy(*ATHLETE_MONTH).agg(*row_aggs),
        by_sport.agg(
            to_utc_date(F.max("start_time")).alias("last_day"), *threshold_aggs
        ).drop("sport"),
    ]


def plan_repair(
    boundaries: DataFrame,
    changed_rows: DataFrame,
    settings: Settings,
    propagate_thresholds: bool = True,
) -> DataFrame:
    """Merge the boundaries of ``changed_rows`` in and flag the months to reprocess as ``reopened``.

    ``opens`` flags the first month of each reopened range, which holds the thresholds then in effect.
    An athlete's first reopened month lists all their reopened ``months``.
    If ``propagate_thresholds`` is false, the rows only select months and threshold changes are ignored.
    """
    changed_boundaries = compute_row_boundaries(changed_rows, settings).selectExpr(
        "*", "true AS touched"
    )
    months = (
        merge_boundaries(boundaries, changed_boundaries, touched="bool_or")
        .selectExpr(
            "*",
            f"(max(reach_us) {_PRECEDING_WINDOW} >= first_us) IS NOT TRUE AS is_break",
        )
        .selectExpr("*", f"count_if(is_break) {_CUMULATIVE_WINDOW} AS stretch")
        .withColumn("touched", F.expr(f"bool_or(touched) {_STRETCH_WINDOW} IS TRUE"))
    )
    reopen_conditions = ["touched"]
    effective_thresholds = []
    for name in THRESHOLD_COLUMNS:
        # Thresholds in a changed range may be added, removed or moved. All others are stable.
        dirty = (
            f"if({propagate_thresholds} AND touched AND stamped_{name}, {MONTH}, NULL)"
        )
        stable = f"if(NOT touched AND last_{name} IS NOT NULL, {MONTH}, NULL)"
        last_dirty = f"max({dirty}) {_CUMULATIVE_WINDOW}"
        first_dirty = f"min({dirty}) {_ATHLETE_WINDOW}"
        is_first_dirty = f"nvl({first_dirty} < min({stable}) {_ATHLETE_WINDOW}, {first_dirty} IS NOT NULL)"
        reopen_conditions.append(
            f"nvl({last_dirty} > max({stable}) {_PRECEDING_WINDOW}, {last_dirty} IS NOT NULL)"
        )
        # The earliest recorded threshold also backfills the rows before it.
        reopen_conditions.append(f"({is_first_dirty} AND {MONTH} <= {first_dirty})")
        first_threshold = (
            f"if({is_first_dirty}, NULL, min(first_{name}) {_ATHLETE_WINDOW})"
        )
        effective_thresholds.append(
            f"nvl(max(last_{name}) {_PRECEDING_WINDOW}, {first_threshold}).value AS {name}"
        )
    reopened = f"bool_or(needed) {_STRETCH_WINDOW} AND first_us IS NOT NULL AS reopened"
    reopened_months = f"collect_list(if(reopened, {MONTH}, NULL)) {_ATHLETE_WINDOW}"
    return (
        months.selectExpr(
            "*", f"{' OR '.join(reopen_conditions)} AS needed", *effective_thresholds
        )
        .selectExpr(
            *ATHLETE_MONTH,
            *_ROW_AGGREGATES,
            *_SESSION_AGGREGATES,
            *THRESHOLD_COLUMNS,
            reopened,
        )
        .selectExpr(
            "*",
            f"reopened AND lag(reopened) OVER ({_MONTH_WINDOW_SPEC}) IS NOT TRUE AS opens",
            f"sum(if(reopened, rows, 0)) {_ATHLETE_WINDOW} AS reopened_rows",
            f"{reopened_months} AS months",
        )
        .withColumn("months", F.expr(f"if({MONTH} = array_min(months), months, NULL)"))
    )


def plan_size_bytes() -> Column:
    """Return an aggregate for the size in bytes of a repair plan's month lists and athlete IDs."""
    return F.sum(F.octet_length("athlete_id") + _MONTH_BYTES * F.array_size("months"))


def join_repair_plan(
    rows: DataFrame, plan: DataFrame, how: str, use_broadcast: bool
) -> DataFrame:
    """Semi- or anti-join ``rows`` with the athlete-months that a repair plan reopens.

    A small plan can be broadcast as one row per athlete to avoid shuffling ``rows``.
    """
    if not use_broadcast:
        return rows.join(
            plan.where("reopened").select(*ATHLETE_MONTH), ATHLETE_MONTH, how
        )
    month_lists = plan.where("months IS NOT NULL").selectExpr(
        "athlete_id AS listed_id", "months"
    )
    join_condition = F.expr(
        f"athlete_id = listed_id AND array_contains(months, {MONTH})"
    )
    return rows.join(F.broadcast(month_lists), join_condition, how)


def invalidate_seams(plan: DataFrame) -> DataFrame:
    """Return a repair plan's boundary records, with session columns nulled for reopened months."""
    session_exprs = (
        f"if(reopened, NULL, {name}) AS {name}" for name in _SESSION_AGGREGATES
    )
    return plan.selectExpr(*ATHLETE_MONTH, *_ROW_AGGREGATES, *session_exprs)


def to_expired_seams(boundaries: DataFrame) -> DataFrame:
    """Move boundary records to ``EXPIRED_MONTH``, keeping only the athlete and session columns."""
    return boundaries.selectExpr(
        "athlete_id", f"{EXPIRED_MONTH} AS {MONTH}", *_SESSION_AGGREGATES
    )


def build_repair_seeds(plan: DataFrame) -> DataFrame:
    """Build a synthetic raw row just before each reopened range to supply its initial thresholds."""
    return plan.where("opens").selectExpr(
        *_build_seed_exprs("first_us - 1"), *THRESHOLD_COLUMNS
    )


def build_expired_seeds(expired: DataFrame) -> DataFrame:
    """Build a synthetic raw row per athlete, before any real one, with their last expired thresholds."""
    threshold_exprs = (f"last_{name}.value AS {name}" for name in THRESHOLD_COLUMNS)
    return expired.selectExpr(*_build_seed_exprs(str(-(10**18))), *threshold_exprs)


def _build_seed_exprs(start_us: str) -> list[str]:
    return [
        "athlete_id",
        f"timestamp_micros({start_us}) AS start_time",
        f"'{SEED_SPORT}' AS sport",
    ]
