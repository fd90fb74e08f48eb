"""Single-pass cleaning pipeline for accounts that fit in one task.

Spark sorts the rows once. Nearly all are already complete sessions, so only rows close in time to
another are ranked as duplicates or iterated over as fragments. The rules match ``dedup``,
``stitch`` and ``thresholds``, whose own operators handle unbounded chains and per-athlete settings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import SECOND_US
from paceline.operators.dedup import dedup_sort_keys
from paceline.operators.repeats import THRESHOLD_ROW_ID_COLUMNS
from paceline.operators.stitch import MINUTE_MS
from paceline.scale.athlete_batches import (
    codes,
    get_first_row_indices,
    is_not_null,
    map_athlete_batches,
)
from paceline.schema import (
    NUMBER_COLUMNS,
    SESSION_COLUMNS,
    THRESHOLD_COLUMNS,
    TIMELINE_ORDER,
)
from paceline.settings import AthleteDefaults, Settings

_AGGREGATED_COLUMNS = ("duration_min", "load", "hr_mean")


def clean_in_one_pass(
    rows: DataFrame, settings: Settings, *, fills_ahead_only: bool = False
) -> DataFrame:
    """Compute the same result as ``clean_timelines`` for rows partitioned by athlete.

    With ``fills_ahead_only``, thresholds are only forward-filled, so each stays null until the
    athlete's first recorded value.
    """
    tolerance_us, max_gap_ms = _get_time_tolerances(settings)
    defaults = None if fills_ahead_only else settings.athlete_defaults

    def clean_batch(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        deduped, _ = _deduplicate_batch(batch, tolerance_us)
        return [_fill_batch_thresholds(_stitch_batch(deduped, max_gap_ms), defaults)]

    rows = _with_source_rank(rows)
    dtypes = dict(rows.dtypes)
    session_ddl, threshold_ddl = (
        ", ".join(f"{name} {dtypes[name]}" for name in names)
        for names in (SESSION_COLUMNS, THRESHOLD_COLUMNS)
    )
    schema = f"{session_ddl}, stamps struct<{threshold_ddl}>, last_row_start {dtypes['start_time']}"
    return map_athlete_batches(rows, TIMELINE_ORDER, clean_batch, schema)


def first_cuts(rows: DataFrame, settings: Settings) -> DataFrame:
    """Return each athlete's first safe split point and the row counts on either side of it.

    A split point is a start time that no duplicate group or fragment chain spans. The input may be
    a slice of a timeline. Rows form bursts, in which each row starts within the tolerance of the
    previous one. A ``cut`` lies between two bursts that are both fully contained in the input.
    """
    tolerance_us, max_gap_ms = _get_time_tolerances(settings)

    def find_split_points(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
        (deduped, kept_idx), first_idx = _deduplicate_batch(
            batch, tolerance_us
        ), get_first_row_indices(batch)
        is_boundary = (np.diff(_start_us(batch)) > tolerance_us) | (
            np.diff(first_idx) != 0
        )
        burst_starts = np.flatnonzero(np.append(True, is_boundary))
        is_same_athlete = np.diff(first_idx[burst_starts], prepend=-1, append=-1) == 0
        is_complete = is_same_athlete[:-1] & is_same_athlete[1:]
        is_head = ~_stitch_candidate_mask(deduped, max_gap_ms)[
            np.searchsorted(kept_idx, burst_starts)
        ]
        split_idx = np.append(
            burst_starts[is_head & is_complete & np.roll(is_complete, 1)], len(batch)
        )
        offsets, counts = np.unique(first_idx, return_counts=True)
        n_before = np.minimum(
            split_idx[np.searchsorted(split_idx, offsets)] - offsets, counts
        )
        splits = {
            "athlete_id": batch["athlete_id"].take(offsets),
            "cut": batch["start_time"].take(
                pa.array(offsets + n_before, mask=n_before == counts)
            ),
        }
        return [
            pa.record_batch(
                splits | {"rows_before": n_before, "rows_after": counts - n_before}
            )
        ]

    dtypes = rows.selectExpr("athlete_id", "start_time AS cut").dtypes
    schema = "".join(f"{name} {dtype}, " for name, dtype in dtypes)
    schema += "rows_before long, rows_after long"
    return map_athlete_batches(
        _with_source_rank(rows), TIMELINE_ORDER, find_split_points, schema
    )


def _get_time_tolerances(settings: Settings) -> tuple[int, int]:
    """Return the duplicate start tolerance (microseconds) and maximum stitch gap (milliseconds)."""
    tolerance_s = settings.dedup.overlap_tolerance_s
    max_gap_min = settings.stitch.max_gap_min
    return int(tolerance_s) * SECOND_US, round(max_gap_min * MINUTE_MS)


def _with_source_rank(rows: DataFrame) -> DataFrame:
    numeric_columns = {name: F.col(name).cast("double") for name in NUMBER_COLUMNS}
    return rows.withColumns({**numeric_columns, "_source_rank": dedup_sort_keys()[0]})


def _deduplicate_batch(
    rows: pa.RecordBatch, tolerance_us: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the top-ranked row of each duplicate group, and the indices of those rows.

    Each threshold takes the group's first non-null value in rank order.
    """
    group_ids = _last_duplicate_indices(rows, tolerance_us)
    metrics = (
        rows[name].fill_null(np.inf).to_numpy() for name in ("load", "duration_min")
    )
    lexsort_keys = [
        *metrics,
        _start_us(rows),
        rows["_source_rank"].to_numpy(),
        group_ids,
    ]
    duplicate_idx = np.flatnonzero(np.bincount(group_ids)[group_ids] > 1)

    def select_best(candidate_idx: np.ndarray) -> np.ndarray:
        """Return the index of each group's best candidate, or of its last row if it has none.

        Candidates must be in arrival order, which breaks ties.
        """
        ranked_idx = candidate_idx[
            np.lexsort([key[candidate_idx] for key in lexsort_keys])
        ]
        groups, offsets = np.unique(group_ids[ranked_idx], return_index=True)
        best_idx = np.arange(len(rows))
        best_idx[groups] = ranked_idx[offsets]
        return best_idx

    kept_idx = np.flatnonzero(
        select_best(duplicate_idx)[group_ids] == np.arange(len(rows))
    )
    columns = {
        name: rows[name].take(kept_idx)
        for name in SESSION_COLUMNS
        if name not in THRESHOLD_COLUMNS
    }
    for name, row_id_column in THRESHOLD_ROW_ID_COLUMNS.items():
        non_null_idx = duplicate_idx[is_not_null(rows[name])[duplicate_idx]]
        arrival_key = row_id_column if row_id_column in rows.schema.names else "row_id"
        arrivals = rows.select([arrival_key]).take(non_null_idx)
        order = pc.sort_indices(
            arrivals, [(arrival_key, "ascending")], null_placement="at_start"
        )
        columns[name] = rows[name].take(
            select_best(non_null_idx[order.to_numpy()])[group_ids[kept_idx]]
        )
    columns["last_row_start"] = rows["start_time"].take(group_ids[kept_idx])
    return pa.record_batch(columns), kept_idx


def _last_duplicate_indices(rows: pa.RecordBatch, tolerance_us: int) -> np.ndarray:
    """Return, for each row, the index of the last row in its duplicate group."""
    partition_key = get_first_row_indices(rows) * len(rows) + codes(rows["sport"])
    order = np.argsort(partition_key, kind="stable")
    has_start = is_not_null(rows["start_time"])[order]
    is_duplicate = has_start[:-1] & (np.diff(_start_us(rows)[order]) <= tolerance_us)
    # Rows with a null start time are duplicates only if they share a row_id.
    for i in np.flatnonzero(~has_start[1:]):
        is_duplicate[i] = rows["row_id"][order[i]].equals(rows["row_id"][order[i + 1]])
    group_ends = np.flatnonzero(
        np.append(~is_duplicate | (np.diff(partition_key[order]) != 0), True)
    )
    last_idx = np.empty_like(order)
    last_idx[order] = np.repeat(order[group_ends], np.diff(group_ends, prepend=-1))
    return last_idx


def _stitch_candidate_mask(rows: pa.RecordBatch, max_gap_ms: int) -> np.ndarray:
    """Flag rows that may continue the previous row's session. All others start a new session."""
    start_us = _start_us(rows)
    duration_min = rows["duration_min"].to_numpy(zero_copy_only=False)
    is_candidate = (
        abs(np.diff(start_us) / 1000 - duration_min[:-1] * MINUTE_MS) <= max_gap_ms + 1
    )
    is_candidate &= (np.diff(get_first_row_indices(rows)) == 0) & (
        np.diff(codes(rows["sport"])) == 0
    )
    is_candidate &= (is_not_null(rows["start_time"]) & is_not_null(rows["sport"]))[:-1]
    return np.append(False, is_candidate)


def _stitch_batch(rows: pa.RecordBatch, max_gap_ms: int) -> pa.RecordBatch:
    """Merge fragments into one row per session, iterating only over chains of stitch candidates."""
    start_us = _start_us(rows)
    is_candidate = _stitch_candidate_mask(rows, max_gap_ms)
    is_chained = is_candidate | np.roll(is_candidate, -1)
    chained_idx = np.flatnonzero(is_chained)

    aggregates = {
        name: rows[name].take(chained_idx).to_pylist() for name in _AGGREGATED_COLUMNS
    }
    (minutes, load, hr_mean), starts = (
        aggregates.values(),
        start_us[chained_idx].tolist(),
    )
    is_head, head = np.ones(len(rows), bool), 0
    for i, may_merge in enumerate(is_candidate[chained_idx].tolist()):
        if may_merge and minutes[head] is not None:
            gap_ms = (starts[i] - starts[head]) / 1000 - minutes[head] * MINUTE_MS
            if abs(gap_ms - max_gap_ms / 2) < (max_gap_ms + 1) / 2:
                for sums in (minutes, load):
                    pair = sums[head], sums[i]
                    sums[head] = None if None in pair else pair[0] + pair[1]
                if None not in (hr_mean[head], hr_mean[i]):
                    hr_mean[head] = hr_mean[head] / 2 + hr_mean[i] / 2
                is_head[chained_idx[i]] = False
                continue
        head = i

    columns = dict(zip(rows.schema.names, rows.columns))
    for name, values in aggregates.items():
        columns[name] = pc.replace_with_mask(
            rows[name], is_chained, pa.array(values, "double")
        )
    columns = {name: values.filter(is_head) for name, values in columns.items()}
    columns["last_row_start"] = rows["last_row_start"].filter(np.roll(is_head, -1))
    return pa.record_batch(columns)


def _fill_batch_thresholds(
    sessions: pa.RecordBatch, defaults: AthleteDefaults | None
) -> pa.RecordBatch:
    """Forward-fill thresholds. With ``defaults``, also backfill, then fall back to the default."""
    columns = {name: sessions[name] for name in SESSION_COLUMNS}
    first_idx = get_first_row_indices(sessions)
    raw_thresholds = pa.StructArray.from_arrays(
        [sessions[name] for name in THRESHOLD_COLUMNS], THRESHOLD_COLUMNS
    )
    row_idx = np.arange(len(sessions))
    for name in THRESHOLD_COLUMNS:
        has_value = is_not_null(sessions[name])
        prev_idx = np.maximum.accumulate(np.where(has_value, row_idx, -1))
        next_idx = np.minimum.accumulate(
            np.where(has_value, row_idx, row_idx[-1])[::-1]
        )[::-1]
        fill_idx = np.select(
            [prev_idx >= first_idx, first_idx[next_idx] == first_idx],
            [prev_idx, next_idx],
            row_idx,
        )
        if defaults is None:
            columns[name] = sessions[name].take(np.minimum(fill_idx, row_idx))
        else:
            default = pa.scalar(getattr(defaults, name), pa.float64())
            columns[name] = sessions[name].take(fill_idx).fill_null(default)
    metadata = {"stamps": raw_thresholds, "last_row_start": sessions["last_row_start"]}
    return pa.record_batch(columns | metadata)


def _start_us(rows: pa.RecordBatch) -> np.ndarray:
    return rows["start_time"].cast("int64").fill_null(0).to_numpy()
