"""Computes rest days, fitness curves and rolling sums in one pass over each athlete's training days.

A sliding window re-aggregates its whole frame for every row. This module instead adds one lagged
copy of the column per day of the frame, oldest first, so the sums match those of a window function.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.fitness import CARRYOVER_COLUMNS, READINESS_DAYS, curve_spans
from paceline.operators.timeline import athlete_window
from paceline.scale.athlete_batches import (
    get_first_row_indices,
    is_not_null,
    map_athlete_batches,
)
from paceline.settings import FitnessSpans

# Target number of timeline days per batch. Approximate, because an athlete is never split.
_BATCH_DAYS = 2**15


def recent_load(days: int) -> str:
    """Return the name of the ``build_dense_timeline`` column for rolling load over ``days``."""
    return f"_load_{days}"


def build_dense_timeline(
    days: DataFrame, spans: FitnessSpans, window_sizes: Collection[int]
) -> DataFrame:
    """Expand training days into a dense daily timeline with each curve and its ``eve_<curve>``.

    Also adds a 1-based ``_day_number``, a ``recent_load`` column for each of ``window_sizes``, and
    the statistics that ``with_baselines`` needs. Input partitioned by athlete is not reshuffled.
    """
    weights = {curve: 2 / (span + 1) for curve, span in curve_spans(spans).items()}
    dtypes = {
        name: dtype
        for name, dtype in days.dtypes
        if name not in CARRYOVER_COLUMNS.values()
    }
    passthrough_columns, window_sizes = list(dtypes), sorted(set(window_sizes))
    rolling_columns = ["tsb_baseline", "tsb_spread", *map(recent_load, window_sizes)]
    dtypes |= dict.fromkeys(
        [*weights, *(f"eve_{curve}" for curve in weights), *rolling_columns], "double"
    )
    dtypes |= {"_day_number": "bigint", "_days": "bigint"}

    def expand_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        gap_days = batch["_gap"].fill_null(1).to_numpy()
        chunk_ids = (np.cumsum(gap_days) - gap_days)[
            get_first_row_indices(batch)
        ] // _BATCH_DAYS
        for start, end in pairwise(
            np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
        ):
            columns = _compute_timeline_columns(
                batch[start:end], passthrough_columns, weights, window_sizes
            )
            yield pa.record_batch({name: columns[name] for name in dtypes})

    gaps = days.withColumn(
        "_gap", F.datediff(F.lead("date").over(athlete_window("date")), "date")
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in dtypes.items())
    return map_athlete_batches(gaps, ["date"], expand_batch, schema)


def _compute_timeline_columns(
    days: pa.RecordBatch,
    passthrough_columns: list[str],
    weights: Mapping[str, float],
    window_sizes: list[int],
) -> dict[str, pa.Array | np.ndarray]:
    """Compute the ``build_dense_timeline`` columns from each training day's ``_gap`` to the next.

    The batch must contain all rows for each of its athletes.
    """
    gap_days = days["_gap"].fill_null(1).to_numpy()
    offsets = np.cumsum(gap_days) - gap_days
    source_indices = np.repeat(np.arange(len(days)), gap_days)
    idle_days = np.arange(len(source_indices)) - offsets[source_indices]
    day_indices = (
        np.arange(len(source_indices))
        - offsets[get_first_row_indices(days)][source_indices]
    )
    has_previous_row = np.roll(is_not_null(days["_gap"]), 1)
    has_previous_day = has_previous_row[source_indices] | (idle_days > 0)

    columns = {
        name: days[name].take(source_indices) for name in passthrough_columns
    } | {"_day_number": day_indices + 1}
    columns["date"] = pc.add(
        columns["date"].cast("int32"), idle_days.astype("int32")
    ).cast("date32")
    for name in {"sessions", "load"} & set(passthrough_columns):
        columns[name] = pc.if_else(
            idle_days == 0, columns[name], pa.scalar(0, columns[name].type)
        )
    for curve, weight in weights.items():
        decay = 1 - weight
        impulses = days["load"].to_numpy() * weight
        if CARRYOVER_COLUMNS[curve] in days.schema.names:
            impulses += days[CARRYOVER_COLUMNS[curve]].fill_null(0).to_numpy()
        decay_factors = decay ** np.arange(gap_days.max())
        values = _compute_curve_values(
            impulses, decay_factors[np.roll(gap_days, 1) - 1], decay, has_previous_row
        )
        previous_values = np.roll(values[source_indices] * decay_factors[idle_days], 1)
        columns[curve] = np.where(
            idle_days == 0, values[source_indices], previous_values * decay
        )
        columns[f"eve_{curve}"] = pa.array(previous_values, mask=~has_previous_day)
    for window_size in window_sizes:
        columns[recent_load(window_size)] = _trailing_sum(
            columns["load"].to_numpy(), day_indices, window_size
        )
    tsb = pc.subtract(columns["eve_ctl"], columns["eve_atl"]).fill_null(0).to_numpy()
    columns["tsb_baseline"] = _trailing_sum(tsb, day_indices, READINESS_DAYS)
    columns["_days"], columns["tsb_spread"] = _trailing_count_and_stddev(
        tsb, has_previous_day, day_indices, READINESS_DAYS
    )
    return columns


def _compute_curve_values(
    impulses: np.ndarray,
    gap_decays: np.ndarray,
    decay: float,
    has_previous_row: np.ndarray,
) -> np.ndarray:
    """Compute a curve on training days, restarting from 0 where ``has_previous_row`` is false."""
    value, values = 0.0, []
    for impulse, gap_decay, has_previous in zip(
        impulses.tolist(), gap_decays.tolist(), has_previous_row.tolist()
    ):
        value = value * gap_decay * decay + impulse if has_previous else impulse
        values.append(value)
    return np.array(values)


def _iter_window_lags(
    day_indices: np.ndarray, window_size: int
) -> Iterator[tuple[slice, slice, np.ndarray]]:
    """Yield the current slice, lagged slice and same-athlete mask for each lag in the window."""
    for lag in reversed(range(min(window_size, day_indices.max() + 1))):
        yield slice(lag, None), slice(len(day_indices) - lag), day_indices[lag:] >= lag


def _trailing_sum(
    values: np.ndarray, day_indices: np.ndarray, window_size: int
) -> np.ndarray:
    total = np.zeros(len(values))
    for current, lagged, is_same_athlete in _iter_window_lags(day_indices, window_size):
        np.add(
            total[current], values[lagged], out=total[current], where=is_same_athlete
        )
    return total


def _trailing_count_and_stddev(
    values: np.ndarray, is_valid: np.ndarray, day_indices: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling count and sample standard deviation of valid values (Welford's method)."""
    count, (mean, squared_deviations) = np.zeros(len(values), "int64"), np.zeros(
        (2, len(values))
    )
    for current, lagged, is_same_athlete in _iter_window_lags(day_indices, window_size):
        is_included = is_same_athlete & is_valid[lagged]
        count[current] += is_included
        delta = np.where(is_included, values[lagged] - mean[current], 0)
        mean_delta = delta / np.maximum(count[current], 1)
        mean[current] += mean_delta
        squared_deviations[current] += delta * (delta - mean_delta)
    return count, np.sqrt(squared_deviations / np.maximum(count - 1, 1))
