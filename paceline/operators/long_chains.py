"""Finds session starts in a chain of activity fragments that is too long for one task.

A row's ``level`` is the cumulative sum of gaps along the chain. A session's total pause is the
increase in level since its first row, and the next session starts at the first row that is out of
bounds. Each row therefore points to the start that would follow if it started a session itself,
and the actual starts are those reachable from the chain's first row.

The chain is split into segments (``leg``). Pointers within a segment are resolved in NumPy, which
leaves only the sessions still open at a segment's end. The path through those is found by pointer
jumping (Wyllie, 1979), in a number of iterations logarithmic in the number of segments.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.session import checkpoint
from paceline.shipping import ship_package

CHAIN = ["athlete_id", "chain"]
LEG = [*CHAIN, "leg"]

_LINKS = (
    "athlete_id string, chain long, from_leg long, from_level double, "
    "leg long, level double, entry long"
)


@dataclass(frozen=True)
class ContinuationBounds:
    """Exclusive bounds on a row's level increase since the session start for it to continue."""

    low: float
    high: float

    def is_left(
        self, start_level: Column, min_level: Column, max_level: Column
    ) -> Column:
        """Return whether rows with this level range end a session started at ``start_level``."""
        return (min_level <= start_level + self.low) | (
            max_level >= start_level + self.high
        )

    def first_exits(self, levels: np.ndarray, start_levels: np.ndarray) -> np.ndarray:
        """Return the first out-of-bounds index for each session started before these rows."""
        first_above = np.searchsorted(
            np.maximum.accumulate(levels), start_levels + self.high
        )
        first_below = np.searchsorted(
            -np.minimum.accumulate(levels), -(start_levels + self.low)
        )
        return np.minimum(first_above, first_below)

    def last_openers(self, levels: np.ndarray) -> np.ndarray:
        """For each row, return the index of the last session start if that row starts a session."""
        sparse_table = [(levels, levels)]
        while 2 ** len(sparse_table) <= len(levels):
            (mins, maxes), half = sparse_table[-1], 2 ** (len(sparse_table) - 1)
            merged_mins = np.minimum(mins[:-half], mins[half:])
            sparse_table.append((merged_mins, np.maximum(maxes[:-half], maxes[half:])))
        row_indices = np.arange(len(levels))
        next_starts = row_indices + 1
        for power, (mins, maxes) in reversed(list(enumerate(sparse_table))):
            indices = np.minimum(next_starts, len(mins) - 1)
            in_bounds = (mins[indices] > levels + self.low) & (
                maxes[indices] < levels + self.high
            )
            next_starts += (in_bounds & (next_starts < len(mins))) * 2**power
        last_starts = np.where(next_starts < len(levels), next_starts, row_indices)
        for _ in sparse_table:
            last_starts = last_starts[last_starts]
        return last_starts


def find_segment_session_starts(
    rows: DataFrame, bounds: ContinuationBounds, max_segments: int
) -> DataFrame:
    """Return each segment's first session start (``entry``) and the previous entry (``before``).

    Both are ``place`` values. ``rows`` must have ``place`` and ``level`` columns, and the first row
    of each chain starts a session. A segment entirely within one session has a null ``entry``.
    """
    segments = checkpoint(
        rows.groupBy(*LEG).agg(
            F.min("level").alias("low"), F.max("level").alias("high")
        )
    )
    first_starts = _find_reachable_links(
        _build_session_links(rows, segments, bounds), max_segments
    ).select(*LEG, "entry")
    preceding_window = (
        Window.partitionBy(*CHAIN)
        .orderBy("leg")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined = segments.join(first_starts, LEG, "left")
    return joined.select(
        *LEG, "entry", F.max("entry").over(preceding_window).alias("before")
    )


def _build_session_links(
    rows: DataFrame, segments: DataFrame, bounds: ContinuationBounds
) -> DataFrame:
    """Link each session that could be open at a segment's end to the next such session.

    Sessions are keyed by segment and level. Each chain begins with a sentinel that any row ends.
    """
    reverse_window = Window.partitionBy(*LEG).orderBy(F.desc("place"))
    ends_in_segment = bounds.is_left(
        F.col("level"),
        *(agg_fn("level").over(reverse_window) for agg_fn in (F.min, F.max)),
    )
    open_sessions = rows.withColumn("ends_here", ends_in_segment).where("NOT ends_here")
    sentinels = segments.selectExpr(*CHAIN, "-1L AS leg", "double('-inf') AS level")
    sessions = open_sessions.select(*LEG, "level").union(sentinels).distinct()

    def ends_session(segment: Column) -> Column:
        is_out_of_bounds = bounds.is_left(
            F.col("from_level"), segment["low"], segment["high"]
        )
        return (segment["leg"] > F.col("from_leg")) & is_out_of_bounds

    sorted_segments = F.sort_array(
        F.collect_list(F.struct("leg", "low", "high"))
    ).alias("legs")
    end_segment = F.get(F.filter("legs", ends_session), 0)["leg"]
    incoming_sessions = (
        sessions.toDF(*CHAIN, "from_leg", "from_level")
        .join(segments.groupBy(*CHAIN).agg(sorted_segments), CHAIN)
        .select(*CHAIN, "from_leg", "from_level", end_segment.alias("leg"))
        .where("leg IS NOT NULL")
    )

    def resolve_segment_links(segment_rows: pa.Table, incoming: pa.Table) -> pa.Table:
        segment_rows = segment_rows.sort_by("place")
        levels = segment_rows["level"].to_numpy()
        first_starts = bounds.first_exits(levels, incoming["from_level"].to_numpy())
        links = incoming.append_column(
            "level", pa.array(levels[bounds.last_openers(levels)[first_starts]])
        )
        return links.append_column("entry", segment_rows["place"].take(first_starts))

    ship_package(rows.sparkSession)
    cogrouped = rows.groupBy(*LEG).cogroup(checkpoint(incoming_sessions).groupBy(*LEG))
    return cogrouped.applyInArrow(resolve_segment_links, _LINKS)


def _find_reachable_links(links: DataFrame, max_segments: int) -> DataFrame:
    """Return the links reachable from a chain's start. Each iteration doubles the jump distance."""
    links = links.selectExpr(
        *LEG,
        "entry",
        "struct(athlete_id, chain, from_leg AS leg, from_level AS level) AS session",
        "struct(athlete_id, chain, leg, level) AS target",
        "from_leg < 0 AS reached",
    )
    for _ in range((max_segments - 1).bit_length()):
        links = checkpoint(links)
        next_hops = links.selectExpr("session AS target", "target AS beyond")
        reached_targets = links.where("reached").selectExpr(
            "target AS session", "true AS hit"
        )
        terminal_links = links.where("target IS NULL")
        advanced_links = links.where("target IS NOT NULL").join(
            next_hops, "target", "left"
        )
        links = (
            advanced_links.unionByName(terminal_links, allowMissingColumns=True)
            .join(reached_targets, "session", "left")
            .selectExpr(
                *LEG,
                "entry",
                "session",
                "beyond AS target",
                "reached OR hit IS TRUE AS reached",
            )
        )
    return links.where("reached")
