"""Sessionization: merges the fragments of a workout that a watch split into several rows.

A row extends the current session if it has the same sport and starts within the allowed gap after
the session's end. That end is the first fragment's start plus all durations, so gaps accumulate and
each decision depends on the previous ones. Rows are therefore scanned sequentially, in chunks that
begin at a guaranteed session start. A non-skewed account has about one chunk per quarter. A skewed
account has chunks of bounded size; where a chain of rows has no guaranteed boundary,
``long_chains`` finds the actual session starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.arrays import array_scan_sql
from paceline.operators.long_chains import (
    ContinuationBounds,
    find_segment_session_starts,
)
from paceline.scale.crowding import Ordering, apply_per_athlete, get_skew_threshold
from paceline.scale.ordered import (
    OrderedRows,
    SlicedRows,
    group_total,
    last_non_null,
    previous_row,
    running_min,
    running_sum,
    sum_before,
)
from paceline.schema import SESSION_COLUMNS, TIMELINE_ORDER
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, Settings

MINUTE_MS = 60_000
_QUARTER_SECONDS = 91 * 86_400
# Row limit per segment as a fraction of the skew threshold, and the lower bound on that limit.
_SEGMENT_FRACTION = 0.1
_MIN_SEGMENT_ROWS = 32
# Simultaneous zero-duration rows are pre-aggregated above this fraction of the skew threshold.
_SIMULTANEOUS_ROWS_FRACTION = 0.001

# Session columns that are aggregated over all fragments.
_AGGREGATE_EXPRS = {
    "duration_min": "aggregate(parts.duration_min, 0D, (total, own) -> total + own)",
    "load": "aggregate(parts.load, 0D, (total, own) -> total + own)",
    "pieces": "aggregate(parts.pieces, 0L, (total, own) -> total + own)",
    "hr_mean": """aggregate(parts, parts[0].hr_mean, (mean, part) ->
        nvl(mean * (1 - part.hr_pull) + part.hr_mean * part.hr_pull, mean))""",
}


def stitch_sessions(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per session, with its fragment count in ``pieces``."""

    def sessionize(df: DataFrame, ordering: Ordering) -> DataFrame:
        fragments = as_fragments(df)
        if ordering is SlicedRows:
            fragments = _merge_simultaneous(fragments)
        return merge_fragments(fragments, settings.stitch.max_gap_min, ordering)

    columns = ["row_id", *SESSION_COLUMNS]
    return apply_per_athlete(activities.select(*columns), sessionize).select(
        *columns, "pieces"
    )


def as_fragments(df: DataFrame) -> DataFrame:
    """Mark each row as one fragment, with weight 0.5 in the session's running heart-rate mean."""
    return df.selectExpr("*", "1L AS pieces", "0.5D AS hr_pull")


def merge_fragments(df: DataFrame, max_gap_min: float, ordering: Ordering) -> DataFrame:
    """Merge ``as_fragments`` output into one row per session, with its rows sorted in ``parts``.

    Duration and load are summed, and are null if null in any fragment. Heart rate is updated only
    when both the session and the fragment have one. All other columns come from the first fragment.
    """
    max_gap_ms = round(max_gap_min * MINUTE_MS)
    value_cols = [
        name for name in df.columns if name not in ("athlete_id", *TIMELINE_ORDER)
    ]
    columns = [*TIMELINE_ORDER, *value_cols]
    if ordering is SlicedRows:
        chunked = _split_long_chains(
            checkpoint(chunk_skewed_rows(df, max_gap_ms)), max_gap_ms
        )
    else:
        chunked = _chunk_by_quarter(df, max_gap_ms)
    sorted_rows = F.sort_array(F.collect_list(F.struct(*columns))).alias("run")
    runs = chunked.groupBy("athlete_id", "_pack").agg(sorted_rows)
    sessions = runs.select(
        "athlete_id", F.explode(_split_run_into_sessions(max_gap_ms)).alias("parts")
    )
    return sessions.selectExpr(
        "*",
        *(
            f"parts[0].{name} AS {name}"
            for name in columns
            if name not in _AGGREGATE_EXPRS
        ),
        *(
            f"if(size(parts) = 1, parts[0].{name}, {agg_expr}) AS {name}"
            for name, agg_expr in _AGGREGATE_EXPRS.items()
        ),
    )


def _gap_ms(earlier_start: str, duration_min: str, later_start: str) -> str:
    start_diff_us = f"unix_micros({later_start}) - unix_micros({earlier_start})"
    return f"(({start_diff_us}) / 1000 - {duration_min} * {MINUTE_MS})"


def _split_run_into_sessions(max_gap_ms: int) -> Column:
    """Scan the ``run`` array and split it into sessions, each an array of its rows.

    The scan state is the current session: its first and last row indices and cumulative minutes.
    Gaps count in whole milliseconds, hence the 0.5 ms tolerance at both ends of the allowed range.
    """
    gap_ms = _gap_ms("run[state.head].start_time", "state.minutes", "run[i].start_time")
    step = f"""
        CASE WHEN abs({gap_ms} - {max_gap_ms} / 2) < ({max_gap_ms} + 1) / 2
              AND run[state.head].sport = run[i].sport
        THEN struct(state.head AS head, i AS tail, state.minutes + run[i].duration_min AS minutes)
        ELSE struct(i AS head, i AS tail, run[i].duration_min AS minutes)
        END"""
    states = array_scan_sql(
        "run", "struct(0 AS head, 0 AS tail, double(NULL) AS minutes)", step
    )
    final_states = "filter(walk, (session, i) -> session.head IS DISTINCT FROM get(walk, i + 1).head)"
    session_rows = "transform(sequence(session.head, session.tail), i -> run[i])"
    sessions = f"transform({final_states}, session -> {session_rows})"
    return F.expr(f"transform(array({states}), walk -> {sessions})[0]")


def _gap_if_stitchable(max_gap_ms: int) -> Column:
    """Return the gap to the ``_previous`` row in milliseconds, or null if they cannot be stitched."""
    gap = F.expr(
        _gap_ms("_previous.start_time", "_previous.duration_min", "start_time")
    )
    same_sport = F.col("_previous.sport") == F.col("sport")
    return F.when(same_sport & (F.abs(gap) <= max_gap_ms + 1), gap)


def _chunk_by_quarter(df: DataFrame, max_gap_ms: int) -> DataFrame:
    """Add chunk ID ``_pack``: the quarter of the latest row not stitchable to its predecessor."""
    quarter = F.floor(F.unix_seconds("start_time") / _QUARTER_SECONDS)
    return (
        OrderedRows.of(df, ["athlete_id"], TIMELINE_ORDER)
        .scan(_previous=previous_row("start_time", "sport", "duration_min"))
        .scan(
            _pack=last_non_null(
                F.when(_gap_if_stitchable(max_gap_ms).isNull(), quarter)
            )
        )
        .rows
    )


def chunk_skewed_rows(df: DataFrame, max_gap_ms: int) -> DataFrame:
    """Add chunk ID ``_pack``, changing only at guaranteed session starts, and segment ID ``_leg``.

    A row that cannot be stitched to its predecessor starts a session and a new chain. Within a
    chain, a session's total gap is the sum of the gaps between its fragments and is never negative,
    so a row where the cumulative gap reaches a new minimum also starts a session. ``_link`` holds
    the row's position (``place``), that of the last such start (``chain``) and the exact gap sum.
    """
    segment_rows = max(
        int(get_skew_threshold(df.sparkSession) * _SEGMENT_FRACTION), _MIN_SEGMENT_ROWS
    )
    gap = _gap_if_stitchable(max_gap_ms)
    chunk_id = F.floor(F.col("_opener._place") / (segment_rows // 2))
    scanned = (
        SlicedRows.of(df, ["athlete_id"], TIMELINE_ORDER)
        .scan(
            _previous=previous_row("start_time", "sport", "duration_min"),
            _place=sum_before(F.lit(1)),
        )
        .derive(_place=F.zeroifnull("_place") + 1)
        .scan(
            _chain=running_sum(gap.isNull().cast("int")),
            _level=running_sum(F.zeroifnull(F.ceil(gap))),
            _earlier_gaps=sum_before(F.zeroifnull(gap)),
        )
        .scan(_opener=running_min(F.struct(-F.col("_chain"), "_level", "_place")))
    )
    segment_id = F.floor(
        (F.col("_place") - chunk_id * (segment_rows // 2)) / segment_rows
    )
    cumulative_gap = (F.zeroifnull("_earlier_gaps") + F.zeroifnull(gap)).alias("level")
    link = F.struct(
        F.col("_opener._place").alias("chain"),
        F.col("_place").alias("place"),
        cumulative_gap,
    )
    chunk_cols = chunk_id.alias("_pack"), segment_id.alias("_leg"), link.alias("_link")
    return scanned.rows.select(*df.columns, *chunk_cols)


def _split_long_chains(chunked: DataFrame, max_gap_ms: int) -> DataFrame:
    """Split multi-segment chains into new chunks at each segment's first session start."""
    (max_segment_id,) = chunked.agg(F.max("_leg")).first()
    if not max_segment_id:
        return chunked
    df = chunked.selectExpr("*", "_link.chain", "_leg AS leg")
    long_chains = checkpoint(
        df.where("leg > 0")
        .groupBy("athlete_id", "chain")
        .agg(F.max("leg").alias("last"))
    )
    segments = long_chains.selectExpr(
        "athlete_id", "chain", "explode(sequence(0L, last)) AS leg"
    )
    long_chain_rows = df.join(segments, segments.columns, "semi")
    links = long_chain_rows.select(*segments.columns, "_link.place", "_link.level")
    session_starts = find_segment_session_starts(
        checkpoint(links),
        ContinuationBounds(-0.5, max_gap_ms + 0.5),
        max_segment_id + 1,
    )
    chunk_id = F.expr("nvl(-if(_link.place >= entry, entry, before), _pack)")
    return df.join(session_starts, segments.columns, "left").withColumn(
        "_pack", chunk_id
    )


def _merge_simultaneous(fragments: DataFrame) -> DataFrame:
    """Pre-aggregate rows that directly follow a zero-duration row with the same start time.

    Elapsed time does not bound the number of such rows. However, each is guaranteed to extend the
    preceding session, so a series is equivalent to one fragment with their combined weight.
    """
    key_cols = ["athlete_id", "start_time", "sport"]
    is_hot_key = (
        F.col("count")
        > get_skew_threshold(fragments.sparkSession) * _SIMULTANEOUS_ROWS_FRACTION
    )
    hot_keys = (
        fragments.where("duration_min = 0").groupBy(*key_cols).count().where(is_hot_key)
    )
    if hot_keys.isEmpty():
        return fragments
    follows_zero_duration = F.expr("_previous.duration_min <=> 0")
    series = (
        SlicedRows.of(fragments.join(hot_keys, key_cols, "semi"), key_cols, ["row_id"])
        .scan(_previous=previous_row("duration_min"))
        .scan(_series=running_sum(F.when(follows_zero_duration, 0).otherwise(1)))
        .rows.withColumn("_is_led", follows_zero_duration)
    )
    group_cols = [*key_cols, "_series", "_is_led"]
    has_hr = F.col("hr_mean").isNotNull().cast("int")
    with_hr_counts = SlicedRows.of(series, group_cols, ["row_id"]).scan(
        _so_far=running_sum(has_hr), _all=group_total(has_hr)
    )
    hr_weight = has_hr * F.pow(0.5, F.col("_all") - F.col("_so_far") + 1)
    aggregates = {
        "duration_min": F.max_by("duration_min", "row_id"),
        "load": F.when(F.count("load") == F.count("*"), F.sum("load")),
        "pieces": F.count("*"),
        "hr_mean": F.try_divide(F.sum(hr_weight * F.col("hr_mean")), F.sum(hr_weight)),
        "hr_pull": F.sum(hr_weight),
    }
    value_cols = [name for name in fragments.columns if name not in key_cols]
    merged = with_hr_counts.rows.groupBy(*group_cols).agg(
        *(
            aggregates.get(name, F.min_by(name, "row_id")).alias(name)
            for name in value_cols
        )
    )
    return fragments.join(hot_keys, key_cols, "anti").unionByName(
        merged.select(*fragments.columns)
    )
