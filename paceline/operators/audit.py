"""Audits the cleaning pipeline and detects suspicious sessions that cleaning leaves unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paceline.functions.dates import SECOND_US
from paceline.functions.numbers import exceeds, sum_or_zero, z_score
from paceline.operators.dedup import (
    DUPLICATE_GROUP_KEY,
    merge_duplicates,
    label_duplicates,
)
from paceline.operators.stitch import as_fragments, merge_fragments
from paceline.operators.volume import weekly_load
from paceline.scale.crowding import Ordering, apply_per_athlete, split_skewed_accounts
from paceline.scale.joins import broadcast_if_small
from paceline.scale.medians import exact_medians
from paceline.scale.ordered import max_before
from paceline.schema import SESSION_COLUMNS
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, Settings

# Scale factor and standard outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_TO_SIGMA = 0.6745
OUTLIER_SCORE_THRESHOLD = 3.5
MIN_BASELINE_SESSIONS = 20

# Distinct durations above this cap differ by more than the entire timestamp range, so duration
# alone determines which workout ends later.
_MAX_COUNTED_SECONDS = 1e30


def session_lineage(activities: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Map every raw row to its cleaned session.

    ``row_role`` is ``copy`` for a dropped duplicate, ``head`` for a session's first fragment, and
    ``piece`` for any later fragment.
    """
    return _trace_row_lineage(activities, settings).drop("load", "session_load")


def audit_load_conservation(
    activities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each athlete's row counts and load between the raw data and the weekly report.

    Each total is aggregated independently, so that these invariants are meaningful checks:
    ``raw_rows = dropped_copies + merged_pieces + sessions``,
    ``raw_load = dropped_load + blanked_load + clean_load`` and ``weekly_load = clean_load``.
    """
    lineage = checkpoint(_trace_row_lineage(activities, settings))
    is_duplicate = F.col("row_role") == "copy"
    is_head = F.col("row_role") == "head"
    is_load_nulled = ~is_duplicate & F.col("session_load").isNull()
    totals = lineage.groupBy("athlete_id").agg(
        F.count("*").alias("raw_rows"),
        sum_or_zero("load").alias("raw_load"),
        F.count_if(is_duplicate).alias("dropped_copies"),
        sum_or_zero(F.when(is_duplicate, F.col("load"))).alias("dropped_load"),
        F.count_if(F.col("row_role") == "piece").alias("merged_pieces"),
        sum_or_zero(F.when(is_load_nulled, F.col("load"))).alias("blanked_load"),
        F.count_if(is_head).alias("sessions"),
        sum_or_zero(F.when(is_head, F.col("session_load"))).alias("clean_load"),
    )
    sessions = lineage.where(is_head).selectExpr(
        "athlete_id", "session_start AS start_time", "session_load AS load"
    )
    weeks = weekly_load(sessions, settings)
    reported_totals = weeks.groupBy("athlete_id").agg(
        F.sum("load").alias("weekly_load")
    )
    return totals.join(reported_totals, "athlete_id")


def _trace_row_lineage(activities: DataFrame, settings: Settings) -> DataFrame:
    def build_lineage(df: DataFrame, ordering: Ordering) -> DataFrame:
        labelled = label_duplicates(df, settings.dedup.overlap_tolerance_s, ordering)
        deduped = merge_duplicates(labelled).select(
            *DUPLICATE_GROUP_KEY,
            "start_time",
            "row_id",
            "duration_min",
            "load",
            "hr_mean",
        )
        sessions = merge_fragments(
            as_fragments(deduped), settings.stitch.max_gap_min, ordering
        )
        fragments = sessions.selectExpr(
            "athlete_id",
            "sport",
            "inline(arrays_zip(parts.copy_group, parts.row_id)) AS (copy_group, kept_row_id)",
            "row_id AS session_row_id",
            "start_time AS session_start",
            "load AS session_load",
        )
        session_fields = ["session_row_id", "session_start", "session_load"]
        role = (
            F.when(F.col("row_id") != F.col("kept_row_id"), "copy")
            .when(F.col("row_id") == F.col("session_row_id"), "head")
            .otherwise("piece")
        )
        return labelled.join(fragments, DUPLICATE_GROUP_KEY).select(
            "row_id",
            "athlete_id",
            "load",
            "kept_row_id",
            *session_fields,
            role.alias("row_role"),
        )

    return apply_per_athlete(
        activities.select("row_id", *SESSION_COLUMNS), build_lineage
    )


def overlapping_sessions(workouts: DataFrame) -> DataFrame:
    """Return workouts that start before an earlier workout by the same athlete has ended.

    Each is reported once, against the earlier workout with the latest end time. A running maximum
    finds that workout, which avoids a self-join.
    """
    seconds = F.col("duration_min") * 60
    start_us = F.unix_micros("start_time")
    capped_seconds = F.round(F.least(seconds, F.lit(_MAX_COUNTED_SECONDS))).cast(
        "decimal(31, 0)"
    )
    intervals = workouts.where(F.col("duration_min") > 0).select(
        "athlete_id",
        "workout_id",
        "start_time",
        "sport",
        F.when(seconds > _MAX_COUNTED_SECONDS, F.col("duration_min")).alias(
            "beyond_counting"
        ),
        (start_us + capped_seconds * SECOND_US).alias("end"),
    )

    def find_overlaps(df: DataFrame, ordering: Ordering) -> DataFrame:
        end_key = F.struct(
            "beyond_counting", "end", F.bitwise_not("workout_id"), "workout_id", "sport"
        )
        timeline = ordering.of(df, ["athlete_id"], ["start_time", "workout_id"])
        return timeline.scan(other=max_before(end_key)).rows.where(
            start_us < F.col("other.end")
        )

    minutes = F.col("beyond_counting"), F.col("other.beyond_counting")
    overlap = F.when(
        minutes[0].isNotNull() & minutes[1].isNotNull(), F.least(*minutes) * 60
    )
    overlap = overlap.otherwise(
        (F.least("end", "other.end") - start_us).cast("double") / SECOND_US
    )
    return apply_per_athlete(intervals, find_overlaps).select(
        "workout_id",
        "athlete_id",
        "start_time",
        F.col("other.workout_id").alias("other_workout_id"),
        overlap.alias("overlap_s"),
        (F.col("sport") == F.col("other.sport")).alias("same_sport"),
    )


def odd_sessions(workouts: DataFrame) -> DataFrame:
    """Return workouts whose load per minute is an outlier for that athlete and sport.

    ``usual`` is the exact median, and ``spread`` is the exact median absolute deviation (MAD).
    """
    rates = workouts.where((F.col("duration_min") > 0) & (F.col("load") > 0)).select(
        "workout_id",
        "athlete_id",
        "sport",
        F.try_divide("load", "duration_min").alias("load_per_min"),
    )
    non_skewed, skewed = split_skewed_accounts(rates)
    rates_with_stats = _with_robust_stats(non_skewed)
    if skewed is not None:
        rates_with_stats = rates_with_stats.unionByName(
            _with_robust_stats_skewed(skewed)
        )
    score = _MAD_TO_SIGMA * z_score("load_per_min", "usual", "spread")
    return (
        rates_with_stats.where(F.col("sessions") >= MIN_BASELINE_SESSIONS)
        .select(*rates.columns, "usual", "spread", score.alias("score"))
        .where(exceeds(F.abs("score"), OUTLIER_SCORE_THRESHOLD))
    )


def _with_robust_stats(rates: DataFrame) -> DataFrame:
    window = Window.partitionBy("athlete_id", "sport")
    with_median = rates.withColumns(
        {
            "sessions": F.count("*").over(window),
            "usual": F.median("load_per_min").over(window),
        }
    )
    abs_deviation = F.abs(F.col("load_per_min") - F.col("usual"))
    return with_median.withColumn("spread", F.median(abs_deviation).over(window))


def _with_robust_stats_skewed(rates: DataFrame) -> DataFrame:
    """Like ``_with_robust_stats``, but avoids windows, which put a skewed account in one task."""
    group_keys = ["athlete_id", "sport"]
    medians = exact_medians(
        rates, group_keys, "load_per_min", "usual", sessions=F.count("*")
    )
    with_median = rates.join(broadcast_if_small(medians), group_keys)
    deviations = with_median.withColumn(
        "distance", F.abs(F.col("load_per_min") - F.col("usual"))
    )
    median_deviations = exact_medians(deviations, group_keys, "distance", "spread")
    return with_median.join(broadcast_if_small(median_deviations), group_keys)
