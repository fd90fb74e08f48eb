"""Reports on the export feed: data quality, late-arriving rows and shard distribution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import month_start, to_utc_date
from paceline.functions.parsing import null_if_empty, parse_enum, parse_number
from paceline.functions.shards import compute_shard_id
from paceline.operators.loading import (
    has_athlete,
    has_readable_start,
    load_activities,
    with_optional_columns,
)
from paceline.scale.ordered import max_before
from paceline.scale.ranking import apply_global_window
from paceline.schema import NUMBER_COLUMNS
from paceline.settings import DEFAULTS, Settings


def quality_profile(exports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count rejected rows, invalid numbers and unknown sports by source and month received."""
    flagged = with_optional_columns(exports).withColumns(
        {
            f"has_{name}": parse_number(F.col(name)).isNotNull()
            for name in NUMBER_COLUMNS
        }
    )
    invalid_number_count = sum(
        (null_if_empty(name).isNotNull() & ~F.col(f"has_{name}")).cast("int")
        for name in NUMBER_COLUMNS
    )
    return flagged.groupBy(
        F.coalesce(null_if_empty("source"), F.lit("(none)")).alias("source"),
        month_start(to_utc_date("received_at")).alias("month_start"),
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(~(has_athlete() & has_readable_start())).alias("rejected_rows"),
        F.sum(invalid_number_count).alias("bad_numbers"),
        F.count_if(parse_enum(F.col("sport"), settings.sports).isNull()).alias(
            "unknown_sports"
        ),
        F.count_if("has_hr_mean").alias("with_hr"),
        F.count_if("has_ftp").alias("with_ftp"),
        F.count_if("has_lthr").alias("with_lthr"),
    )


def watermarks(exports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return each delivery's watermark (the latest start time so far) and count of late rows.

    The watermark is informational only: no job uses it to drop rows.
    """
    activities = load_activities(exports, settings, keep=("received_at",))
    received_counts = exports.groupBy("received_at").agg(
        F.count("*").alias("received_rows")
    )
    loaded_stats = activities.groupBy("received_at").agg(
        F.count("*").alias("loaded_rows"),
        F.count_distinct("athlete_id").alias("touched_athletes"),
        F.min("start_time").alias("oldest_start"),
        F.max("start_time").alias("newest_start"),
    )
    deliveries = apply_global_window(
        received_counts.join(loaded_stats, "received_at", "left"),
        ["received_at"],
        previous_mark=max_before(F.col("newest_start")),
    )
    late_counts = (
        activities.groupBy("received_at", "start_time")
        .count()
        .join(deliveries.select("received_at", "previous_mark"), "received_at")
        .where(F.col("start_time") <= F.col("previous_mark"))
        .groupBy("received_at")
        .agg(F.sum("count").alias("late_rows"))
    )
    return deliveries.join(late_counts, "received_at", "left").select(
        "received_at",
        "received_rows",
        F.zeroifnull("loaded_rows").alias("loaded_rows"),
        F.greatest("previous_mark", "newest_start").alias("watermark"),
        F.zeroifnull("late_rows").alias("late_rows"),
        F.zeroifnull("touched_athletes").alias("touched_athletes"),
        "oldest_start",
    )


def shard_assignment(exports: DataFrame, shard_counts: Sequence[int]) -> DataFrame:
    """Return each athlete's row count and their shard ID for each of ``shard_counts``."""
    athlete_counts = exports.where(has_athlete()).groupBy("athlete_id").count()
    return athlete_counts.select(
        "athlete_id",
        *(
            compute_shard_id("athlete_id", count).alias(f"shard_{count}")
            for count in shard_counts
        ),
        F.col("count").alias("row_count"),
    )
