"""Calibrates watch load against the load reported by the preferred source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.operators.dedup import (
    DUPLICATE_GROUP_KEY,
    PREFERRED_SOURCES,
    dedup_sort_keys,
    label_duplicates,
)
from paceline.scale.crowding import Ordering, apply_per_athlete
from paceline.settings import DEFAULTS, Settings


def calibrate_source_load(
    activities: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression of preferred-source load on watch load for each sport.

    Only sessions that both sources exported with a positive load are used.
    """
    preferred, watch = PREFERRED_SOURCES

    def get_first_load(source: str) -> Column:
        is_eligible = (F.col("source") == source) & (F.col("load") > 0)
        return F.min_by(
            "load", F.when(is_eligible, F.struct(*dedup_sort_keys(), "row_id"))
        )

    def pair_source_loads(df: DataFrame, ordering: Ordering) -> DataFrame:
        groups = label_duplicates(
            df, settings.dedup.overlap_tolerance_s, ordering
        ).groupBy(*DUPLICATE_GROUP_KEY)
        return groups.agg(
            get_first_load(watch).alias("x"), get_first_load(preferred).alias("y")
        )

    def has_variance(column: str) -> Column:
        return F.min(column) < F.max(column)

    pairs = apply_per_athlete(activities, pair_source_loads).dropna(subset=["x", "y"])
    return pairs.groupBy("sport").agg(
        F.count("*").alias("pairs"),
        F.avg(F.col("x") - F.col("y")).alias("mean_gap"),
        F.when(has_variance("x"), F.regr_slope("y", "x")).alias("slope"),
        F.when(has_variance("x"), F.regr_intercept("y", "x")).alias("intercept"),
        F.when(has_variance("x") & has_variance("y"), F.regr_r2("y", "x")).alias("r2"),
    )
