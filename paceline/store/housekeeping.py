"""Scheduling of compaction and retention across a season's nightly loads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPACTION_AGE_DAYS = 120


@dataclass(frozen=True)
class Housekeeping:
    """Schedule for running compaction and optional retention every ``every_nights`` nights."""

    every_nights: int = 30
    compact_age_days: int = COMPACTION_AGE_DAYS
    retention_days: int | None = None

    def __post_init__(self) -> None:
        if self.every_nights < 1:
            raise ValueError("housekeeping needs at least one night between two turns")

    def watermarks(
        self, df: DataFrame, nights: range, initial_watermark_us: int | None
    ) -> dict[int, int]:
        """Map each housekeeping night in ``nights`` to the latest start time loaded by then."""
        latest_start = F.unix_micros(F.max("start_time"))
        latest_by_interval = dict(
            df.groupBy(self._last_turn()).agg(latest_start).collect()
        )
        watermarks, watermark = {}, initial_watermark_us
        for night in (night for night in nights if night % self.every_nights == 0):
            watermark = max(
                {watermark, latest_by_interval.get(night - self.every_nights)} - {None},
                default=None,
            )
            if watermark is not None:
                watermarks[night] = watermark
        return watermarks

    def is_overdue(
        self, watermarks: Mapping[int, int], horizon_us: int | None
    ) -> Column:
        """Return whether a row predates the cutoff set by the last run before its ``night``."""
        if horizon_us is None or not watermarks:
            return F.lit(False)
        watermark_map = F.map_from_arrays(
            F.lit(list(watermarks)), F.lit(list(watermarks.values()))
        )
        cutoff = (
            F.try_element_at(watermark_map, self._last_turn().cast("int")) - horizon_us
        )
        return F.coalesce(F.unix_micros("start_time") < cutoff, F.lit(False))

    def _last_turn(self) -> Column:
        """Return the last housekeeping night before a row's ``night``, or 0 if there is none."""
        return F.col("night") - 1 - (F.col("night") - 1) % self.every_nights
