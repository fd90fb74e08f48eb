"""Heart-rate zones, relative to the athlete's threshold heart rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.settings import Zones


def has_heart_rate() -> Column:
    """Check whether a session has both a mean and a threshold heart rate."""
    return F.col("hr_mean").isNotNull() & F.col("lthr").isNotNull()


def heart_rate_ratio() -> Column:
    """Return the ratio of mean to threshold heart rate, or null if the threshold is 0."""
    return F.try_divide("hr_mean", "lthr")


def zone_number(ratio: Column, edges: Sequence[float] | Column) -> Column:
    """Bin ``ratio`` into a 1-based zone number, returning null if it is out of range.

    ``edges`` are ascending bin edges, given as a sequence or an array column. Each zone includes
    its lower edge and excludes its upper edge.
    """
    if isinstance(edges, Column):
        bin_index = F.size(F.filter(edges, lambda edge: edge <= ratio))
        return F.when(bin_index.between(1, F.size(edges) - 1), bin_index)
    zone = F.when(ratio < edges[0], F.lit(None).cast("int"))
    for number, upper_edge in enumerate(edges[1:], start=1):
        zone = zone.when(ratio < upper_edge, number)
    return zone


def zone_columns(zones: Zones) -> list[str]:
    """Return the column names for minutes spent in each zone."""
    return [f"z{number}_min" for number in range(1, len(zones.labels) + 1)]
