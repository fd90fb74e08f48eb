"""The coach's grid of every athlete's readiness on the club's most recent dates."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.operators.fitness import READINESS_DAYS, fitness_curves, with_readiness
from paceline.settings import DEFAULTS, Settings

GRID_DAYS = 21


def readiness_grid(
    sessions: DataFrame, settings: Settings = DEFAULTS, days: int = GRID_DAYS
) -> DataFrame:
    """Pivot readiness to one row per athlete and one column per date, oldest first, keeping nulls.

    Pivoting on date keeps the number of columns independent of the club's size.
    """
    dates = _latest_dates(sessions, days)
    if not dates:
        return sessions.select("athlete_id")
    # Older days do not affect the grid. Keep each athlete's first day (null tsb) so they get a row.
    is_required = (F.col("date") > F.date_sub(F.lit(dates[0]), READINESS_DAYS)) | F.col(
        "tsb"
    ).isNull()
    scores = with_readiness(fitness_curves(sessions, settings).where(is_required))
    return scores.groupBy("athlete_id").pivot("date", dates).max("readiness")


def unpivot_grid(grid: DataFrame) -> DataFrame:
    """Unpivot a readiness grid to one row per cell; ``date_no`` is the 1-based date index."""
    dates = [name for name in grid.columns if name != "athlete_id"]
    scores = F.array(*dates).cast("array<double>")
    cells = grid.select(
        "athlete_id", F.posexplode(scores).alias("position", "readiness")
    )
    return cells.select(
        F.get(F.lit(dates).cast("array<date>"), "position").alias("date"),
        "athlete_id",
        (F.col("position") + 1).alias("date_no"),
        "readiness",
    )


def _latest_dates(sessions: DataFrame, days: int) -> list[datetime.date]:
    """Return the latest ``days`` dates across all athletes' timelines, oldest first.

    Only the last ``days`` dates of each timeline can qualify, so no others are generated.
    """
    date_ranges = sessions.groupBy("athlete_id").agg(
        to_utc_date(F.min("start_time")).alias("first_date"),
        to_utc_date(F.max("start_time")).alias("last_date"),
    )
    candidate_dates = F.sequence(
        F.greatest("first_date", F.date_sub("last_date", days - 1)), "last_date"
    )
    dates = date_ranges.select(F.explode(candidate_dates).alias("date")).distinct()
    return sorted(row.date for row in dates.orderBy(F.desc("date")).take(days))
