"""Deduplicates rows that were submitted more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.schema import REQUIRED_COLUMNS, THRESHOLD_COLUMNS

# Maps each threshold to the column holding the ``row_id`` of the submission that supplied it.
THRESHOLD_ROW_ID_COLUMNS = {name: f"{name}_row_id" for name in THRESHOLD_COLUMNS}


def as_submissions(activities: DataFrame) -> DataFrame:
    """Add the tracking columns required by ``merge_repeats`` to loaded rows."""
    source_row_ids = {
        column: F.when(F.col(name).isNotNull(), F.col("row_id"))
        for name, column in THRESHOLD_ROW_ID_COLUMNS.items()
    }
    return activities.withColumns(
        {"submissions": F.lit(1).cast("long"), **source_row_ids}
    )


def merge_repeats(submissions: DataFrame) -> DataFrame:
    """Merge exact duplicates, keeping the first row and filling its null thresholds from the rest.

    The result has the same columns as the input and tracks the source row of each threshold, so
    merging incrementally, in any order, is equivalent to merging in one batch.
    """
    # Spark's sort is fastest when keys differ in their first eight bytes. IDs rarely do, so hash.
    merged = submissions.groupBy(F.xxhash64(*REQUIRED_COLUMNS), *REQUIRED_COLUMNS).agg(
        F.min("row_id").alias("row_id"),
        F.min_by("hr_mean", "row_id").alias("hr_mean"),
        F.sum("submissions").alias("submissions"),
        *(
            F.min_by(name, column).alias(name)
            for name, column in THRESHOLD_ROW_ID_COLUMNS.items()
        ),
        *(F.min(column).alias(column) for column in THRESHOLD_ROW_ID_COLUMNS.values()),
    )
    return merged.select(*submissions.columns)
