"""Exact ranks over groups that may be as large as the whole table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.scale.crowding import get_skew_threshold
from paceline.scale.ordered import WindowAggregate, SlicedRows, group_total, running_sum


def apply_global_window(
    df: DataFrame, order: Sequence[Column | str], **aggregates: WindowAggregate
) -> DataFrame:
    """Apply window aggregates over all rows in ascending order, avoiding a single partition."""
    keyed_df = df.withColumns({"_table": F.lit(0), "_order": F.struct(*order)})
    return (
        SlicedRows.of(keyed_df, ["_table"], ["_order"])
        .scan(**aggregates)
        .rows.drop("_table", "_order")
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], max_rows: int | None = None
) -> DataFrame:
    """Add ``place``, the 1-based row number by ``order``, which must have no ties.

    Uses a single partition if the row count's upper bound, ``max_rows``, is within the skew
    threshold.
    """
    if max_rows is not None and max_rows <= get_skew_threshold(df.sparkSession):
        row_number = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order))
        return df.withColumn("place", row_number.cast("long"))
    return apply_global_window(df, order, place=running_sum(F.lit(1)))


def with_cumulative_count(df: DataFrame, group_key: Column, value: Column) -> DataFrame:
    """Add ``group_size`` and ``at_or_below``, the group's count of values <= the current value.

    Values are counted before sorting, so any number of ties collapses to one row.
    """
    keyed_df = df.withColumns({"_group": group_key, "_value": value})
    value_counts_df = keyed_df.groupBy("_group", "_value").count()
    cumulative_df = (
        SlicedRows.of(value_counts_df, ["_group"], ["_value"])
        .scan(
            at_or_below=running_sum(F.col("count")),
            group_size=group_total(F.col("count")),
        )
        .rows.drop("count")
    )
    return keyed_df.join(cumulative_df, ["_group", "_value"]).drop("_group", "_value")
