"""Exact medians of a few groups that are each too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.scale.joins import broadcast_if_small

# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 10_000


def exact_medians(
    df: DataFrame,
    group_keys: Sequence[str],
    value_column: str,
    output_column: str,
    **extra_aggs: Column,
) -> DataFrame:
    """Return one row per group with the exact median of ``value_column`` and any ``extra_aggs``.

    ``value_column`` must not contain nulls.

    The first pass uses approximate percentiles to find bounds guaranteed to contain the median.
    Clamping values to those bounds preserves the median and collapses out-of-range values before
    the shuffle, so the second pass sorts only the distinct values of about 0.1% of each group.
    """
    margin = 4 / _SKETCH_ACCURACY
    approx_bounds = F.percentile_approx(
        value_column, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    # Skip the bounds for small groups, where the margin can be less than one row.
    bounds = F.when(F.count("*") >= _SKETCH_ACCURACY, approx_bounds).alias("_bracket")
    agg_exprs = [aggregate.alias(column) for column, aggregate in extra_aggs.items()]
    group_stats_df = broadcast_if_small(df.groupBy(*group_keys).agg(bounds, *agg_exprs))

    clamped = F.least(
        F.greatest(value_column, F.get("_bracket", 0)), F.get("_bracket", 1)
    )
    with_bounds_df = df.join(
        group_stats_df.select(*group_keys, "_bracket"), list(group_keys)
    )
    histogram_df = with_bounds_df.groupBy(
        *group_keys, clamped.alias(value_column)
    ).count()

    group_window = Window.partitionBy(*group_keys)
    cumulative_df = histogram_df.withColumns(
        {
            "_through": F.sum("count").over(group_window.orderBy(value_column)),
            "_half": F.sum("count").over(group_window) / 2,
        }
    )
    lower_median = F.min(
        F.when(F.col("_through") >= F.col("_half"), F.col(value_column))
    )
    upper_median = F.min(
        F.when(F.col("_through") > F.col("_half"), F.col(value_column))
    )
    medians_df = cumulative_df.groupBy(*group_keys).agg(
        ((lower_median + upper_median) / 2).alias(output_column)
    )
    return medians_df.join(group_stats_df.drop("_bracket"), list(group_keys))
