"""Distribute skewed accounts, such as one shared by all gym consoles, across multiple tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.scale.ordered import OrderedRows, SlicedRows
from paceline.scale.sizing import repartition_by_row_count
from paceline.session import checkpoint

# Spark session config: an account with more rows than this is split across several tasks. The
# default roughly matches Spark's target partition size.
SKEW_THRESHOLD_KEY = "spark.paceline.crowdedRows"
DEFAULT_SKEW_THRESHOLD = 400_000

# Use an IN filter on the scan for up to this many skewed accounts. Above that, use a join.
MAX_LISTED_ACCOUNTS = 1_000
_NUM_SALTS = 2**16

Ordering = type[OrderedRows]


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which an account is considered skewed."""
    return int(spark.conf.get(SKEW_THRESHOLD_KEY, str(DEFAULT_SKEW_THRESHOLD)))


def split_skewed_accounts(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of non-skewed accounts and of skewed accounts (``None`` if there are none).

    Runs one count by ``athlete_id``. Rows with a null ``athlete_id`` are dropped.
    """
    return _split_skewed_and_count(df)[:2]


def apply_per_athlete(
    df: DataFrame,
    transform: Callable[[DataFrame, Ordering], DataFrame],
    max_account_rows: int | None = None,
    total_rows: int = 0,
) -> DataFrame:
    """Apply ``transform``, which processes each athlete independently, with skew handling.

    Non-skewed accounts are shuffled once, and all windows and aggregates in ``transform`` reuse
    that partitioning. Skewed accounts run the same logic on slices. Callers can pass
    ``max_account_rows`` (the largest account's row count) and ``total_rows`` to skip the skew
    detection count when no account exceeds the threshold.
    """
    skip_skew_check = (
        max_account_rows is not None
        and max_account_rows <= get_skew_threshold(df.sparkSession)
    )
    non_skewed_df, skewed_df, non_skewed_count = (
        (df, None, total_rows) if skip_skew_check else _split_skewed_and_count(df)
    )
    result_df = transform(
        repartition_by_row_count(non_skewed_df, non_skewed_count, "athlete_id"),
        OrderedRows,
    )
    return (
        result_df
        if skewed_df is None
        else result_df.unionByName(transform(skewed_df, SlicedRows))
    )


def join_athlete_lookup(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join a lookup table with one row per athlete, salting the rows of skewed accounts."""
    non_skewed_df, skewed_df = split_skewed_accounts(df)
    joined_df = non_skewed_df.join(lookup_df, "athlete_id", "left")
    if skewed_df is None:
        return joined_df
    join_keys = ["athlete_id", "_salt"]
    salted_df = skewed_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys).distinct().join(lookup_df, "athlete_id")
    )
    return joined_df.unionByName(
        salted_df.join(salted_lookup_df, join_keys, "left").drop("_salt")
    )


def _split_skewed_and_count(df: DataFrame) -> tuple[DataFrame, DataFrame | None, int]:
    """Split as in ``split_skewed_accounts``, and also return the non-skewed row count.

    Non-skewed rows are counted together under a null ID.
    """
    df = df.where("athlete_id IS NOT NULL")
    skewed_id = F.when(
        F.col("count") > get_skew_threshold(df.sparkSession), F.col("athlete_id")
    )
    counts_df = (
        df.groupBy("athlete_id")
        .count()
        .groupBy(skewed_id.alias("athlete_id"))
        .sum("count")
    )
    skewed_counts = dict(
        counts_df.orderBy(F.asc_nulls_first("athlete_id")).take(MAX_LISTED_ACCOUNTS + 2)
    )
    non_skewed_count = skewed_counts.pop(None, 0)
    if not skewed_counts:
        return df, None, non_skewed_count
    if len(skewed_counts) > MAX_LISTED_ACCOUNTS:
        skewed_ids_df = checkpoint(counts_df.select("athlete_id").dropna())
        return (
            df.join(skewed_ids_df, "athlete_id", "anti"),
            df.join(skewed_ids_df, "athlete_id", "semi"),
            non_skewed_count,
        )
    is_skewed = F.col("athlete_id").isin(*skewed_counts)
    return df.where(~is_skewed), df.where(is_skewed), non_skewed_count
