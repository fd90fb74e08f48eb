"""Join helpers for size-aware broadcasting and skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import checkpoint, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` and add a broadcast hint if its measured size is within the limit."""
    checkpointed_df = checkpoint(frame)
    (size_bytes,) = checkpointed_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        F.broadcast(checkpointed_df) if fits_broadcast(size_bytes) else checkpointed_df
    )


def fits_broadcast(size_bytes: int | None) -> bool:
    """Return whether a join input of ``size_bytes`` is small enough to broadcast."""
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def salted_lookup_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join a lookup table with one row per ``key``, salting to spread each key over tasks."""
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(num_salts))
    )
    salted_lookup_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(salted_lookup_df, [key, "_salt"], "left").drop("_salt")


def prepare_for_skew_join(aggregated_df: DataFrame, key: str) -> DataFrame:
    """Make a DataFrame aggregated by ``key`` eligible for Spark's skew join optimization.

    Spark splits a skewed join only when both sides come directly from a shuffle. Wrapping the key
    in a no-op expression hides the existing partitioning and forces a shuffle of one row per key.
    """
    return aggregated_df.withColumn(key, F.greatest(key, key))
