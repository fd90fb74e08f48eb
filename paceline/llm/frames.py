"""DataFrame helpers for materialising, filtering and sampling, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.scale.joins import broadcast_if_small
from paceline.session import get_unique_work_dir

_SAMPLE_HASH_RANGE = 2**40


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint a large DataFrame as Parquet in the shared work directory and read it back."""
    spark = df.sparkSession
    path = get_unique_work_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def text_key() -> Column:
    """Hash ``text`` to distinguish rows with a null or duplicate ``doc_id`` without the full text."""
    return F.xxhash64("text").alias("text_key")


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against ``excluded`` on ``doc_id`` (null-safe) and ``text_key``."""
    excluded_keys = broadcast_if_small(
        excluded.select("doc_id", "text_key").distinct()
    ).alias("dropped")
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("dropped.doc_id"))
    same_text = F.xxhash64("docs.text") == F.col("dropped.text_key")
    return docs.alias("docs").join(excluded_keys, same_id & same_text, "anti")


def lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is absent."""
    if not mapping:
        return F.lit(None)
    map_col = F.create_map(
        *(F.lit(part) for entry in mapping.items() for part in entry)
    )
    return F.try_element_at(map_col, key)


def balanced_sample(df: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, with an equal quota per non-null ``label_col`` value.

    Rows are selected by content hash, so the sample does not depend on partitioning.
    """
    labelled = df.where(F.col(label_col).isNotNull())
    label_key = F.col(label_col).cast("string")
    label_counts = dict(labelled.groupBy(label_key).count().take(max_rows + 1))
    if len(label_counts) > max_rows:
        raise ValueError(
            f"{label_col} has more values than the sample has rows ({max_rows})"
        )
    quota = max_rows // max(len(label_counts), 1)
    # Prefilter each label to about twice its quota to bound the input to the window function.
    thresholds = {
        label: _SAMPLE_HASH_RANGE * (2 * quota + 20) / count
        for label, count in label_counts.items()
    }
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_SAMPLE_HASH_RANGE))
    rank = F.row_number().over(Window.partitionBy(label_col).orderBy(row_hash))
    candidates = labelled.where(row_hash < lookup(thresholds, label_key)).distinct()
    return (
        candidates.withColumn("_place", rank)
        .where(F.col("_place") <= quota)
        .drop("_place")
    )
