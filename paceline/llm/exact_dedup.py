"""Sort-based exact deduplication.

The normalised bytes are range-partitioned on sampled boundaries. Spark's external sort makes equal
texts adjacent, and each row is compared in full with the previous one. A large duplicate group may
span several ranges; the first rows of its runs are then compared in a small second pass. Texts are
shuffled once, and equality never relies on a hash.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paceline.llm.ranges import RangePartitioner
from paceline.session import checkpoint, get_shuffle_partitions

# Length of the text prefix in a range boundary. Texts with the same prefix are ordered by digest.
_SPLITTER_BYTES = 32
_RANGE_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 256


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per input row.

    Rows are grouped by normalised text, and ``keep`` selects the smallest or largest id in each
    group. Null text is treated as empty. Exactly one row per group is marked ``kept``, even among
    identical rows; a null id is kept only if every id in the group is null. Texts of any length are
    compared in full. Empty input gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last
    content = normalise(F.coalesce("text", F.lit(""))).cast("binary")
    key = _range_key(content, F.sha2(content, 256))
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_OVERHEAD_BYTES
    partitioner = RangePartitioner.sample_by_size(
        docs, key, row_bytes, _RANGE_BYTES, n_partitions
    )
    keyed = (
        docs.select("doc_id", content.alias("content"))
        .withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("key", _range_key(F.col("content"), F.col("text_sha256")))
    )
    runs = checkpoint(
        _find_duplicate_runs(partitioner.partition(keyed, "key"), partitioner, id_order)
    )
    merged = runs.join(
        F.broadcast(_merge_boundary_runs(runs, id_order)), ["range", "run"], "left"
    )
    return merged.select(
        "doc_id",
        F.coalesce("whole.keep_id", "keep_id").alias("keep_id"),
        F.coalesce("whole.size", "size").alias("group_size"),
        (F.col("opens") & F.coalesce("whole.leads", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _range_key(content: Column, digest: Column) -> Column:
    """Build a short partition key ordered by byte prefix. Equal texts differ only after the slash."""
    prefix = F.hex(F.substring(content, 1, _SPLITTER_BYTES))
    return F.concat(prefix, F.lit(" "), digest, F.lit("/"), F.hex(F.xxhash64("doc_id")))


def _find_duplicate_runs(
    df: DataFrame, partitioner: RangePartitioner, id_order: Callable[[str], Column]
) -> DataFrame:
    """Assign each row to a run of consecutive equal texts within its range.

    Text is retained, as ``cut_content``, only on the first row of a run that may cross a boundary.
    """
    content_window = Window.partitionBy("range").orderBy("content", id_order("doc_id"))
    ranked = df.withColumns(
        {
            "place": F.row_number().over(content_window),
            "opens": ~F.lag("content")
            .over(content_window)
            .eqNullSafe(F.col("content")),
        }
    )
    boundaries = (
        partitioner.splitter(F.col("range") - 1),
        partitioner.splitter(F.col("range")),
    )
    on_boundary = F.substring_index("key", "/", 1).isin(
        *(F.substring_index(boundary, "/", 1) for boundary in boundaries)
    )
    annotated = ranked.withColumn(
        "cut_content", F.when(F.col("opens") & on_boundary, F.col("content"))
    )
    start_marker = F.when(F.col("opens"), F.struct("place", "doc_id"))
    run_start = F.last(start_marker, ignorenulls=True).over(
        Window.partitionBy("range").orderBy("place")
    )
    return (
        annotated.drop("content", "key")
        .withColumns({"run": run_start["place"], "keep_id": run_start["doc_id"]})
        .withColumn("size", F.count("*").over(Window.partitionBy("range", "run")))
    )


def _merge_boundary_runs(
    runs: DataFrame, id_order: Callable[[str], Column]
) -> DataFrame:
    """Merge boundary runs (at most two per range) into complete duplicate groups, as ``whole``."""
    group_window = Window.partitionBy("cut_content").orderBy(
        id_order("keep_id"), "range"
    )
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_group = F.struct(
        F.first("keep_id").over(unbounded_window).alias("keep_id"),
        F.sum("size").over(unbounded_window).alias("size"),
        (F.row_number().over(group_window) == 1).alias("leads"),
    )
    return runs.where("cut_content IS NOT NULL").select(
        "range", "run", merged_group.alias("whole")
    )
