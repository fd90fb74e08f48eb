"""Replays archived input, unchanged, into the directories that jobs watch.

Used to backfill a new store or stream from archived tables.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.session import get_shuffle_partitions
from paceline.sources.csv_files import CSV_DIALECT
from paceline.sources.filesystem import Folder
from paceline.sources.inbox import ID_SEPARATOR, NAME_CONTINUATION

# Longer names are split into nested path segments to stay within file system name limits.
_NAME_SEGMENT_LENGTH = 200


def split_into_batches(
    df: DataFrame, arrival_order: Column | str, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches by integer arrival order.

    Every row is in exactly one batch, and rows with the same arrival order share a batch.
    """
    arrival_order = (
        F.col(arrival_order) if isinstance(arrival_order, str) else arrival_order
    )
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = sorted(
        set(df.select(F.percentile_approx(arrival_order, quantiles)).first()[0] or [])
    )[:-1]
    if not bounds:
        return [df]
    range_filters = [
        (arrival_order > low) & (arrival_order <= high)
        for low, high in pairwise(bounds)
    ]
    return [
        df.where(condition)
        for condition in (
            arrival_order <= bounds[0],
            *range_filters,
            arrival_order > bounds[-1],
        )
    ]


def split_into_nightly_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into batches of whole UTC days by ``received_at``, oldest first."""
    return split_into_batches(df, F.unix_date(to_utc_date("received_at")), num_batches)


def write_inbox_files(files_df: DataFrame, folder: str) -> None:
    """Write each (``file_id``, ``file_name``, ``csv_text``) row as an inbox file, byte for byte.

    Spark's built-in writers would append a newline and change the fingerprint. Task retries are
    idempotent: they write the same bytes to the same paths.
    """
    uri = (
        folder if ":" in folder.partition("/")[0] else Path(folder).absolute().as_uri()
    )

    def write_partition(rows: Iterator[Row]) -> None:
        fs, root = FileSystem.from_uri(uri)
        for name, content in rows:
            if "/" in name:
                fs.create_dir(f"{root}/{name}".rpartition("/")[0])
            with fs.open_output_stream(f"{root}/{name}", compression=None) as stream:
                stream.write(content)

    fs, root = FileSystem.from_uri(uri)
    fs.create_dir(root)
    # URL encoding leaves "*" and "_" unescaped, but Spark's file listing treats them specially.
    encoded_name = F.expr(
        "replace(replace(url_encode(file_name), '*', '%2A'), '_', '%5F')"
    )
    segmented_name = F.regexp_replace(
        encoded_name, rf".{{{_NAME_SEGMENT_LENGTH}}}(?=.)", f"$0{NAME_CONTINUATION}"
    )
    name = F.concat_ws(ID_SEPARATOR, "file_id", segmented_name)
    files_df.select(name, F.col("csv_text").cast("binary")).foreachPartition(
        write_partition
    )


def write_nightly_exports(exports_df: DataFrame, folder: str) -> list[str]:
    """Write exports as CSV partitioned by ``received_at``; return partition paths, oldest first."""
    nightly_df = exports_df.withColumn("received", F.unix_micros("received_at")).drop(
        "received_at"
    )
    num_partitions = get_shuffle_partitions(exports_df.sparkSession)
    writer = nightly_df.repartitionByRange(
        num_partitions, "received", "row_id"
    ).write.partitionBy("received")
    writer.options(**CSV_DIALECT).csv(folder)
    output_dir = Folder(exports_df.sparkSession, folder)
    partition_dirs = sorted(
        output_dir.glob("received=*"), key=lambda name: int(name.partition("=")[2])
    )
    return list(map(output_dir.join, partition_dirs))
