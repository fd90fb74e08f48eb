"""Table file maintenance: report disk usage, merge small files and find superseded files."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import run_concurrently
from paceline.store.tables import (
    SMALL_FILE_BYTES,
    Transaction,
    Snapshot,
    TableSet,
    parse_partition,
)

_FILE_BYTES = 128 * 2**20
_TABLE_FOLDER_PATTERN = r"/(\w+/version=\d+/part=\w+(?:/\w+=-?\d+)*)/[^/]+$"


@dataclass(frozen=True)
class DiskUsage:
    """File count, total size in bytes and small-file count."""

    files: int = 0
    bytes: int = 0
    small_files: int = 0

    def __add__(self, other: DiskUsage) -> DiskUsage:
        return DiskUsage(
            *(a + b for a, b in zip(vars(self).values(), vars(other).values()))
        )


def get_folder_usage(snapshot: Snapshot) -> dict[str, DiskUsage]:
    """Return disk usage per table folder, including folders this snapshot does not reference."""
    if not snapshot.tables:
        return {}
    reader = snapshot.spark.read.format("binaryFile").option("ignoreMissingFiles", True)
    files = reader.load(
        snapshot.folder.path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    is_small = F.col("length") < SMALL_FILE_BYTES // 2
    files_by_folder = files.groupBy(F.regexp_extract("path", _TABLE_FOLDER_PATTERN, 1))
    stats = files_by_folder.agg(
        F.count("*"), F.sum("length"), F.count_if(is_small)
    ).collect()
    return {folder: DiskUsage(*usage) for folder, *usage in stats if folder}


def get_table_usage(snapshot: Snapshot) -> dict[str, DiskUsage]:
    """Return disk usage per table, including superseded files."""
    totals = defaultdict(DiskUsage)
    for folder, usage in get_folder_usage(snapshot).items():
        totals[folder.partition("/")[0]] += usage
    return totals


def merge_small_files(txn: Transaction) -> None:
    """Rewrite only the partitions that contain more than one small file."""
    folder_usage = get_folder_usage(txn)

    def merge_table_files(name: str) -> None:
        table = txn.tables[name]
        partition_usage = defaultdict(DiskUsage)
        for folder in table.folders:
            partition_usage[parse_partition(folder)] += folder_usage.get(
                folder, DiskUsage()
            )
        if fragmented := {
            part for part, usage in partition_usage.items() if usage.small_files > 1
        }:
            df = txn.read(name, fragmented)
            if not table.partition_by:
                df = df.repartition(math.ceil(partition_usage[()].bytes / _FILE_BYTES))
            txn.swap(name, fragmented, df, *table.partition_by)

    run_concurrently(
        txn.spark, [partial(merge_table_files, name) for name in txn.tables]
    )


def find_superseded_athlete_files(tables: TableSet, athletes: DataFrame) -> DataFrame:
    """Return the ``path`` of each superseded file containing the athletes' rows, for cleanup.

    Output from aborted writes is unreadable, so those folders are listed regardless of content.
    """
    snapshot = tables.snapshot()
    unused_folders = tables.unused_folders()
    temp_folders = map(
        snapshot.folder.join, snapshot.folder.glob("*/version=*/part=*/_temporary")
    )
    aborted_folders = [
        path for path in temp_folders if path.rpartition("/")[0] in unused_folders
    ]
    path_col = F.explode(F.lit(aborted_folders).cast("array<string>"))
    paths = snapshot.spark.range(1).select(path_col.alias("path"))
    if not unused_folders:
        return paths
    df = snapshot.spark.read.schema("athlete_id string").parquet(
        *unused_folders, recursiveFileLookup=True
    )
    matched_rows = df.select("athlete_id", "_metadata.file_path").join(
        athletes, "athlete_id", "semi"
    )
    return paths.union(matched_rows.select("file_path").distinct())
