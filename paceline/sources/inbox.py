"""The inbox: a landing directory of uploaded CSV exports, identified by content fingerprint.

A file named ``<number>__<URL-encoded name>`` uses that number as its ``file_id``, which defines
the arrival order. Names too long for the file system are split into nested path segments, with
each continuation prefixed by ``~``. Other files are ordered by modification time.

Listing runs on the executors, so the file list is never collected to the driver. Each new file is
streamed once to compute its SHA-256 hash and per-block line counts. The blocks of a large file are
then parsed in parallel, with record numbers offset by the record count of the preceding blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.export_files import missing_columns
from paceline.session import checkpoint, get_shuffle_partitions
from paceline.shipping import map_rows
from paceline.sources import task_files
from paceline.sources.filesystem import Folder

ID_SEPARATOR = "__"
NAME_CONTINUATION = "/~"
# Column that identifies a file by path, size and modification time, without opening it.
RECEIPT = "receipt"
LISTING_SCHEMA = "uri string, size_bytes long, modified_ms long"
BLOCK_BYTES = 2**20

_NUMBERED_NAME_PATTERN = rf"/(-?\d+){ID_SEPARATOR}([^/]*(?:{NAME_CONTINUATION}[^/]*)*)$"
_IDS_PER_MILLISECOND = 2**20
_INSPECTED_SCHEMA = (
    f"file_id long, file_name string, {RECEIPT} string, uri string, fingerprint string, "
    "size_bytes long, records long, content binary, header binary, "
    "later_blocks array<struct<start: long, length: long, checksum: long, records_before: long>>"
)


def list_inbox(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list files in ``paths``, including empty ones, in ``with_receipts`` format."""

    def list_files(entry: dict[str, Any]) -> Iterator[dict[str, Any]]:
        return (
            task_files.walk(entry["uri"])
            if entry["size_bytes"] is None
            else iter([entry])
        )

    uris = F.lit([Folder(spark, path).uri() for path in paths])
    roots_df = spark.range(0, 1, numPartitions=1).select(F.explode(uris).alias("uri"))
    top_level_df = map_rows(
        roots_df, lambda row: task_files.entries(row["uri"]), LISTING_SCHEMA
    )
    return with_receipts(
        map_rows(
            top_level_df.repartition(_get_default_parallelism(spark), "uri"),
            list_files,
            LISTING_SCHEMA,
        )
    )


def with_receipts(listing_df: DataFrame) -> DataFrame:
    """Map ``LISTING_SCHEMA`` rows to ``file_id``, ``file_name``, ``receipt`` and ``uri``."""
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    explicit_id = F.regexp_extract(path, _NUMBERED_NAME_PATTERN, 1).try_cast("long")
    encoded_name = F.replace(
        F.regexp_extract(path, _NUMBERED_NAME_PATTERN, 2), F.lit(NAME_CONTINUATION)
    )
    decoded_name = F.when(explicit_id.isNotNull(), F.try_url_decode(encoded_name))
    tiebreaker = F.pmod(F.xxhash64("uri"), F.lit(_IDS_PER_MILLISECOND))
    mtime_id = F.col("modified_ms") * _IDS_PER_MILLISECOND + tiebreaker
    return listing_df.select(
        F.coalesce(explicit_id, mtime_id).alias("file_id"),
        F.coalesce(decoded_name, F.substring_index(path, "/", -1)).alias("file_name"),
        F.concat_ws(" ", "size_bytes", "modified_ms", "uri").alias(RECEIPT),
        "uri",
    )


def inspect_files(listing_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read listed files, adding the ``with_file_metadata`` columns and those ``read_blocks`` needs.

    Files deleted since the listing are skipped.
    """

    def inspect_file(file: dict[str, Any]) -> Iterator[dict[str, Any]]:
        try:
            yield file | task_files.inspect_csv_file(file["uri"], block_bytes)
        except FileNotFoundError:
            return

    files_df = map_rows(
        listing_df.repartition(
            _get_default_parallelism(listing_df.sparkSession), "uri"
        ),
        inspect_file,
        _INSPECTED_SCHEMA,
    )
    files_df = files_df.withColumn("csv_text", F.col("content").cast("string")).drop(
        "content"
    )
    return files_df.withColumn("missing_columns", missing_columns())


def read_blocks(inspected_df: DataFrame) -> DataFrame:
    """Return one row per CSV block for ``parse_file_records``. A small file is a single block.

    Each row has ``file_id``, ``file_name``, ``csv_text`` and ``records_before``, the block's
    record offset within its file.
    """

    def read_block_content(block: dict[str, Any]) -> Iterator[dict[str, Any]]:
        read_args = (
            block[name] for name in ("uri", "header", "start", "length", "checksum")
        )
        yield block | {"content": task_files.read_block(*read_args)}

    first_blocks_df = inspected_df.selectExpr(
        "file_id", "file_name", "csv_text", "0L AS records_before"
    )
    if "later_blocks" not in inspected_df.columns:
        return first_blocks_df
    later_blocks_df = inspected_df.select(
        "file_id", "file_name", "uri", "header", F.inline("later_blocks")
    )
    repartitioned_df = later_blocks_df.repartition(
        get_shuffle_partitions(later_blocks_df.sparkSession), "uri", "start"
    )
    file_columns_ddl = later_blocks_df.select("file_id", "file_name").schema.toDDL()
    contents_df = map_rows(
        repartitioned_df,
        read_block_content,
        f"{file_columns_ddl}, content binary, records_before long",
    )
    return first_blocks_df.union(
        contents_df.withColumn("content", F.col("content").cast("string"))
    )


def read_inbox(
    spark: SparkSession, *paths: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read all files under ``paths`` as CSV blocks. See ``read_blocks``."""
    return read_blocks(
        checkpoint(inspect_files(list_inbox(spark, *paths), block_bytes))
    )


def _get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism
