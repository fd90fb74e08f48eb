"""Bulk CSV readers. Large files are split across tasks, and schemas are never inferred."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.parsing import BYTE_ORDER_MARK, split_csv_line, parse_number
from paceline.scale.joins import broadcast_if_small
from paceline.schema import (
    EXPORT_COLUMNS,
    PLAN_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)
from paceline.session import checkpoint
from paceline.shipping import map_rows
from paceline.sources import task_files
from paceline.sources.filesystem import Folder, normalize_uri

# RFC 4180 with a header: embedded quotes are doubled, and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def read_exports(
    spark: SparkSession, *paths: str, multiline: bool = False
) -> DataFrame:
    """Read activity exports from CSV files or directories as string columns.

    Raises ``MissingColumnsError`` if any file's header lacks a required column. A missing
    ``row_id`` defaults to a content hash, so results do not depend on row order in the files. Set
    ``multiline`` if quoted fields contain line breaks; this disables file splitting.
    """
    return _read_export_rows(spark, paths, multiline).drop("file_path")


def read_nightly_exports(
    spark: SparkSession,
    paths: Sequence[str],
    first_night: int = 1,
    *,
    multiline: bool = False,
) -> DataFrame:
    """Read one export file or flat directory per night in a single scan, adding ``night``."""
    uris = [Folder(spark, path).uri() for path in paths]
    night_numbers = range(first_night, first_night + len(paths))
    nights_df = spark.createDataFrame(
        pa.table({"given": uris, "night": pa.array(night_numbers)})
    )
    path = normalize_uri("file_path")
    path_or_parent = F.explode(F.array(path, F.regexp_replace(path, "/[^/]*$", "")))
    path_nights_df = F.broadcast(nights_df.select(normalize_uri("given"), "night"))
    files_df = (
        _files(spark, paths)
        .withColumn("given", path_or_parent)
        .join(path_nights_df, "given")
    )
    file_nights_df = broadcast_if_small(files_df.drop("given"))
    return (
        _read_export_rows(spark, paths, multiline)
        .join(file_nights_df, "file_path")
        .drop("file_path")
    )


def read_plan_lines(
    spark: SparkSession, *paths: str, multiline: bool = False
) -> DataFrame:
    """Read the coaches' plan files. ``week_start`` stays a string for the loader to validate."""
    plans_df = _read_by_header(spark, paths, PLAN_COLUMNS, PLAN_COLUMNS, multiline)
    return plans_df.drop("file_path").withColumn(
        "planned_load", parse_number(F.col("planned_load"))
    )


def _read_export_rows(
    spark: SparkSession, paths: Sequence[str], multiline: bool
) -> DataFrame:
    df = _read_by_header(
        spark, paths, ("row_id", *EXPORT_COLUMNS), REQUIRED_COLUMNS, multiline
    )
    content_hash = F.xxhash64(F.to_json(F.struct(*EXPORT_COLUMNS)))
    return df.withColumn(
        "row_id", F.coalesce(F.col("row_id").try_cast("long"), content_hash)
    )


def _read_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    required: Sequence[str],
    multiline: bool,
) -> DataFrame:
    """Read ``columns`` as strings in one scan, resolving them against each file's header."""
    headers_df = _read_headers(spark, paths)
    is_invalid = F.size(F.array_except(F.lit(list(required)), "header")) > 0
    min_header, max_header, max_columns, invalid_file = headers_df.agg(
        F.min("header"),
        F.max("header"),
        F.max(F.size("header")),
        F.min(F.when(is_invalid, F.struct("file_path", "header"))),
    ).first()
    if invalid_file is not None:
        require_columns(invalid_file.header, required, unquote(invalid_file.file_path))
    fields = [f"field_{index}" for index in range(max_columns or len(columns))]
    reader = spark.read.schema(", ".join(f"{name} string" for name in fields))
    df = reader.options(**CSV_DIALECT, multiLine=multiline).csv(list(paths))
    df = df.select(*fields, "_metadata.file_path")
    if min_header == max_header:
        df = df.withColumn("header", F.lit(min_header or list(columns)))
    else:
        df = df.join(broadcast_if_small(headers_df), "file_path")

    def resolve_column(name: str) -> Column:
        index = F.array_position("header", name).cast("int") - 1
        return F.get(F.array(*fields), index).alias(name)

    return df.select(*map(resolve_column, columns), "file_path")


def _read_headers(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return each file's path and the column names from its first non-empty line."""
    can_open_directly = all(
        task_files.can_open(Folder(spark, path).uri()) for path in paths
    )
    lines_df = (
        _read_first_lines(spark, paths)
        if can_open_directly
        else _scan_for_first_lines(spark, paths)
    )
    line = F.regexp_replace(F.col("line").cast("string"), f"^{BYTE_ORDER_MARK}", "")
    return lines_df.where("line IS NOT NULL").select(
        "file_path", split_csv_line(line).alias("header")
    )


def _files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return (
        spark.read.format("binaryFile").load(list(paths)).select("_metadata.file_path")
    )


def _read_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines_df = map_rows(
        _files(spark, paths),
        lambda file: [file | {"line": task_files.read_first_line(file["file_path"])}],
        "file_path string, line binary",
    )
    return checkpoint(lines_df)


def _scan_for_first_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Find each file's first non-empty line on file systems that only Spark can read.

    This requires a full scan because Spark's readers cannot stop early.
    """
    return (
        spark.read.text(list(paths))
        .where((F.col("_metadata.file_block_start") == 0) & (F.col("value") != ""))
        .select(
            "value",
            "_metadata.file_path",
            F.monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "position").alias("line"))
    )
