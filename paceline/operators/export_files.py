"""Parses CSV export files supplied as rows of ``file_id``, ``file_name`` and ``csv_text``.

Every file has its own header, so columns are resolved by name for each file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.parsing import BYTE_ORDER_MARK, split_csv_line, null_if_empty
from paceline.operators.loading import load_activities
from paceline.scale.steps import evaluate_once
from paceline.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS
from paceline.settings import DEFAULTS, Settings

_LINE_END = r"\r?\n"
_FIRST_LINE = rf"^{BYTE_ORDER_MARK}?+(?:{_LINE_END})*+([^\n]*?)(?:{_LINE_END}|\z)"


def with_file_metadata(files: DataFrame) -> DataFrame:
    """Add ``fingerprint``, ``size_bytes``, ``missing_columns`` and the number of ``records``.

    The fingerprint is the SHA-256 of the raw content and does not depend on the file name.
    """
    return files.withColumns(
        {
            "fingerprint": F.sha2("csv_text", 256),
            "size_bytes": F.octet_length("csv_text").cast("long"),
            "missing_columns": missing_columns(),
            "records": F.greatest(F.size(_split_lines()) - 1, F.lit(0)).cast("long"),
        }
    )


def invalid_files(files: DataFrame) -> DataFrame:
    """Return the files whose header lacks required columns, with the missing column names."""
    checked = files.select(
        "file_id", "file_name", missing_columns().alias("missing_columns")
    )
    return checked.where(F.size("missing_columns") > 0).distinct()


def parse_file_records(files: DataFrame) -> DataFrame:
    """Parse valid files into records of untrimmed strings with a 1-based ``record_no``.

    Empty fields and missing optional columns are null. Unknown columns are ignored. ``csv_text``
    may be a block of a larger file, including its header, with ``records_before`` as the offset.
    """
    if "records_before" not in files.columns:
        files = files.withColumn("records_before", F.lit(0))
    valid_files = files.withColumn("header", evaluate_once(_parse_header())).where(
        F.size(_missing_header_columns("header")) == 0
    )
    column_indices = F.transform(
        F.lit(list(EXPORT_COLUMNS)),
        lambda name: F.array_position("header", name).cast("int") - 1,
    )
    records = (
        valid_files.withColumn("places", column_indices)
        .select(
            "file_id",
            "records_before",
            "places",
            F.posexplode(_split_lines()).alias("at", "line"),
        )
        .where(F.col("at") > 0)
        .withColumn("fields", evaluate_once(split_csv_line(F.col("line"))))
    )
    return records.select(
        "file_id",
        F.expr("bigint(records_before) + at AS record_no"),
        *(
            null_if_empty(F.get("fields", F.col("places")[index])).alias(name)
            for index, name in enumerate(EXPORT_COLUMNS)
        ),
    )


def load_files(files: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Load typed activities from valid files, using the file ID and record number as ``row_id``."""
    records = parse_file_records(files).withColumn(
        "row_id", F.struct("file_id", "record_no")
    )
    return load_activities(records, settings)


def with_file_status(metadata: DataFrame) -> DataFrame:
    """Add ``first_file_id``, the first file with the same content, and ``status``.

    A file is ``rejected`` if it lacks a required column, ``applied`` if it is that first file, and
    a ``duplicate`` otherwise.
    """
    first_files = metadata.groupBy("fingerprint").agg(
        F.min("file_id").alias("first_file_id")
    )
    status = (
        F.when(F.size("missing_columns") > 0, "rejected")
        .when(F.col("file_id") == F.col("first_file_id"), "applied")
        .otherwise("duplicate")
    )
    return metadata.join(first_files, "fingerprint").withColumn("status", status)


def _split_lines() -> Column:
    """Split ``csv_text`` into non-empty lines. A one-character delimiter avoids regex matching."""
    text = F.regexp_replace("csv_text", f"^{BYTE_ORDER_MARK}", "")
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def _parse_header() -> Column:
    return split_csv_line(F.regexp_extract("csv_text", _FIRST_LINE, 1))


def missing_columns() -> Column:
    """Return the required columns missing from the ``csv_text`` header."""
    return _missing_header_columns(_parse_header())


def _missing_header_columns(header: Column | str) -> Column:
    return F.array_except(F.lit(list(REQUIRED_COLUMNS)), header)
