"""Reader for the CSV and JSON store written by a legacy single-machine tool.

The store directory contains ``raw.csv`` (all raw rows, with UTC timestamps), ``manifest.json``
(the watermark and raw row count) and ``applied.json`` (an object keyed by the fingerprints of
applied files). Daily summaries of compacted history are regular rows with source ``compacted``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.export_files import parse_file_records
from paceline.operators.loading import load_or_reject
from paceline.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS, require_columns
from paceline.session import checkpoint
from paceline.settings import Settings
from paceline.sources.filesystem import Folder
from paceline.sources.inbox import inspect_files, list_inbox, read_blocks

RAW_FILE = "raw.csv"
MANIFEST_FILE = "manifest.json"
LEDGER_FILE = "applied.json"
SCHEMA_VERSION = 3


@dataclass(frozen=True)
class CsvStore:
    """A legacy store's rows, applied file fingerprints and watermark.

    ``rows`` is the output of ``load_or_reject`` with a ``record_no`` column.
    """

    rows: DataFrame
    fingerprints: DataFrame
    watermark_us: int | None


def read_csv_store(spark: SparkSession, path: str, settings: Settings) -> CsvStore:
    """Read the store at ``path`` without modifying it. A store with no manifest is empty.

    Raises ``ValueError`` if the schema version is newer than supported, or if there are fewer
    rows than the manifest reports.
    """
    folder = Folder(spark, path)
    empty_df = spark.range(0)
    has_manifest = folder.exists(MANIFEST_FILE)
    manifest = json.loads(folder.read_text(MANIFEST_FILE)) if has_manifest else {}
    if manifest.get("schema_version", SCHEMA_VERSION) > SCHEMA_VERSION:
        raise ValueError(f"{path} has schema version {manifest['schema_version']}")

    records_df = empty_df.selectExpr(
        "id AS record_no", *(f"'' AS {name}" for name in EXPORT_COLUMNS)
    )
    if has_manifest and (folder.exists(RAW_FILE) or manifest.get("n_raw")):
        records_df = _read_raw_records(
            spark, folder.join(RAW_FILE), manifest.get("n_raw", 0)
        )
    fingerprints_df = empty_df.selectExpr("'' AS fingerprint")
    if has_manifest and folder.exists(LEDGER_FILE):
        ledger_df = spark.read.text(folder.join(LEDGER_FILE), wholetext=True)
        fingerprints_df = ledger_df.select(
            F.explode(F.json_object_keys("value")).alias("fingerprint")
        )
    return CsvStore(
        _parse_records(records_df, settings),
        fingerprints_df,
        _parse_epoch_micros(manifest.get("watermark")),
    )


def _read_raw_records(spark: SparkSession, path: str, expected_count: int) -> DataFrame:
    file_df = checkpoint(inspect_files(list_inbox(spark, path)))
    record_count, missing_columns = file_df.select("records", "missing_columns").first()
    if record_count < expected_count:
        raise ValueError(
            f"{path} has {record_count} rows, but its manifest counts {expected_count}"
        )
    if record_count:
        require_columns(
            set(REQUIRED_COLUMNS) - set(missing_columns), REQUIRED_COLUMNS, path
        )
    return parse_file_records(read_blocks(file_df))


def _parse_records(records_df: DataFrame, settings: Settings) -> DataFrame:
    """Parse records, masking ``source`` so the loader does not treat watch times as local."""
    masked_df = records_df.withColumns(
        {"saved_source": F.col("source"), "source": F.lit("")}
    )
    loaded_df = load_or_reject(masked_df, settings, keep=("record_no", "saved_source"))
    source = F.col("saved_source")
    return loaded_df.withColumns(
        {"source": source, "text": F.col("text").withField("source", source)}
    )


def _parse_epoch_micros(text: str | None) -> int | None:
    if not text:
        return None
    timestamp = datetime.fromisoformat(text)
    since_epoch = timestamp.replace(tzinfo=timestamp.tzinfo or UTC) - datetime(
        1970, 1, 1, tzinfo=UTC
    )
    return since_epoch // timedelta(microseconds=1)
