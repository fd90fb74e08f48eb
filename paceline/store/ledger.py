"""The ledger of applied content, which ensures exactly-once ingestion, and related tables.

The ledger, receipts, rejected files and quarantine tables never expire and are queried on every
update. Each is therefore partitioned by a prefix of its key's hash, which bounds partition size and
lets lookups prune partitions. New entries are merged into a partition's single small folder, so the
file count scales with the number of entries rather than the number of nightly runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.operators.export_files import with_file_status, with_file_metadata
from paceline.session import checkpoint
from paceline.sources.inbox import RECEIPT
from paceline.store import layout
from paceline.store.tables import Transaction, Partitions, TableSet, collect_partitions

PREFIX = "prefix"
# Spark session config: the average entries per partition at which a table's partitions are split.
PREFIX_ROWS_KEY = "spark.paceline.prefixRows"
PREFIX_ROWS = 2**20

# Key columns of each table. The first is hashed to determine the partition.
_TABLE_KEYS = {
    layout.LEDGER: ["fingerprint"],
    layout.REJECTED_FILES: ["fingerprint", "file_id", "file_name"],
    layout.RECEIPTS: [RECEIPT],
    layout.QUARANTINE: ["row_id", "digest"],
}
_ENTRY_TYPES = {
    "fingerprint": "string",
    "file_id": "long",
    "file_name": "string",
    "records": "long",
}
_SPLIT_BITS = 2


@dataclass(frozen=True)
class LedgerTable:
    """A table partitioned by hash prefix, accessed within a transaction."""

    draft: Transaction
    name: str

    def near(self, df: DataFrame) -> DataFrame | None:
        """Read the partitions that the keys in ``df`` hash to; ``None`` if the table is missing."""
        if not self.draft.has(self.name):
            return None
        return self.draft.read(self.name, self._prefixes(df)).drop(PREFIX)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are not in the table."""
        entries = self.near(df)
        return (
            df if entries is None else df.join(entries, _TABLE_KEYS[self.name], "anti")
        )

    def add(self, entries: DataFrame) -> None:
        """Append entries and split the partitions if their average size reaches the limit."""
        self.draft.top_up(
            self.name, self._prefixes(entries), self._placed(entries), PREFIX
        )
        row_limit = int(self.draft.spark.conf.get(PREFIX_ROWS_KEY, str(PREFIX_ROWS)))
        if load_factor := self.draft.count(self.name) // (row_limit << self._bits):
            self.draft.facts[self._bits_fact] = (
                self._bits + load_factor.bit_length() - 1 + _SPLIT_BITS
            )
            self.draft.overwrite(
                self.name, self._placed(self.draft.read(self.name)), PREFIX
            )

    def amend(self, entries: DataFrame) -> None:
        """Upsert ``entries`` by key."""
        self.draft.upsert(
            self.name, self._placed(entries), _TABLE_KEYS[self.name], PREFIX
        )

    @property
    def _bits_fact(self) -> str:
        return f"{self.name}_prefix_bits"

    @property
    def _bits(self) -> int:
        return self.draft.facts.get(self._bits_fact, 0)

    def _placed(self, df: DataFrame) -> DataFrame:
        high_bits = F.shiftrightunsigned(F.xxhash64(_TABLE_KEYS[self.name][0]), 32)
        return df.withColumn(
            PREFIX, F.shiftright(high_bits, 32 - self._bits).cast("int")
        )

    def _prefixes(self, df: DataFrame) -> Partitions:
        return collect_partitions(self._placed(df), PREFIX) if self._bits else {0}


def validate_and_register_files(tables: TableSet, files: DataFrame) -> DataFrame:
    """Validate files, record newly applied content in the ledger and return each file's status."""
    file_statuses = with_file_status(
        checkpoint(with_file_metadata(files).drop("csv_text"))
    )

    def register_new_files(draft: Transaction) -> None:
        new_files = filter_unseen_files(
            draft, file_statuses.where(F.col("status") == "applied")
        )
        if not new_files.isEmpty():
            enter(draft, new_files)

    tables.change(register_new_files)
    return file_statuses


def filter_unseen_files(draft: Transaction, files: DataFrame) -> DataFrame:
    """Return the fingerprinted ``files`` not already applied, rejected or withdrawn."""
    unregistered_files = LedgerTable(draft, layout.LEDGER).unseen(files)
    return LedgerTable(draft, layout.REJECTED_FILES).unseen(unregistered_files)


def is_in_ledger(draft: Transaction, fingerprint: str) -> bool:
    """Return whether the ledger contains the fingerprint."""
    entries = LedgerTable(draft, layout.LEDGER).near(
        build_batch_entry(draft.spark, fingerprint, 0)
    )
    return (
        entries is not None
        and not entries.where(F.col("fingerprint") == fingerprint).isEmpty()
    )


def build_batch_entry(
    spark: SparkSession, fingerprint: str, record_count: int
) -> DataFrame:
    """Build the ledger entry for a batch that was not ingested from a file."""
    columns = F.lit(fingerprint).alias("fingerprint"), F.lit(record_count).alias(
        "records"
    )
    return spark.range(0, 1, numPartitions=1).select(*columns)


def enter(draft: Transaction, entries: DataFrame) -> None:
    """Record fingerprints in the ledger as applied, along with any available file metadata."""
    LedgerTable(draft, layout.LEDGER).add(
        _to_ledger_entries(entries, applied_at="now()")
    )


def mark_withdrawn(draft: Transaction, fingerprints: DataFrame) -> DataFrame | None:
    """Mark fingerprints as withdrawn, whether or not they were applied.

    Returns the newly withdrawn entries, or ``None`` if there are none.
    """
    ledger = LedgerTable(draft, layout.LEDGER)
    entries = _to_ledger_entries(ledger.unseen(fingerprints), applied_at="NULL")
    if (existing := ledger.near(fingerprints)) is not None:
        active = existing.where("withdrawn_at IS NULL").join(
            fingerprints, "fingerprint", "semi"
        )
        entries = entries.unionByName(active)
    entries, stats = draft.stage(
        entries.withColumn("withdrawn_at", F.now()), rows=F.count("*")
    )
    if not stats["rows"]:
        return None
    ledger.amend(entries)
    return entries


def _to_ledger_entries(files: DataFrame, applied_at: str) -> DataFrame:
    metadata_exprs = (
        f"CAST({name if name in files.columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in _ENTRY_TYPES.items()
    )
    timestamp_exprs = (
        f"timestamp({applied_at}) AS applied_at",
        "timestamp(NULL) AS withdrawn_at",
    )
    return files.selectExpr(*metadata_exprs, *timestamp_exprs)
