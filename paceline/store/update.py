"""The steps of a store update: ingest batches as raw rows, then derive sessions and metrics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from enum import IntEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.operators.export_files import parse_file_records, with_file_status
from paceline.operators.loading import load_or_reject
from paceline.session import run_concurrently
from paceline.settings import Settings
from paceline.sources.inbox import RECEIPT, read_blocks
from paceline.store import layout, ledger, metrics, raw, sessions
from paceline.store.layout import PartitionSet
from paceline.store.ledger import LedgerTable
from paceline.store.tables import Transaction

# Rebucket once the row count requires this many times the current number of buckets.
_BUCKET_GROWTH_FACTOR = 4
_REJECTED_FILE_COLUMNS = (
    "fingerprint",
    "file_id",
    "file_name",
    "size_bytes",
    "missing_columns",
)


class ProcessingLevel(IntEnum):
    """How much a store derives from its raw rows. Each level includes the ones before it."""

    RAW = 1
    SESSIONS = 2
    METRICS = 3


@dataclass(frozen=True)
class Update:
    """Updates tables up to ``depth`` in transaction ``draft``, reporting progress to ``on_step``."""

    draft: Transaction
    settings: Settings
    depth: ProcessingLevel
    on_step: Callable[[str], None]

    def take_once(self, batch: raw.Batch, keep_duplicates: bool = False) -> None:
        """Ingest a batch and record it in the ledger, unless it is already recorded."""
        if not ledger.is_in_ledger(self.draft, batch.fingerprint):
            entry = ledger.build_batch_entry(
                self.draft.spark, batch.fingerprint, batch.size
            )
            ingest = partial(self.take, batch, keep_duplicates)
            self._together(ingest, partial(ledger.enter, self.draft, entry))

    def take_files(self, files: DataFrame) -> None:
        """Ingest the records of valid files whose content fingerprint has not been seen before."""
        txn = self.draft
        files, stats = txn.stage(files, files=F.count("*"))
        if not stats["files"] and txn.has(layout.RAW):
            return
        is_applied, is_rejected = (
            F.col("status") == status for status in ("applied", "rejected")
        )
        status_df, stats = txn.stage(
            with_file_status(ledger.filter_unseen_files(txn, files)),
            applied=F.count_if(is_applied),
            rejected=F.count_if(is_rejected),
        )
        applied_df = status_df.where(is_applied)
        steps = []
        if stats["applied"] or not txn.has(layout.RAW):
            steps += [
                partial(self._take_records, applied_df),
                partial(ledger.enter, txn, applied_df),
            ]
        if stats["rejected"] or not txn.has(layout.REJECTED_FILES):
            rejected_df = status_df.where(is_rejected).select(*_REJECTED_FILE_COLUMNS)
            steps.append(
                partial(LedgerTable(txn, layout.REJECTED_FILES).add, rejected_df)
            )
        if RECEIPT in files.columns:
            steps.append(
                partial(LedgerTable(txn, layout.RECEIPTS).add, files.select(RECEIPT))
            )
        self._together(*steps)

    def take(self, batch: raw.Batch, keep_duplicates: bool = False) -> None:
        """Merge a batch into the raw table, update the derived tables and quarantine rejected rows.

        Duplicates do not affect sessions, so cleaning can run concurrently with the merge.
        """
        txn = self.draft
        is_initial_load = not self.draft.has(layout.RAW)
        if is_initial_load:
            txn.facts[layout.BUCKETS] = self._buckets_for(batch.size)
        raw_rows = raw.RawRows(txn.base, batch)

        def save_raw() -> None:
            if is_initial_load:
                raw.load_raw(txn, batch, keep_duplicates)
            else:
                raw.merge_raw(txn, batch)
            self.on_step(layout.RAW)

        update_derived = partial(self.derive_around, batch.rows, batch.cells, raw_rows)
        raw.advance_watermark(txn, batch.latest_us)
        self._together(save_raw, update_derived, partial(raw.set_aside, txn, batch))
        if (
            self._buckets_for(raw.count_raw_rows(txn))
            >= _BUCKET_GROWTH_FACTOR * txn.facts[layout.BUCKETS]
        ):
            self.deal_out()

    def derive_all(self, raw_rows: raw.RawRows | None = None) -> None:
        """Rebuild all sessions and metrics, by default from the transaction's raw rows."""
        depth = self.draft.facts[layout.DEPTH] = max(
            self.depth, self.draft.facts[layout.DEPTH]
        )
        if depth >= ProcessingLevel.SESSIONS:
            sessions.rebuild_sessions(
                self.draft, raw_rows or raw.RawRows(self.draft), self.settings
            )
            self.on_step(layout.SESSIONS)
        if depth >= ProcessingLevel.METRICS:
            metrics.rebuild_metrics(self.draft, self.settings)
            self.draft.drop(layout.CHANGES)

    def derive_around(
        self, changed_df: DataFrame, partitions: PartitionSet, raw_rows: raw.RawRows
    ) -> None:
        """Recompute the derived data affected by raw rows inserted or deleted in ``partitions``."""
        txn, settings = self.draft, self.settings
        if txn.facts[layout.DEPTH] < self.depth or not txn.has(layout.SESSIONS):
            self.derive_all(raw_rows)
            return
        repair = sessions.prepare_repair(
            txn, raw_rows, changed_df, partitions, settings
        )
        steps = sessions.build_repair_writes(txn, repair, settings)
        if self.depth >= ProcessingLevel.METRICS:
            steps.append(partial(metrics.changed_spans, txn, repair, settings))
        *_, spans = self._together(*steps)
        self.on_step(layout.SESSIONS)
        if self.depth >= ProcessingLevel.METRICS:
            metrics.update_metrics(txn, spans, settings)

    def deal_out(self) -> None:
        """Rebucket all rows based on the store's current size and shard count."""
        txn = self.draft
        txn.facts[layout.BUCKETS] = self._buckets_for(raw.count_raw_rows(txn))
        table_names = list(filter(txn.has, layout.PARTITION_BY))
        writes = [
            partial(layout.save, txn, name, txn.read(name)) for name in table_names
        ]
        if txn.has(layout.DAILY):
            writes.append(partial(metrics.rebuild_cohorts, txn, txn.read(layout.DAILY)))
        self._together(*writes)

    def _take_records(self, files: DataFrame) -> None:
        feeds = files.withColumn("file_id", F.struct("file_id", layout.content_id()))
        row_id_col = layout.row_id(
            *map(F.col, ("file_id.file_id", "record_no", "file_id.content"))
        )
        records = parse_file_records(read_blocks(feeds)).withColumn(
            "row_id", row_id_col
        )
        self.take(raw.stage_batch(self.draft, load_or_reject(records, self.settings)))

    def _buckets_for(self, row_count: int) -> int:
        return layout.bucket_count(
            self.draft.spark, row_count, self.draft.facts[layout.SHARDS]
        )

    def _together(self, *steps: Callable[[], object]) -> list:
        return run_concurrently(self.draft.spark, steps)
