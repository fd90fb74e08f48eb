"""Stores a club's training history, with incremental updates that match a full rebuild."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.dates import DAY_US
from paceline.operators.export_files import with_file_metadata
from paceline.operators.loading import load_or_reject
from paceline.operators.results import Results
from paceline.schema import SESSION_COLUMNS
from paceline.settings import DEFAULTS, Settings
from paceline.sources.csv_store import CsvStore
from paceline.sources.inbox import BLOCK_BYTES, inspect_files, list_inbox
from paceline.store import (
    compaction,
    corrections,
    files,
    layout,
    ledger,
    metrics,
    retention,
)
from paceline.store.housekeeping import COMPACTION_AGE_DAYS, Housekeeping
from paceline.store.layout import row_id
from paceline.store.raw import RawRows, advance_watermark, stage_batch
from paceline.store.sessions import build_summaries
from paceline.store.tables import Transaction, TableSet
from paceline.store.update import ProcessingLevel, Update

DEFAULT_SHARDS = 4


class TrainingStore:
    """A training history store in a folder, created on its first update.

    Every method that modifies the store is a single atomic commit, is idempotent, and is safe to
    run concurrently. Settings can only be changed through ``restate``. A new shard count or a
    higher ``depth`` takes effect on the next update. ``on_step`` is called after the raw rows
    and after the sessions are written; if it raises, the transaction is aborted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: Settings | None = None,
        *,
        shards: int | None = None,
        depth: ProcessingLevel | None = None,
        on_step: Callable[[str], None] = lambda step: None,
    ) -> None:
        self.path = path
        self.tables = TableSet(spark, path)
        properties = self.tables.snapshot().facts
        self.settings = settings or DEFAULTS.merged(properties.get(layout.SETTINGS, {}))
        self.depth = depth or ProcessingLevel(
            properties.get(layout.DEPTH, ProcessingLevel.METRICS)
        )
        self._spark = spark
        self._shards = shards
        self._on_step = on_step

    def add_activities(
        self, activities: DataFrame, *, keep_repeats: bool = False
    ) -> None:
        """Ingest typed raw rows. With ``keep_repeats``, the initial load skips deduplication."""
        row_id_col = row_id(F.lit(layout.TYPED_FEED), F.col("row_id"))
        batch_df = activities.select(row_id_col, *SESSION_COLUMNS)
        self._change(
            lambda update: update.take_once(
                stage_batch(update.draft, batch_df), keep_repeats
            )
        )

    def add_exports(self, exports: DataFrame) -> None:
        """Ingest unparsed export rows. Rows that fail to parse go to the quarantine table.

        Rows already ingested under the same ``row_id`` are skipped.
        """
        batch_df = self._export_feed(exports)
        self._change(
            lambda update: update.take_once(stage_batch(update.draft, batch_df))
        )

    def add_files(self, files_df: DataFrame) -> None:
        """Ingest whole CSV files, deduplicated by content. Invalid files are recorded as rejected."""
        self._change(lambda update: update.take_files(with_file_metadata(files_df)))

    def add_inbox(self, *paths: str, block_bytes: int = BLOCK_BYTES) -> None:
        """Like ``add_files``, for files at ``paths`` with a new name, size or modification time."""
        self.add_listed(list_inbox(self._spark, *paths), block_bytes)

    def add_listed(self, listing_df: DataFrame, block_bytes: int = BLOCK_BYTES) -> None:
        """Ingest the files in a ``list_inbox`` result. Files with a known receipt are not opened."""

        def operation(update: Update) -> None:
            receipts = ledger.LedgerTable(update.draft, layout.RECEIPTS)
            new_files = receipts.unseen(update.draft.scratch(listing_df))
            update.take_files(inspect_files(new_files, block_bytes))

        self._change(operation)

    def add_nights(
        self, exports: DataFrame, last_night: int, housekeeping: Housekeeping
    ) -> None:
        """Apply the pending nightly batches up to ``last_night``, including their housekeeping.

        ``exports`` has a 1-based ``night`` column. A row is overdue if it starts before the
        retention cutoff for its own night, so the result does not depend on how nights are grouped.
        """
        retention_days = housekeeping.retention_days
        horizon_us = (
            None if retention_days is None else self._horizon_us(retention_days)
        )

        def operation(update: Update) -> None:
            txn = update.draft
            if not (
                nights := range(txn.facts.get(layout.NIGHTS, 0) + 1, last_night + 1)
            ):
                return
            is_new = F.col("night").between(nights[0], nights[-1])
            batch_df = txn.scratch(self._export_feed(exports.where(is_new), "night"))
            valid_df = batch_df.where("reason IS NULL")
            watermarks = housekeeping.watermarks(
                valid_df, nights, txn.facts.get(layout.WATERMARK)
            )
            update.take(
                stage_batch(
                    txn, batch_df, housekeeping.is_overdue(watermarks, horizon_us)
                )
            )
            txn.facts[layout.NIGHTS] = last_night
            if watermarks:
                latest_us = max(watermarks.values())
                age_us = housekeeping.compact_age_days * DAY_US
                if horizon_us is not None:
                    retention.expire_before_cutoff(
                        txn, latest_us - horizon_us, self.settings
                    )
                compaction.compact(txn, latest_us - age_us, self.settings)

        self._require(ProcessingLevel.SESSIONS)
        self._change(operation)
        self.tables.tidy()

    def take_over(self, csv_store: CsvStore) -> None:
        """Import the raw rows, ledger and watermark from a CSV store."""
        row_id_col = row_id(F.lit(layout.TYPED_FEED), F.col("record_no"))

        def operation(update: Update) -> None:
            txn = update.draft
            update.take_once(
                stage_batch(txn, csv_store.rows.withColumn("row_id", row_id_col))
            )
            advance_watermark(txn, csv_store.watermark_us)
            new_entries = ledger.LedgerTable(txn, layout.LEDGER).unseen(
                csv_store.fingerprints
            )
            if not new_entries.isEmpty():
                ledger.enter(txn, new_entries)

        self._change(operation)

    def erase(self, athletes: DataFrame) -> None:
        """Delete all data for each ``athlete_id`` in ``athletes``, as if it had never been ingested.

        Superseded files written by other processes may still contain their rows; see
        ``files.find_superseded_athlete_files``.
        """

        def operation(update: Update) -> None:
            corrections.erase_athletes(update.draft, athletes, self.settings)
            self._on_step(layout.RAW)

        self._change(operation)
        self.tables.tidy()

    def merge_accounts(self, id_mapping: DataFrame) -> None:
        """Retroactively reassign the history of each ``old_id`` to its ``new_id``.

        Rows that later arrive under an old ID start a new history for that account.
        """

        def operation(update: Update) -> None:
            if update.draft.has(layout.RAW):
                corrections.move_accounts(
                    update.draft, id_mapping, self.settings, update.take
                )

        self._change(operation)

    def withdraw(self, fingerprints: DataFrame) -> None:
        """Restate the store as if the files with the given fingerprints had never been ingested.

        The files stay in the ledger as withdrawn and are ignored if they are sent again.
        """

        def operation(update: Update) -> None:
            if removed := corrections.withdraw_files(update.draft, fingerprints):
                self._on_step(layout.RAW)
                update.derive_around(*removed, RawRows(update.draft))

        self._change(operation)

    def compact(self, age_days: int = COMPACTION_AGE_DAYS) -> None:
        """Roll up sessions more than ``age_days`` before the watermark into daily summaries."""

        def operation(update: Update) -> None:
            if (watermark := update.draft.facts.get(layout.WATERMARK)) is not None:
                compaction.compact(
                    update.draft, watermark - age_days * DAY_US, self.settings
                )

        self._require(ProcessingLevel.SESSIONS)
        self._change(operation)

    def apply_retention(self, horizon_days: int) -> None:
        """Expire data more than ``horizon_days`` before the watermark. Later metrics stay exact.

        A horizon below the minimum is clamped. Late rows for the expired period can no longer be
        deduplicated, so they are quarantined as ``overdue``. Expired files written by another
        process are not deleted here; ``tables.unused_folders`` lists them.
        """
        self._require(ProcessingLevel.SESSIONS)
        self._change(lambda update: self._expire(update.draft, horizon_days))
        self.tables.tidy()

    def housekeep(self, horizon_days: int | None = None) -> None:
        """Apply retention if a horizon is given, and merge the small files of every table."""

        def operation(update: Update) -> None:
            if horizon_days is not None:
                self._require(ProcessingLevel.SESSIONS)
                self._expire(update.draft, horizon_days)
            files.merge_small_files(update.draft)
            self._on_step(layout.RAW)

        self._change(operation)
        self.tables.tidy()

    def resize(self, shards: int) -> None:
        """Repartition the stored rows by athlete for a new shard count. Results are unchanged."""

        def operation(txn: Transaction) -> None:
            if txn.facts.get(layout.SHARDS, shards) != shards:
                txn.facts[layout.SHARDS] = shards
                self._update(txn, self.settings).deal_out()
                self._on_step(layout.RAW)

        self._shards = shards
        self.tables.change(operation)

    def restate(self, settings: Settings) -> None:
        """Apply new settings and recompute all sessions, summaries and results.

        Raises ``ValueError`` if the required source data is no longer stored: after retention, or
        when changing settings that were used to parse the exports.
        """

        def operation(txn: Transaction) -> None:
            current = DEFAULTS.merged(
                txn.facts.get(layout.SETTINGS, _serialize_settings(settings))
            )
            if current == settings:
                return
            if layout.EXPIRED_BEFORE in txn.facts:
                raise ValueError(
                    "expired rows cannot be restated; rebuild from the exports"
                )
            if (current.watch_zone, current.sports) != (
                settings.watch_zone,
                settings.sports,
            ):
                raise ValueError(
                    "watch_zone and sports act on loading; rebuild from the exports"
                )
            txn.facts[layout.SETTINGS] = _serialize_settings(settings)
            if txn.has(layout.RAW):
                self._update(txn, settings).derive_all()
                _record_row_counts(txn)

        self.tables.change(operation)
        self.settings = settings

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table defined in ``paceline.store.layout``."""
        snapshot = self.tables.snapshot()
        return snapshot.read(name).drop(*snapshot.tables[name].partition_by)

    def raw_rows(self) -> DataFrame:
        """Return the live raw rows, each with the ``feed`` and ``line`` where it first arrived."""
        raw_df = self._activities(layout.RAW)
        return raw_df.select(
            "row_id.feed", "row_id.line", *SESSION_COLUMNS, "submissions"
        )

    def sessions(self) -> DataFrame:
        """Return the cleaned sessions that are neither compacted nor expired."""
        self._require(ProcessingLevel.SESSIONS)
        return self._activities(layout.SESSIONS).select(*SESSION_COLUMNS)

    def summaries(self) -> DataFrame:
        """Return the daily summaries of compacted sessions (empty before the first compaction)."""
        if self.tables.snapshot().has(layout.SUMMARIES):
            return self.read(layout.SUMMARIES).drop(layout.SHARD)
        return build_summaries(self.sessions().limit(0), self.settings)

    def results(self) -> Results:
        """Return the eight named results, all read from the same snapshot."""
        self._require(ProcessingLevel.METRICS)
        return metrics.read_saved_results(self.tables.snapshot(), self.settings)

    def changes(self) -> DataFrame:
        """Return the daily metrics that the last update inserted, updated or deleted.

        After an initial load or a restatement, every day is reported as inserted.
        """
        self._require(ProcessingLevel.METRICS)
        snapshot = self.tables.snapshot()
        if snapshot.has(layout.CHANGES):
            return snapshot.read(layout.CHANGES)
        return metrics.compute_change_set(
            snapshot.read(layout.DAILY, ()), snapshot.read(layout.DAILY)
        )

    def _activities(self, name: str) -> DataFrame:
        snapshot = self.tables.snapshot()
        return (
            snapshot.read(name)
            if snapshot.has(name)
            else layout.create_empty_activities(snapshot.spark)
        )

    def _require(self, depth: ProcessingLevel) -> None:
        stored_depth = ProcessingLevel(
            self.tables.snapshot().facts.get(layout.DEPTH, self.depth)
        )
        if stored_depth < depth:
            raise ValueError(
                f"this needs a store of depth {depth.name}, not {stored_depth.name}"
            )

    def _update(self, txn: Transaction, settings: Settings) -> Update:
        return Update(txn, settings, self.depth, self._on_step)

    def _change(self, operation: Callable[[Update], None]) -> None:
        def validate_and_apply(txn: Transaction) -> None:
            settings = _serialize_settings(self.settings)
            update = self._update(txn, self.settings)
            if txn.facts.setdefault(layout.SETTINGS, settings) != settings:
                raise ValueError(
                    f"the store has other settings: {txn.facts[layout.SETTINGS]}"
                )
            if txn.facts.setdefault(layout.DEPTH, self.depth) > self.depth:
                raise ValueError(
                    "the store is deeper than that; its other tables would go stale"
                )
            shards = txn.facts.setdefault(layout.SHARDS, self._shards or DEFAULT_SHARDS)
            txn.facts.setdefault(layout.BUCKETS, shards)
            operation(update)
            if txn.facts[layout.DEPTH] < self.depth and txn.has(layout.RAW):
                update.derive_all()
            _record_row_counts(txn)

        if self._shards is not None:
            self.resize(self._shards)
        self.tables.change(validate_and_apply)

    def _export_feed(self, exports: DataFrame, *extra_columns: str) -> DataFrame:
        keyed_df = exports.withColumn(
            "row_id", row_id(F.lit(layout.EXPORT_FEED), F.col("row_id"))
        )
        return load_or_reject(keyed_df, self.settings, keep=("row_id", *extra_columns))

    def _horizon_us(self, requested_days: int) -> int:
        return retention.clamp_retention_days(requested_days, self.settings) * DAY_US

    def _expire(self, txn: Transaction, horizon_days: int) -> None:
        if (watermark := txn.facts.get(layout.WATERMARK)) is not None:
            retention.expire_before_cutoff(
                txn, watermark - self._horizon_us(horizon_days), self.settings
            )


def _record_row_counts(txn: Transaction) -> None:
    table_names = filter(txn.has, (layout.RAW, layout.SESSIONS))
    txn.facts[layout.ROW_COUNTS] = {name: txn.count(name) for name in table_names}


def _serialize_settings(settings: Settings) -> dict[str, Any]:
    return json.loads(json.dumps(asdict(settings)))
