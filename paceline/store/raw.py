"""The store's raw rows: typed, with exact duplicates merged, but not yet cleaned.

A row submitted once serves as its own submission record. The submissions behind a merged row are
stored in the repeats table. Together they distinguish a redelivered row from a new submission,
and allow a merged row to be rebuilt when one of its source files is withdrawn.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import format_utc_timestamp
from paceline.operators.club import latest_start
from paceline.operators.repeats import as_submissions, merge_repeats
from paceline.scale.joins import MAX_BROADCAST_BYTES
from paceline.scale.sizing import repartition_by_row_count
from paceline.schema import EXPORT_COLUMNS, REQUIRED_COLUMNS, SESSION_COLUMNS
from paceline.session import run_concurrently
from paceline.store import layout
from paceline.store.layout import (
    BUCKET,
    MONTH,
    PartitionSet,
    Period,
    read_tables,
    row_digest,
    union_by_name,
)
from paceline.store.ledger import LedgerTable
from paceline.store.tables import Transaction, Snapshot, parse_partition

SUBMISSION = ("row_id", *SESSION_COLUMNS)

# Join key shared by duplicates. It is never null and avoids skew even for the busiest account.
_MOMENT = ["athlete_id", "start_time"]
# The row size of one bitmap word, and the number of low digest bits that select a bit within it.
_WORD_BYTES = 16
_BIT_CHOICE = 6


@dataclass(frozen=True)
class Batch:
    """An input batch, read once, with the statistics collected while staging it.

    Attributes:
        rows: The valid typed rows. ``cells`` lists their partitions and ``latest_us`` is their
            latest start time.
        refused: The rejected rows as text, with their ``reason``. ``refusals`` is their count.
        fingerprint: A hash of all ``size`` rows, independent of their order and partitioning.
    """

    rows: DataFrame
    cells: PartitionSet
    latest_us: int | None
    refused: DataFrame
    refusals: int
    fingerprint: str
    size: int


@dataclass(frozen=True)
class RawRows:
    """The input for deriving sessions: ``saved`` raw rows and an optional unmerged ``batch``."""

    saved: Snapshot
    batch: Batch | None = None

    def read(self, cells: PartitionSet | None = None) -> DataFrame:
        """Read the current and archived rows in the given partitions, plus the entire batch.

        A batch on its own needs no duplicate tracking, since each row has its own threshold values.
        """
        if not self.saved.has(layout.RAW):
            return self.batch and layout.with_month(self.batch.rows)
        existing = read_tables(self.saved, layout.RAW_TABLES, cells)
        return union_by_name(
            [
                existing,
                self.batch and layout.with_month(as_submissions(self.batch.rows)),
            ]
        )

    def most_rows(self) -> int:
        """Return an upper bound on the row count."""
        return count_raw_rows(self.saved) + (self.batch.size if self.batch else 0)


@dataclass(frozen=True)
class _DuplicateCandidates:
    """A filter for possible duplicates: rows that share a digest of the deduplication key.

    Each shared digest sets a bit in a broadcast bitmap of bounded size. If there are too many
    digests to store exactly, collisions cause a few false positives, which merge with no other row.

    Attributes:
        sieve: The sparse bitmap, holding the ``bits`` of each nonzero ``word``.
        words: The number of words that digests are hashed into; ``None`` if they are stored exactly.
        rows: The number of rows with a shared digest. ``in_batch`` counts those from the batch.
    """

    sieve: DataFrame
    words: int | None
    rows: int
    in_batch: int

    @classmethod
    def find(cls, draft: Transaction, batch: Batch) -> _DuplicateCandidates:
        """Scan a batch and the stored rows in its partitions, shuffling only their digests."""
        existing = (
            read_tables(draft, layout.RAW_TABLES, batch.cells)
            if draft.has(layout.RAW)
            else None
        )
        rows = union_by_name([existing, batch.rows.withColumn("in_batch", F.lit(True))])
        digests = rows.select(row_digest(REQUIRED_COLUMNS).alias("shared"), "in_batch")
        groups = repartition_by_row_count(digests, batch.size, "shared").groupBy(
            "shared"
        )
        counts = groups.agg(
            F.count("*").alias("rows"), F.count_if("in_batch").alias("in_batch")
        )
        totals = {
            name: F.coalesce(F.sum(name), F.lit(0)) for name in ("rows", "in_batch")
        }
        shared_digests, stats = draft.stage(
            counts.where("rows > 1"), digests=F.count("*"), **totals
        )
        max_words = max(MAX_BROADCAST_BYTES // _WORD_BYTES, 1)
        words = max_words if stats["digests"] > max_words else None
        word_index, bit_mask = _get_bitmap_position(F.col("shared"), words)
        bitmap = shared_digests.select(word_index.alias("word"), bit_mask.alias("bits"))
        if words:
            bitmap = draft.scratch(
                bitmap.groupBy("word").agg(F.bit_or("bits").alias("bits"))
            )
        return cls(F.broadcast(bitmap), words, stats["rows"], stats["in_batch"])

    def among(self, rows: DataFrame) -> DataFrame:
        """Return the rows that may be duplicates."""
        return self._join(rows, "semi") if self.rows else rows.limit(0)

    def cleared(self, rows: DataFrame) -> DataFrame:
        """Return the rows that are known to be unique."""
        return self._join(rows, "anti") if self.rows else rows

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bit_mask = _get_bitmap_position(
            row_digest(REQUIRED_COLUMNS), self.words
        )
        is_set = (word_index == F.col("word")) & (
            bit_mask.bitwiseAND(F.col("bits")) != 0
        )
        return rows.join(self.sieve, is_set, how)


def _get_bitmap_position(digest: Column, words: int | None) -> tuple[Column, Column]:
    """Return the word index and bit mask for a digest."""
    word_index = F.shiftrightunsigned(digest, _BIT_CHOICE)
    bit_index = digest.bitwiseAND(2**_BIT_CHOICE - 1).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    return word_index % words if words else word_index, bit_mask


def stage_batch(
    draft: Transaction, input_df: DataFrame, is_overdue: Column | None = None
) -> Batch:
    """Stage typed rows and any rejects, which have a ``reason`` and ``text`` as in ``load_or_reject``.

    Rows that start before the retention cutoff or match ``is_overdue`` are rejected as overdue.
    """
    string_cols = {name: F.col(name).cast("string") for name in EXPORT_COLUMNS}
    string_cols["start_time"] = format_utc_timestamp("start_time")
    text = F.struct(*(value.alias(name) for name, value in string_cols.items()))
    if "reason" not in input_df.columns:
        null_cols = {
            "reason": F.lit(None).cast("string"),
            "text": F.when(F.lit(False), text),
        }
        input_df = input_df.withColumns(null_cols)
    is_late = layout.starts_before(draft.facts.get(layout.EXPIRED_BEFORE))
    is_late = is_late if is_overdue is None else is_late | is_overdue
    validated = input_df.select(
        *SUBMISSION,
        row_digest([*SUBMISSION, "text"]).alias("digest"),
        F.coalesce("reason", F.when(is_late, "overdue")).alias("reason"),
        F.coalesce("text", F.when(is_late, text)).alias("text"),
    )
    is_valid = F.col("reason").isNull()
    staged, stats = draft.stage(
        layout.with_month(layout.with_bucket(draft, validated)),
        cells=PartitionSet.seen(F.col(MONTH), is_valid),
        latest_us=F.unix_micros(F.max(F.when(is_valid, F.col("start_time")))),
        refusals=F.count("reason"),
        size=F.count("*"),
        digests=F.sum(F.col("digest").cast("decimal(38, 0)")).cast("string"),
    )
    return Batch(
        rows=staged.where(is_valid).select(*SUBMISSION),
        cells=PartitionSet.of(stats["cells"]),
        latest_us=stats["latest_us"],
        refused=staged.where(~is_valid).select("row_id", "text.*", "reason", "digest"),
        refusals=stats["refusals"],
        fingerprint=hashlib.sha256(
            f"{stats['size']} rows, {stats['digests']}".encode()
        ).hexdigest(),
        size=stats["size"],
    )


def load_raw(draft: Transaction, batch: Batch, keep_repeats: bool = False) -> None:
    """Write a batch as the initial raw rows of an empty store."""
    rows = as_submissions(batch.rows)
    duplicates = batch.rows.limit(0)
    if (
        not keep_repeats
        and (candidates := _DuplicateCandidates.find(draft, batch)).rows
    ):
        candidate_rows = draft.scratch(candidates.among(rows))
        merged = draft.scratch(merge_repeats(candidate_rows))
        rows = candidates.cleared(rows).unionByName(merged)
        duplicates = _find_duplicate_submissions(candidate_rows, merged)
    layout.save(draft, layout.RAW, rows)
    layout.save(draft, layout.REPEATS, duplicates)


def merge_raw(draft: Transaction, batch: Batch) -> None:
    """Upsert a batch: insert new rows and merge duplicates into the existing rows.

    Only the batch's partitions are read and written. Rows from before the compaction
    cutoff go straight to the archive.
    """
    cells = batch.cells
    candidates = _DuplicateCandidates.find(draft, batch)
    rows = as_submissions(candidates.cleared(batch.rows))
    new_row_count = batch.size - batch.refusals - candidates.in_batch
    writes = []
    if candidates.rows:
        stored_rows = read_tables(draft, layout.RAW_TABLES, cells).drop(*layout.PLACE)
        stored_candidates = draft.scratch(candidates.among(stored_rows))
        singletons = stored_candidates.where("submissions = 1")
        duplicates = draft.read(layout.REPEATS, cells)
        digest = row_digest(SUBMISSION).alias("digest")
        known_keys = union_by_name([singletons, duplicates]).select("row_id", digest)
        unseen = (
            candidates.among(batch.rows)
            .select("*", digest)
            .join(known_keys, known_keys.columns, "anti")
        )
        new_rows, stats = draft.stage(
            as_submissions(unseen.drop("digest")), rows=F.count("*")
        )
        # Duplicates loaded without deduplication stay unmerged until a new row matches them.
        matched, unmatched = (
            stored_candidates.join(new_rows, _MOMENT, how) for how in ("semi", "anti")
        )
        merged = draft.scratch(merge_repeats(matched.unionByName(new_rows)))
        rows, new_row_count = (
            union_by_name([rows, merged, unmatched]),
            new_row_count + stats["rows"],
        )
        new_duplicates = _find_duplicate_submissions(
            singletons.unionByName(new_rows), merged
        )
        writes.append(
            partial(
                layout.save, draft, layout.REPEATS, new_duplicates, cells, duplicates
            )
        )

    def merge_into(period: Period) -> None:
        existing = draft.read_if_there(period.raw, cells)
        unchanged = None if existing is None else candidates.cleared(existing)
        layout.save(draft, period.raw, rows.where(period.holds()), cells, unchanged)

    if new_row_count:
        affected_periods = [
            period for period in layout.get_periods(draft.facts) if period.meets(cells)
        ]
        run_concurrently(
            draft.spark,
            [*writes, *(partial(merge_into, period) for period in affected_periods)],
        )


def restate_raw(
    draft: Transaction,
    removed: DataFrame,
    remaining: DataFrame,
    cells: PartitionSet,
    few: bool,
) -> None:
    """Re-merge the ``remaining`` submissions that share an athlete and start time with ``removed`` ones.

    All other raw rows are unchanged. If ``few`` is true, the removed keys are broadcast.
    """
    removed_keys = (
        F.broadcast(removed.select(*_MOMENT)) if few else removed.select(*_MOMENT)
    )
    submissions = draft.scratch(
        remaining.join(removed_keys, _MOMENT, "semi").select(*SUBMISSION)
    )
    merged = draft.scratch(merge_repeats(as_submissions(submissions)))

    def replace_rows(name: str, rows: DataFrame) -> None:
        existing = draft.read_if_there(name, cells)
        unchanged = (
            None if existing is None else existing.join(removed_keys, _MOMENT, "anti")
        )
        layout.save(draft, name, rows, cells, unchanged)

    affected_periods = [
        period for period in layout.get_periods(draft.facts) if period.meets(cells)
    ]
    writes = [
        partial(replace_rows, period.raw, merged.where(period.holds()))
        for period in affected_periods
    ]
    writes.append(
        partial(
            replace_rows,
            layout.REPEATS,
            _find_duplicate_submissions(submissions, merged),
        )
    )
    run_concurrently(draft.spark, writes)


def read_submissions(
    snapshot: Snapshot, cells: PartitionSet | None = None
) -> DataFrame:
    """Read every stored submission in the given partitions, with its month and bucket."""
    singletons = read_tables(snapshot, layout.RAW_TABLES, cells).where(
        "submissions = 1"
    )
    sources = [singletons, snapshot.read(layout.REPEATS, cells)]
    return union_by_name(rows.select(*SUBMISSION, MONTH, BUCKET) for rows in sources)


def count_raw_rows(snapshot: Snapshot) -> int:
    """Count all raw rows, including archived ones."""
    return sum(map(snapshot.count, layout.RAW_TABLES))


def set_aside(draft: Transaction, batch: Batch) -> None:
    """Append a batch's rejected rows to the quarantine table, skipping those already present."""
    if batch.refusals or not draft.has(layout.QUARANTINE):
        quarantine = LedgerTable(draft, layout.QUARANTINE)
        quarantine.add(quarantine.unseen(batch.refused))


def advance_watermark(draft: Transaction, latest_us: int | None) -> None:
    """Advance the watermark to ``latest_us`` if that is later. The watermark never filters rows."""
    watermarks = {draft.facts.get(layout.WATERMARK), latest_us} - {None}
    draft.facts[layout.WATERMARK] = max(watermarks, default=None)


def reset_watermark(draft: Transaction) -> None:
    """After a deletion, reset the watermark to the latest start time in the last remaining month."""
    tables = (draft.tables[name] for name in layout.RAW_TABLES if draft.has(name))
    month = max(
        (parse_partition(name)[0] for table in tables for name in table.folders),
        default=0,
    )
    last_month_rows = read_tables(
        draft, layout.RAW_TABLES, PartitionSet.between(draft, month, month)
    )
    draft.facts[layout.WATERMARK] = latest_start(last_month_rows)


def _find_duplicate_submissions(submissions: DataFrame, merged: DataFrame) -> DataFrame:
    """Return the submissions that were combined with at least one other in ``merged``."""
    dedup_key = F.struct(*REQUIRED_COLUMNS).alias("identity")
    duplicate_keys = merged.where("submissions > 1").select(dedup_key)
    keyed = submissions.select(*SUBMISSION, dedup_key)
    return keyed.join(duplicate_keys, "identity", "semi").drop("identity")
