"""Table names, metadata keys and partition layout of a training store.

Athletes are hashed into buckets, which subdivide the shards in all but the smallest stores. Tables
that grow over time are partitioned by month and bucket; the others by bucket alone. An update
overwrites only the partitions (``cells``) of the affected athletes and months.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paceline.functions.dates import (
    micros_to_timestamp,
    micros_to_month_key,
    month_key,
    to_utc_date,
    week_start,
)
from paceline.functions.shards import compute_shard_id
from paceline.schema import NUMBER_COLUMNS, SESSION_COLUMNS
from paceline.settings import Settings
from paceline.store.tables import Transaction, Partition, Partitions, Snapshot

# Ingestion tables.
RAW = "raw"
REPEATS = "repeats"
LEDGER = "ledger"
RECEIPTS = "receipts"
QUARANTINE = "quarantine"
REJECTED_FILES = "rejected_files"

# Derived tables.
SESSIONS = "sessions"
SEAMS = "seams"
DAILY = "daily"
WEEKLY = "weekly"
STATUS = "status"
COHORTS = "cohorts"
RAMP = "ramp"
CHANGES = "changes"

# Tables for data before the compaction cutoff.
SUMMARIES = "summaries"
ARCHIVE = "archive"

# Tables for data preserved from before the retention cutoff.
CARRIED_DAYS = "carried_days"
SPARED_ROWS = "spared_rows"
SPARED_SESSIONS = "spared_sessions"

# Store metadata (``facts``) keys. Timestamps are microseconds since the Unix epoch.
SETTINGS = "settings"
DEPTH = "depth"
SHARDS = "shards"
BUCKETS = "buckets"
NIGHTS = "nights"
WATERMARK = "watermark_us"
ROW_COUNTS = "row_counts"
COMPACTED_BEFORE = "compacted_before_us"
EXPIRED_BEFORE = "expired_before_us"

MONTH = "month"
BUCKET = "bucket"
SHARD = "shard"
PLACE = (MONTH, BUCKET, SHARD)
ATHLETE_MONTH = ["athlete_id", MONTH]

RAW_TABLES = (RAW, ARCHIVE, SPARED_ROWS)
# Partition columns of the athlete-level tables, which also have a shard column.
PARTITION_BY = {
    **dict.fromkeys([*RAW_TABLES, REPEATS], (MONTH, BUCKET)),
    **dict.fromkeys(
        [SESSIONS, SUMMARIES, SPARED_SESSIONS, DAILY, WEEKLY], (MONTH, BUCKET)
    ),
    **dict.fromkeys([SEAMS, STATUS, CARRIED_DAYS], (BUCKET,)),
}

# Rows arrive in feeds; each file is its own feed, identified by its file id. Where arrival order
# matters, typed rows sort first, then export tables, then files.
TYPED_FEED = -(2**63)
EXPORT_FEED = TYPED_FEED + 1

# Sentinel bounds below and above every valid month key.
FIRST_MONTH, LAST_MONTH = -(2**30), 2**30
ALL_MONTHS = range(FIRST_MONTH, LAST_MONTH + 1)

# Spark session config: a store needs at least n * n times this many raw rows to use n buckets.
BUCKET_ROWS_KEY = "spark.paceline.bucketRows"
BUCKET_ROWS = 4096


@dataclass(frozen=True)
class PartitionSet:
    """A set of partitions, stored as ``months`` per bucket. Bucket-only tables ignore months."""

    months: Mapping[int, Collection[int]]

    @staticmethod
    def seen(month: Column, where: Column | bool = True) -> Column:
        """Aggregate the distinct (bucket, month) pairs, as input for ``of`` or ``spanning``."""
        return F.collect_set(
            F.when(month.isNotNull() & where, F.array(F.col(BUCKET), month))
        )

    @classmethod
    def of(cls, pairs: Iterable[Sequence[int]]) -> PartitionSet:
        """Select exactly the given (bucket, month) pairs."""
        months = defaultdict(set)
        for bucket, month in pairs:
            months[bucket].add(month)
        return cls(dict(months))

    @classmethod
    def spanning(cls, pairs: Iterable[Sequence[int]]) -> PartitionSet:
        """Select every month from each bucket's earliest to its latest month in ``pairs``."""
        by_bucket = cls.of(pairs).months.items()
        return cls(
            {
                bucket: range(min(months), max(months) + 1)
                for bucket, months in by_bucket
            }
        )

    @classmethod
    def between(
        cls, snapshot: Snapshot, first: int = FIRST_MONTH, last: int = LAST_MONTH
    ) -> PartitionSet:
        """Select the months from ``first`` to ``last``, inclusive, in all buckets."""
        return cls(
            dict.fromkeys(range(snapshot.facts[BUCKETS]), range(first, last + 1))
        )

    def __contains__(self, partition: Partition) -> bool:
        if isinstance(partition, int):
            return partition in self.months
        month, bucket = partition
        return month in self.months.get(bucket, ())


@dataclass(frozen=True)
class Period:
    """A time range and the tables that store the raw rows and sessions starting in it."""

    raw: str
    sessions: str
    since_us: int | None
    before_us: int | None

    def holds(self) -> Column:
        """Return a predicate for rows or sessions that start in this period."""
        is_before_end = (
            F.lit(True) if self.before_us is None else starts_before(self.before_us)
        )
        return is_before_end & ~starts_before(self.since_us)

    def meets(self, cells: PartitionSet) -> bool:
        """Return whether this period overlaps any of the given partitions."""
        first = (
            FIRST_MONTH if self.since_us is None else micros_to_month_key(self.since_us)
        )
        last = (
            LAST_MONTH
            if self.before_us is None
            else micros_to_month_key(self.before_us)
        )
        return any(
            first <= month <= last
            for months in cells.months.values()
            for month in months
        )


def get_periods(facts: Mapping[str, Any]) -> list[Period]:
    """Return the periods defined by the store's cutoffs, from the live period to the oldest."""
    retention_cutoff = facts.get(EXPIRED_BEFORE)
    compaction_cutoff = facts.get(COMPACTED_BEFORE)
    periods = [
        Period(
            RAW,
            SESSIONS,
            retention_cutoff if compaction_cutoff is None else compaction_cutoff,
            None,
        )
    ]
    if compaction_cutoff is not None:
        periods.append(Period(ARCHIVE, SUMMARIES, retention_cutoff, compaction_cutoff))
    if retention_cutoff is not None:
        periods.append(Period(SPARED_ROWS, SPARED_SESSIONS, None, retention_cutoff))
    return periods


def bucket_count(spark: SparkSession, raw_rows: int, shards: int) -> int:
    """Return the bucket count for a store of this size: 1, or ``shards`` times a power of two.

    The count scales with the square root of the row count. This balances the number of folders in
    the manifest against the number of rows rewritten for a single late-arriving row.
    """
    target = math.isqrt(
        raw_rows // int(spark.conf.get(BUCKET_ROWS_KEY, str(BUCKET_ROWS)))
    )
    return 1 if target < shards else shards << ((target // shards).bit_length() - 1)


def with_bucket(snapshot: Snapshot, rows: DataFrame) -> DataFrame:
    """Add a ``bucket`` column derived from ``athlete_id``."""
    return rows.withColumn(
        BUCKET, compute_shard_id("athlete_id", snapshot.facts[BUCKETS])
    )


def apply_by_bucket(
    snapshot: Snapshot,
    rows: DataFrame,
    num_partitions: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a per-athlete ``transform``, range-partitioned so that each task covers few buckets.

    The result includes ``bucket`` and can be written without a shuffle. Each id is temporarily
    prefixed with its bucket, so all per-athlete windows and aggregations reuse one partitioning.
    """
    prefix_length = len(str(snapshot.facts[BUCKETS]))
    prefix = F.lpad(
        compute_shard_id("athlete_id", snapshot.facts[BUCKETS]).cast("string"),
        prefix_length,
        "0",
    )
    prefixed = rows.withColumn("athlete_id", F.concat(prefix, "athlete_id"))
    key_columns = {
        BUCKET: F.substring("athlete_id", 1, prefix_length).cast("int"),
        "athlete_id": F.substr("athlete_id", F.lit(prefix_length + 1)),
    }
    return transform(
        prefixed.repartitionByRange(num_partitions, "athlete_id")
    ).withColumns(key_columns)


def with_month(rows: DataFrame) -> DataFrame:
    """Add a ``month`` column derived from ``week_start``, ``date`` or ``start_time``."""
    date_cols = [name for name in ("week_start", "date") if name in rows.columns]
    return rows.withColumn(
        MONTH, month_key(date_cols[0] if date_cols else to_utc_date("start_time"))
    )


def read_tables(
    snapshot: Snapshot, table_names: Iterable[str], cells: Partitions | None = None
) -> DataFrame:
    """Read and union the given partitions of several tables. The first table must exist."""
    first, *others = table_names
    tables_to_read = [first, *(name for name in others if snapshot.holds(name, cells))]
    return union_by_name(snapshot.read(name, cells) for name in tables_to_read)


def save(
    draft: Transaction,
    name: str,
    rows: DataFrame,
    cells: Partitions | None = None,
    kept: DataFrame | None = None,
    *,
    is_dealt: bool = False,
) -> None:
    """Overwrite the given partitions of an athlete-level table, or the whole table, with ``rows``.

    ``kept`` holds existing rows to preserve in those partitions. ``is_dealt`` means ``rows`` is
    already partitioned by ``apply_by_bucket`` and is written without a shuffle. The preserved rows
    are still rebalanced, so that a partition does not gain a file with every update.
    """
    partition_by = PARTITION_BY[name]
    dated_rows = with_month(rows) if MONTH in partition_by else rows
    output_rows = dated_rows if is_dealt else with_bucket(draft, dated_rows)
    buckets = draft.facts[BUCKETS]
    shards = draft.facts[SHARDS]
    shard = (
        compute_shard_id("athlete_id", shards)
        if buckets % shards
        else F.col(BUCKET) % shards
    )
    output_rows = output_rows.withColumn(SHARD, shard)
    if cells is None:
        draft.drop(name)
    if kept is not None:
        output_rows = (
            kept.hint("rebalance", *partition_by) if is_dealt else kept
        ).unionByName(output_rows)
    draft.swap(name, cells, output_rows, *partition_by, as_read=is_dealt)


def trim(
    draft: Transaction, name: str, cells: Partitions | None, is_kept: Column
) -> None:
    """Keep only the rows matching ``is_kept`` in the given partitions, or in the whole table."""
    if draft.holds(name, cells):
        retained_rows = draft.read(name, cells).where(is_kept)
        draft.swap(
            name, cells, retained_rows, *draft.tables[name].partition_by, as_read=True
        )


def row_digest(columns: Iterable[str]) -> Column:
    """Return a null-aware hash of the given columns."""
    return F.expr(
        f"xxhash64({', '.join(f'{name}, isnull({name})' for name in columns)})"
    )


def row_id(feed: Column, line: Column, content: Column | None = None) -> Column:
    """Build a raw row's ``row_id`` from its feed, line number and source file's ``content_id``."""
    id_struct = F.struct(feed, line, F.lit(0) if content is None else content)
    return id_struct.cast("struct<feed: long, line: long, content: long>").alias(
        "row_id"
    )


def content_id() -> Column:
    """Hash ``fingerprint`` into the numeric id that links rows to their source content."""
    return F.xxhash64("fingerprint").alias("content")


def create_empty_activities(spark: SparkSession) -> DataFrame:
    """Create an empty DataFrame with the raw activity schema."""
    dtypes = dict.fromkeys(SESSION_COLUMNS, "string") | dict.fromkeys(
        NUMBER_COLUMNS, "double"
    )
    dtypes |= {"start_time": "timestamp", "submissions": "long"}
    columns = (F.lit(None).cast(dtype).alias(name) for name, dtype in dtypes.items())
    return spark.range(0).select(row_id(F.col("id"), F.col("id")), *columns)


def starts_before(cutoff_us: int | None) -> Column:
    """Return a predicate for ``start_time`` before the cutoff; always false without a cutoff."""
    return (
        F.lit(False)
        if cutoff_us is None
        else F.col("start_time") < micros_to_timestamp(cutoff_us)
    )


def is_retained(
    columns: Collection[str], facts: Mapping[str, Any], settings: Settings
) -> Column:
    """Return the retention predicate for the grain (session, day or week) that ``columns`` imply."""
    if "start_time" in columns:
        return get_periods(facts)[0].holds()
    if EXPIRED_BEFORE not in facts:
        return F.lit(True)
    first_day = to_utc_date(micros_to_timestamp(facts[EXPIRED_BEFORE]))
    if "week_start" in columns:
        return F.col("week_start") >= week_start(first_day, settings.week_anchor)
    return F.col("date") >= first_day if "date" in columns else F.lit(True)


def filter_retained(
    rows: DataFrame, facts: Mapping[str, Any], settings: Settings
) -> DataFrame:
    """Filter session, daily or weekly rows to those retained under the store's cutoffs."""
    return rows.where(is_retained(rows.columns, facts, settings))


def union_by_name(dfs: Iterable[DataFrame | None]) -> DataFrame | None:
    """Union DataFrames by column name, skipping ``None``. Return ``None`` if none remain."""
    present_dfs = [df for df in dfs if df is not None]
    union = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union, present_dfs) if present_dfs else None
