"""Store corrections: erase athletes, migrate accounts and withdraw ingested files."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.scale.joins import fits_broadcast
from paceline.session import run_concurrently
from paceline.settings import Settings
from paceline.store import layout, ledger, metrics, raw
from paceline.store.layout import BUCKET, MONTH, PartitionSet
from paceline.store.tables import Transaction

# Deletes broadcast up to this many athlete ids. Larger sets use a shuffle join.
_MAX_BROADCAST_ATHLETES = 500_000
_TIMESTAMP_BYTES = 8


def erase_athletes(draft: Transaction, athletes: DataFrame, settings: Settings) -> None:
    """Delete athletes from every table. The ledger is kept so old files are not re-ingested."""
    ids, partitions = _stage_athletes_with_partitions(
        draft, athletes.select("athlete_id").distinct()
    )
    delete_history = partial(remove_history, draft, ids, partitions, settings)
    run_concurrently(
        draft.spark, [delete_history, partial(draft.delete, layout.QUARANTINE, ids)]
    )


def remove_history(
    draft: Transaction,
    ids: DataFrame,
    cells: PartitionSet,
    settings: Settings,
    *,
    is_begun: bool = False,
) -> None:
    """Delete the given athletes' rows and metrics, then refresh the club-wide aggregates.

    Other athletes' rows are not reprocessed, and only the affected partitions are rewritten.
    ``is_begun`` means the deletion is already partly applied, so the aggregates are refreshed
    even if no rows remain to delete.
    """
    delete = partial(draft.delete, few=ids.count() <= _MAX_BROADCAST_ATHLETES)
    delete_jobs = {
        name: partial(delete, name, ids, cells) for name in layout.PARTITION_BY
    }
    delete_jobs[layout.CHANGES] = partial(delete, layout.CHANGES, ids)
    rewritten = dict(
        zip(delete_jobs, run_concurrently(draft.spark, delete_jobs.values()))
    )
    has_deleted_rows = is_begun or any(rewritten.values())
    refresh_jobs = [partial(raw.reset_watermark, draft)] if has_deleted_rows else []
    if daily_partitions := [
        (bucket, month) for month, bucket in rewritten[layout.DAILY]
    ]:
        refresh_jobs.append(
            partial(
                metrics.update_cohorts, draft, PartitionSet.spanning(daily_partitions)
            )
        )
    if rewritten[layout.STATUS] or (is_begun and draft.has(layout.STATUS)):
        refresh_jobs.append(partial(metrics.update_ramp, draft, settings))
    run_concurrently(draft.spark, refresh_jobs)


def move_accounts(
    draft: Transaction,
    renames: DataFrame,
    settings: Settings,
    ingest: Callable[[raw.Batch], None],
) -> None:
    """Delete accounts and re-ingest their submissions under ``new_id`` by calling ``ingest``.

    A partition with both deletes and inserts is written once, unless the number of accounts
    exceeds the broadcast limit.

    Raises ``ValueError`` if the renames conflict or an account has expired rows, since those rows
    are needed to deduplicate across accounts.
    """
    changed_ids = (
        renames.where("old_id != new_id")
        .selectExpr("old_id AS athlete_id", "new_id")
        .distinct()
    )
    id_mapping, partitions = _stage_athletes_with_partitions(draft, changed_ids)
    ambiguous_ids = (
        id_mapping.groupBy("athlete_id").count().where("count > 1").select("athlete_id")
    )
    chained_ids = id_mapping.select("athlete_id").intersect(id_mapping.select("new_id"))
    if conflict := ambiguous_ids.union(chained_ids).first():
        raise ValueError(
            f"{conflict.athlete_id} has two new ids, or is both an old and a new id"
        )
    ids = id_mapping.select("athlete_id")
    for name in filter(draft.has, (layout.CARRIED_DAYS, layout.SPARED_ROWS)):
        if (
            expired := draft.read(name, partitions)
            .select("athlete_id")
            .intersect(ids)
            .first()
        ):
            raise ValueError(
                f"{expired.athlete_id} has expired rows; rebuild from the exports"
            )
    submissions = raw.read_submissions(draft, partitions).join(id_mapping, "athlete_id")
    batch = raw.stage_batch(
        draft, submissions.withColumn("athlete_id", F.col("new_id"))
    )
    if not batch.size:
        return
    if ids.count() > _MAX_BROADCAST_ATHLETES:
        remove_history(draft, ids, partitions, settings)
        ingest(batch)
        return
    with draft.hiding(layout.PARTITION_BY, ids):
        ingest(batch)
    remove_history(draft, ids, partitions, settings, is_begun=True)


def withdraw_files(
    draft: Transaction, fingerprints: DataFrame
) -> tuple[DataFrame, PartitionSet] | None:
    """Delete the given files' submissions from the raw and quarantine tables.

    Returns the removed raw submissions and their partitions, or ``None`` if there are none.
    Raises ``ValueError`` if the store can no longer identify every row ingested from a file.
    """
    entries = ledger.mark_withdrawn(
        draft, fingerprints.select("fingerprint").dropna().distinct()
    )
    if entries is None or not draft.has(layout.RAW):
        return None
    applied = entries.where("applied_at IS NOT NULL").withColumn(
        "content", layout.content_id()
    )

    def filter_by_content(df: DataFrame, how: str) -> DataFrame:
        return df.join(
            applied.select("content"), F.expr("row_id.content = content"), how
        )

    matched_rows = filter_by_content(raw.read_submissions(draft), "semi")
    size_bytes = F.sum(F.octet_length("athlete_id") + _TIMESTAMP_BYTES)
    withdrawn, stats = draft.stage(
        matched_rows, cells=PartitionSet.seen(F.col(MONTH)), size_bytes=size_bytes
    )
    quarantined = filter_by_content(draft.read(layout.QUARANTINE), "semi").select(
        "row_id"
    )
    _require_all_rows(draft, applied, withdrawn, quarantined)
    draft.delete(layout.QUARANTINE, quarantined)
    if not stats["cells"]:
        return None
    partitions = PartitionSet.of(stats["cells"])
    remaining = filter_by_content(raw.read_submissions(draft, partitions), "anti")
    raw.restate_raw(
        draft, withdrawn, remaining, partitions, fits_broadcast(stats["size_bytes"])
    )
    raw.reset_watermark(draft)
    return withdrawn, partitions


def _require_all_rows(
    draft: Transaction, files: DataFrame, withdrawn: DataFrame, quarantined: DataFrame
) -> None:
    is_incomplete = F.col("file_id").isNull()
    if (cutoff_us := draft.facts.get(layout.EXPIRED_BEFORE)) is not None:
        retained_ids = (
            withdrawn.where(~layout.starts_before(cutoff_us))
            .select("row_id")
            .union(quarantined)
        )
        files = files.join(
            retained_ids.groupBy("row_id.content").count(), "content", "left"
        )
        is_incomplete |= F.zeroifnull("count") < F.col("records")
    if incomplete := files.where(is_incomplete).select("fingerprint").first():
        raise ValueError(
            f"rows of {incomplete.fingerprint} have expired, or did not come from that file"
        )


def _stage_athletes_with_partitions(
    draft: Transaction, athletes: DataFrame
) -> tuple[DataFrame, PartitionSet]:
    """Stage ``athletes`` and return the staged rows with all partitions in their buckets."""
    staged, stats = draft.stage(
        layout.with_bucket(draft, athletes), buckets=F.collect_set(BUCKET)
    )
    return staged.drop(BUCKET), PartitionSet(
        dict.fromkeys(stats["buckets"], layout.ALL_MONTHS)
    )
