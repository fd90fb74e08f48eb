"""Publishes each micro-batch to versioned tables exactly once.

Spark may replay a batch after a restart. The batch ID is therefore committed atomically with the
batch's changes, and batches that are already committed are not applied again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from paceline.store.layout import MONTH, SHARD, union_by_name
from paceline.store.tables import Transaction, Snapshot, TableSet

# The table that holds a stream's current result.
PUBLISHED_TABLE = "published"

# For keyed aggregations: the rows changed since the published table was last written.
UPDATES_TABLE = "updates"

_LAST_BATCH = "last_batch"
_KEY = "key"
_VERSION_COLUMN = "as_of_version"
_MAX_UPDATE_FOLDERS = 32
# State never expires, so store it on disk and checkpoint only the keys each batch changed.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_batch_writer(
    stream_df: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its ID.

    Checkpoints are stored under ``path``. The caller sets the trigger and starts the query.
    """
    writer = stream_df.writeStream.foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{path}/progress")


def create_idempotent_writer(
    stream_df: DataFrame,
    path: str,
    update_tables: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that applies ``update_tables`` once per batch to tables under ``path``."""
    tables = TableSet(stream_df.sparkSession, path)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def apply_if_new(draft: Transaction) -> None:
            if batch_id > draft.facts.get(_LAST_BATCH, -1):
                update_tables(draft, batch_df)
                draft.facts[_LAST_BATCH] = batch_id
            else:
                # Spark's state store only advances if the batch is evaluated.
                batch_df.write.format("noop").mode("append").save()

        tables.change(apply_if_new)
        tables.tidy()

    return create_batch_writer(stream_df, path, process_batch)


def create_upsert_writer(
    aggregated_df: DataFrame, path: str, key: Sequence[str]
) -> DataStreamWriter:
    """Return a writer that upserts a streaming aggregation by ``key``, with state in RocksDB."""
    conf = aggregated_df.sparkSession.conf
    for name, value in _ROCKSDB_STATE_CONF.items():
        conf.set(name, conf.get(name, value))
    return create_idempotent_writer(
        aggregated_df, path, partial(publish_rows, key=key)
    ).outputMode("update")


def publish_rows(draft: Transaction, rows: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``rows`` by ``key`` without rewriting the rows for other keys.

    Updates are compacted into the published table once they outnumber its rows, which keeps the
    write volume proportional to the amount of changed data.
    """
    draft.facts[_KEY] = list(key)
    updates_df = rows.withColumn(_VERSION_COLUMN, F.lit(draft.version)).hint(
        "rebalance"
    )
    draft.append(
        UPDATES_TABLE if draft.has(PUBLISHED_TABLE) else PUBLISHED_TABLE, updates_df
    )
    if draft.count(UPDATES_TABLE) > draft.count(PUBLISHED_TABLE):
        draft.overwrite(
            PUBLISHED_TABLE,
            _get_latest_rows(
                union_by_name(map(draft.read, (PUBLISHED_TABLE, UPDATES_TABLE))), key
            ),
        )
        draft.drop(UPDATES_TABLE)
    elif (
        draft.has(UPDATES_TABLE)
        and len(draft.tables[UPDATES_TABLE].folders) > _MAX_UPDATE_FOLDERS
    ):
        draft.overwrite(UPDATES_TABLE, _get_latest_rows(draft.read(UPDATES_TABLE), key))


def read_current_rows(snapshot: Snapshot) -> DataFrame:
    """Read a stream's result as of ``snapshot``, merging in any uncompacted updates."""
    df = snapshot.read(PUBLISHED_TABLE)
    if snapshot.has(UPDATES_TABLE):
        df = _get_latest_rows(
            df.unionByName(snapshot.read(UPDATES_TABLE)), snapshot.facts[_KEY]
        )
    return df.drop(MONTH, SHARD, _VERSION_COLUMN)


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest result published under ``path``. It is valid only until the next batch."""
    return read_current_rows(TableSet(spark, path).snapshot())


def _get_latest_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in key))
    latest = F.max_by(values, _VERSION_COLUMN).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*")
