"""Versioned Parquet tables with atomic multi-table commits.

A table is a list of plain Parquet folders, and a transaction replaces whole partitions. It only
writes new folders, and commits by renaming its manifest into place as the next version. A run
that fails before committing leaves the previous version intact and holds no lock. Concurrency is
optimistic: when two runs overlap, the second to commit detects the conflict and retries on top of
the new version. This requires a file system with atomic folder renames, such as HDFS.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Container, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paceline.session import listing_in_bulk, get_unique_work_dir
from paceline.sources.filesystem import Folder

SCHEMA_VERSION = 3
# Files below this size are worth merging with other files in the same partition.
SMALL_FILE_BYTES = 8 * 2**20

# The value of a single integer partition column, or a tuple of values for multiple columns.
Partition = int | tuple[int, ...]
Partitions = Container[Partition]

_MAX_ATTEMPTS = 20
_FOLDER_COLUMNS = {"version": "int", "part": "string"}
# Rows are sorted by these columns within each partition so Parquet reads can skip other athletes.
_SORT_COLUMNS = ("athlete_id",)
# These values rarely repeat, so Parquet would build a dictionary per file only to discard it.
_HIGH_CARDINALITY_METRICS = (
    "ctl",
    "atl",
    "tsb",
    "tsb_baseline",
    "tsb_spread",
    "readiness",
)
_HIGH_CARDINALITY_COLUMNS = (
    *_HIGH_CARDINALITY_METRICS,
    "start_time",
    "last_row_start",
    "digest",
)
_PARQUET_ENCODING_OPTIONS = {
    f"parquet.enable.dictionary#{name}": "false" for name in _HIGH_CARDINALITY_COLUMNS
}

# Folders written by this process, keyed by table set path. Only these are ever deleted.
_written_here: dict[str, set[str]] = defaultdict(set)


@dataclass
class Table:
    """Table metadata: schema, partition columns, data folders and row count."""

    columns: dict[str, str]
    partition_by: list[str]
    folders: list[str] = field(default_factory=list)
    rows: int = 0

    def folders_of(self, partitions: Partitions | None) -> list[str]:
        """Return the folders of the given partitions, or all folders if ``None``."""
        if partitions is None:
            return list(self.folders)
        return [name for name in self.folders if parse_partition(name) in partitions]


def parse_partition(folder: str) -> Partition:
    """Parse the partition values from a data folder's path."""
    values = tuple(int(segment.partition("=")[2]) for segment in folder.split("/")[3:])
    return values[0] if len(values) == 1 else values


def collect_partitions(rows: DataFrame, *columns: str) -> set[Partition]:
    """Collect the distinct partitions of ``rows``. The result is bounded by the manifest's size."""
    distinct_rows = rows.select(*columns).distinct().collect()
    return {
        values[0] if len(values) == 1 else tuple(values) for values in distinct_rows
    }


class Snapshot:
    """The tables and manifest properties (``facts``) as of one version."""

    def __init__(
        self, spark: SparkSession, folder: Folder, manifest: dict[str, Any]
    ) -> None:
        manifest = copy.deepcopy(manifest)
        self.spark = spark
        self.folder = folder
        self.version: int = manifest["version"]
        self.facts: dict[str, Any] = manifest["facts"]
        self.tables = {
            name: Table(**table) for name, table in manifest["tables"].items()
        }
        self._scans: dict[tuple[str, ...], DataFrame] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return name in self.tables

    def holds(self, name: str, partitions: Partitions | None) -> bool:
        """Return whether the table has a data folder in any of the given partitions."""
        return self.has(name) and bool(self.tables[name].folders_of(partitions))

    def count(self, name: str) -> int:
        """Return the table's row count, as recorded at write time."""
        return self.tables[name].rows if self.has(name) else 0

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table, pruning to the given partitions before any files are listed."""
        table = self.tables[name]
        return self._scan(table, table.folders_of(partitions))

    def read_if_there(
        self, name: str, partitions: Partitions | None = None
    ) -> DataFrame | None:
        """Like ``read``, but return ``None`` if the table does not exist."""
        return self.read(name, partitions) if self.has(name) else None

    def folders(self) -> set[str]:
        """Return all data folders referenced by this version."""
        return {name for table in self.tables.values() for name in table.folders}

    def _scan(self, table: Table, folders: Sequence[str]) -> DataFrame:
        if not folders:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in table.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        if (cache_key := tuple(folders)) not in self._scans:
            dtypes = table.columns | _FOLDER_COLUMNS
            reader = self.spark.read.schema(
                ", ".join(f"`{c}` {dtype}" for c, dtype in dtypes.items())
            )
            reader = reader.option(
                "basePath", self.folder.join(folders[0].partition("/")[0])
            )
            with listing_in_bulk(self.spark):
                self._scans[cache_key] = reader.parquet(*map(self.folder.join, folders))
        return self._scans[cache_key].select(*table.columns)


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes; others see them only after commit.

    ``base`` is the snapshot the transaction started from.
    """

    def __init__(
        self, spark: SparkSession, folder: Folder, manifest: dict[str, Any]
    ) -> None:
        super().__init__(
            spark, folder, {**manifest, "version": manifest["version"] + 1}
        )
        self.base = Snapshot(spark, folder, manifest)
        self.written: list[str] = []
        self._scans = self.base._scans
        self._scratch = Folder(spark, get_unique_work_dir(spark, "scratch"))
        self._hidden: dict[str, DataFrame] = {}

    def read(self, name: str, partitions: Partitions | None = None) -> DataFrame:
        """Read a table, excluding any rows currently filtered out by ``hiding``."""
        df = super().read(name, partitions)
        keys = self._hidden.get(name)
        return (
            df
            if keys is None
            else df.join(keys, keys.columns, "anti").select(*df.columns)
        )

    @contextmanager
    def hiding(self, names: Iterable[str], keys: DataFrame) -> Iterator[None]:
        """Temporarily exclude rows matching a small set of ``keys`` from reads of the named tables.

        Partitions rewritten in this context drop those rows, leaving only the rest for ``delete``.
        """
        self._hidden = dict.fromkeys(names, F.broadcast(keys))
        try:
            yield
        finally:
            self._hidden = {}

    def append(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Append ``rows`` to the table, creating it if it does not exist."""
        self._replace(name, [], rows, partition_by)

    def overwrite(self, name: str, rows: DataFrame, *partition_by: str) -> None:
        """Overwrite the whole table with ``rows``."""
        self.drop(name)
        self.append(name, rows, *partition_by)

    def swap(
        self,
        name: str,
        partitions: Partitions | None,
        rows: DataFrame,
        *partition_by: str,
        as_read: bool = False,
    ) -> None:
        """Replace the given partitions (``None`` for all) with ``rows``.

        Set ``as_read`` to skip the shuffle when ``rows`` are still partitioned as they were read.
        """
        replaced = self.tables[name].folders_of(partitions) if self.has(name) else []
        self._replace(name, replaced, rows, partition_by, as_read)

    def top_up(
        self, name: str, partitions: Partitions, rows: DataFrame, partition_by: str
    ) -> None:
        """Append ``rows`` and compact the small folders of their ``partitions`` in a single write.

        Each partition keeps at most one small folder, regardless of how often this is called.
        """
        folders = self.tables[name].folders_of(partitions) if self.has(name) else []
        if small_folders := [
            folder for folder in folders if self.folder.size(folder) < SMALL_FILE_BYTES
        ]:
            rows = self._scan(self.tables[name], small_folders).unionByName(rows)
        self._replace(name, small_folders, rows, [partition_by])

    def upsert(
        self, name: str, rows: DataFrame, key: Sequence[str], partition_by: str
    ) -> None:
        """Upsert ``rows`` by ``key``. The key must determine the partition."""
        partitions: Partitions = ()
        if self.has(name):
            rows, stats = self.stage(rows, partitions=F.collect_set(partition_by))
            partitions = set(stats["partitions"])
            rows = (
                self.read(name, partitions)
                .join(rows, list(key), "anti")
                .unionByName(rows)
            )
        self.swap(name, partitions, rows, partition_by)

    def delete(
        self,
        name: str,
        keys: DataFrame,
        partition_filter: Partitions | None = None,
        few: bool = False,
    ) -> set[Partition]:
        """Delete the rows matching ``keys`` and return the rewritten partitions.

        Set ``few`` to broadcast a small set of keys and avoid a shuffle.
        """
        if not self.holds(name, partition_filter):
            return set()
        partition_by = self.tables[name].partition_by
        keys = F.broadcast(keys) if few else keys
        matched_df = self.read(name, partition_filter).join(keys, keys.columns, "semi")
        if partitions := collect_partitions(matched_df, *partition_by):
            remaining_df = self.read(name, partitions).join(keys, keys.columns, "anti")
            self.swap(name, partitions, remaining_df, *partition_by, as_read=few)
        return partitions

    def drop(self, name: str) -> None:
        """Drop the table from the manifest, starting with this version."""
        self.tables.pop(name, None)

    def scratch(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to scratch files that last until the transaction ends."""
        path = self._scratch.join(uuid.uuid4().hex)
        rows.write.options(**_PARQUET_ENCODING_OPTIONS).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def stage(
        self, rows: DataFrame, /, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``scratch``, but also compute ``aggregates`` over the rows in the same pass."""
        observed_df, get_stats = _observe(rows, **aggregates)
        return self.scratch(observed_df), get_stats()

    def commit(self) -> bool:
        """Commit this version. Return ``False`` if a concurrent run committed it first."""
        if self.tables == self.base.tables and self.facts == self.base.facts:
            return True
        manifest = {
            "schema_version": SCHEMA_VERSION,
            "version": self.version,
            "writer": uuid.uuid4().hex,
            "facts": self.facts,
            "tables": {name: asdict(table) for name, table in self.tables.items()},
        }
        manifest_json = json.dumps(manifest, indent=1)
        pending_dir = f"pending-{manifest['writer']}"
        version_dir = f"versions/{self.version:010d}"
        self.folder.write_text(f"versions/{pending_dir}/manifest.json", manifest_json)
        self.folder.rename(f"versions/{pending_dir}", version_dir)
        if self.folder.read_text(f"{version_dir}/manifest.json") == manifest_json:
            return True
        self.folder.remove(f"{version_dir}/{pending_dir}")
        return False

    def clear_scratch(self) -> None:
        """Delete this transaction's scratch files."""
        self._scratch.remove("")

    def _replace(
        self,
        name: str,
        replaced: Sequence[str],
        rows: DataFrame,
        partition_by: Sequence[str],
        as_read: bool = False,
    ) -> None:
        """Replace the given folders with ``rows``, computing the row count delta in the same write."""
        table = self.tables.get(name) or Table(dict(rows.dtypes), list(partition_by))
        if (
            set(rows.columns) != set(table.columns)
            or list(partition_by) != table.partition_by
        ):
            raise ValueError(
                f"{name} has the columns {list(table.columns)}, not {rows.columns}"
            )
        signed_df = (
            rows.hint("rebalance", *partition_by)
            if partition_by and not as_read
            else rows
        )
        signed_df = signed_df.selectExpr("*", "1 AS _sign")
        if replaced:
            removed_df = self._scan(table, replaced).selectExpr("-1 AS _sign")
            signed_df = signed_df.unionByName(removed_df, allowMissingColumns=True)
        observed_df, get_stats = _observe(
            signed_df,
            gain=F.expr("nvl(sum(_sign), 0)"),
            partitions=F.expr(
                f"collect_set(if(_sign = 1, array({', '.join(partition_by)}), NULL))"
            ),
        )
        sort_columns = [
            *partition_by,
            *(column for column in _SORT_COLUMNS if column in table.columns),
        ]
        output_df = observed_df.where("_sign = 1").drop("_sign")
        output_df = (
            output_df.sortWithinPartitions(*sort_columns) if partition_by else output_df
        )

        part_dir = f"{name}/version={self.version}/part={uuid.uuid4().hex}"
        self.written.append(part_dir)
        writer = output_df.write.options(**_PARQUET_ENCODING_OPTIONS)
        writer.parquet(self.folder.join(part_dir), partitionBy=table.partition_by)
        stats = get_stats()
        removed_folders = set(replaced)
        new_folders = [
            "/".join(
                [
                    part_dir,
                    *(
                        f"{column}={value}"
                        for column, value in zip(partition_by, values)
                    ),
                ]
            )
            for values in sorted(stats["partitions"])
        ]
        self.written += _with_parents(set(new_folders))
        retained_folders = [
            folder for folder in table.folders if folder not in removed_folders
        ]
        self.tables[name] = Table(
            table.columns,
            table.partition_by,
            retained_folders + new_folders,
            table.rows + stats["gain"],
        )


class TableSet:
    """The versioned tables stored under one root folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._own = _written_here[self._folder.path]

    def snapshot(self) -> Snapshot:
        """Return the latest committed version, or an empty version 0 if there is none."""
        return Snapshot(self._spark, self._folder, self._latest_manifest())

    def change(self, operation: Callable[[Transaction], None]) -> None:
        """Run ``operation`` in a transaction and commit it, retrying on a concurrent commit."""
        for _ in range(_MAX_ATTEMPTS):
            txn = Transaction(self._spark, self._folder, self._latest_manifest())
            try:
                operation(txn)
                if txn.commit():
                    return
            except (PySparkException, Py4JJavaError):
                # A run that committed first may have deleted files that this one was reading.
                if self.snapshot().version < txn.version:
                    raise
            finally:
                self._own.update(txn.written)
                txn.clear_scratch()
        raise RuntimeError(
            f"other runs changed {self._folder.path} {_MAX_ATTEMPTS} times in a row"
        )

    def tidy(self) -> None:
        """Delete folders written by this process that the latest version does not reference.

        This invalidates DataFrames read from earlier versions.
        """
        owned_folders = set(self._own)
        for folder in sorted(owned_folders - _with_parents(self.snapshot().folders())):
            self._folder.remove(folder)
            self._own.discard(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from earlier runs, safe to delete once their readers finish."""
        latest = self.snapshot()
        leaves = latest.folders()
        referenced = _with_parents(leaves)

        def is_version_committed(part_dir: str) -> bool:
            return (
                int(part_dir.split("/")[1].removeprefix("version=")) <= latest.version
            )

        unused = set()
        candidates = set(
            filter(is_version_committed, self._folder.glob("*/version=*/part=*"))
        )
        while candidates:
            unused |= candidates - referenced
            parents = candidates & referenced - leaves
            candidates = {
                name
                for folder in parents
                for name in self._folder.glob(f"{folder}/*=*")
            }
        return sorted(map(self._folder.join, unused))

    def _latest_manifest(self) -> dict[str, Any]:
        versions = self._folder.glob("versions/[0-9]*")
        if not versions:
            return {"version": 0, "facts": {}, "tables": {}}
        manifest = json.loads(self._folder.read_text(f"{versions[-1]}/manifest.json"))
        if manifest["schema_version"] != SCHEMA_VERSION:
            raise ValueError(
                f"{self._folder.path} has schema version {manifest['schema_version']}"
            )
        return manifest


def _observe(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, Callable[[], dict]]:
    """Return the observed ``rows`` and a function that fetches their aggregates after the write.

    Observing in the write stage counts each task once, even if it is retried.
    """
    observation = Observation()
    stats_struct = F.struct(*(value.alias(name) for name, value in aggregates.items()))
    stats_json = F.to_json(stats_struct, {"ignoreNullFields": "false"}).alias("json")
    return rows.observe(observation, stats_json), lambda: json.loads(
        observation.get["json"]
    )


def _with_parents(folders: set[str]) -> set[str]:
    """Return the folders and their ancestors, up to and including each write's ``part=`` folder."""
    split_paths = (folder.split("/") for folder in folders)
    return {
        "/".join(path[:depth])
        for path in split_paths
        for depth in range(3, len(path) + 1)
    }
