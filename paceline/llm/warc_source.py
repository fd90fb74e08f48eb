"""The ``warc`` Spark data source: reads and writes ``.warc`` and ``.warc.gz`` files as DataFrames.

Files are packed into partitions by size. Filters on header columns are pushed down to the scan,
which parses a record's headers first and reads its content block only if the record matches and a
block column was requested. In an uncompressed file, skipping a block is a seek; in a compressed
file, the block is still decompressed but is neither retained nor parsed.
"""

from __future__ import annotations

import gzip
import io
import operator
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paceline.llm.http_text import MAX_DECOMPRESSED_BYTES, BodyDecodeError, decode_body
from paceline.llm.warc_records import (
    Record,
    format_http,
    format_record,
    scan_records,
    split_http,
)
from paceline.llm.workers import Batches, split_batches_by_size, resolve_filesystem
from paceline.shipping import ship_package

# WARC headers exposed as top-level columns.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
BLOCK_COLUMNS = {
    "http_status": "int",
    "http_headers": "map<string,string>",
    "payload": "binary",
}
WRITABLE_COLUMNS = {
    **dict.fromkeys(HEADER_COLUMNS, "string"),
    "headers": "map<string,string>",
    **BLOCK_COLUMNS,
}
STORED_COLUMNS = {"file": "string", "content_length": "long", **WRITABLE_COLUMNS}
TEXT_COLUMNS = {"text": "string", "text_error": "string"}
COLUMNS = {**STORED_COLUMNS, **TEXT_COLUMNS}

_BATCH_BYTES = 2**22
_HEADER_BYTES = 2**10
_PUSHDOWN_COLUMNS = {(name,) for name in ("file", "content_length", *HEADER_COLUMNS)}
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
    api.In: lambda value, values: value in values
    or (None if None in values else False),
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(STORED_COLUMNS),
    where: Column | str = "true",
    partition_bytes: int = 2**27,
    max_inflated_bytes: int = MAX_DECOMPRESSED_BYTES,
) -> DataFrame:
    """Read records from a file or directory tree, filtered by ``where`` on the given ``columns``.

    Keys in ``headers`` and ``http_headers`` are lowercase. ``payload`` is the body for HTTP blocks
    and the whole block otherwise. Missing headers are null, a directory without archives yields no
    rows, and a malformed file raises an error. Files and directories whose names start with ``_``
    or ``.`` are skipped.

    The ``text`` column must be requested explicitly and holds the payload decoded by
    ``decode_body``. If decoding fails, e.g. because the body exceeds ``max_inflated_bytes``,
    ``text`` is null and ``text_error`` holds the error message.
    """
    _register_data_source(spark)
    reader = spark.read.format("warc").schema(
        ", ".join(f"{c} {COLUMNS[c]}" for c in columns)
    )
    reader = reader.options(
        partitionBytes=partition_bytes, maxInflatedBytes=max_inflated_bytes
    )
    df = reader.load(
        path, minPartitions=spark.sparkContext.defaultParallelism, pushFilters=True
    )
    # Spark 4.1 reuses the last filters pushed to a Python source for all later uses of the same
    # DataFrame. A nondeterministic filter is a pushdown barrier, so only ``where`` is pushed down.
    return df.where(where).where(F.spark_partition_id() >= 0)


def write_warc(
    records: DataFrame, folder: str, compress: bool = True, file_bytes: int = 2**27
) -> None:
    """Append ``records`` to ``folder`` as WARC files of roughly ``file_bytes`` each.

    With ``compress``, each record is a separate gzip member. Missing or null ``WRITABLE_COLUMNS``
    are omitted. Rows with an ``http_status`` are written with an HTTP block. Files become visible
    only after all tasks have succeeded.
    """
    _register_data_source(records.sparkSession)
    columns = [
        (F.col(name) if name in records.columns else F.lit(None))
        .cast(data_type)
        .alias(name)
        for name, data_type in WRITABLE_COLUMNS.items()
    ]
    writer = records.select(columns).write.format("warc").mode("append")
    writer.save(folder, compress=compress, fileBytes=file_bytes)


def _register_data_source(spark: SparkSession) -> None:
    # Spark resolves Python sources via the thread's active session, which is unset in new threads.
    spark._jvm.org.apache.spark.sql.SparkSession.setActiveSession(spark._jsparkSession)
    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)


class WarcSource(api.DataSource):
    """Data source used by ``read_warc`` and ``write_warc``.

    Read options include ``partitionBytes``, ``minPartitions`` and ``pushFilters``. Filter pushdown
    is disabled by default because it is only safe if the DataFrame is always used with the same
    filters. Write options are ``compress`` and ``fileBytes``.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in STORED_COLUMNS.items()
        )

    def reader(self, schema: StructType) -> WarcReader:
        partition_bytes = int(self.options.get("partitionBytes", 2**27))
        min_partitions = int(self.options.get("minPartitions", 1))
        pushdown = self.options.get("pushFilters", "false").lower() == "true"
        max_bytes = int(self.options.get("maxInflatedBytes", MAX_DECOMPRESSED_BYTES))
        arrow_schema = to_arrow_schema(schema)
        return WarcReader(
            self.options["path"],
            arrow_schema,
            partition_bytes,
            min_partitions,
            pushdown,
            max_bytes,
        )

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added to; use mode 'append'")
        compress = self.options.get("compress", "true").lower() == "true"
        return WarcWriter(
            self.options["path"], compress, int(self.options.get("fileBytes", 2**27))
        )


@dataclass
class WarcReader(api.DataSourceReader):
    """Packs whole files into partitions and scans them with the pushed-down ``conditions``."""

    location: str
    schema: pa.Schema
    partition_bytes: int
    min_partitions: int
    takes_filters: bool
    max_inflated_bytes: int = MAX_DECOMPRESSED_BYTES
    conditions: tuple[api.Filter, ...] = ()

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.conditions = (
            tuple(filter(_supports_pushdown, filters)) if self.takes_filters else ()
        )
        return [condition for condition in filters if condition not in self.conditions]

    def partitions(self) -> list[api.InputPartition]:
        archives = sorted(self._archives(), key=lambda info: (-info.size, info.path))
        total_bytes = sum(info.size for info in archives)
        target_bytes = min(self.partition_bytes, total_bytes // self.min_partitions)
        file_groups, group_bytes = [[]], 0
        for info in archives:
            if file_groups[-1] and group_bytes + info.size > target_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(info.path)
            group_bytes += info.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        needs_text = not TEXT_COLUMNS.keys().isdisjoint(self.schema.names)
        needs_block = needs_text or not BLOCK_COLUMNS.keys().isdisjoint(
            self.schema.names
        )
        rows, buffered_bytes = [], 0
        for path, record in self._records(partition.value):
            row = {
                name: record.headers.get(key.lower())
                for name, key in HEADER_COLUMNS.items()
            }
            row.update(file=path, content_length=record.length, headers=record.headers)
            if not all(
                _evaluate_filter(condition, row) for condition in self.conditions
            ):
                continue
            if needs_block:
                row |= _read_block_columns(record)
            if needs_text:
                row |= self._text_columns(
                    row.get("http_headers", record.headers), row["payload"]
                )
            rows.append(row)
            buffered_bytes += (
                _HEADER_BYTES + needs_block * record.length + len(row.get("text") or "")
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, self.schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self.schema)

    def _text_columns(self, headers: dict[str, str], body: bytes) -> dict[str, str]:
        try:
            return {"text": decode_body(headers, body, self.max_inflated_bytes)}
        except BodyDecodeError as error:
            return {"text_error": str(error)}

    def _archives(self) -> list[fs.FileInfo]:
        filesystem, path = resolve_filesystem(self.location)
        if (path_info := filesystem.get_file_info(path)).is_file:
            return [path_info]
        return [
            info
            for info in filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            if info.is_file
            and info.path.endswith((".warc", ".warc.gz"))
            and not any(
                part.startswith(("_", "."))
                for part in info.path[len(path) :].split("/")
            )
        ]

    def _records(self, paths: list[str]) -> Iterator[tuple[str, Record]]:
        filesystem, _ = resolve_filesystem(self.location)
        for path in paths:
            with io.BufferedReader(filesystem.open_input_file(path)) as raw_stream:
                stream = (
                    gzip.GzipFile(fileobj=raw_stream)
                    if path.endswith(".gz")
                    else raw_stream
                )
                for record in scan_records(stream):
                    yield path, record


@dataclass
class WarcCommitMessage(api.WriterCommitMessage):
    """Files written by a task attempt, staged with an underscore prefix until commit."""

    names: list[str]


@dataclass
class WarcWriter(api.DataSourceArrowWriter):
    """Writes hidden staging files and, on commit, renames those from accepted task attempts."""

    location: str
    compress: bool
    file_bytes: int

    def write(self, iterator: Batches) -> WarcCommitMessage:
        filesystem, path = resolve_filesystem(self.location)
        filesystem.create_dir(path)
        batches = split_batches_by_size(iterator, "payload", _BATCH_BYTES)
        records = (
            self._stored_bytes(row) for batch in batches for row in batch.to_pylist()
        )
        names = []
        for first_record in records:
            names.append(f"{uuid.uuid4().hex}.warc{'.gz' if self.compress else ''}")
            with filesystem.open_output_stream(
                f"{path}/_{names[-1]}", None, _BATCH_BYTES
            ) as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    if stream.tell() >= self.file_bytes:
                        break
        return WarcCommitMessage(names)

    def commit(self, messages: list[WarcCommitMessage]) -> None:
        filesystem, path = resolve_filesystem(self.location)
        filesystem.create_dir(path)
        for name in chain.from_iterable(message.names for message in messages):
            filesystem.move(f"{path}/_{name}", f"{path}/{name}")

    def _stored_bytes(self, row: dict[str, Any]) -> bytes:
        headers = {
            key: row[name]
            for name, key in HEADER_COLUMNS.items()
            if row[name] is not None
        }
        seen_keys = {key.lower() for key in headers}
        headers.update(
            field for field in row["headers"] or () if field[0].lower() not in seen_keys
        )
        block = row["payload"] or b""
        if row["http_status"] is not None:
            block = format_http(
                row["http_status"], dict(row["http_headers"] or ()), block
            )
        record = format_record(headers, block)
        return (
            gzip.compress(record, compresslevel=1, mtime=0) if self.compress else record
        )


def _read_block_columns(record: Record) -> dict[str, Any]:
    if record.headers.get("content-type", "").lower().startswith("application/http"):
        return dict(zip(BLOCK_COLUMNS, split_http(record.read_block())))
    return {"payload": record.read_block()}


def _supports_pushdown(condition: api.Filter) -> bool:
    if isinstance(condition, api.Not):
        return _supports_pushdown(condition.child)
    is_supported = isinstance(condition, (api.IsNull, api.IsNotNull, *_COMPARISONS))
    return is_supported and condition.attribute in _PUSHDOWN_COLUMNS


def _evaluate_filter(condition: api.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic, where ``None`` means unknown."""
    if isinstance(condition, api.Not):
        child_result = _evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(condition, api.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
