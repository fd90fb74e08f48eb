"""A streaming source of inbox receipts (file metadata) for long-running queries.

Spark's file source tracks every path indefinitely, never rechecks a path and skips empty files.
This source hashes receipts into a fixed number of slices and stores one digest per slice in the
offset. The offset's size is therefore bounded, and it changes whenever a file is added or modified,
even an old or empty one. Each micro-batch contains all receipts in the changed slices. Some may
already have been processed; the store deduplicates them against its receipts table.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from paceline.shipping import register_source
from paceline.sources.filesystem import Folder
from paceline.sources.inbox import LISTING_SCHEMA, with_receipts
from paceline.sources.task_files import walk

NUM_SLICES = 256

Offset = dict[str, int]


def stream_inbox(spark: SparkSession, folder: str, min_age_s: float = 0) -> DataFrame:
    """Stream ``list_inbox`` rows, emitting a file once it has been unmodified for ``min_age_s``."""
    register_source(spark, InboxSource, walk)
    reader = spark.readStream.format(InboxSource.name())
    return with_receipts(
        reader.load(uri=Folder(spark, folder).uri(), settle_s=min_age_s)
    )


class InboxSource(DataSource):
    """The Python data source used by ``stream_inbox``."""

    @classmethod
    def name(cls) -> str:
        return "inbox_receipts"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> InboxReader:
        return InboxReader(self.options["uri"], float(self.options["settle_s"]))


@dataclass
class InboxReader(DataSourceStreamReader):
    """Lists the inbox to compute each offset, and again in the task that reads a micro-batch."""

    uri: str
    settle_s: float = 0

    def initialOffset(self) -> Offset:
        return {}

    def latestOffset(self) -> Offset:
        digests = [0] * NUM_SLICES
        for digest, _ in self._receipts():
            digests[digest % NUM_SLICES] ^= digest
        return {
            str(slice_id): digest for slice_id, digest in enumerate(digests) if digest
        }

    def partitions(self, start: Offset, end: Offset) -> list[InputPartition]:
        return [
            InputPartition(
                {
                    int(slice_id)
                    for slice_id in end
                    if end[slice_id] != start.get(slice_id)
                }
            )
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return (
            receipt
            for digest, receipt in self._receipts()
            if digest % NUM_SLICES in partition.value
        )

    def _receipts(self) -> Iterator[tuple[int, tuple]]:
        for entry in walk(self.uri):
            if not 0 <= time.time() - entry["modified_ms"] / 1000 < self.settle_s:
                receipt = tuple(entry.values())
                digest = hashlib.blake2b(repr(receipt).encode(), digest_size=7).digest()
                yield int.from_bytes(digest), receipt
