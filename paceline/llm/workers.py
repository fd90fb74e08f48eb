"""Python worker utilities for Arrow batch processing, buffer conversion and filesystem access."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paceline.session import get_shuffle_partitions
from paceline.shipping import ship_package

Batches = Iterable[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    headers: DataFrame,
    df: DataFrame,
    key: Sequence[str],
    func: Callable[[pa.RecordBatch, Batches], Batches],
    schema: str,
) -> DataFrame:
    """Call ``func`` with each row of ``headers`` and a stream of the ``df`` rows sharing its key.

    Unlike a cogroup, this never holds a whole group in memory. Each key must have exactly one
    header row.
    """

    def process_partition(batches: Batches) -> Batches:
        runs = (run for batch in batches for run in iter_groups(batch, key))
        for _, group in groupby(runs, itemgetter(0)):
            slices = map(itemgetter(1), group)
            first = next(slices)
            yield from func(
                first.slice(0, 1), filter(len, chain([first.slice(1)], slices))
            )

    combined = headers.withColumn("is_head", F.lit(True)).unionByName(
        df, allowMissingColumns=True
    )
    partitioned = combined.repartition(get_shuffle_partitions(df.sparkSession), *key)
    return map_batches(
        partitioned.sortWithinPartitions(*key, F.desc("is_head")),
        process_partition,
        schema,
    )


def iter_groups(
    batch: pa.RecordBatch | pa.Table, key: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch | pa.Table]]:
    """Yield ``(key_values, rows)`` for consecutive rows with the same non-null ``key``."""
    is_group_start = np.arange(len(batch)) == 0
    for name in key:
        is_group_start[1:] |= np.asarray(
            pc.not_equal(batch[name][1:], batch[name][:-1]), bool
        )
    starts = np.flatnonzero(is_group_start).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield tuple(batch[name][start].as_py() for name in key), batch.slice(
            start, end - start
        )


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most ``max_bytes`` in ``column``; oversized rows are yielded alone."""
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            max_end = (
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1
            )
            end = max(int(max_end), start + 1)
            yield batch.slice(start, end - start)
            start = end


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    prefix_sums = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=prefix_sums[1:])
    return prefix_sums


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def build_binary_array(data: np.ndarray, item_offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``data`` at ``item_offsets`` (in elements, not bytes)."""
    offsets_buffer = pa.array(item_offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(item_offsets) - 1, buffers)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI or a locally mounted path."""
    parsed_uri = urlparse(location)
    if parsed_uri.scheme in ("", "file"):
        path = location.removeprefix("file:").removeprefix("//")
        return fs.LocalFileSystem(), str(Path(path).absolute())
    return fs.FileSystem.from_uri(location)
