"""Process athlete timelines as Arrow batches after Spark has partitioned and sorted the rows."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paceline.shipping import ship_package


def map_athlete_batches(
    df: DataFrame,
    sort_columns: Sequence[str],
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``transform`` to Arrow batches without splitting an athlete's rows across batches.

    ``df`` must be partitioned by athlete. Each athlete's rows are sorted by ``sort_columns``.
    A task holds one Arrow batch at a time, plus the buffered rows of that batch's first athlete.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in filter(len, batches):
            last_athlete_start = get_first_row_indices(batch)[-1]
            if last_athlete_start or (
                buffer and not buffer[0]["athlete_id"][0].equals(batch["athlete_id"][0])
            ):
                yield from transform(
                    _concat_batches([*buffer, batch[:last_athlete_start]])
                )
                buffer = []
            buffer.append(batch[last_athlete_start:])
        if buffer:
            yield from transform(_concat_batches(buffer))

    ship_package(df.sparkSession)
    return df.sortWithinPartitions("athlete_id", *sort_columns).mapInArrow(
        process_partition, schema
    )


def get_first_row_indices(batch: pa.RecordBatch) -> np.ndarray:
    """Return, for each row, the index of the first row with the same athlete."""
    athlete_codes = codes(batch["athlete_id"])
    return np.flatnonzero(np.diff(athlete_codes, prepend=-1))[athlete_codes]


def codes(values: pa.Array) -> np.ndarray:
    """Dictionary-encode values in order of first appearance. Null gets its own code."""
    return values.dictionary_encode(null_encoding="encode").indices.to_numpy()


def is_not_null(values: pa.Array) -> np.ndarray:
    """Return a boolean mask of the non-null values."""
    return values.is_valid().to_numpy(zero_copy_only=False)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    (batch,) = pa.Table.from_batches(batches).combine_chunks().to_batches()
    return batch
