"""Range partitioning with sampled boundaries embedded in the query plan as literals.

Unlike ``repartitionByRange``, this exposes the range id as a column. Window functions can then run
within each range without a second shuffle, and the boundaries can be sampled from a cheaper table
than the one being sorted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_RANGE = 40
_MAX_SAMPLES = 1_000_000


@dataclass(frozen=True)
class RangePartitioner:
    """Range partitioner with ascending ``splitters`` as inclusive lower bounds.

    Splitters must be integers, or strings without commas.
    """

    splitters: tuple[int, ...] | tuple[str, ...]

    @classmethod
    def sample(cls, df: DataFrame, key: Column, n_ranges: int) -> RangePartitioner:
        """Sample ``key`` to build up to ``n_ranges`` ranges with similar row counts."""
        n_samples = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        sampled = df.sample(min(1.0, n_samples / max(df.count(), 1)), seed=0)
        return cls._between(sampled.select(key), n_ranges)

    @classmethod
    def sample_by_size(
        cls, df: DataFrame, key: Column, size: Column, range_size: int, least: int
    ) -> RangePartitioner:
        """Sample ``key`` to build ranges of similar total ``size``.

        Targets ``least`` ranges, or more if needed to keep each near ``range_size``.
        """
        total = df.agg(F.sum(size)).first()[0] or 1
        n_ranges = max(least, math.ceil(total / range_size))
        n_samples = min(n_ranges * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
        return cls._between(
            df.where(F.rand(0) < size * (n_samples / total)).select(key), n_ranges
        )

    @classmethod
    def _between(cls, sampled: DataFrame, n_ranges: int) -> RangePartitioner:
        keys = sorted(value for (value,) in sampled.collect() if value is not None)
        splitters = {
            keys[len(keys) * i // n_ranges] for i in range(1, n_ranges) if keys
        }
        return cls(tuple(sorted(splitters)))

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def splitter(self, index: Column) -> Column:
        """Return the boundary between ranges ``index`` and ``index + 1``; null if out of bounds."""
        if not self.splitters:
            return F.lit(None).cast("string")
        boundaries = F.split(F.lit(",".join(map(str, self.splitters))), ",")
        is_string = isinstance(self.splitters[0], str)
        return F.get(boundaries if is_string else boundaries.cast("array<long>"), index)

    def partition(self, df: DataFrame, key: str) -> DataFrame:
        """Add ``range`` by binary search and create one partition per range. Nulls sort first."""
        strides = [2**power for power in reversed(range(len(self).bit_length()))]

        def advance(range_id: Column, stride: Column) -> Column:
            should_advance = F.col(key) >= self.splitter(range_id + stride - 1)
            return F.when(should_advance, range_id + stride).otherwise(range_id)

        with_range = df.withColumn(
            "range", F.aggregate(F.lit(strides), F.lit(0), advance)
        )
        return with_range.repartitionById(len(self), "range")
