"""Window aggregates over ordered groups of any size.

A Spark window processes each group in a single task. ``OrderedRows`` uses a plain window and
suits small groups. ``SlicedRows`` returns the same results for large or skewed groups: it
range-partitions the rows into similarly sized slices, aggregates each slice independently, and
corrects the results using per-slice summaries. Operators can use either implementation with the
same aggregate definitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from paceline.session import checkpoint, get_shuffle_partitions

_SLICE = "_slice"


class WindowFrame(Enum):
    """The window frame within a group, relative to the current row."""

    PREVIOUS_ROW = auto()
    NEXT_ROW = auto()
    EARLIER_ROWS = auto()
    ROWS_SO_FAR = auto()
    ALL_ROWS = auto()


@dataclass(frozen=True)
class Reducer:
    """An associative aggregate that ignores nulls, in its window, group-by and merge forms."""

    in_window: Callable[[Column], Column]
    in_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


_SUM = Reducer(
    F.sum,
    lambda value, _: F.sum(value),
    lambda left, right: F.coalesce(left, F.lit(0)) + F.zeroifnull(right),
)
_MIN = Reducer(F.min, lambda value, _: F.min(value), F.least)
_MAX = Reducer(F.max, lambda value, _: F.max(value), F.greatest)
_FIRST = Reducer(
    partial(F.first, ignorenulls=True),
    lambda value, sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
    F.coalesce,
)
_LAST = Reducer(
    partial(F.last, ignorenulls=True),
    lambda value, sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
    F.coalesce,
)


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of ``value`` over the window frame given by ``reach``."""

    value: Column
    reducer: Reducer
    reach: WindowFrame

    def over(self, window: WindowSpec) -> Column:
        """Build the window expression for this aggregate."""
        match self.reach:
            case WindowFrame.PREVIOUS_ROW:
                return F.lag(self.value).over(window)
            case WindowFrame.NEXT_ROW:
                return F.lead(self.value).over(window)
            case WindowFrame.EARLIER_ROWS:
                frame = window.rowsBetween(Window.unboundedPreceding, -1)
            case WindowFrame.ROWS_SO_FAR:
                frame = window.rangeBetween(
                    Window.unboundedPreceding, Window.currentRow
                )
            case WindowFrame.ALL_ROWS:
                frame = window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
        return self.reducer.in_window(self.value).over(frame)


def previous_row(*columns: Column | str) -> WindowAggregate:
    """Return the previous row's columns as a struct, or null for the first row."""
    return WindowAggregate(F.struct(*columns), _LAST, WindowFrame.PREVIOUS_ROW)


def next_row(*columns: Column | str) -> WindowAggregate:
    """Return the next row's columns as a struct, or null for the last row."""
    return WindowAggregate(F.struct(*columns), _FIRST, WindowFrame.NEXT_ROW)


def running_sum(value: Column) -> WindowAggregate:
    """Return the cumulative sum, including tied rows. ``value`` must not be null."""
    return WindowAggregate(value, _SUM, WindowFrame.ROWS_SO_FAR)


def sum_before(value: Column) -> WindowAggregate:
    """Return the sum over preceding rows, accumulating tied rows one at a time."""
    return WindowAggregate(value, _SUM, WindowFrame.EARLIER_ROWS)


def running_min(value: Column) -> WindowAggregate:
    """Return the minimum up to and including the current row."""
    return WindowAggregate(value, _MIN, WindowFrame.ROWS_SO_FAR)


def max_before(value: Column) -> WindowAggregate:
    """Return the maximum over preceding rows."""
    return WindowAggregate(value, _MAX, WindowFrame.EARLIER_ROWS)


def last_non_null(value: Column) -> WindowAggregate:
    """Forward-fill nulls with the last non-null value."""
    return WindowAggregate(value, _LAST, WindowFrame.ROWS_SO_FAR)


def first_non_null(value: Column) -> WindowAggregate:
    """Return the first non-null value in the group."""
    return WindowAggregate(value, _FIRST, WindowFrame.ALL_ROWS)


def group_total(value: Column) -> WindowAggregate:
    """Return the sum over the whole group."""
    return WindowAggregate(value, _SUM, WindowFrame.ALL_ROWS)


@dataclass(frozen=True)
class OrderedRows:
    """Rows grouped by non-null ``keys``, ascending by ``order``. Each group runs in one task."""

    frame: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Prepare ``df`` for window aggregation."""
        return cls(df, keys, order)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns computed so far."""
        return self.frame.drop(_SLICE)

    def derive(self, **columns: Column) -> OrderedRows:
        """Add columns computed from row-level expressions."""
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows by ``condition``."""
        return replace(self, frame=self.frame.where(condition))

    def scan(self, **aggregates: WindowAggregate) -> OrderedRows:
        """Add one column per window aggregate."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        return self.derive(
            **{name: agg.over(window) for name, agg in aggregates.items()}
        )


class SlicedRows(OrderedRows):
    """Ordered rows that are range-partitioned so large groups span multiple tasks."""

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedRows:
        """Range-partition ``df``, checkpointing so all consumers see the same sampled bounds."""
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, F.spark_partition_id()
        )
        num_partitions = get_shuffle_partitions(df.sparkSession)
        return cls(
            checkpoint(sliced_df).repartitionById(num_partitions, _SLICE), keys, order
        )

    def scan(self, **aggregates: WindowAggregate) -> OrderedRows:
        """Add one column per aggregate, merging each slice's result with those of other slices."""
        slice_window = Window.partitionBy(_SLICE, *self.keys).orderBy(*self.order)
        columns = {}
        for name, agg in aggregates.items():
            local_value = agg.over(slice_window)
            correction = F.col("_outside")[name]
            if agg.reach is WindowFrame.ALL_ROWS:
                columns[name] = F.coalesce(correction, local_value)
            else:
                columns[name] = agg.reducer.combine(local_value, correction)
        corrections_df = F.broadcast(checkpoint(self._from_other_slices(aggregates)))
        joined_df = self.frame.join(corrections_df, [*self.keys, _SLICE], "left")
        return replace(self, frame=joined_df.withColumns(columns).drop("_outside"))

    def _from_other_slices(self, aggregates: dict[str, WindowAggregate]) -> DataFrame:
        """Compute each aggregate's cross-slice correction for groups that span multiple slices.

        Only a slice's first and last groups can span slices, so there are at most two rows per
        slice.
        """
        sort_key = F.struct(*self.order)
        summaries_df = self.frame.groupBy(_SLICE, *self.keys).agg(
            *(
                agg.reducer.in_group(agg.value, sort_key).alias(name)
                for name, agg in aggregates.items()
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        correction_cols = []
        for name, agg in aggregates.items():
            frame = (
                WindowFrame.EARLIER_ROWS
                if agg.reach is WindowFrame.ROWS_SO_FAR
                else agg.reach
            )
            correction_cols.append(
                WindowAggregate(F.col(name), agg.reducer, frame)
                .over(cross_slice_window)
                .alias(name)
            )
        slice_count = group_total(F.lit(1)).over(cross_slice_window).alias("_slices")
        corrections_df = summaries_df.select(
            *self.keys,
            _SLICE,
            F.struct(*correction_cols).alias("_outside"),
            slice_count,
        )
        return corrections_df.where("_slices > 1").drop("_slices")
