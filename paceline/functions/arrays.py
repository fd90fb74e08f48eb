"""Array folds and scans for calculations in which each step depends on the previous one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(values: Column) -> Column:
    """Sum an array of doubles from left to right, returning null if any element is null."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def array_scan_sql(array_col: str, initial: str, step: str) -> str:
    """Build SQL for a prefix scan that returns the state after each element of ``array_col``.

    The array must be non-empty. ``step`` is the SQL expression for the next state, in terms of
    ``state`` and the element index ``i``.

    Spark copies the accumulator at every step, so collecting all states in a single fold would be
    quadratic. Instead, the first pass computes only the starting state of each small chunk, and
    the second computes the states within each chunk.
    """
    chunk_size = f"int(ceil(cbrt(2 * size({array_col}))))"
    chunk_starts = f"sequence(0, size({array_col}) - 1, {chunk_size})"
    chunk = f"sequence(chunk_start, least(chunk_start + {chunk_size}, size({array_col})) - 1)"
    start_states = f"""
        aggregate({chunk_starts}, array({initial}), (entries, chunk_start) ->
            entries || array(aggregate({chunk}, element_at(entries, -1), (state, i) -> {step})))"""
    chunk_states = f"""
        aggregate({chunk}, array(entry), (states, i) ->
            states || transform(array(element_at(states, -1)), state -> {step}))"""
    return f"""
        flatten(zip_with({chunk_starts}, slice({start_states}, 1, size({chunk_starts})),
            (chunk_start, entry) -> slice({chunk_states}, 2, {chunk_size})))"""
