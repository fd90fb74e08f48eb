"""Aggregates and comparisons with the null and rounding rules that all metrics share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rounding precision for threshold checks, so that floating-point error does not trigger a flag.
COMPARE_DECIMALS = 9
# A spread below this is treated as numerical noise and never used as a divisor.
MIN_SPREAD = 1e-9


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, treating nulls as 0 and returning 0 for empty input."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def first_non_null(col_name: str, order_by: Column) -> Column:
    """Return the first non-null value in each group, ordered by ``order_by``."""
    return F.min_by(col_name, F.when(F.col(col_name).isNotNull(), order_by))


def last_non_null(col_name: str, order_by: Column) -> Column:
    """Return the last non-null value in each group, ordered by ``order_by``."""
    return F.max_by(col_name, F.when(F.col(col_name).isNotNull(), order_by))


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether the rounded value exceeds ``threshold``, returning false for null.

    Rounding is slow, so values clearly below the threshold are ruled out first.
    """
    near_or_above = value > threshold - 10.0**-COMPARE_DECIMALS
    return F.coalesce(
        near_or_above & (F.round(value, COMPARE_DECIMALS) > threshold), F.lit(False)
    )


def z_score(value: str, centre: str, spread: str) -> Column:
    """Compute ``(value - centre) / spread``, or null if ``spread`` is below ``MIN_SPREAD``."""
    return F.when(
        F.col(spread) >= MIN_SPREAD, F.try_divide(F.col(value) - F.col(centre), spread)
    )


def percent(value: Column | str, total: Column | str) -> Column:
    """Return ``value`` as a percentage of ``total``, or null if ``total`` is null or 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), value), total)
