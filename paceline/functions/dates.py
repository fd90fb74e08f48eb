"""Date and time expressions. Dates are in UTC regardless of the session time zone."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from paceline.settings import WEEKDAYS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
DAY_US = 86_400 * SECOND_US

_EPOCH_WEEKDAY = WEEKDAYS.index("THU")


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def micros_to_timestamp(micros: int | None) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def week_start(date: Column | str, anchor: Column | str = "MON") -> Column:
    """Return the first day of the week containing ``date``.

    ``anchor`` is the weekday that starts the week, as a name or an integer column (Monday = 0).
    """
    anchor_index = WEEKDAYS.index(anchor.upper()) if isinstance(anchor, str) else anchor
    return F.date_sub(
        date, F.pmod(F.unix_date(date) + _EPOCH_WEEKDAY - anchor_index, F.lit(7))
    )


def month_start(date: Column | str) -> Column:
    """Return the first day of the month containing ``date``."""
    return F.trunc(date, "month")


def month_key(date: Column | str) -> Column:
    """Return the month of ``date`` as a ``YYYYMM`` integer, such as 202401."""
    return F.year(date) * 100 + F.month(date)


def micros_to_month_key(micros: int) -> int:
    """Convert microseconds since the Unix epoch to a UTC ``month_key``."""
    years, month = divmod(
        int(np.datetime64(micros, "us").astype("datetime64[M]").astype(int)), 12
    )
    return (1970 + years) * 100 + month + 1


def format_utc_timestamp(col_name: str) -> Column:
    """An instant as text in UTC, such as ``2024-01-01 08:00:00Z``."""
    ntz_sql = f"timestampadd(MICROSECOND, unix_micros({col_name}), TIMESTAMP_NTZ '1970-01-01')"
    return F.expr(f"string({ntz_sql}) || 'Z'")


def iso_year(date: Column | str) -> Column:
    """Return the ISO 8601 week-numbering year of ``date``."""
    return F.extract(F.lit("YEAROFWEEK"), date)
