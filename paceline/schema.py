"""Shared column lists and required-column validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

THRESHOLD_COLUMNS = ("ftp", "lthr", "css_pace_s_per_100m")
NUMBER_COLUMNS = ("duration_min", "load", "hr_mean", *THRESHOLD_COLUMNS)

# Required in every export. Rows that match on all of these columns are duplicates.
REQUIRED_COLUMNS = (
    "athlete_id",
    "source",
    "start_time",
    "sport",
    "duration_min",
    "load",
)
EXPORT_COLUMNS = (*REQUIRED_COLUMNS, "hr_mean", *THRESHOLD_COLUMNS)

SESSION_COLUMNS = ("athlete_id", "start_time", "sport", "source", *NUMBER_COLUMNS)
PLAN_COLUMNS = ("athlete_id", "week_start", "planned_load")

# Sort key for an athlete's rows. ``row_id`` gives the arrival order and can be any sortable type.
TIMELINE_ORDER = ("start_time", "sport", "row_id")


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    columns: Iterable[str], required: Sequence[str], input_name: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``columns``."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{input_name}: missing required columns {', '.join(missing)}"
        )
