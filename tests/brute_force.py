"""Pure-Python reference implementations of the cleaning and fitness rules, to verify Spark jobs."""

import datetime as dt
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import inf

from paceline.schema import SESSION_COLUMNS, THRESHOLD_COLUMNS
from tests.support import Record

DEFAULT_THRESHOLDS = {"ftp": 230.0, "lthr": 165.0, "css_pace_s_per_100m": 95.0}


def dedup(rows: Iterable[Record]) -> list[Record]:
    groups: list[list[Record]] = []
    for row in sorted(
        rows, key=lambda row: (row["athlete_id"], row["sport"], row["start_time"])
    ):
        previous = groups[-1][-1] if groups else None
        if (
            previous is None
            or (previous["athlete_id"], previous["sport"])
            != (row["athlete_id"], row["sport"])
            or row["start_time"] - previous["start_time"] > dt.timedelta(seconds=40)
        ):
            groups.append([])
        groups[-1].append(row)
    deduplicated = []
    for group in groups:
        group.sort(key=_dedup_sort_key)
        thresholds = {
            column: _first_non_null(group, column, None) for column in THRESHOLD_COLUMNS
        }
        deduplicated.append(
            _select_session_columns(group[0], "row_id")
            | thresholds
            | {"copies": len(group)}
        )
    return deduplicated


def stitch(rows: Iterable[Record]) -> list[Record]:
    sessions = []
    for timeline in _group_by_athlete(rows):
        session = None
        for row in timeline:
            if session is None or not _continues_session(session, row):
                session = _select_session_columns(row, "row_id") | {"pieces": 1}
                sessions.append(session)
                continue
            session["pieces"] += 1
            for column in ("duration_min", "load"):
                values = (session[column], row[column])
                session[column] = None if None in values else sum(values)
            if None not in (session["hr_mean"], row["hr_mean"]):
                session["hr_mean"] = (session["hr_mean"] + row["hr_mean"]) / 2
    return sessions


def fill(rows: Iterable[Record]) -> list[Record]:
    filled = []
    for timeline in _group_by_athlete(rows):
        thresholds = {
            column: _first_non_null(timeline, column, default)
            for column, default in DEFAULT_THRESHOLDS.items()
        }
        for row in timeline:
            thresholds |= {
                column: row[column]
                for column in THRESHOLD_COLUMNS
                if row[column] is not None
            }
            filled.append(row | thresholds)
    return filled


def clean(rows: Iterable[Record]) -> list[Record]:
    return [_select_session_columns(session) for session in fill(stitch(dedup(rows)))]


def compute_ewma(loads: Iterable[float], span: int) -> list[float]:
    averages = [0.0]
    for load in loads:
        averages.append(averages[-1] + (load - averages[-1]) * 2 / (span + 1))
    return averages[1:]


def _dedup_sort_key(row: Record) -> tuple:
    tiebreakers = (
        inf if row[column] is None else row[column]
        for column in ("duration_min", "load")
    )
    source_rank = {"strava": 0, "garmin": 1}.get(row["source"], 2)
    return source_rank, row["start_time"], *tiebreakers, row["row_id"]


def _continues_session(session: Record, row: Record) -> bool:
    if session["sport"] != row["sport"] or session["duration_min"] is None:
        return False
    elapsed_s = (row["start_time"] - session["start_time"]).total_seconds()
    return 0 <= round(elapsed_s - session["duration_min"] * 60, 3) <= 360


def _group_by_athlete(rows: Iterable[Record]) -> Iterator[list[Record]]:
    sort_columns = ("athlete_id", "start_time", "sport", "row_id")
    sorted_rows = sorted(rows, key=lambda row: [row[column] for column in sort_columns])
    return (
        list(group)
        for _, group in groupby(sorted_rows, key=lambda row: row["athlete_id"])
    )


def _first_non_null(
    rows: list[Record], column: str, default: float | None
) -> float | None:
    return next((row[column] for row in rows if row[column] is not None), default)


def _select_session_columns(row: Record, *extra_columns: str) -> Record:
    return {column: row[column] for column in (*extra_columns, *SESSION_COLUMNS)}
