"""Test data builders and assertion helpers. All athletes and workouts are synthetic."""

import datetime as dt
import math
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import product
from pathlib import Path
from typing import Any
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from paceline.scale.crowding import SKEW_THRESHOLD_KEY
from paceline.schema import EXPORT_COLUMNS, NUMBER_COLUMNS
from paceline.store.tables import Snapshot, Table

Record = dict[str, Any]

BASE_MONDAY = dt.datetime(2024, 1, 1, tzinfo=dt.UTC)
UTC_TIMESTAMP = pa.timestamp("us", "UTC")

# Treat accounts with only a few rows as skewed, and split them into many slices.
SKEW_CONF = {
    SKEW_THRESHOLD_KEY: "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ACTIVITY_SCHEMA = pa.schema(
    {
        "row_id": pa.int64(),
        "workout_id": pa.int64(),
        "received_at": UTC_TIMESTAMP,
        "start_time": UTC_TIMESTAMP,
    }
    | dict.fromkeys(("athlete_id", "source", "sport"), pa.string())
    | dict.fromkeys(NUMBER_COLUMNS, pa.float64())
)
_EXPORT_SCHEMA = pa.schema(
    {"row_id": pa.int64(), "received_at": UTC_TIMESTAMP}
    | dict.fromkeys(EXPORT_COLUMNS, pa.string())
)


def timestamp_at(**offset: float) -> dt.datetime:
    """Return BASE_MONDAY plus an offset given as timedelta keyword arguments."""
    return BASE_MONDAY + dt.timedelta(**offset)


def date_at(days: int) -> dt.date:
    return timestamp_at(days=days).date()


def make_activity(athlete_id: str, start_time: dt.datetime, **overrides: Any) -> Record:
    defaults = {"source": "strava", "sport": "run", "duration_min": 30.0, "load": 50.0}
    base_fields = {
        "athlete_id": athlete_id,
        "start_time": start_time,
        "received_at": start_time,
    }
    return dict.fromkeys(NUMBER_COLUMNS) | defaults | base_fields | overrides


def make_daily_workouts(
    athlete_id: str, loads: Iterable[float], first_day: int = 0
) -> list[Record]:
    """Build one workout per day from the given loads, skipping rest days (load 0)."""
    daily_loads = enumerate(loads, first_day)
    return [
        make_activity(athlete_id, timestamp_at(days=day, hours=8), load=load)
        for day, load in daily_loads
        if load
    ]


def export(**overrides: Any) -> Record:
    defaults = {
        "athlete_id": "a",
        "source": "strava",
        "start_time": "2024-01-01 08:00:00+00:00",
    }
    defaults |= {
        "sport": "run",
        "duration_min": "30",
        "load": "50",
        "received_at": BASE_MONDAY,
    }
    return defaults | overrides


def to_export_row(row: Record) -> Record:
    """Convert a typed row's export columns to strings, keeping UTC offsets in timestamps."""
    return row | {
        name: None if row[name] is None else str(row[name]) for name in EXPORT_COLUMNS
    }


def assign_ids(rows: Iterable[Record]) -> list[Record]:
    return [
        {"row_id": row_id, "workout_id": row_id} | row
        for row_id, row in enumerate(rows, 1)
    ]


def activities(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(assign_ids(rows), _ACTIVITY_SCHEMA)
    )


def exports(spark: SparkSession, rows: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(assign_ids(rows), _EXPORT_SCHEMA))


def create_export_files_df(
    spark: SparkSession, csv_texts: Iterable[str], first_id: int = 1
) -> DataFrame:
    files = [
        {"file_id": file_id, "file_name": "séance (1).csv", "csv_text": text}
        for file_id, text in enumerate(csv_texts, first_id)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(files))


def generate_overlapping_history(
    seed: int, athletes: int, rows_each: int, rest_hours: int = 30
) -> list[Record]:
    """Generate shuffled, null-heavy rows: mostly duplicates, resubmissions or session fragments."""
    rng = random.Random(seed)
    rows = []
    for athlete in range(athletes):
        start = timestamp_at(hours=athlete)
        duration_min = 0.0
        sport = "run"
        for _ in range(rows_each):
            duplicate_offset_s = rng.choice([0, 0, 20, 40, 41])
            gap_s = rng.choice([-60, 0, 170, 240, 360, 361])
            steps_s = [
                duplicate_offset_s,
                duration_min * 60 + gap_s,
                duration_min * 60 + gap_s,
                rest_hours * 3600,
            ]
            start += dt.timedelta(seconds=max(rng.choice(steps_s), 0))
            duration_min = rng.choice([0.0, 0.5, 2.0, 30.1])
            sport = rng.choice([sport] * 8 + ["run", "ride"])
            overrides = {
                "source": rng.choice(["strava", "garmin", "manual", "console", None]),
                "duration_min": rng.choice([duration_min] * 15 + [None]),
                "load": rng.choice([0.0, 20.5, 20.5, 20.5, 90.0, 90.0, None]),
                "hr_mean": rng.choice([120.0, 141.0, 170.0, None]),
                "ftp": rng.choice([0.0, 200.0, 210.0] + [None] * 9),
                "lthr": rng.choice([150.0, 175.0] + [None] * 9 * (athlete + 1)),
            }
            rows.append(
                make_activity(f"athlete {athlete}", start, sport=sport, **overrides)
            )
    rng.shuffle(rows)
    return assign_ids(rows)


def generate_month_boundary_history(
    seed: int, athletes: int, months: int
) -> list[Record]:
    """Generate shuffled rows clustered around month boundaries, with sparse threshold values."""
    rng = random.Random(seed)
    rows = []
    for athlete, month in product(range(athletes), range(months)):
        month_start = dt.datetime(2024 + month // 12, month % 12 + 1, 1, tzinfo=dt.UTC)
        start = month_start + dt.timedelta(
            seconds=rng.choice([-2000, -650, -30, 0, 10**6])
        )
        for _ in range(rng.choice([0, 0, 1, 2, 4, 6])):
            duration_min = rng.choice([10.0] * 12 + [30.0] * 6 + [0.0, 45 * 1440.0])
            overrides = {
                "source": rng.choice(["strava", "garmin", "manual"]),
                "sport": rng.choice(["run"] * 6 + ["ride"]),
                "duration_min": duration_min,
                "load": rng.choice([20.0, 55.5, None]),
                "hr_mean": rng.choice([135.0, 150.0, None]),
                "ftp": rng.choice([200.0, 210.0, 220.0] + [None] * 25),
                "lthr": rng.choice([140.0, 155.0, 180.0] + [None] * 25),
            }
            rows.append(make_activity(f"athlete {athlete}", start, **overrides))
            steps_s = [0, 25, 40, 600, 660, 960, 1860]
            start += dt.timedelta(
                seconds=rng.choice([*steps_s, duration_min * 60 + 30])
            )
    rng.shuffle(rows)
    return assign_ids(rows)


def to_export_csv(rows: Iterable[Record]) -> str:
    """Serialize typed rows as an export CSV in which every timestamp has a UTC offset."""
    lines = (
        ",".join(to_export_row(row)[name] or "" for name in EXPORT_COLUMNS)
        for row in rows
    )
    return "".join(f"{line}\n" for line in [",".join(EXPORT_COLUMNS), *lines])


@contextmanager
def folders_read() -> Iterator[set[str]]:
    """Capture the table folders scanned while the context is active."""
    original_scan = Snapshot._scan
    scanned_folders = set()

    def scan_spy(snapshot: Snapshot, table: Table, folders: list[str]) -> DataFrame:
        scanned_folders.update(folders)
        return original_scan(snapshot, table, folders)

    with patch.object(Snapshot, "_scan", scan_spy):
        yield scanned_folders


@contextmanager
def plans_written() -> Iterator[dict[str, str]]:
    """Capture the physical plan of each Parquet write in the context, keyed by output path."""
    original_write = DataFrameWriter.parquet
    plans = {}

    def write_spy(writer: DataFrameWriter, path: str, **options: Any) -> None:
        plans[path] = get_executed_plan(writer._df)
        original_write(writer, path, **options)

    with patch.object(DataFrameWriter, "parquet", write_spy):
        yield plans


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in conf:
            spark.conf.unset(key)


def collect_records(df: DataFrame, *sort_columns: str) -> list[Record]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def collect_column(df: DataFrame, column: str, *sort_columns: str) -> list[Any]:
    return [row[column] for row in collect_records(df, *sort_columns)]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | list[Record], expected: DataFrame | list[Record]
) -> None:
    """Assert that the rows match, ignoring order and comparing doubles with a 1e-9 tolerance."""
    actual_rows, expected_rows = (
        sorted(
            collect_records(rows) if isinstance(rows, DataFrame) else rows,
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert left.keys() == right.keys()
        assert all(
            _values_match(left[name], right[name]) for name in left
        ), f"{left} != {right}"


def _sort_key(row: Record) -> tuple[list[str], list[float]]:
    values = [row[name] for name in sorted(row) if row[name] is not None]
    non_floats = [str(value) for value in values if not isinstance(value, float)]
    return non_floats, [round(value, 6) for value in values if isinstance(value, float)]


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-9)
    return actual == expected
