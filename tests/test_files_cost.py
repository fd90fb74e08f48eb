"""Performance tests for reading and listing files."""

import tracemalloc

from paceline.sources import csv_files, task_files
from tests.support import (
    to_export_csv,
    collect_column,
    make_daily_workouts,
    get_executed_plan,
)


def test_night_lookup_runs_per_file_not_per_row(spark, tmp_path):
    (night_dir := tmp_path / "night 1+").mkdir()
    for athlete_id, path in zip(
        "abc", [night_dir / "a.csv", night_dir / "b.csv", tmp_path / "c.csv"]
    ):
        path.write_text(to_export_csv(make_daily_workouts(athlete_id, [50.0] * 2)))

    exports_df = csv_files.read_nightly_exports(
        spark, [str(night_dir), str(tmp_path / "c.csv")], first_night=4
    )
    assert "Generate" not in get_executed_plan(exports_df)
    assert collect_column(exports_df, "night", "athlete_id") == [4] * 4 + [5] * 2


def test_listing_flat_inbox_uses_bounded_memory(tmp_path):
    for i in range(5000):
        (tmp_path / f"{i}.csv").touch()
    next(task_files.entries(tmp_path.as_uri()))

    tracemalloc.start()
    try:
        assert sum(1 for _ in task_files.entries(tmp_path.as_uri())) == 5000
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 100_000
