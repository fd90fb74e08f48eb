"""End-to-end job tests, from CSV input to final output. The export rows are synthetic."""

import hashlib
from collections import defaultdict
from unittest.mock import patch

import pytest

from paceline.cli import main
from paceline.operators.results import RESULT_KEYS
from paceline.schema import REQUIRED_COLUMNS, MissingColumnsError
from paceline.store.training_store import TrainingStore
from tests.support import collect_column

EXPORT_CSV = f"""{",".join(REQUIRED_COLUMNS)}
a,strava,2024-01-01 13:00:00+00:00,run,30,50
a,garmin,2024-01-01 08:00:10,Run,30,55
b,manual,2024-01-09 08:00:00,swim,20,n/a
b,manual,not recorded,swim,20,10
"""


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "export.csv").write_text(EXPORT_CSV)
    return tmp_path / "inbox"


def run_command(command, *flags, **options):
    """Run a CLI command as if in a new process, with no record of previously written directories."""
    with patch("paceline.store.tables._written_here", defaultdict(set)):
        return main(
            [command, *flags, *(f"--{name}={value}" for name, value in options.items())]
        )


def test_report_writes_all_non_empty_results(spark, inbox, tmp_path, capsys):
    settings_path = tmp_path / "settings.json"
    output_dir = tmp_path / "out"
    settings_path.write_text('{"athlete_defaults": {"ftp": 199}}')

    assert (
        run_command("report", activities=inbox, out=output_dir, settings=settings_path)
        == 0
    )
    assert {path.name for path in output_dir.glob("[a-z]*")} == {
        *RESULT_KEYS,
        "quarantine",
    } - {"zones"}
    assert (
        collect_column(
            spark.read.csv(str(output_dir / "activities"), header=True), "ftp"
        )
        == ["199.0"] * 2
    )
    assert collect_column(
        spark.read.parquet(str(output_dir / "quarantine")), "reason"
    ) == ["bad_time"]
    assert "peak_athlete_id" in capsys.readouterr().out


@pytest.mark.usefixtures("spark")
def test_report_fails_before_writing_if_column_is_missing(inbox, tmp_path):
    (inbox / "other.csv").write_text(EXPORT_CSV.replace("duration_min", "minutes"))

    with pytest.raises(MissingColumnsError, match="duration_min"):
        run_command("report", activities=inbox, out=tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.usefixtures("spark")
def test_drift_is_reported_until_inbox_is_fully_ingested(inbox, tmp_path):
    path_options = {"store": tmp_path / "store", "inbox": inbox}
    run_command("watch", **path_options)
    (inbox / "more.csv").write_text(EXPORT_CSV.replace("2024-01-09", "2024-01-10"))

    assert run_command("drift", **path_options, out=tmp_path / "out") == 1
    run_command("update", **path_options)
    assert run_command("drift", **path_options, out=tmp_path / "out") == 0


def test_dashboard_and_weekly_report_deduplicate_sessions(spark, inbox, tmp_path):
    plan_path = tmp_path / "plan.csv"
    output_dir = tmp_path / "out"
    plan_path.write_text(
        "athlete_id,week_start,planned_load\na,2024-01-01,200\na,tbd,300\n"
    )

    run_command("dashboard", activities=inbox, out=output_dir)
    run_command("weekly-report", activities=inbox, plan=plan_path, out=output_dir)
    totals_df = spark.read.parquet(str(output_dir / "season_totals"))
    assert collect_column(totals_df, "season_load", "athlete_id") == [50, 0]
    report_df = spark.read.csv(str(output_dir / "weekly_report"), header=True)
    assert collect_column(report_df, "pct_of_plan", "athlete_id") == ["25.0", None]
    assert collect_column(
        spark.read.parquet(str(output_dir / "plan_quarantine")), "reason"
    ) == ["bad_date"]


def test_multiline_option_allows_newlines_in_quoted_fields(spark, tmp_path):
    export_path = tmp_path / "export.csv"
    plan_path = tmp_path / "plan.csv"
    output_dir = tmp_path / "out"
    header, line, *_ = EXPORT_CSV.splitlines()
    export_path.write_text(f'notes,{header}\n"windy\nand cold",{line}\n')
    plan_path.write_text(
        'aim,athlete_id,week_start,planned_load\n"easy\nweek",a,2024-01-01,200\n'
    )

    run_command(
        "weekly-report",
        "--multiline",
        activities=export_path,
        plan=plan_path,
        out=output_dir,
    )
    report_df = spark.read.csv(str(output_dir / "weekly_report"), header=True)
    assert collect_column(report_df, "pct_of_plan") == ["25.0"]
    assert spark.read.parquet(str(output_dir / "quarantine")).isEmpty()


def test_store_maintenance_across_separate_commands(spark, inbox, tmp_path, capsys):
    store_uri = (tmp_path / "store").as_uri()
    output_dir = tmp_path / "out"
    nightly_path = tmp_path / "night.csv"
    nightly_path.write_text(EXPORT_CSV.replace("2024-01-09", "2024-05-20"))

    run_command("season", store=store_uri, days=inbox, shards=2)
    run_command("night", store=store_uri, activities=nightly_path, out=output_dir)
    run_command("compact", store=store_uri)
    run_command("export", store=store_uri, out=output_dir)
    status_df = spark.read.csv(str(output_dir / "status"), header=True)
    assert collect_column(status_df, "sessions", "athlete_id") == ["1", "2"]
    assert collect_column(
        spark.read.csv(str(output_dir / "activities"), header=True), "athlete_id"
    ) == ["b"]
    assert run_command("resize", store=store_uri, to=3) == 0
    run_command("store-dashboard", store=store_uri, out=output_dir)
    totals_df = spark.read.parquet(str(output_dir / "season_totals"))
    assert collect_column(totals_df, "season_load", "athlete_id") == [50, 0]
    run_command("retain", store=store_uri, **{"horizon-days": 1})
    run_command("unused", store=store_uri)
    assert "sessions/version=1" in capsys.readouterr().out


def test_store_corrections_across_separate_commands(spark, inbox, tmp_path, capsys):
    store_path = tmp_path / "store"
    renames_path = tmp_path / "renames.csv"
    renames_path.write_text("old_id,new_id\na,z\n")
    (inbox / "faulty.csv").write_text(
        faulty_csv := EXPORT_CSV.replace("b,manual", "c,manual")
    )

    run_command("update", store=store_path, inbox=inbox)
    run_command(
        "withdraw",
        store=store_path,
        fingerprints=hashlib.sha256(faulty_csv.encode()).hexdigest(),
    )
    run_command("merge", store=store_path, renames=renames_path)
    run_command("erase", store=store_path, athletes="b")
    assert "raw/version=1" in capsys.readouterr().out
    run_command("housekeep", store=store_path)
    assert "files_after" in capsys.readouterr().out
    assert collect_column(
        TrainingStore(spark, str(store_path)).results()["ramp"], "athlete_id"
    ) == ["z"]
