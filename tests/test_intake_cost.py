"""File ingestion generates JIT-compilable code and writes derived data only once."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from paceline.operators.export_files import parse_file_records, load_files
from paceline.operators.repeats import as_submissions, merge_repeats
from paceline.schema import REQUIRED_COLUMNS
from paceline.store import layout
from paceline.store.training_store import ProcessingLevel, TrainingStore
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    to_export_csv,
    assert_same_rows,
    timestamp_at,
    collect_column,
    configured,
    make_daily_workouts,
    create_export_files_df,
    assign_ids,
    get_executed_plan,
    plans_written,
)

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
HUGE_METHOD_LIMIT = 8000


def test_load_and_update_codegen_stays_within_huge_method_limit(
    spark, tmp_path, capsys
):
    store = TrainingStore(spark, str(tmp_path))
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain("codegen")
        original_write(writer, path, **options)

    aqe_disabled = configured(spark, {"spark.sql.adaptive.enabled": "false"})
    with aqe_disabled, patch.object(DataFrameWriter, "parquet", explain_and_write):
        for file_id, loads in enumerate([[50.0, 0, 50.0], [0, 30.0]]):
            store.add_files(
                create_export_files_df(
                    spark,
                    [to_export_csv(make_daily_workouts("a", loads))],
                    first_id=file_id,
                )
            )
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= HUGE_METHOD_LIMIT
    assert collect_column(store.changes(), "change_kind", "date") == ["update"] * 2


def test_each_line_is_split_into_fields_once(spark):
    activities_df = load_files(
        create_export_files_df(
            spark, [to_export_csv(make_daily_workouts("a", [50.0, 60.0]))]
        )
    )
    assert get_executed_plan(activities_df).count("split(line#") == 1
    assert collect_column(activities_df, "load", "start_time") == [50.0, 60.0]


def test_carriage_return_is_stripped_only_before_line_feed(spark):
    # Synthetic input with stray carriage returns.
    files_df = create_export_files_df(
        spark, [",".join(REQUIRED_COLUMNS) + "\r\na\r\r\n\r\nb\rc\n\nd\r"]
    )
    assert collect_column(parse_file_records(files_df), "athlete_id", "record_no") == [
        "a\r",
        "b\rc",
        "d\r",
    ]


def test_deduplication_groups_signed_zeros_separately_from_nulls(spark):
    activities_df = activities(
        spark,
        [
            make_activity("a", timestamp_at(), load=load)
            for load in (0.0, None, -0.0, None)
        ],
    )
    merged_df = merge_repeats(
        as_submissions(activities_df.drop("workout_id", "received_at"))
    )
    assert collect_column(merged_df, "submissions", "row_id") == [2, 2]
    assert collect_column(merged_df, "load", "row_id") == [0.0, None]


def test_initial_load_writes_sessions_once_without_dictionary_encoding_start_time(
    spark, tmp_path
):
    history = assign_ids(
        row
        for n in range(50)
        for row in make_daily_workouts(f"athlete {n}", [50.0] * 2)
    )
    store = TrainingStore(spark, str(tmp_path), depth=ProcessingLevel.SESSIONS)

    with plans_written() as plans:
        store.add_activities(activities(spark, history))
    ((path, plan),) = (entry for entry in plans.items() if "MapInArrow" in entry[1])
    assert f"/{layout.SESSIONS}/version=" in path and "ftp_row_id" not in plan
    (file,) = (tmp_path / layout.SESSIONS).rglob("*.parquet")
    columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
    assert "start_time" not in {
        c["path_in_schema"] for c in columns if c["has_dictionary_page"]
    }
    assert_same_rows(store.sessions(), brute_force.clean(history))
