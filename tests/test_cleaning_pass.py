"""Tests that single-pass cleaning produces the same sessions as the three-step pipeline."""

import random

import pytest
from pyspark.sql import functions as F

from paceline.operators.cleaning import clean_timelines, clean_sessions_with_metadata
from paceline.operators.repeats import THRESHOLD_ROW_ID_COLUMNS
from paceline.scale.ordered import OrderedRows
from paceline.schema import SESSION_COLUMNS
from paceline.settings import DEFAULTS
from tests.support import (
    activities,
    configured,
    make_daily_workouts,
    get_executed_plan,
    collect_records,
    generate_overlapping_history,
)

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def assert_matches_stepwise(activities_df):
    stepwise_df = clean_timelines(
        activities_df,
        OrderedRows,
        tolerance_s=DEFAULTS.dedup.overlap_tolerance_s,
        max_gap_min=DEFAULTS.stitch.max_gap_min,
        defaults=DEFAULTS.athlete_defaults,
    )
    single_pass_df = clean_sessions_with_metadata(activities_df, most_rows=0)
    assert sorted(map(str, collect_records(single_pass_df))) == sorted(
        map(str, collect_records(stepwise_df))
    )


def test_non_skewed_accounts_use_one_sort_and_one_shuffle(spark):
    plan = get_executed_plan(
        clean_sessions_with_metadata(
            activities(spark, make_daily_workouts("a", [50.0, 60.0]))
        )
    )
    assert (plan.count("Sort ["), plan.count("Exchange")) == (1, 1)


@pytest.mark.parametrize("batch_rows", [7, 60, 10_000])
def test_sessions_are_independent_of_arrow_batch_boundaries(spark, batch_rows):
    arrival_order_columns = {
        name: F.struct(
            (F.col("row_id") * multiplier % 5).alias("feed"),
            F.col("row_id").alias("line"),
        )
        for multiplier, name in enumerate(
            ["row_id", *THRESHOLD_ROW_ID_COLUMNS.values()], 1
        )
    }
    activities_df = activities(
        spark, generate_overlapping_history(batch_rows, 40, 60)
    ).withColumns(arrival_order_columns)
    with configured(spark, {BATCH_ROWS_KEY: str(batch_rows)}):
        assert_matches_stepwise(
            activities_df.select(*arrival_order_columns, *SESSION_COLUMNS)
        )


def test_matches_stepwise_with_null_keys_invalid_numbers_and_duplicates(spark):
    # Inject synthetic data quality issues into the rows.
    rng, history = random.Random(1), generate_overlapping_history(1, 20, 80)
    corruptions = [{name: None} for name in ("athlete_id", "start_time", "sport")]
    corruptions += [
        {name: float("nan")} for name in ("duration_min", "load", "hr_mean", "ftp")
    ]
    corruptions += [{"duration_min": -2.0}, {"load": float("inf")}]
    history = [row | rng.choice(corruptions + [{}] * 20) for row in history]
    activities_df = activities(spark, history + history[::3])
    assert_matches_stepwise(activities_df.select("row_id", *SESSION_COLUMNS))
