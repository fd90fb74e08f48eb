"""Single-pass daily metrics match the results of the individual operators."""

import random

import pytest
from pyspark.sql import functions as F

from paceline.operators.cohort import with_trend
from paceline.operators.fitness import CARRYOVER_COLUMNS, with_fitness, with_readiness
from paceline.operators.results import daily_metrics
from paceline.operators.timeline import training_days
from paceline.operators.workload import with_workload
from paceline.settings import DEFAULTS
from tests.support import (
    activities,
    assert_same_rows,
    configured,
    make_daily_workouts,
    date_at,
    get_executed_plan,
)

BATCH_ROWS_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
CUSTOM_SPAN_SETTINGS = DEFAULTS.merged(
    {"pmc": {"ctl_days": 28}, "acwr": {"chronic_days": 40}}
)


def compute_metrics_stepwise(days_df, settings):
    timeline_df = with_fitness(days_df, settings.pmc).drop("idle_days")
    return with_trend(with_readiness(with_workload(timeline_df, settings.acwr)))


def test_plan_avoids_sliding_windows_over_rest_days(spark):
    days_df = training_days(
        activities(spark, make_daily_workouts("a", [50.0, 0, 60.0]))
    )
    plan = get_executed_plan(daily_metrics(days_df, DEFAULTS))
    assert (plan.count("Window ["), plan.count("Sort [")) == (1, 1)
    assert "stddev" not in plan


@pytest.mark.parametrize(
    ("batch_rows", "settings"), [(9, DEFAULTS), (10_000, CUSTOM_SPAN_SETTINGS)]
)
def test_daily_metrics_match_stepwise_computation(spark, batch_rows, settings):
    rng = random.Random(batch_rows)
    history = make_daily_workouts("rests for long", [80.0, *[0] * 900, 40.0])
    for length in [1, 2, 5, 6, 7, 8, 21, 22, 28, 29, *range(40, 200, 9)]:
        loads = [rng.choice([0, 0, rng.uniform(1, 300)]) for _ in range(length - 1)]
        history += make_daily_workouts(
            f"athlete {length}", [10.0, *loads], first_day=length % 11
        )
    carryover_columns = dict.fromkeys(
        CARRYOVER_COLUMNS.values(), F.when(F.col("date") == date_at(7), 12.5)
    )
    days_df = training_days(activities(spark, history)).withColumns(carryover_columns)

    expected_df = compute_metrics_stepwise(days_df, settings)
    since = F.lit(date_at(63))
    with configured(spark, {BATCH_ROWS_KEY: str(batch_rows)}):
        assert daily_metrics(days_df, settings).dtypes == expected_df.dtypes
        assert_same_rows(daily_metrics(days_df, settings), expected_df)
        recent_df = expected_df.where(F.col("date") >= since)
        assert_same_rows(daily_metrics(days_df, settings, since), recent_df)


def test_timelines_larger_than_one_batch_are_processed_in_full(spark):
    history = [
        row
        for name in "abcd"
        for row in make_daily_workouts(name, [50.0, *[0] * 20_000, 70.0, 30.0])
    ]
    days_df = training_days(activities(spark, history).coalesce(1))
    since = F.lit(date_at(19_990))
    assert daily_metrics(days_df, DEFAULTS).count() == 4 * 20_003
    expected_df = compute_metrics_stepwise(days_df, DEFAULTS).where(
        F.col("date") >= since
    )
    assert_same_rows(daily_metrics(days_df, DEFAULTS, since), expected_df)
