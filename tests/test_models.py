"""Trained models outperform their baselines on held-out data without look-ahead leakage."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.models import forecasts, missing_values, response, training_groups
from paceline.models.banister import TimeConstantBounds, fit_fitness_fatigue
from paceline.models.learning import in_test_period
from paceline.operators.timeline import latest_day
from paceline.queries import models, models_sql
from paceline.queries.athletes import read_workouts_and_plan
from paceline.sources.tables import read_table
from tests import brute_force
from tests.support import (
    activities,
    make_activity,
    assert_same_rows,
    timestamp_at,
    collect_column,
    export,
    exports,
    collect_records,
    run_sql,
)

SHARE_COLUMNS = ["run_share", "ride_share", "swim_share", "other_share"]


def to_pandas(df):
    return df.toArrow().to_pandas()


def collect_validated_result(result_df, cases_sql, data_dir):
    """Assert that model output covers exactly the cases in `cases_sql` and convert it to pandas."""
    expected_cases = run_sql(cases_sql, data_dir)
    assert_same_rows(
        result_df.select(*expected_cases.column_names), expected_cases.to_pylist()
    )
    return to_pandas(result_df)


def with_tripled_load(workouts_df, condition):
    return workouts_df.withColumn(
        "load", F.col("load") * F.when(condition, 3).otherwise(1)
    )


def test_load_imputation_beats_median_sport_rate_baseline(spark, medium_tables):
    workouts_pdf = to_pandas(
        read_table(spark, medium_tables, "workouts").where(
            "load > 0 AND duration_min > 0"
        )
    )
    estimates_pdf = collect_validated_result(
        models.learn_missing_load(spark, medium_tables),
        models_sql.MISSING_LOAD_CASES,
        medium_tables,
    )
    test_pdf = estimates_pdf.drop(columns="load").merge(workouts_pdf, on="workout_id")
    train_pdf = workouts_pdf[~workouts_pdf.workout_id.isin(test_pdf.workout_id)]
    median_rates = (
        (train_pdf.load / train_pdf.duration_min).groupby(train_pdf.sport).median()
    )

    assert np.isfinite(estimates_pdf.predicted_load).all()
    baseline_mae = (
        (test_pdf.duration_min * test_pdf.sport.map(median_rates) - test_pdf.load)
        .abs()
        .mean()
    )
    assert (test_pdf.predicted_load - test_pdf.load).abs().mean() <= 0.7 * baseline_mae


def test_load_imputation_does_not_leak_test_period_loads(spark, small_tables):
    workouts_df = read_table(spark, small_tables, "workouts")
    perturbed_df = with_tripled_load(workouts_df, in_test_period(workouts_df))

    before, after = (
        collect_column(
            missing_values.estimate_missing_load(df), "predicted_load", "workout_id"
        )
        for df in (workouts_df, perturbed_df)
    )
    assert after == pytest.approx(before)


def test_sport_classifier_beats_majority_class_baseline(spark, medium_tables):
    predictions_pdf = collect_validated_result(
        models.learn_sport_label(spark, medium_tables),
        models_sql.SPORT_LABEL_CASES,
        medium_tables,
    )
    test_pdf = predictions_pdf[predictions_pdf.subset == "test"]

    assert predictions_pdf.confidence.between(0, 1).all()
    assert predictions_pdf.sport[predictions_pdf.subset == "unknown"].isna().all()
    baseline_accuracy = test_pdf.sport.value_counts(normalize=True).max()
    assert (
        test_pdf.sport == test_pdf.predicted_sport
    ).mean() >= baseline_accuracy + 0.2


def test_weekly_forecast_beats_naive_baseline(spark, medium_tables):
    forecast_pdf = collect_validated_result(
        models.forecast_weekly_load(spark, medium_tables),
        models_sql.WEEKLY_FORECAST_CASES,
        medium_tables,
    )

    baseline_mae = (forecast_pdf.previous_load - forecast_pdf.actual_load).abs().mean()
    assert (
        forecast_pdf.predicted_load - forecast_pdf.actual_load
    ).abs().mean() <= 0.85 * baseline_mae


def test_weekly_forecast_does_not_leak_target_or_later_weeks(spark, small_tables):
    workouts_df, plan_df = read_workouts_and_plan(spark, small_tables)
    before_df = forecasts.forecast_weekly_load(workouts_df, plan_df)
    first_week = min(collect_column(before_df, "week_start"))
    perturbed_df = with_tripled_load(
        workouts_df, to_utc_date("start_time") >= first_week
    )
    after_df = forecasts.forecast_weekly_load(perturbed_df, plan_df)

    loads_before, loads_after = (
        collect_column(
            df.where(F.col("week_start") == first_week), "predicted_load", "athlete_id"
        )
        for df in (before_df, after_df)
    )
    assert loads_after == pytest.approx(loads_before)


def test_overreach_risk_meets_minimum_auc(spark, medium_tables):
    predictions_pdf = collect_validated_result(
        models.predict_overreach(spark, medium_tables),
        models_sql.OVERREACH_CASES,
        medium_tables,
    )
    num_positive = predictions_pdf.flagged_soon.sum()
    num_negative = (~predictions_pdf.flagged_soon).sum()
    rank_sum = predictions_pdf.risk.rank()[predictions_pdf.flagged_soon].sum()

    assert predictions_pdf.risk.between(0, 1).all()
    assert (rank_sum - num_positive * (num_positive + 1) / 2) / (
        num_positive * num_negative
    ) >= 0.65


def test_overreach_risk_does_not_leak_future_workouts(spark, small_tables):
    workouts_df = read_table(spark, small_tables, "workouts")
    cutoff_date = workouts_df.select(F.date_sub(latest_day(workouts_df), 60)).first()[0]
    perturbed_df = with_tripled_load(
        workouts_df, to_utc_date("start_time") > cutoff_date
    )

    before, after = (
        collect_column(
            forecasts.predict_overreach(df).where(F.col("date") <= cutoff_date),
            "risk",
            "athlete_id",
            "date",
        )
        for df in (workouts_df, perturbed_df)
    )
    assert before
    assert after == pytest.approx(before)


def test_training_groups_have_low_within_cluster_variance(spark, medium_tables):
    athletes_pdf = collect_validated_result(
        models.cluster_athletes(spark, medium_tables),
        models_sql.SPORT_MIXES,
        medium_tables,
    )
    shares = athletes_pdf[SHARE_COLUMNS].to_numpy()
    assigned_sq_dist = (
        (
            shares
            - athletes_pdf.groupby("group_no")[SHARE_COLUMNS]
            .transform("mean")
            .to_numpy()
        )
        ** 2
    ).sum(1)
    centroids = athletes_pdf.groupby("group_no")[SHARE_COLUMNS].mean().to_numpy()
    nearest_sq_dist = ((shares[:, None] - centroids) ** 2).sum(2).min(1)

    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.97
    assert assigned_sq_dist.sum() <= ((shares - shares.mean(0)) ** 2).sum() / 4


def test_models_handle_degenerate_training_data(spark):
    missing_load_row = make_activity(
        "a", timestamp_at(), load=None, hr_mean=0.0, lthr=0.0
    )
    single_label_rows = [make_activity("a", timestamp_at(days=-200)), missing_load_row]
    unknown_sport_df = exports(
        spark, [export(start_time="2020-01-01 00:00:00"), export(sport="yoga")]
    )
    identical_athletes_df = activities(
        spark,
        [
            make_activity(name, timestamp_at(days=day))
            for name in "ab"
            for day in range(200)
        ],
    )

    for rows, expected_load in (([missing_load_row], 0.0), (single_label_rows, 50.0)):
        estimates_df = missing_values.estimate_missing_load(activities(spark, rows))
        assert collect_column(estimates_df, "predicted_load") == [
            pytest.approx(expected_load)
        ]
    assert collect_column(
        missing_values.suggest_sport(unknown_sport_df), "predicted_sport"
    ) == ["run"]
    assert (
        len(
            set(
                collect_column(
                    training_groups.cluster_athletes(identical_athletes_df), "group_no"
                )
            )
        )
        == 1
    )
    assert set(
        collect_column(forecasts.predict_overreach(identical_athletes_df), "risk")
    ) == {0.0}


def test_response_models_recover_known_parameters(spark):
    rng = random.Random(0)
    loads = [rng.uniform(0, 100) * (1.5 + math.sin(day / 25)) for day in range(300)]
    fitness = brute_force.compute_ewma(loads, 56)
    fatigue = brute_force.compute_ewma(loads, 7)
    off_grid_curves = [
        brute_force.compute_ewma(loads, -2 / math.expm1(-1 / days) - 1)
        for days in (35, 12)
    ]
    ftp_by_athlete = {
        "both": [
            200 + 0.8 * ctl - 0.3 * atl
            for ctl, atl in zip(fitness, fatigue, strict=True)
        ],
        "fitness only": [150 + 0.5 * ctl for ctl in fitness],
        "slow to recover": [
            200 + ctl - 0.4 * atl for ctl, atl in zip(*off_grid_curves, strict=True)
        ],
        "never changes": [250.0] * 300,
        "few tests": fitness[:29],
    }
    activities_df = activities(
        spark,
        [
            make_activity(name, timestamp_at(days=day), load=loads[day], ftp=ftp)
            for name, ftp_values in ftp_by_athlete.items()
            for day, ftp in enumerate(ftp_values)
        ],
    )

    two_factor, fitness_only, slow_recovery = collect_records(
        fit_fitness_fatigue(activities_df), "athlete_id"
    )
    fitted_values = [
        two_factor[name] for name in ("baseline", "fitness_gain", "fatigue_gain", "r2")
    ]
    assert fitted_values == pytest.approx([200, 0.8, 0.3, 1])
    assert (two_factor["fitness_days"], two_factor["fatigue_days"]) == pytest.approx(
        (28.0, 3.48), abs=0.01
    )
    fitness_effect, fatigue_effect = (
        weight * 2 / (span + 1) * (1 - 2 / (span + 1)) ** two_factor["taper_days"]
        for weight, span in ((0.8, 56), (0.3, 7))
    )
    assert fitness_effect == pytest.approx(fatigue_effect)
    assert fitness_only["fatigue_gain"] == pytest.approx(0, abs=1e-9)
    assert (
        slow_recovery["fitness_days"],
        slow_recovery["fatigue_days"],
    ) == pytest.approx((35, 12), abs=0.01)
    constrained_df = fit_fitness_fatigue(
        activities_df, TimeConstantBounds(fatigue_days=(1, 8))
    )
    assert collect_column(constrained_df, "at_bound", "athlete_id") == [
        False,
        False,
        True,
    ]

    _, linear_fit, _ = collect_records(
        response.fit_fitness_span(activities_df), "athlete_id"
    )
    assert (
        linear_fit["span_days"],
        linear_fit["slope"],
        linear_fit["intercept"],
    ) == pytest.approx((56, 0.5, 150))
