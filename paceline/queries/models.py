"""Queries that fit statistical and machine learning models to workout history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.models import (
    banister,
    calibration,
    forecasts,
    missing_values,
    response,
    training_groups,
)
from paceline.queries.athletes import read_workouts_and_plan
from paceline.sources.tables import read_table


def learn_missing_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict load for workouts where it is missing and for the holdout set."""
    return missing_values.estimate_missing_load(read_table(spark, data_dir, "workouts"))


def learn_sport_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sport for export rows with a missing or unknown label and for the holdout set."""
    return missing_values.suggest_sport(read_table(spark, data_dir, "export_rows"))


def forecast_weekly_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each athlete's weekly load one week ahead over the last 12 complete weeks."""
    return forecasts.forecast_weekly_load(*read_workouts_and_plan(spark, data_dir))


def predict_overreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that an unflagged athlete is flagged for overreach within a week."""
    return forecasts.predict_overreach(read_table(spark, data_dir, "workouts"))


def cluster_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster athletes into five training groups by their mix of sports."""
    return training_groups.cluster_athletes(read_table(spark, data_dir, "workouts"))


def calibrate_source_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression per sport that maps watch load to the preferred source's scale."""
    return calibration.calibrate_source_load(
        read_table(spark, data_dir, "stored_activities")
    )


def fit_fitness_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fitness EWMA span that correlates best with each athlete's threshold power."""
    return response.fit_fitness_span(read_table(spark, data_dir, "workouts"))


def fit_fitness_fatigue_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Banister fitness-fatigue model per athlete and derive the taper from it."""
    return banister.fit_fitness_fatigue(read_table(spark, data_dir, "workouts"))
