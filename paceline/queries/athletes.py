"""Per-athlete queries: volume, zones, fitness, workload and training plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import (
    club_settings,
    cohort,
    fitness,
    migration,
    timeline,
    training_plan,
    volume,
    workload,
)
from paceline.operators import readiness_grid as grids
from paceline.sources.output import Output
from paceline.sources.tables import read_table


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's gap-filled daily load."""
    return timeline.daily_load(read_table(spark, data_dir, "workouts"))


def training_day_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's daily load, excluding rest days."""
    return timeline.training_days(read_table(spark, data_dir, "workouts"))


def weekly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly minutes and load per athlete, split by sport."""
    return volume.weekly_volume(read_table(spark, data_dir, "workouts"))


def volume_by_week_ending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume by week ending Monday, to match reports that use that convention."""
    return migration.volume_by_week_ending(read_table(spark, data_dir, "workouts"))


def session_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training zone of each workout with heart-rate data."""
    zones_df = volume.session_zones(read_table(spark, data_dir, "workouts"))
    return zones_df.select("workout_id", "athlete_id", "hr_ratio", "zone_label")


def time_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly minutes per athlete in each heart-rate zone."""
    return volume.time_in_zones(read_table(spark, data_dir, "workouts"))


def configured_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly zone minutes using per-club zones, and write a report of invalid settings."""
    workouts, athletes, clubs = _read_club_settings_inputs(spark, data_dir)
    invalid_settings = club_settings.unusable_zone_settings(clubs)
    Output.fresh(spark, "zones").write_table("unusable_settings", invalid_settings)
    return club_settings.configured_zones(workouts, athletes, clubs)


def monthly_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per athlete, sport and month."""
    return volume.monthly_summaries(read_table(spark, data_dir, "workouts"))


def season_over_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's weekly and year-to-date load with the same week a year earlier."""
    return volume.season_over_season(read_table(spark, data_dir, "workouts"))


def fitness_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's daily fitness (CTL), fatigue (ATL) and form (TSB)."""
    return fitness.fitness_curves(read_table(spark, data_dir, "workouts"))


def acwr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily acute-to-chronic workload ratio and its overreach flag."""
    return workload.acwr_flags(read_table(spark, data_dir, "workouts"))


def configured_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fitness curves and overreach flags using per-club window lengths and thresholds."""
    return club_settings.configured_load_model(
        *_read_club_settings_inputs(spark, data_dir)
    )


def load_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's smoothed load on training days."""
    return cohort.load_trend(read_table(spark, data_dir, "workouts"))


def readiness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each athlete's daily readiness relative to their trailing three weeks."""
    return fitness.readiness_scores(read_table(spark, data_dir, "workouts"))


def readiness_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the athlete readiness grid for the club's latest dates and return it unpivoted."""
    grid = grids.readiness_grid(read_table(spark, data_dir, "workouts"))
    return grids.unpivot_grid(
        Output.fresh(spark, "readiness").write_table("grid", grid)
    )


def overreach_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive flagged days into episodes."""
    return workload.overreach_episodes(read_table(spark, data_dir, "workouts"))


def training_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed long breaks, with fitness before and after and the comeback flag count."""
    return workload.training_breaks(read_table(spark, data_dir, "workouts"))


def late_flag_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overreach flags that changed after being read, due to late-arriving workouts."""
    return workload.late_flag_revisions(read_table(spark, data_dir, "workouts"))


def plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's weekly load with the coach's plan."""
    return training_plan.plan_vs_actual(*read_workouts_and_plan(spark, data_dir))


def plan_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each athlete's plan adherence over the season."""
    return training_plan.plan_adherence(*read_workouts_and_plan(spark, data_dir))


def fitness_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each athlete's fitness curves four weeks ahead, assuming they follow the plan."""
    return training_plan.fitness_projection(*read_workouts_and_plan(spark, data_dir))


def safe_load_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's maximum daily load that avoids an ACWR flag for the next 14 days."""
    return training_plan.safe_load_schedule(read_table(spark, data_dir, "workouts"))


def read_workouts_and_plan(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the workouts and training plan used as inputs by several queries."""
    plan = training_plan.load_training_plan(
        read_table(spark, data_dir, "training_plans")
    )
    return read_table(spark, data_dir, "workouts"), plan


def _read_club_settings_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("workouts", "athletes", "club_settings")
    ]
