"""Queries for cross-athlete comparisons and club-level aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paceline.operators import club, cohort, previews, volume
from paceline.operators import linked_accounts as links
from paceline.operators.fitness import fitness_curves
from paceline.sources.tables import read_table


def weekly_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly load of each active athlete."""
    return volume.weekly_load(read_table(spark, data_dir, "workouts"))


def cohort_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's load trend z-score relative to all athletes on the same day."""
    return cohort.cohort_zscores(read_table(spark, data_dir, "workouts"))


def per_club_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's load trend z-score within their club."""
    return cohort.per_club_zscores(*_read_workouts_and_athletes(spark, data_dir))


def ramp_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all athletes by load increase between the last two 14-day periods."""
    return cohort.ramp_ranking(read_table(spark, data_dir, "workouts"))


def club_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten athletes by fitness."""
    return club.leaderboard(read_table(spark, data_dir, "workouts"))


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten at the end of every week, with each athlete's previous rank."""
    return club.leaderboard_history(
        fitness_curves(read_table(spark, data_dir, "workouts"))
    )


def club_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's exact season-load percentile."""
    return club.percentiles(read_table(spark, data_dir, "workouts"))


def per_club_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rostered athlete's season-load rank and percentile within their club."""
    return club.club_standings(*_read_workouts_and_athletes(spark, data_dir))


def club_fitness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median club fitness per week."""
    return club.fitness_summary(fitness_curves(read_table(spark, data_dir, "workouts")))


def season_load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's cumulative season load as of each nightly dashboard refresh."""
    return club.nightly_season_totals(read_table(spark, data_dir, "workouts"))


def recent_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each athlete's load in the last seven days with the previous seven."""
    return club.recent_form(read_table(spark, data_dir, "workouts"))


def club_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume and active athlete counts by club, month and sport, with subtotals."""
    return club.volume_rollup(*_read_workouts_and_athletes(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components based on shared workouts."""
    return links.linked_accounts(read_table(spark, data_dir, "workouts"))


def approx_club_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate season-load percentiles for a quick preview."""
    return previews.approx_percentiles(read_table(spark, data_dir, "workouts"))


def approx_fitness_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate weekly quantile bands of club fitness."""
    return previews.fitness_bands(
        fitness_curves(read_table(spark, data_dir, "workouts"))
    )


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily counts of recently active athletes per club."""
    return previews.active_athletes(*_read_workouts_and_athletes(spark, data_dir))


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of session load and duration by sport and month."""
    return previews.session_quantiles(read_table(spark, data_dir, "workouts"))


def _read_workouts_and_athletes(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in ("workouts", "athletes")]
