"""Models that impute missing load and sport values in exported sessions."""

from __future__ import annotations

import sys

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.parsing import parse_enum
from paceline.models.learning import (
    feature_vector,
    fit_and_transform,
    in_test_period,
    safe_log,
)
from paceline.operators.loading import load_activities
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, Settings

# Longer sessions indicate a watch left running, so their duration does not predict load.
MAX_PLAUSIBLE_MINUTES = 480
# Ratios of mean to threshold heart rate outside this range are treated as sensor faults.
PLAUSIBLE_INTENSITY_RANGE = (0.4, 1.3)


def estimate_missing_load(
    workouts: DataFrame,
    settings: Settings = DEFAULTS,
    max_load: float = sys.float_info.max,
) -> DataFrame:
    """Return ``predicted_load`` for workouts with a null load and for the recent holdout set.

    Load is modelled as the product of duration, a power of intensity and a per-sport factor, so it
    is fitted by least squares in log space. Sessions without a usable heart rate get separate
    factors. Predictions are capped at ``max_load``, which by default only keeps them finite.
    """
    intensity = _intensity()
    has_valid_duration = F.col("duration_min") <= MAX_PLAUSIBLE_MINUTES
    features = {
        "log_minutes": F.when(has_valid_duration, F.log("duration_min")),
        "log_intensity": F.log(intensity),
    }
    for sport in settings.sports:
        is_sport = F.col("sport") == sport
        features[sport] = is_sport
        features[f"{sport}_without_intensity"] = is_sport & intensity.isNull()
        features[f"{sport}_left_running"] = is_sport & ~has_valid_duration
    subset = (
        F.when(F.col("load").isNull(), "missing")
        .when(in_test_period(workouts), "test")
        .otherwise("training")
    )
    dataset = workouts.where(
        (F.col("duration_min") > 0) & ~(F.col("load") <= 0).eqNullSafe(True)
    )
    dataset = checkpoint(
        dataset.select(
            "workout_id", subset.alias("subset"), "load", feature_vector(features)
        )
    )
    is_training = F.col("subset") == "training"
    predictions = fit_and_transform(
        LinearRegression(solver="normal", regParam=1e-6),
        dataset.where(is_training).withColumn("label", F.log("load")),
        dataset.where(~is_training),
        prediction=F.lit(float("-inf")),
    )
    estimate = F.least(F.exp("prediction"), F.lit(max_load))
    return predictions.select(
        "workout_id", "subset", "load", estimate.alias("predicted_load")
    )


def suggest_sport(exports: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``predicted_sport`` for rows without a known label and for the recent holdout set.

    A decision tree classifies the sport from duration, load rate and heart rate. ``confidence`` is
    the fraction of training rows in the same leaf that have the predicted sport.
    """
    sports = F.lit(list(settings.sports))
    labelled = exports.withColumn(
        "stated_sport", parse_enum(F.col("sport"), settings.sports)
    )
    load_rate = F.try_divide("load", "duration_min")
    features = {
        "log_minutes": safe_log(F.col("duration_min")),
        "log_rate": safe_log(load_rate),
        "has_load": F.col("load") > 0,
        "heart_rate": F.col("hr_mean"),
        "log_rate_for_heart_rate": safe_log(load_rate) - 2 * safe_log(F.col("hr_mean")),
        "log_rate_for_intensity": safe_log(load_rate) - 2 * F.log(_intensity()),
        "has_swim_pace": F.col("css_pace_s_per_100m").isNotNull(),
    }
    activities = load_activities(labelled, settings, keep=("row_id", "stated_sport"))
    dataset = checkpoint(
        activities.select(
            "row_id", "start_time", "stated_sport", feature_vector(features)
        )
    )
    subset = (
        F.when(F.col("stated_sport").isNull(), "unknown")
        .when(in_test_period(dataset), "test")
        .otherwise("training")
    )
    dataset = dataset.withColumn("subset", subset)
    is_training = F.col("subset") == "training"
    label = (F.array_position(sports, F.col("stated_sport")) - 1).cast("double")
    predictions = fit_and_transform(
        DecisionTreeClassifier(maxDepth=8, minInstancesPerNode=10, seed=0),
        dataset.where(is_training).withColumn("label", label),
        dataset.where(~is_training),
        prediction=F.lit(len(settings.sports) - 1),
        probability=array_to_vector(F.array(F.lit(0.0))),
    )
    return predictions.select(
        "row_id",
        "subset",
        F.col("stated_sport").alias("sport"),
        sports[F.col("prediction").cast("int")].alias("predicted_sport"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _intensity() -> Column:
    ratio = F.try_divide("hr_mean", "lthr")
    return F.when(ratio.between(*PLAUSIBLE_INTENSITY_RANGE), ratio)
