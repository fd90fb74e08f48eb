"""Helpers for fitting Spark ML estimators on named feature expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date
from paceline.operators.timeline import latest_day
from paceline.session import get_unique_work_dir

# Number of most recent days held out for testing. Models are trained on earlier days only.
TEST_DAYS = 90


def feature_vector(features: Mapping[str, Column]) -> Column:
    """Assemble the ``features`` vector column, encoding null as 0 and true as 1."""
    values = [F.zeroifnull(value.cast("double")) for value in features.values()]
    return array_to_vector(F.array(*values)).alias("features")


def in_test_period(sessions: DataFrame) -> Column:
    """Return whether a row starts in the test period ending on the latest day of ``sessions``."""
    return F.datediff(latest_day(sessions), to_utc_date("start_time")) < TEST_DAYS


def safe_log(value: Column) -> Column:
    """Return the natural logarithm of a positive, finite value, and null otherwise."""
    return F.when(value < float("inf"), F.log(value))


def fit_and_transform(
    estimator: Estimator, train_df: DataFrame, df: DataFrame, **fallback_columns: Column
) -> DataFrame:
    """Fit ``estimator`` on ``train_df`` and return ``df`` with the model's output columns.

    If ``train_df`` is empty, skip fitting and add ``fallback_columns`` instead.
    """
    if train_df.isEmpty():
        return df.withColumns(fallback_columns)
    model = estimator.fit(train_df)
    if getattr(model, "hasSummary", False):
        # A training summary can reference the SparkSession, which is not serializable once it has
        # observed any metrics. Saving and reloading the model drops the summary.
        path = get_unique_work_dir(df.sparkSession, "model")
        model.save(path)
        model = type(model).load(path)
    return model.transform(df)
