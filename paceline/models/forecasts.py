"""One-week-ahead forecasts of training load and overreaching risk."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import week_start
from paceline.functions.numbers import COMPARE_DECIMALS
from paceline.models.learning import TEST_DAYS, feature_vector, fit_and_transform
from paceline.operators.timeline import (
    athlete_window,
    daily_load,
    latest_day,
    trailing_days_window,
)
from paceline.operators.training_plan import ATHLETE_WEEK_KEY
from paceline.operators.volume import weekly_volume
from paceline.operators.workload import with_workload
from paceline.session import checkpoint
from paceline.settings import DEFAULTS, Settings

TEST_WEEKS = 12
MIN_HISTORY_WEEKS = 4
WARNING_DAYS = 7
# Default for ``max_ratio``. Ratio features are clipped to this value so that a single outlier
# cannot dominate the fit. No rows are dropped, and labels and forecasts are not clipped.
MAX_RATIO = 4.0


def forecast_weekly_load(
    sessions: DataFrame,
    plan: DataFrame,
    settings: Settings = DEFAULTS,
    max_ratio: float = MAX_RATIO,
) -> DataFrame:
    """Forecast the load of each recent complete week from earlier weeks and the training plan.

    Uses a linear regression on recent load and planned load, with the latter scaled by the
    athlete's past plan compliance. Weeks without a plan get separate coefficients.
    """
    window = athlete_window("week_start")
    load = F.col("load_total")
    planned = F.when(F.col("planned_load") > 0, F.col("planned_load"))

    def trailing_mean(weeks: int) -> Column:
        return F.avg(load).over(window.rowsBetween(-weeks, -1))

    def scale_plan_by_compliance(weeks: int) -> Column:
        lookback_window = window.rowsBetween(-weeks, -1)
        completed_load = F.sum(F.when(planned.isNotNull(), load)).over(lookback_window)
        compliance = F.try_divide(completed_load, F.sum(planned).over(lookback_window))
        return planned * _clip_ratio(F.coalesce(compliance, F.lit(1)), max_ratio)

    history = {f"mean_of_{weeks}": trailing_mean(weeks) for weeks in (1, 2, 4, 12, 26)}
    history["four_weeks_ago"] = F.lag(load, 4).over(window)
    history["usual_after_idle_week"] = F.when(trailing_mean(1) == 0, trailing_mean(26))
    features = {
        **history,
        **{
            f"{name}_unplanned": F.when(planned.isNull(), value)
            for name, value in history.items()
        },
        "plan": planned,
        "plan_after_idle_week": F.when(trailing_mean(1) == 0, planned),
        **{
            f"plan_as_kept_over_{weeks}": scale_plan_by_compliance(weeks)
            for weeks in (2, 26)
        },
    }
    weeks_ago = (
        F.datediff(week_start(latest_day(sessions), settings.week_anchor), "week_start")
        / 7
    )
    weekly_features = (
        weekly_volume(sessions, settings)
        .join(plan, ATHLETE_WEEK_KEY, "left")
        .select(
            *ATHLETE_WEEK_KEY,
            load.alias("actual_load"),
            F.lag(load).over(window).alias("previous_load"),
            F.row_number().over(window).alias("week_no"),
            weeks_ago.alias("weeks_ago"),
            # Errors grow with volume, so downweight high-volume athletes to limit their influence.
            (1 / (1 + F.abs(trailing_mean(26)) + F.abs(F.zeroifnull(planned)))).alias(
                "weight"
            ),
            feature_vector(features),
        )
    )
    dataset = checkpoint(weekly_features.where(F.col("week_no") > MIN_HISTORY_WEEKS))
    predictions = fit_and_transform(
        LinearRegression(
            labelCol="actual_load", weightCol="weight", solver="normal", regParam=1e-3
        ),
        dataset.where(F.col("weeks_ago") > TEST_WEEKS),
        dataset.where(F.col("weeks_ago").between(1, TEST_WEEKS)),
        prediction=F.col("previous_load"),
    )
    forecast = F.greatest(F.nanvl("prediction", "previous_load"), F.lit(0.0))
    return predictions.select(
        *ATHLETE_WEEK_KEY,
        "actual_load",
        "previous_load",
        forecast.alias("predicted_load"),
    )


def predict_overreach(
    sessions: DataFrame, settings: Settings = DEFAULTS, max_ratio: float = MAX_RATIO
) -> DataFrame:
    """Predict, for each test day, the ``risk`` that an unflagged athlete is flagged within a week.

    Uses a logistic regression on the load distribution over the chronic window and the athlete's
    historical flag rate. It is trained only on days whose one-week label window ends before the
    test period starts.
    """
    acwr_settings = settings.acwr
    window = athlete_window("date")
    label_window = window.rowsBetween(1, WARNING_DAYS)

    def trailing_load_ratio(days: int) -> Column:
        return _clip_ratio(
            F.try_divide(F.sum("load").over(trailing_days_window(days)), "chronic"),
            max_ratio,
        )

    chronic_window = trailing_days_window(acwr_settings.chronic_days)
    load_concentration = F.try_divide(
        F.sqrt(F.sum(F.col("load") ** 2).over(chronic_window)), "chronic"
    )
    features = {
        **{
            f"share_of_last_{days}": trailing_load_ratio(days)
            for days in (1, 2, 4, 7, 14, 21, 24)
        },
        "acwr_squared": _clip_ratio(F.col("acwr"), max_ratio) ** 2,
        "unevenness": _clip_ratio(load_concentration, max_ratio),
        "flag_rate": F.avg(F.col("flag").cast("int")).over(window),
    }
    daily_features = with_workload(daily_load(sessions), acwr_settings).withColumns(
        {
            "flagged_soon": F.bool_or("flag").over(label_window),
            "days_left": F.count("*").over(label_window),
            "age": F.datediff(latest_day(sessions), "date"),
            "features": feature_vector(features),
        }
    )
    has_baseline = (
        F.round("chronic", COMPARE_DECIMALS) >= acwr_settings.min_chronic_load
    )
    dataset = daily_features.where(
        ~F.col("flag") & (F.col("days_left") == WARNING_DAYS) & has_baseline
    )
    dataset = checkpoint(
        dataset.select("athlete_id", "date", "flagged_soon", "age", "features")
    )
    train_df = dataset.where(F.col("age") >= TEST_DAYS + WARNING_DAYS)
    predictions = fit_and_transform(
        LogisticRegression(maxIter=20, regParam=1e-4, tol=1e-4),
        train_df.withColumn("label", F.col("flagged_soon").cast("double")),
        dataset.where(F.col("age") < TEST_DAYS),
        probability=array_to_vector(F.array(F.lit(0.5), F.lit(0.5))),
    )
    risk = F.zeroifnull(F.get(vector_to_array("probability"), 1))
    return predictions.select("athlete_id", "date", "flagged_soon", risk.alias("risk"))


def _clip_ratio(ratio: Column, max_ratio: float) -> Column:
    return F.least(F.greatest(ratio, F.lit(0.0)), F.lit(max_ratio))
