"""Selects, per athlete, the fitness span that best correlates with tested threshold power.

The fit is linear for a given span, so a single aggregation per athlete computes the moments for
all candidate spans, and the best fit is selected within the resulting row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.numbers import COMPARE_DECIMALS
from paceline.operators.fitness import with_curves
from paceline.operators.timeline import training_days

FITNESS_SPANS = (14, 28, 42, 56, 84, 112)
MIN_OBSERVATIONS = 30
# A curve whose range is at most this is effectively constant and has no explanatory power.
MIN_CURVE_RANGE = 1e-6


def fit_fitness_span(
    sessions: DataFrame, spans: Sequence[int] = FITNESS_SPANS
) -> DataFrame:
    """Return each athlete's best span and the linear fit of threshold power on its curve."""

    def fit_span(span: int) -> Column:
        curve = F.col(_curve_column_name(span))
        correlation = F.try_divide(
            curve["with_power"], F.sqrt(curve["variance"] * F.col("variance"))
        )
        slope = F.try_divide(curve["with_power"], curve["variance"])
        fit = F.struct(
            -F.round(correlation, COMPARE_DECIMALS),
            F.lit(span).alias("span_days"),
            correlation.alias("correlation"),
            slope.alias("slope"),
            (F.col("mean") - slope * curve["mean"]).alias("intercept"),
        )
        return F.when(curve["is_usable"], fit)

    best_fit = F.array_min(F.array(*map(fit_span, spans))).alias("best")
    fits = _moments(sessions, spans).select("athlete_id", best_fit, "observations")
    fit_columns = [
        f"best.{name}" for name in ("span_days", "correlation", "slope", "intercept")
    ]
    return fits.where(F.col("best").isNotNull()).select(
        "athlete_id", *fit_columns, "observations"
    )


def _moments(sessions: DataFrame, spans: Sequence[int]) -> DataFrame:
    """Compute power and curve moments for athletes with enough observations and varying power."""
    curves = {_curve_column_name(span): span for span in spans}
    days = with_curves(training_days(sessions, F.max("ftp").alias("power")), curves)
    curve_aggs = [
        F.struct(
            F.avg(curve).alias("mean"),
            F.var_pop(curve).alias("variance"),
            F.covar_pop(curve, "power").alias("with_power"),
            (F.max(curve) - F.min(curve) > MIN_CURVE_RANGE).alias("is_usable"),
        ).alias(curve)
        for curve in curves
    ]
    moments = (
        days.where(F.col("power").isNotNull())
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("observations"),
            F.avg("power").alias("mean"),
            F.var_pop("power").alias("variance"),
            (F.min("power") < F.max("power")).alias("power_varies"),
            *curve_aggs,
        )
    )
    return moments.where(
        (F.col("observations") >= MIN_OBSERVATIONS) & F.col("power_varies")
    )


def _curve_column_name(span: int) -> str:
    return f"curve_{span}"
