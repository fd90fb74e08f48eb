"""Fits the Banister model ``power = baseline + gain * fitness - gain * fatigue`` to each athlete.

Spark aggregates sessions by day and groups by athlete, so group size is bounded by the date range.
For fixed time constants, the gains are solved by least squares. The two time constants are found by
iterative grid refinement. Each response curve is smooth in its time constant, so the curves are
computed in a single pass over the days for a fixed set of constants and interpolated between them.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paceline.models.response import MIN_OBSERVATIONS
from paceline.operators.timeline import repartition_by_athlete, training_days
from paceline.shipping import ship_package

_INTERPOLATION_POINTS = 64
_GRID_REFINEMENTS = 22
_GRID = np.linspace(-1, 1, 17)
# Minimum improvement in R-squared required to add a term to the model.
_MIN_FIT_IMPROVEMENT = 1e-9
_MIN_VARIANCE = 1e-12

_FLOAT_COLUMNS = "baseline fitness_gain fatigue_gain fitness_days fatigue_days taper_days r2 rmse".split()
_SCHEMA = pa.schema(
    {"athlete_id": pa.string()}
    | dict.fromkeys(_FLOAT_COLUMNS, pa.float64())
    | {"observations": pa.int64(), "at_bound": pa.bool_()}
)


@dataclass(frozen=True)
class TimeConstantBounds:
    """Search bounds for the time constants, in days.

    The fitness constant must be at least ``min_ratio`` times the fatigue constant; otherwise the
    two terms are too collinear to separate.
    """

    fitness_days: tuple[float, float] = (3.0, 730.0)
    fatigue_days: tuple[float, float] = (0.5, 365.0)
    min_ratio: float = 1.25


def fit_fitness_fatigue(
    sessions: DataFrame, bounds: TimeConstantBounds = TimeConstantBounds()
) -> DataFrame:
    """Fit a model per athlete, skipping those with too few or constant threshold power values.

    Gains are non-negative, and a term with zero gain has a null time constant. ``taper_days`` is
    the period before a race in which a session has a net negative effect; it is null if the fitness
    gain is zero. ``at_bound`` flags fits determined by ``bounds`` rather than by the data.
    """

    def fit_athlete(days: pa.Table) -> pa.Table:
        days = days.sort_by("day")
        power = days["power"].drop_null().to_numpy()
        if len(power) < MIN_OBSERVATIONS or np.ptp(power) == 0:
            return _SCHEMA.empty_table()
        with np.errstate(all="ignore"):
            model = _AthleteHistory(days, bounds).best_model()
        athlete = {
            "athlete_id": days["athlete_id"][0].as_py(),
            "observations": len(power),
        }
        return pa.Table.from_pylist([athlete | model], _SCHEMA)

    ship_package(sessions.sparkSession)
    days = training_days(sessions, F.max("ftp").alias("power"))
    model_input = days.select(
        "athlete_id", F.unix_date("date").alias("day"), "load", "power"
    )
    by_athlete = repartition_by_athlete(model_input).groupBy("athlete_id")
    return by_athlete.applyInArrow(fit_athlete, from_arrow_schema(_SCHEMA))


class _AthleteHistory:
    """One athlete's power observations and response curves.

    The curves are represented as Chebyshev series in the log of the time constant (tau).
    """

    def __init__(self, days: pa.Table, bounds: TimeConstantBounds) -> None:
        self._limits = np.log([bounds.fitness_days, bounds.fatigue_days])
        self._min_gap = np.log(bounds.min_ratio)
        nodes = np.polynomial.chebyshev.chebpts1(_INTERPOLATION_POINTS)
        log_taus = self._limits.min() + np.ptp(self._limits) * (nodes + 1) / 2
        decay_rates = np.exp(-log_taus)
        curves = np.outer(days["load"].to_numpy(), -np.expm1(-decay_rates))
        decay_factors = np.exp(-np.outer(np.diff(days["day"].to_numpy()), decay_rates))
        for previous, current, decay in zip(curves, curves[1:], decay_factors):
            current += previous * decay

        observed_curves = curves[days["power"].is_valid().to_numpy()]
        coefficients = np.linalg.solve(self._basis(log_taus), observed_curves.T)
        self._power = days["power"].drop_null().to_numpy()
        self._means = coefficients.mean(axis=1)
        self._moments = np.cov(coefficients, self._power, bias=True)

    def best_model(self) -> dict[str, Any]:
        """Return the best fit with non-negative gains, using both terms, one, or neither."""
        fits = [
            (0.0, np.zeros(2), np.zeros(2)),
            *map(self._zoom, ([1, 0], [0, 1], [1, 1])),
        ]
        r2, gains, log_taus = max(
            fits, key=lambda f: f[0] - _MIN_FIT_IMPROVEMENT * np.count_nonzero(f[1])
        )
        is_active, (fitness_tau, fatigue_tau), (fitness_gain, fatigue_gain) = (
            gains > 0,
            np.exp(log_taus),
            gains,
        )
        at_bound = np.isclose(log_taus[:, None], self._limits, atol=1e-3).any(axis=1)
        at_min_ratio = (
            is_active.all() and log_taus[0] - log_taus[1] < self._min_gap + 1e-3
        )
        impulse_ratio = (
            fatigue_gain
            * np.expm1(-1 / fatigue_tau)
            / (fitness_gain * np.expm1(-1 / fitness_tau))
        )
        taper_days = (
            max(np.log(impulse_ratio) / (1 / fatigue_tau - 1 / fitness_tau), 0)
            if is_active.all()
            else 0.0
        )
        return {
            "baseline": self._power.mean()
            - [fitness_gain, -fatigue_gain] @ self._basis(log_taus) @ self._means,
            "fitness_gain": fitness_gain,
            "fatigue_gain": fatigue_gain,
            "fitness_days": fitness_tau if fitness_gain else None,
            "fatigue_days": fatigue_tau if fatigue_gain else None,
            "taper_days": taper_days if fitness_gain else None,
            "r2": min(r2, 1.0),
            "rmse": np.sqrt(max(1 - r2, 0) * self._power.var()),
            "at_bound": bool((at_bound & is_active).any() or at_min_ratio),
        }

    def _zoom(self, term_mask: list[int]) -> tuple[float, np.ndarray, np.ndarray]:
        """Grid-search the selected terms and return R-squared, gains and log time constants."""
        centre = self._limits.mean(axis=1)
        radius = np.ptp(self._limits, axis=1) / 2
        for _ in range(_GRID_REFINEMENTS):
            fitness_grid, fatigue_grid = np.clip(
                centre + np.outer(_GRID, radius), *self._limits.T
            ).T
            r2, gains = self._least_squares(fitness_grid, fatigue_grid, term_mask)
            row, column = np.unravel_index(r2.argmax(), r2.shape)
            centre = np.array([fitness_grid[row], fatigue_grid[column]])
            radius = radius / 2
        return r2[row, column], gains[:, row, column], centre

    def _least_squares(
        self, fitness_grid: np.ndarray, fatigue_grid: np.ndarray, term_mask: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return R-squared (-1 if infeasible) and gains for each pair of log time constants."""
        fitness = self._basis(fitness_grid)
        fatigue = -self._basis(fatigue_grid)
        coef_cov = self._moments[:-1, :-1]
        power_cov = self._moments[:-1, -1]
        fitness_var, fatigue_var = (
            ((basis @ coef_cov) * basis).sum(axis=1) for basis in (fitness, fatigue)
        )
        fitness_cov = fitness @ power_cov
        fatigue_cov = fatigue @ power_cov
        fitness_var = fitness_var[:, None]
        fitness_cov = fitness_cov[:, None]
        cross_cov = fitness @ coef_cov @ fatigue.T
        if all(term_mask):
            determinant = fitness_var * fatigue_var - cross_cov**2
            fitness_gain = (
                fitness_cov * fatigue_var - fatigue_cov * cross_cov
            ) / determinant
            fatigue_gain = (
                fatigue_cov * fitness_var - fitness_cov * cross_cov
            ) / determinant
            is_identifiable = (determinant > 1e-9 * fitness_var * fatigue_var) & (
                determinant > _MIN_VARIANCE**2
            )
            is_identifiable &= fitness_grid[:, None] - fatigue_grid >= self._min_gap
        else:
            zeros = np.zeros_like(cross_cov)
            fitness_gain = zeros + fitness_cov / fitness_var if term_mask[0] else zeros
            fatigue_gain = zeros + fatigue_cov / fatigue_var if term_mask[1] else zeros
            is_identifiable = (
                fitness_var if term_mask[0] else fatigue_var
            ) > _MIN_VARIANCE
        r2 = (fitness_gain * fitness_cov + fatigue_gain * fatigue_cov) / self._moments[
            -1, -1
        ]
        is_feasible = (
            is_identifiable
            & (fitness_gain >= 0)
            & (fatigue_gain >= 0)
            & np.isfinite(r2)
        )
        return np.where(is_feasible, r2, -1), np.stack([fitness_gain, fatigue_gain])

    def _basis(self, log_taus: np.ndarray) -> np.ndarray:
        scaled = np.clip(
            2 * (log_taus - self._limits.min()) / np.ptp(self._limits) - 1, -1, 1
        )
        return np.cos(np.outer(np.arccos(scaled), np.arange(_INTERPOLATION_POINTS)))
