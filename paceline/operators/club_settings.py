"""Processes multiple clubs in one job, each with its own settings.

Settings are joined onto each athlete's rows as columns, so one job handles any number of clubs.
Each setting falls back independently to the run default if the club's value is missing or invalid.
"""

from __future__ import annotations

from dataclasses import asdict, fields
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import to_utc_date, week_start
from paceline.functions.numbers import sum_or_zero
from paceline.functions.parsing import parse_enum
from paceline.functions.zones import has_heart_rate, heart_rate_ratio, zone_number
from paceline.operators.cleaning import clean_timelines
from paceline.operators.fitness import with_fitness
from paceline.operators.timeline import training_days
from paceline.operators.workload import WORKLOAD_COLUMNS, with_workload
from paceline.scale.crowding import Ordering, apply_per_athlete, join_athlete_lookup
from paceline.schema import SESSION_COLUMNS
from paceline.settings import (
    DEFAULTS,
    WEEKDAYS,
    AthleteDefaults,
    DedupRule,
    FitnessSpans,
    Settings,
    WorkloadRule,
)

Section = TypeVar("Section")


def configured_cleaning(
    activities: DataFrame,
    athletes: DataFrame,
    clubs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean sessions using each club's deduplication tolerance and default thresholds."""
    setting_exprs = _resolve_numeric_settings(
        settings, "dedup"
    ) | _resolve_numeric_settings(settings, "athlete_defaults")
    resolver = _ClubSettingsResolver(athletes, clubs, setting_exprs)

    def clean(df: DataFrame, ordering: Ordering) -> DataFrame:
        return clean_timelines(
            resolver.add_to(df),
            ordering,
            tolerance_s=_as_columns(DedupRule).overlap_tolerance_s,
            max_gap_min=settings.stitch.max_gap_min,
            defaults=_as_columns(AthleteDefaults),
        )

    raw = activities.select("row_id", *SESSION_COLUMNS)
    return apply_per_athlete(raw, clean).select(*SESSION_COLUMNS)


def configured_load_model(
    sessions: DataFrame,
    athletes: DataFrame,
    clubs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute fitness curves and overreach flags using each club's spans and limits."""
    setting_exprs = _resolve_numeric_settings(
        settings, "pmc"
    ) | _resolve_numeric_settings(
        settings, "acwr", may_be_zero=("flag_threshold", "min_chronic_load")
    )
    days = _ClubSettingsResolver(athletes, clubs, setting_exprs).add_to(
        training_days(sessions)
    )
    model = with_workload(
        with_fitness(days, _as_columns(FitnessSpans)), _as_columns(WorkloadRule)
    )
    return model.select("athlete_id", "date", "ctl", "atl", "tsb", *WORKLOAD_COLUMNS)


def configured_zones(
    sessions: DataFrame,
    athletes: DataFrame,
    clubs: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Aggregate sessions and minutes by athlete, week and zone, using per-club zones and weeks."""
    edges, labels = _resolve_zones(settings)
    is_valid = _zone_validation_error(edges, labels).isNull()
    weekday = parse_enum(F.col("week_anchor"), WEEKDAYS)
    anchor = F.array_position(F.lit(list(WEEKDAYS)), weekday).cast("int") - 1
    default_anchor = WEEKDAYS.index(settings.week_anchor.upper())
    setting_exprs = {
        "edges": F.when(is_valid, edges).otherwise(
            F.lit(list(settings.zones.edges_pct_lthr))
        ),
        "labels": F.when(is_valid, labels).otherwise(
            F.lit(list(settings.zones.labels))
        ),
        "anchor": F.when(anchor >= 0, anchor).otherwise(default_anchor),
    }
    return (
        _ClubSettingsResolver(athletes, clubs, setting_exprs)
        .add_to(sessions.where(has_heart_rate()), salted=True)
        .withColumn(
            "zone_no", zone_number(heart_rate_ratio(), _setting_column("edges"))
        )
        .where(F.col("zone_no").isNotNull())
        .groupBy(
            "athlete_id",
            week_start(to_utc_date("start_time"), _setting_column("anchor")).alias(
                "week_start"
            ),
            "zone_no",
            F.get(_setting_column("labels"), F.col("zone_no") - 1).alias("zone_label"),
        )
        .agg(
            F.count("*").alias("sessions"), sum_or_zero("duration_min").alias("minutes")
        )
    )


def unusable_zone_settings(
    clubs: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return clubs whose invalid zones fall back to the defaults, with the error in ``problem``."""
    error = _zone_validation_error(*_resolve_zones(settings)).alias("problem")
    return clubs.select("club_id", "club_name", error).where(
        F.col("problem").isNotNull()
    )


class _ClubSettingsResolver:
    """Evaluates setting expressions once per club and joins the results to its athletes."""

    def __init__(
        self, athletes: DataFrame, clubs: DataFrame, exprs: dict[str, Column]
    ) -> None:
        settings_struct = F.struct(
            *(expr.alias(name) for name, expr in exprs.items())
        ).alias("_own")
        null_club = clubs.sparkSession.range(1).select(
            *(
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in clubs.schema
            )
        )
        members = athletes.join(clubs.select("club_id", settings_struct), "club_id")
        self._members = members.select("athlete_id", "_own")
        self._without_club = null_club.select(settings_struct).scalar()
        self._names = list(exprs)

    def add_to(self, df: DataFrame, *, salted: bool = False) -> DataFrame:
        """Add one column per setting. Athletes without a matching club get the defaults.

        Use ``salted`` when skewed accounts have not yet been aggregated or split out of ``df``.
        """
        if salted:
            joined = join_athlete_lookup(df, self._members)
        else:
            joined = df.join(self._members, "athlete_id", "left")
        resolved = joined.withColumn("_own", F.coalesce("_own", self._without_club))
        columns = {f"club_{name}": F.col("_own")[name] for name in self._names}
        return resolved.withColumns(columns).drop("_own")


def _setting_column(name: str) -> Column:
    return F.col(f"club_{name}")


def _as_columns(section: type[Section]) -> Section:
    """Build a settings section whose values are the columns added by ``_ClubSettingsResolver``."""
    return section(
        **{field.name: _setting_column(field.name) for field in fields(section)}
    )


def _resolve_numeric_settings(
    settings: Settings, section: str, may_be_zero: tuple[str, ...] = ()
) -> dict[str, Column]:
    """Resolve a section's numeric settings to the club's value if valid, else the run default."""
    resolved = {}
    for name, default in asdict(getattr(settings, section)).items():
        club_value = F.col(section)[name]
        is_valid = club_value >= 0 if name in may_be_zero else club_value > 0
        resolved[name] = F.when(is_valid, club_value).otherwise(default)
    return resolved


def _resolve_zones(settings: Settings) -> tuple[Column, Column]:
    edges = F.coalesce(
        "zones.edges_pct_lthr", F.lit(list(settings.zones.edges_pct_lthr))
    )
    return edges, F.coalesce("zones.labels", F.lit(list(settings.zones.labels)))


def _zone_validation_error(edges: Column, labels: Column) -> Column:
    non_increasing_edges = F.filter(edges, lambda edge, i: edge >= F.get(edges, i + 1))
    return (
        F.when(F.exists(edges, F.isnull) | F.exists(labels, F.isnull), "null_entry")
        .when(F.size(non_increasing_edges) > 0, "edges_not_rising")
        .when(F.size(labels) != F.size(edges) - 1, "labels_do_not_fit_edges")
    )
