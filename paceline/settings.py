"""Analytics settings, with defaults that a settings file can override."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, fields, is_dataclass, replace
from itertools import pairwise
from pathlib import Path
from typing import Any

WEEKDAYS = ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN")
OTHER_SPORT = "other"

# Legacy keys found in older settings files. They do not affect results.
_IGNORED_KEYS = frozenset({"timezone", "seed_days"})


@dataclass(frozen=True)
class FitnessSpans:
    """Spans, in days, of the fitness (CTL) and fatigue (ATL) curves."""

    ctl_days: int = 42
    atl_days: int = 7


@dataclass(frozen=True)
class WorkloadRule:
    """Windows and thresholds for the acute-to-chronic workload ratio."""

    acute_days: int = 7
    chronic_days: int = 28
    flag_threshold: float = 1.5
    min_chronic_load: float = 10.0


@dataclass(frozen=True)
class Zones:
    """Heart-rate zones: edges as fractions of threshold heart rate, and a label per zone."""

    edges_pct_lthr: tuple[float, ...] = (0.0, 0.68, 0.83, 0.94, 1.05, 2.0)
    labels: tuple[str, ...] = ("Z1", "Z2", "Z3", "Z4", "Z5")


@dataclass(frozen=True)
class AthleteDefaults:
    """Default thresholds for athletes who have none recorded."""

    ftp: float = 230.0
    lthr: float = 165.0
    css_pace_s_per_100m: float = 95.0


@dataclass(frozen=True)
class DedupRule:
    """Maximum difference in start time for two sessions to count as duplicates."""

    overlap_tolerance_s: int = 40


@dataclass(frozen=True)
class StitchRule:
    """Maximum cumulative gap between the segments of one session."""

    max_gap_min: float = 6.0


@dataclass(frozen=True)
class Settings:
    """All settings for a run. Field names match the keys in the settings file."""

    watch_zone: str = "America/New_York"
    week_anchor: str = "MON"
    sports: tuple[str, ...] = ("run", "ride", "swim", OTHER_SPORT)
    pmc: FitnessSpans = FitnessSpans()
    acwr: WorkloadRule = WorkloadRule()
    zones: Zones = Zones()
    athlete_defaults: AthleteDefaults = AthleteDefaults()
    dedup: DedupRule = DedupRule()
    stitch: StitchRule = StitchRule()

    def __post_init__(self) -> None:
        if self.week_anchor.upper() not in WEEKDAYS:
            raise ValueError(f"week_anchor must be one of {', '.join(WEEKDAYS)}")
        if not all(sport.isidentifier() and sport.islower() for sport in self.sports):
            raise ValueError("sports name columns, so they must be lower-case words")
        spans = (
            self.pmc.ctl_days,
            self.pmc.atl_days,
            self.acwr.acute_days,
            self.acwr.chronic_days,
        )
        if min(spans) < 1:
            raise ValueError("spans and windows must be at least one day long")
        if min(self.dedup.overlap_tolerance_s, self.stitch.max_gap_min) < 0:
            raise ValueError(
                "the copy tolerance and the stitch gap must not be negative"
            )
        edges = self.zones.edges_pct_lthr
        if len(edges) != len(self.zones.labels) + 1 or any(
            a >= b for a, b in pairwise(edges)
        ):
            raise ValueError(
                "zone edges must rise strictly and number one more than the labels"
            )

    def merged(self, overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with ``overrides`` merged in recursively. Null overrides are ignored."""
        return _apply_overrides(self, overrides)


DEFAULTS = Settings()


def load_settings(path: str | None = None) -> Settings:
    """Load a JSON or YAML settings file and merge it with the defaults. YAML requires PyYAML."""
    return (
        DEFAULTS
        if path is None
        else parse_settings(Path(path).read_text("utf-8"), path)
    )


def parse_settings(text: str, file_name: str) -> Settings:
    """Parse ``text`` as JSON or YAML, depending on ``file_name``, and merge with the defaults."""
    if file_name.endswith(".json"):
        return DEFAULTS.merged(json.loads(text))
    try:
        import yaml
    except ImportError as error:
        raise ImportError(
            f"install PyYAML to read {file_name}, or give a .json file"
        ) from error
    return DEFAULTS.merged(yaml.safe_load(text) or {})


def _apply_overrides(section: Any, overrides: Mapping[str, Any]) -> Any:
    field_names = {field.name for field in fields(section)}
    unknown_keys = sorted(set(overrides) - field_names - _IGNORED_KEYS)
    if unknown_keys:
        raise ValueError(f"unknown settings: {', '.join(unknown_keys)}")
    changes = {
        name: _coerce_setting(name, getattr(section, name), value)
        for name, value in overrides.items()
        if name in field_names and value is not None
    }
    return replace(section, **changes)


def _coerce_setting(name: str, current: Any, value: Any) -> Any:
    """Losslessly convert ``value`` to the type of ``current``, or raise ``ValueError``."""
    is_number = isinstance(value, (int, float)) and not isinstance(value, bool)
    if is_dataclass(current) and isinstance(value, Mapping):
        return _apply_overrides(current, value)
    if isinstance(current, tuple) and isinstance(value, (list, tuple)):
        return tuple(_coerce_setting(name, current[0], item) for item in value)
    if isinstance(current, str) and isinstance(value, str):
        return value
    if is_number and (
        isinstance(current, float) or isinstance(current, int) and value % 1 == 0
    ):
        return type(current)(value)
    raise ValueError(f"{name} cannot be {value!r}; it takes a value like {current!r}")
