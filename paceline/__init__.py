"""Training-load analytics for endurance athletes, on Apache Spark."""

from paceline.settings import DEFAULTS, Settings, load_settings

__all__ = ["DEFAULTS", "Settings", "load_settings"]
