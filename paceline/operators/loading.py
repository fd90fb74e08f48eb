"""Parses raw activity exports into typed rows with start times normalized to UTC."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paceline.functions.dates import DAY_US, SECOND_US
from paceline.functions.parsing import (
    has_utc_offset,
    null_if_empty,
    parse_timestamp,
    parse_number,
    parse_sport,
)
from paceline.scale.crowding import join_athlete_lookup
from paceline.scale.steps import add_codegen_barrier, evaluate_once
from paceline.schema import (
    EXPORT_COLUMNS,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    require_columns,
)
from paceline.settings import DEFAULTS, Settings

# The only source that exports the watch's local time, without a UTC offset.
WALL_CLOCK_SOURCE = "garmin"


def load_activities(
    exports: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    keep: tuple[str, ...] = ("row_id",),
    strict: bool = False,
) -> DataFrame:
    """Parse the export rows that have an athlete ID and a valid start time, keeping duplicates.

    Invalid numbers become null and unknown sports become ``other``. Extra columns are dropped
    unless listed in ``keep``. With ``strict``, an invalid start time fails the job instead of
    dropping the row.
    """
    parsed = _with_parsed_start(with_optional_columns(exports).where(has_athlete()))
    parsed_start = F.col("_written")
    has_valid_start = parsed_start.isNotNull() & ~_has_misplaced_offset()
    if strict:
        message = F.concat_ws(" ", F.lit("unreadable start_time:"), "start_time")
        has_valid_start = F.when(has_valid_start, True).otherwise(
            F.raise_error(message)
        )
    return _cast_columns(parsed.where(has_valid_start), settings, keep)


def rejected_rows(exports: DataFrame) -> DataFrame:
    """Return the raw rows that ``load_activities`` drops, with the rejection ``reason``."""
    require_columns(exports.columns, REQUIRED_COLUMNS, "activity export")
    reason = _rejection_reason(parse_timestamp(F.col("start_time")))
    return exports.withColumn("reason", reason).where(F.col("reason").isNotNull())


def load_or_reject(
    exports: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    keep: tuple[str, ...] = ("row_id",),
) -> DataFrame:
    """Combine ``load_activities`` and ``rejected_rows`` in one pass over the exports.

    Rejected rows have a ``reason`` and keep their raw fields in the ``text`` struct.
    """
    parsed = _with_parsed_start(with_optional_columns(exports))
    raw_fields = F.when(F.col("reason").isNotNull(), F.struct(*EXPORT_COLUMNS)).alias(
        "text"
    )
    validated = parsed.withColumn("reason", _rejection_reason(F.col("_written")))
    return _cast_columns(validated, settings, keep, F.col("reason"), raw_fields)


def with_optional_columns(exports: DataFrame) -> DataFrame:
    """Check that required columns exist and add missing optional columns as nulls."""
    require_columns(exports.columns, REQUIRED_COLUMNS, "activity export")
    missing_columns = [name for name in NUMBER_COLUMNS if name not in exports.columns]
    return exports.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )


def has_athlete() -> Column:
    """Return whether ``athlete_id`` is neither null nor empty."""
    return F.col("athlete_id").isNotNull() & (F.col("athlete_id") != "")


def has_readable_start() -> Column:
    """Return whether ``start_time`` is parseable and has no unexpected UTC offset."""
    return parse_timestamp(F.col("start_time")).isNotNull() & ~_has_misplaced_offset()


def home_zone_times(
    exports: DataFrame, athletes: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert local start times to UTC using each athlete's home time zone, not ``watch_zone``.

    ``clock_state`` marks times that a clock change made ambiguous (``repeated``, resolved to the
    earlier instant) or nonexistent (``skipped``, shifted forward). ``shift_s`` is how many seconds
    later the start is than the one from ``load_activities``.
    """
    home_zones = athletes.where(_is_zone_name(F.col("home_tz"))).select(
        "athlete_id", "home_tz"
    )
    watch_exports = exports.where(
        (F.col("source") == WALL_CLOCK_SOURCE) & has_athlete()
    )
    joined = join_athlete_lookup(
        watch_exports.select("row_id", "athlete_id", "start_time"), home_zones
    )
    localized = (
        _with_parsed_start(joined)
        .withColumnRenamed("_written", "clock")
        .where(F.col("clock").isNotNull() & ~has_utc_offset(F.col("start_time")))
        .withColumn("zone_name", F.coalesce("home_tz", F.lit(settings.watch_zone)))
        .withColumn("start_time", F.to_utc_timestamp("clock", F.col("zone_name")))
    )

    def to_local_micros(micros: Column) -> Column:
        return F.unix_micros(
            F.from_utc_timestamp(F.timestamp_micros(micros), F.col("zone_name"))
        )

    local_us = F.unix_micros("clock")
    start_us = F.unix_micros("start_time")
    next_day_us = start_us + DAY_US
    alternate_start_us = local_us - (to_local_micros(next_day_us) - next_day_us)
    clock_state = (
        F.when(to_local_micros(start_us) != local_us, "skipped")
        .when(
            (alternate_start_us > start_us)
            & (to_local_micros(alternate_start_us) == local_us),
            "repeated",
        )
        .otherwise("normal")
    )
    default_start_us = F.unix_micros(F.to_utc_timestamp("clock", settings.watch_zone))
    return localized.select(
        "row_id",
        "athlete_id",
        "zone_name",
        "start_time",
        clock_state.alias("clock_state"),
        ((start_us - default_start_us) / SECOND_US).cast("long").alias("shift_s"),
    )


def _cast_columns(
    df: DataFrame, settings: Settings, keep: tuple[str, ...], *extra_columns: Column
) -> DataFrame:
    parsed_start = F.col("_written")
    utc_start = F.when(
        _is_wall_clock(), F.to_utc_timestamp(parsed_start, settings.watch_zone)
    )
    normalized = add_codegen_barrier(df).select(
        *keep,
        "athlete_id",
        utc_start.otherwise(parsed_start).alias("start_time"),
        parse_sport(F.col("sport"), settings.sports).alias("sport"),
        null_if_empty("source").alias("source"),
        *NUMBER_COLUMNS,
        *extra_columns,
    )
    numeric_columns = {name: parse_number(F.col(name)) for name in NUMBER_COLUMNS}
    return add_codegen_barrier(
        add_codegen_barrier(normalized).withColumns(numeric_columns)
    )


def _rejection_reason(parsed_start: Column) -> Column:
    return (
        F.when(null_if_empty("athlete_id").isNull(), "no_athlete")
        .when(null_if_empty("start_time").isNull(), "no_time")
        .when(parsed_start.isNull(), "bad_time")
        .when(_has_misplaced_offset(), "offset_on_local_time")
    )


def _with_parsed_start(exports: DataFrame) -> DataFrame:
    """Add ``_written``, the parsed ``start_time`` before local times are converted to UTC."""
    return exports.withColumn(
        "_written", evaluate_once(parse_timestamp(F.col("start_time")))
    )


def _is_wall_clock() -> Column:
    return F.col("source").eqNullSafe(WALL_CLOCK_SOURCE)


def _has_misplaced_offset() -> Column:
    return _is_wall_clock() & has_utc_offset(F.col("start_time"))


def _is_zone_name(name: Column) -> Column:
    """Return whether ``name`` exactly matches an IANA time zone that this Spark supports."""
    iana_names = F.split(F.lit(" ".join(sorted(zoneinfo.available_timezones()))), " ")
    test_timestamp = F.concat(F.lit("2000-01-01 00:00:00 "), name).try_cast("timestamp")
    return F.array_contains(iana_names, name) & test_timestamp.isNotNull()
