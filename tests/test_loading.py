"""Tests for parsing export rows and plan lines. The invalid values below are synthetic."""

import datetime as dt
import hashlib

import pytest
from pyspark.errors import SparkRuntimeException

from paceline.operators import deliveries, loading, training_plan
from paceline.schema import MissingColumnsError
from tests.support import timestamp_at, collect_column, export, exports, collect_records


def parse_utc(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


VALID_TIMESTAMPS = [
    ("strava", "2024-05-13 17:29:57+00:00", "2024-05-13 17:29:57"),
    ("strava", "2024-05-13T17:29:57.25Z", "2024-05-13 17:29:57.250"),
    ("manual", "2024-05-13 17:29:57-04:30", "2024-05-13 21:59:57"),
    (None, "2024-05-13 17:29:57.000001", "2024-05-13 17:29:57.000001"),
    ("Garmin", "1969-12-31 23:59:59", "1969-12-31 23:59:59"),
    ("garmin", "2024-01-13 17:00:00", "2024-01-13 22:00:00"),
    ("garmin", "2024-03-10 02:30:00", "2024-03-10 07:30:00"),
    ("garmin", "2024-11-03 01:30:00", "2024-11-03 05:30:00"),
]
INVALID_TIMESTAMPS = [
    "not recorded",
    "2024-05-13",
    "2024-02-30 08:00:00",
    "0000-01-01 00:00:00",
    "2024-05-13 24:00:00",
    "2024-05-13 08:00:60",
    " 2024-05-13 08:00:00",
    "2024-05-13 08:00:00\n",
    "2024-05-13 08:00:00.1234567",
    "2024-05-13 08:00:00+0100",
]
VALID_NUMBERS = {" 47.5 ": 47.5, "+1.5700e+02": 157.0, "-1": -1.0, ".5": 0.5, "5.": 5.0}
INVALID_NUMBERS = [
    "n/a",
    "NaN",
    "inf",
    "Infinity",
    "47,5",
    "1e999",
    "5d",
    "0x1p3",
    "\t5",
    "",
    None,
]


def test_timestamps_are_normalized_to_utc(spark):
    exports_df = exports(
        spark,
        [
            export(source=source, start_time=text)
            for source, text, _ in VALID_TIMESTAMPS
        ],
    )

    start_times = collect_column(
        loading.load_activities(exports_df), "start_time", "row_id"
    )
    assert start_times == [
        parse_utc(expected_utc) for *_, expected_utc in VALID_TIMESTAMPS
    ]


def test_only_finite_decimals_parse_as_numbers(spark):
    exports_df = exports(
        spark, [export(load=text) for text in (*VALID_NUMBERS, *INVALID_NUMBERS)]
    )

    loads = collect_column(loading.load_activities(exports_df), "load", "row_id")
    assert loads == [*VALID_NUMBERS.values(), *[None] * len(INVALID_NUMBERS)]


def test_unknown_sports_map_to_other(spark):
    exports_df = exports(
        spark, [export(sport=text) for text in ("RIDE", "sWim", "run ", "vélo", None)]
    )

    sports = collect_column(loading.load_activities(exports_df), "sport", "row_id")
    assert sports == ["ride", "swim", "other", "other", "other"]


def test_each_row_is_loaded_or_rejected_with_first_validation_error(spark):
    invalid_cases = [
        ("no_athlete", export(athlete_id="", start_time=None)),
        ("no_athlete", export(athlete_id=None)),
        ("no_time", export(start_time="")),
        ("offset_on_local_time", export(source="garmin")),
        ("bad_time", export(source="garmin", start_time="2024-02-30 08:00:00Z")),
        *(("bad_time", export(start_time=text)) for text in INVALID_TIMESTAMPS),
    ]
    exports_df = exports(
        spark, [export(load="n/a"), *(row for _, row in invalid_cases)]
    )

    assert collect_column(loading.load_activities(exports_df), "row_id") == [1]
    assert collect_column(loading.rejected_rows(exports_df), "reason", "row_id") == [
        reason for reason, _ in invalid_cases
    ]


def test_strict_loading_raises_on_unparseable_timestamp(spark):
    exports_df = exports(spark, [export(), export(start_time="yesterday")])

    assert (
        loading.load_activities(exports_df.where("row_id = 1"), strict=True).count()
        == 1
    )
    with pytest.raises(SparkRuntimeException, match="yesterday"):
        loading.load_activities(exports_df, strict=True).collect()


def test_missing_required_columns_raise_and_optional_columns_default_to_null(spark):
    exports_df = exports(spark, [export(ftp="200")])

    assert collect_column(loading.load_activities(exports_df.drop("ftp")), "ftp") == [
        None
    ]
    with pytest.raises(MissingColumnsError, match="sport, load"):
        loading.load_activities(exports_df.drop("load", "sport"))


def test_home_timezone_conversion_flags_dst_overlaps_and_gaps(spark):
    cases = [
        ("Europe/Berlin", "2024-10-27 02:30:00", "2024-10-27 00:30", "repeated"),
        ("Europe/Berlin", "2024-10-27 03:00:00", "2024-10-27 02:00", "normal"),
        ("Europe/Berlin", "2024-03-31 02:00:00", "2024-03-31 01:00", "skipped"),
        ("Australia/Lord_Howe", "2024-04-07 01:45:00", "2024-04-06 14:45", "repeated"),
        ("europe/berlin", "2024-01-01 12:00:00", "2024-01-01 17:00", "normal"),
        ("+02:00", "2024-01-01 12:00:00", "2024-01-01 17:00", "normal"),
    ]
    exports_df = exports(
        spark,
        [
            export(athlete_id=tz, source="garmin", start_time=text)
            for tz, text, *_ in cases
        ],
    )
    timezones_df = spark.createDataFrame(
        {(tz, tz) for tz, *_ in cases}, "athlete_id string, home_tz string"
    )

    localized_rows = collect_records(
        loading.home_zone_times(exports_df, timezones_df), "row_id"
    )
    assert [(row["start_time"], row["clock_state"]) for row in localized_rows] == [
        (parse_utc(expected_utc), state) for *_, expected_utc, state in cases
    ]


def test_watermark_is_monotonic_and_rows_at_watermark_are_late(spark):
    start_times = [
        "tbd",
        "2024-01-02 08:00:00",
        "2024-01-01 08:00:00",
        "2024-01-02 08:00:00",
    ]
    rows = [
        export(start_time=text, received_at=timestamp_at(days=night))
        for night, text in enumerate(start_times)
    ]

    watermarks = collect_records(
        deliveries.watermarks(exports(spark, rows)), "received_at"
    )
    assert [row["watermark"] for row in watermarks] == [
        None,
        *[parse_utc(start_times[1])] * 3,
    ]
    assert [row["late_rows"] for row in watermarks] == [0, 0, 1, 1]


def test_shard_is_md5_digest_modulo_shard_count(spark):
    exports_df = exports(
        spark, [export(athlete_id=name) for name in ("a", "A", " a", "éloïse", "")]
    )
    shard_counts = (1, 7, 2**31 - 1)

    assignments = collect_records(deliveries.shard_assignment(exports_df, shard_counts))
    assert len(assignments) == 4
    for row in assignments:
        digest = int.from_bytes(hashlib.md5(row["athlete_id"].encode()).digest())
        assert [row[f"shard_{count}"] for count in shard_counts] == [
            digest % count for count in shard_counts
        ]


def test_training_plan_keeps_max_load_and_rejects_invalid_lines(spark):
    lines_df = spark.createDataFrame(
        [
            ("a", "2024-01-01", 300.0),
            ("a", "2024-01-01", 350.0),
            ("a", "2024-01-02", None),
            ("a", "2024-1-8", 1.0),
            ("", "2024-01-01", 1.0),
        ],
        "athlete_id string, week_start string, planned_load double",
    )

    plan = collect_records(training_plan.load_training_plan(lines_df), "week_start")
    assert [tuple(row.values())[2:] for row in plan] == [
        (350.0, 2, True),
        (None, 1, False),
    ]
    rejected_df = training_plan.rejected_plan_lines(lines_df)
    assert collect_column(rejected_df, "reason", "reason") == ["bad_date", "no_athlete"]
