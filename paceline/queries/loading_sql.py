"""DuckDB reference queries for ``paceline.queries.loading``."""

from paceline.queries.common_sql import (
    FILE_RECORDS,
    LOADED_EXPORTS,
    PLAN,
    day,
    parse_number,
    statement,
)
from paceline.schema import NUMBER_COLUMNS

LOAD_ACTIVITIES = statement(LOADED_EXPORTS, "SELECT * FROM loaded")

QUARANTINE_BAD_ROWS = statement(
    LOADED_EXPORTS,
    """SELECT row_id, received_at, athlete_id, source, start_time, reason
    FROM checked WHERE reason IS NOT NULL""",
)

READ_EXPORT_FILES = statement(FILE_RECORDS, "SELECT * FROM records")

BUILD_EXPORT_LEDGER = statement(
    FILE_RECORDS,
    """SELECT file_id, file_name, sha256(csv_text) AS fingerprint, strlen(csv_text) AS size_bytes,
        missing_columns, min(file_id) OVER (PARTITION BY csv_text) AS first_file_id,
        CASE WHEN len(missing_columns) > 0 THEN 'rejected'
            WHEN file_id = first_file_id THEN 'applied' ELSE 'duplicate' END AS status,
        coalesce(last_record, 0)::BIGINT AS records
    FROM export_files JOIN headers USING (file_id)
    LEFT JOIN (SELECT file_id, max(record_no) AS last_record FROM file_lines GROUP BY ALL)
        USING (file_id)""",
)

LOAD_TRAINING_PLAN = statement(PLAN, "SELECT * FROM plan")

# Resolve each local timestamp by trying the UTC offsets in effect two days before and after it.
LOCALIZE_START_TIMES = statement(
    LOADED_EXPORTS,
    """readings AS (
        SELECT row_id, athlete_id, clock, coalesce(known.name, 'America/New_York') AS zone_name,
            timezone(zone_name, clock - INTERVAL 48 HOUR) + INTERVAL 48 HOUR AS by_old_offset,
            timezone(zone_name, clock + INTERVAL 48 HOUR) - INTERVAL 48 HOUR AS by_new_offset,
            timezone(zone_name, by_old_offset) = clock AS old_fits,
            timezone(zone_name, by_new_offset) = clock AS new_fits,
            if(new_fits AND NOT old_fits, by_new_offset, by_old_offset) AS instant
        FROM checked LEFT JOIN athletes USING (athlete_id)
        LEFT JOIN pg_timezone_names() known ON known.name = home_tz
        WHERE is_local AND reason IS NULL
    )""",
    """SELECT row_id, readings.athlete_id, zone_name, instant AS start_time,
        CASE WHEN NOT old_fits AND NOT new_fits THEN 'skipped'
            WHEN old_fits AND new_fits AND by_old_offset <> by_new_offset THEN 'repeated'
            ELSE 'normal' END AS clock_state,
        (epoch_us(instant) - epoch_us(loaded.start_time)) // 1000000 AS shift_s
    FROM readings JOIN loaded USING (row_id)""",
)

_INVALID_NUMBER_COUNT = " + ".join(
    f"count(*) FILTER ({column} <> '' AND {parse_number(column)} IS NULL)"
    for column in NUMBER_COLUMNS
)
PROFILE_EXPORT_QUALITY = statement(
    LOADED_EXPORTS,
    f"""SELECT coalesce(nullif(source, ''), '(none)') AS source,
        date_trunc('month', {day("received_at")})::DATE AS month_start,
        count(*) AS row_count, count(reason) AS rejected_rows, {_INVALID_NUMBER_COUNT} AS bad_numbers,
        count(*) FILTER (coalesce(lower(sport), '') NOT IN ('run', 'ride', 'swim', 'other'))
            AS unknown_sports,
        count({parse_number("hr_mean")}) AS with_hr,
        count({parse_number("ftp")}) AS with_ftp,
        count({parse_number("lthr")}) AS with_lthr
    FROM checked GROUP BY 1, 2""",
)

COMPUTE_INGEST_WATERMARKS = statement(
    LOADED_EXPORTS,
    """arrivals AS (
        SELECT received_at, loaded.* FROM export_rows LEFT JOIN loaded USING (row_id)
    ),
    marks AS (
        SELECT *, lag(watermark) OVER (ORDER BY received_at) AS previous_mark
        FROM (
            SELECT received_at, max(max(start_time)) OVER (ORDER BY received_at) AS watermark
            FROM arrivals GROUP BY received_at)
    )""",
    """SELECT received_at, count(*) AS received_rows, count(start_time) AS loaded_rows, watermark,
        count(*) FILTER (start_time <= previous_mark) AS late_rows,
        count(DISTINCT athlete_id) AS touched_athletes, min(start_time) AS oldest_start
    FROM arrivals JOIN marks USING (received_at) GROUP BY ALL""",
)

_SHARD_COLUMNS = ", ".join(
    f"list_reduce(digits, lambda rest, hex: (rest * 16 + hex) % {num_shards}, 0)::INT AS shard_{num_shards}"
    for num_shards in (4, 7, 32)
)
ASSIGN_SHARDS = f"""
SELECT athlete_id, {_SHARD_COLUMNS}, row_count
FROM (
    SELECT athlete_id, count(*) AS row_count,
        list_transform(string_split(md5(athlete_id), ''), lambda hex: ('0x' || hex)::INT)
            AS digits
    FROM export_rows WHERE athlete_id <> '' GROUP BY athlete_id)"""
