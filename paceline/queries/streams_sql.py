"""DuckDB SQL batch queries that reproduce the final results of ``paceline.queries.streams``."""

from paceline.queries.cleaning_sql import CLEAN_ACTIVITIES
from paceline.queries.club_sql import RECENT_FORM
from paceline.queries.common_sql import (
    CURVES,
    DAYS,
    MERGE_DUPLICATES,
    PLAN,
    RAW_FILES,
    SESSION_COLUMNS_SQL,
    START_WEEK,
    WORKLOAD,
    WORKOUTS,
    ZONE_MINUTES,
    HR_ZONES,
    parse_number,
    statement,
)

STREAM_INGEST_EXPORTS = statement(
    RAW_FILES,
    MERGE_DUPLICATES,
    f"SELECT first_id[1] AS file_id, first_id[2] AS record_no, {SESSION_COLUMNS_SQL} FROM merged",
)

STREAM_CLEAN_SESSIONS = CLEAN_ACTIVITIES

STREAM_SEASON_TOTALS = f"""
SELECT athlete_id, coalesce(sum({parse_number("load")}), 0) AS season_load, count(*) AS row_count,
    max(received_at) AS last_received_at
FROM export_rows WHERE athlete_id <> '' GROUP BY athlete_id"""

STREAM_WEEKLY_VOLUME = statement(
    WORKOUTS,
    HR_ZONES,
    f"""SELECT athlete_id, {START_WEEK} AS week_start, sport, count(*) AS sessions,
        coalesce(sum(duration_min), 0) AS duration_min, coalesce(sum(load), 0) AS load,
        {ZONE_MINUTES}
    FROM zoned GROUP BY 1, 2, 3""",
)

STREAM_FITNESS_STATE = statement(
    WORKOUTS,
    DAYS,
    CURVES,
    """SELECT athlete_id, min(date) OVER athlete AS first_date, date AS last_date,
        (sum(curves.sessions) OVER athlete)::BIGINT AS sessions, ctl, atl, tsb
    FROM curves WINDOW athlete AS (PARTITION BY athlete_id)
    QUALIFY date = max(date) OVER athlete""",
)

STREAM_OVERREACH_ALERTS = statement(
    WORKOUTS,
    DAYS,
    WORKLOAD,
    "SELECT athlete_id, date, acute, chronic, acwr FROM workload WHERE flag",
)

STREAM_RECENT_FORM = RECENT_FORM

STREAM_PLAN_PROGRESS = statement(
    PLAN,
    f"""progress AS (
        SELECT *, sum(load) OVER (PARTITION BY athlete_id, week_start ORDER BY start_time) AS so_far
        FROM (SELECT *, {START_WEEK} AS week_start FROM workouts)
        JOIN plan USING (athlete_id, week_start) WHERE planned_load > 0
    )""",
    """SELECT athlete_id, week_start, planned_load, coalesce(sum(load), 0) AS actual_load,
        100 * actual_load / planned_load AS pct_of_plan,
        min(start_time) FILTER (round(so_far, 4) >= planned_load) AS met_at
    FROM progress GROUP BY 1, 2, 3""",
)
