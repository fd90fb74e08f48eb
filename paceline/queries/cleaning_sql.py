"""DuckDB reference queries for ``paceline.queries.cleaning``."""

from paceline.queries.common_sql import (
    CLEANING,
    DEDUP,
    FILL_THRESHOLDS,
    RAW_STORED,
    SESSION_COLUMNS_SQL,
    STITCH,
    DEFAULT_CLEANING_RULES,
    WEEKS,
    statement,
)

DEDUP_SESSIONS = statement(
    RAW_STORED,
    DEFAULT_CLEANING_RULES,
    DEDUP,
    f"SELECT row_id, {SESSION_COLUMNS_SQL}, copies FROM survivors",
)

DEDUP_SESSIONS_GRID = """
SELECT row_id, athlete_id, start_time, sport, source, duration_min, load, hr_mean,
    first_value(ftp IGNORE NULLS) OVER slot AS ftp,
    first_value(lthr IGNORE NULLS) OVER slot AS lthr,
    first_value(css_pace_s_per_100m IGNORE NULLS) OVER slot AS css_pace_s_per_100m,
    count(*) OVER slot AS copies
FROM stored_activities
WINDOW slot AS (
    PARTITION BY athlete_id, sport, floor(epoch_us(start_time) / 40e6)
    ORDER BY source NULLS LAST, start_time, row_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_id = first_value(row_id) OVER slot"""

STITCH_SESSIONS = statement(
    "survivors AS (FROM stored_activities)",
    STITCH,
    f"SELECT row_id, {SESSION_COLUMNS_SQL}, pieces FROM stitched",
)

FILL_ATTRIBUTES = statement(
    RAW_STORED,
    DEFAULT_CLEANING_RULES,
    "stitched AS (FROM raw)",
    FILL_THRESHOLDS,
    "SELECT row_id, athlete_id, start_time, ftp, lthr, css_pace_s_per_100m FROM filled",
)

CLEAN_ACTIVITIES = statement(RAW_STORED, CLEANING, "SELECT * FROM sessions")

_TOTALS = (
    "SELECT athlete_id, count(*) AS sessions, coalesce(sum(load), 0) AS season_load"
)
_NEW_TOTALS = statement(RAW_STORED, CLEANING, f"{_TOTALS} FROM filled GROUP BY ALL")
_OLD_TOTALS = statement(
    f"survivors AS ({DEDUP_SESSIONS_GRID})",
    STITCH,
    f"{_TOTALS} FROM stitched GROUP BY ALL",
)
MIGRATION_IMPACT = f"""
SELECT new.*, 100 * cume_dist() OVER (ORDER BY round(new.season_load, 4)) AS percentile,
    old.sessions AS old_sessions, old.season_load AS old_season_load,
    100 * cume_dist() OVER (ORDER BY floor(above_lowest / nullif(spread, 0) * 99)) AS old_percentile
FROM ({_NEW_TOTALS}) new
JOIN (
    SELECT *, season_load - min(season_load) OVER () AS above_lowest,
        max(season_load) OVER () - min(season_load) OVER () AS spread
    FROM ({_OLD_TOTALS})) old USING (athlete_id)"""

CONFIGURED_CLEANING = statement(
    RAW_STORED,
    """cleaning_rules AS (
        SELECT athlete_id,
            if(dedup.overlap_tolerance_s > 0, dedup.overlap_tolerance_s, 40) AS tolerance_s,
            if(athlete_defaults.ftp > 0, athlete_defaults.ftp, 230) AS usual_ftp,
            if(athlete_defaults.lthr > 0, athlete_defaults.lthr, 165) AS usual_lthr,
            if(athlete_defaults.css_pace_s_per_100m > 0, athlete_defaults.css_pace_s_per_100m, 95)
                AS usual_css
        FROM (SELECT DISTINCT athlete_id FROM raw)
        LEFT JOIN athletes USING (athlete_id) LEFT JOIN club_settings USING (club_id)
    )""",
    DEDUP,
    STITCH,
    FILL_THRESHOLDS,
    f"SELECT {SESSION_COLUMNS_SQL} FROM filled",
)

_LINEAGE = """
lineage AS (
    SELECT ranked.row_id, athlete_id, numbered.row_id AS kept_row_id,
        stitched.row_id AS session_row_id, stitched.start_time AS session_start,
        CASE WHEN choice > 1 THEN 'copy' WHEN n = head THEN 'head' ELSE 'piece' END AS row_role,
        ranked.load, stitched.load AS session_load
    FROM ranked JOIN numbered USING (athlete_id, sport, copy_group)
    JOIN walk USING (athlete_id, n) JOIN stitched USING (athlete_id, head)
)"""

SESSION_LINEAGE = statement(
    RAW_STORED, CLEANING, _LINEAGE, "SELECT * EXCLUDE (load, session_load) FROM lineage"
)

LOAD_CONSERVATION_AUDIT = statement(
    RAW_STORED,
    CLEANING,
    _LINEAGE,
    WEEKS,
    """SELECT * FROM (
        SELECT athlete_id, count(*) AS raw_rows, coalesce(sum(load), 0) AS raw_load,
            count(*) FILTER (row_role = 'copy') AS dropped_copies,
            coalesce(sum(load) FILTER (row_role = 'copy'), 0) AS dropped_load,
            count(*) FILTER (row_role = 'piece') AS merged_pieces,
            coalesce(sum(load) FILTER (row_role <> 'copy' AND session_load IS NULL), 0)
                AS blanked_load
        FROM lineage GROUP BY ALL)
    JOIN (
        SELECT athlete_id, count(*) AS sessions, coalesce(sum(load), 0) AS clean_load
        FROM sessions GROUP BY ALL) USING (athlete_id)
    JOIN (SELECT athlete_id, sum(load_total) AS weekly_load FROM volume GROUP BY ALL)
        USING (athlete_id)""",
)

THRESHOLD_HISTORY = statement(
    """stamps AS (
        SELECT athlete_id, attribute, start_time, arg_max(stamp, row_id) AS threshold
        FROM stored_activities UNPIVOT (stamp FOR attribute IN (ftp, lthr, css_pace_s_per_100m))
        GROUP BY ALL
    ),
    runs AS (
        SELECT athlete_id, attribute, threshold, min(start_time) AS valid_from, count(*) AS stamps
        FROM (
            SELECT *, row_number() OVER (PARTITION BY athlete_id, attribute ORDER BY start_time)
                - row_number() OVER (
                    PARTITION BY athlete_id, attribute, threshold ORDER BY start_time) AS run
            FROM stamps)
        GROUP BY athlete_id, attribute, threshold, run
    )""",
    """SELECT athlete_id, attribute, valid_from, lead(valid_from) OVER history AS valid_to,
        threshold, lag(threshold) OVER history AS previous_threshold, stamps
    FROM runs WINDOW history AS (PARTITION BY athlete_id, attribute ORDER BY valid_from)""",
)

THRESHOLDS_AS_OF = f"""
SELECT workout_id, athlete_id, start_time,
    coalesce(max(threshold) FILTER (attribute = 'ftp'), 230) AS ftp,
    coalesce(max(threshold) FILTER (attribute = 'lthr'), 165) AS lthr,
    coalesce(max(threshold) FILTER (attribute LIKE 'css%'), 95) AS css_pace_s_per_100m,
    max(valid_from) FILTER (attribute = 'ftp') AS ftp_from,
    max(valid_from) FILTER (attribute = 'lthr') AS lthr_from,
    max(valid_from) FILTER (attribute LIKE 'css%') AS css_from
FROM (
    SELECT workout_id, workouts.athlete_id, start_time, attribute, threshold, valid_from
    FROM workouts LEFT JOIN ({THRESHOLD_HISTORY}) history
      ON history.athlete_id = workouts.athlete_id
     AND (valid_from <= start_time OR previous_threshold IS NULL)
     AND (start_time < valid_to OR valid_to IS NULL))
GROUP BY ALL"""

OVERLAPPING_SESSIONS = statement(
    """spans AS (
        SELECT *, epoch_us(start_time) AS start_us,
            start_us + round(duration_min * 60)::HUGEINT * 1000000 AS end_us
        FROM workouts WHERE duration_min > 0
    )""",
    """SELECT own.workout_id, own.athlete_id, own.start_time, other.workout_id AS other_workout_id,
        (least(own.end_us, other.end_us) - own.start_us) / 1e6 AS overlap_s,
        own.sport = other.sport AS same_sport
    FROM spans own JOIN spans other
      ON own.athlete_id = other.athlete_id
     AND own.start_us < other.end_us AND other.start_us <= own.start_us
    WHERE other.start_us < own.start_us OR other.workout_id < own.workout_id
    QUALIFY row_number() OVER (
        PARTITION BY own.workout_id ORDER BY other.end_us DESC, other.workout_id) = 1""",
)

DETECT_ODD_SESSIONS = statement(
    """rates AS (
        SELECT workout_id, athlete_id, sport, load / duration_min AS load_per_min,
            median(load / duration_min) OVER (PARTITION BY athlete_id, sport) AS usual
        FROM workouts WHERE duration_min > 0 AND load > 0
        QUALIFY count(*) OVER (PARTITION BY athlete_id, sport) >= 20
    ),
    spreads AS (
        SELECT *, median(abs(load_per_min - usual)) OVER (PARTITION BY athlete_id, sport) AS spread
        FROM rates
    )""",
    """SELECT *, 0.6745 * (load_per_min - usual) / spread AS score
    FROM spreads WHERE spread >= 1e-9 AND round(abs(score), 9) > 3.5""",
)
