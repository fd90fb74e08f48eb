"""DuckDB SQL equivalents of ``paceline.queries.store``, computed without a store."""

from paceline.queries.club_sql import LINKED_ACCOUNTS_QUERY
from paceline.queries.common_sql import (
    CLEANING,
    COHORT,
    CURVES,
    DAILY_METRICS,
    DAYS,
    DEDUP,
    FILL_THRESHOLDS,
    FORM,
    LOADED_EXPORTS,
    LOAD_CTES,
    MERGE_DUPLICATES,
    RAMP,
    RAW_EXPORTS,
    RAW_FILES,
    RAW_HISTORY,
    RAW_STORED,
    SESSION_COLUMNS_SQL,
    LOAD_SHARES,
    STANDINGS,
    START_DAY,
    STITCH,
    WEEKS,
    WORKLOAD,
    ZONE_MINUTES,
    HR_ZONES,
    build_curves_cte,
    day,
    truncate_to_week,
    statement,
)

_LATEST_STORED = "(SELECT max(start_time) FROM stored_activities)"
_COMPACTION_CUTOFF = f"{_LATEST_STORED} - to_hours(120 * 24)"
_RETENTION_CUTOFF = f"{_LATEST_STORED} - to_hours(140 * 24)"

STORE_RAW_MERGE = statement(
    RAW_HISTORY,
    MERGE_DUPLICATES,
    f"""SELECT if(first_id[1] = 0, 'store', 'export') AS origin, first_id[2] AS row_id,
        {SESSION_COLUMNS_SQL}, submissions
    FROM merged""",
)

STORE_UPDATE = statement(RAW_HISTORY, CLEANING, "SELECT * FROM sessions")

INCREMENTAL_DRIFT_CHECK = statement(
    RAW_HISTORY,
    CLEANING,
    DAYS,
    WEEKS,
    """sizes (result_name, size) AS (
        SELECT 'activities', count(*) FROM sessions
        UNION ALL SELECT 'volume', count(*) FROM volume
        UNION ALL SELECT 'zones', count(*) FROM zone_time
        UNION ALL SELECT unnest(['pmc', 'acwr', 'readiness']), count(*) FROM days
        UNION ALL SELECT 'cohort_z', count(*) FROM active_days
        UNION ALL SELECT 'ramp', count(DISTINCT athlete_id) FROM sessions
    )""",
    """SELECT result_name, size AS incremental_rows, size AS full_rows, 0::BIGINT AS drifting_rows
    FROM sizes""",
)

LATE_DATA_RESTATEMENT = f"""
SELECT athlete_id, date,
    coalesce(earlier.sessions, 0) AS sessions_before, coalesce(later.sessions, 0) AS sessions_after,
    coalesce(earlier.load, 0) AS load_before, coalesce(later.load, 0) AS load_after,
    earlier.ctl AS ctl_before, later.ctl AS ctl_after
FROM ({statement(RAW_STORED, CLEANING, DAYS, CURVES, "FROM curves")}) earlier
FULL JOIN ({statement(RAW_HISTORY, CLEANING, DAYS, CURVES, "FROM curves")}) later
    USING (athlete_id, date)
WHERE date <= {day(_LATEST_STORED)}
  AND (sessions_before <> sessions_after OR abs(load_before - load_after) > 1e-6)"""

SAFE_STORE_UPDATE = statement(RAW_FILES, CLEANING, "SELECT * FROM sessions")

PRODUCTION_NIGHT = statement(
    RAW_HISTORY,
    CLEANING,
    DAILY_METRICS,
    RAMP,
    """tonight AS (
        SELECT athlete_id FROM checked
        WHERE reason IS NULL AND received_at = (SELECT max(received_at) FROM export_rows)
    )""",
    """SELECT athlete_id, athlete_id IN (FROM tonight) AS touched,
        (sum(daily.sessions) OVER (PARTITION BY athlete_id))::BIGINT AS sessions,
        date AS last_date, ctl, atl, tsb, acwr, flag, ramp
    FROM daily JOIN ramps USING (athlete_id)
    QUALIFY date = max(date) OVER (PARTITION BY athlete_id)""",
)

PRODUCTION_SEASON = statement(
    RAW_FILES,
    CLEANING,
    DAILY_METRICS,
    WEEKS,
    f"""closing AS (
        SELECT athlete_id, {truncate_to_week("date")} AS week_start,
            last(ctl ORDER BY date) AS end_ctl, count(*) FILTER (flag) AS flagged_days
        FROM daily GROUP BY 1, 2
    )""",
    """SELECT athlete_id, week_start, mins_total, load_total,
        coalesce(z1_min, 0) AS z1_min, coalesce(z2_min, 0) AS z2_min, coalesce(z3_min, 0) AS z3_min,
        coalesce(z4_min, 0) AS z4_min, coalesce(z5_min, 0) AS z5_min, end_ctl, flagged_days
    FROM volume LEFT JOIN zone_time USING (athlete_id, week_start)
    JOIN closing USING (athlete_id, week_start)""",
)

SEASON_RUN = statement(
    RAW_EXPORTS,
    CLEANING,
    DAILY_METRICS,
    """SELECT athlete_id, date, load, ctl, atl, tsb, acwr, flag, readiness,
        sum(load) OVER so_far AS season_load, sum(minutes) OVER so_far AS season_min
    FROM daily WINDOW so_far AS (PARTITION BY athlete_id ORDER BY date)
    QUALIFY date > max(date) OVER () - 120""",
)

_SUMMARIES = f"""
SELECT athlete_id, sport, {START_DAY} AS date, count(*) AS sessions,
    coalesce(sum(duration_min), 0) AS duration_min, coalesce(sum(load), 0) AS load,
    avg(hr_mean) AS hr_mean, {ZONE_MINUTES},
    last(ftp ORDER BY start_time) AS ftp, last(lthr ORDER BY start_time) AS lthr
FROM zoned WHERE start_time < {_COMPACTION_CUTOFF} GROUP BY 1, 2, 3"""

COMPACT_STORE = statement(RAW_STORED, CLEANING, HR_ZONES, _SUMMARIES)

COMPACTION_LATE_MERGE = statement(RAW_HISTORY, CLEANING, HR_ZONES, _SUMMARIES)

APPLY_RETENTION = f"""
SELECT row_id, {SESSION_COLUMNS_SQL} FROM stored_activities WHERE start_time >= {_RETENTION_CUTOFF}"""

FITNESS_AFTER_RETENTION = statement(
    RAW_STORED,
    CLEANING,
    DAILY_METRICS,
    f"""SELECT athlete_id, date, ctl, atl, tsb, acute, chronic, acwr, flag
    FROM daily WHERE date > {day(_RETENTION_CUTOFF)}""",
)

_RAW_BEFORE_LATEST_NIGHT = f"""
lines AS (FROM export_rows WHERE received_at < (SELECT max(received_at) FROM export_rows)),
{LOAD_CTES},
raw AS (
    SELECT [0, row_id] AS row_id, {SESSION_COLUMNS_SQL} FROM stored_activities
    UNION ALL SELECT [1, row_id], {SESSION_COLUMNS_SQL} FROM loaded
)"""
_METRIC_COLUMNS = "sessions load ctl atl tsb acute chronic acwr flag readiness".split()
_ANY_METRIC_DIFFERS = " OR ".join(
    f"""coalesce(abs(earlier.{name}::DOUBLE - later.{name}::DOUBLE) > 1e-6,
        (earlier.{name} IS NULL) <> (later.{name} IS NULL))"""
    for name in _METRIC_COLUMNS
)

NIGHT_CHANGE_SET = f"""
SELECT athlete_id, date,
    CASE WHEN earlier.sessions IS NULL THEN 'insert' WHEN later.sessions IS NULL THEN 'delete'
        ELSE 'update' END AS change_kind,
    {", ".join(f"later.{name}" for name in _METRIC_COLUMNS)}
FROM ({statement(_RAW_BEFORE_LATEST_NIGHT, CLEANING, DAILY_METRICS, "FROM daily")}) earlier
FULL JOIN ({statement(RAW_HISTORY, CLEANING, DAILY_METRICS, "FROM daily")}) later USING (athlete_id, date)
WHERE {_ANY_METRIC_DIFFERS}"""

_DIGEST = """(('0x' || left(md5(athlete_id), 16))::UBIGINT::UHUGEINT << 64::UHUGEINT)
    + ('0x' || right(md5(athlete_id), 16))::UBIGINT::UHUGEINT"""

STORE_RESIZE = statement(
    RAW_HISTORY,
    MERGE_DUPLICATES,
    CLEANING,
    DAILY_METRICS,
    RAMP,
    f"""known AS ({statement(_RAW_BEFORE_LATEST_NIGHT, "SELECT athlete_id FROM raw")}),
    held AS (
        SELECT athlete_id, count(*) AS raw_rows, {_DIGEST} AS digest FROM merged GROUP BY 1
    )""",
    """SELECT athlete_id,
        if(athlete_id IN (FROM known), digest % 4::UHUGEINT, NULL)::INT AS old_shard,
        (digest % 7::UHUGEINT)::INT AS new_shard, 0::BIGINT AS changed_rows, raw_rows,
        sum(load) OVER own AS season_load, (sum(daily.sessions) OVER own)::BIGINT AS sessions,
        date AS last_date, ctl, atl, tsb, acwr, flag, ramp
    FROM daily JOIN ramps USING (athlete_id) JOIN held USING (athlete_id)
    WINDOW own AS (PARTITION BY athlete_id) QUALIFY date = max(date) OVER own""",
)

STORE_SETTINGS_CHANGE = statement(
    RAW_STORED,
    """cleaning_rules AS (
        SELECT DISTINCT athlete_id, 60 AS tolerance_s,
            230.0 AS usual_ftp, 160.0 AS usual_lthr, 95.0 AS usual_css
        FROM raw
    )""",
    DEDUP,
    STITCH,
    FILL_THRESHOLDS,
    f"sessions AS MATERIALIZED (SELECT {SESSION_COLUMNS_SQL} FROM filled)",
    DAYS,
    build_curves_cte(28),
    WORKLOAD,
    WEEKS,
    f"""closing AS (
        SELECT athlete_id, {truncate_to_week("date")} AS week_start,
            sum(curves.sessions)::BIGINT AS session_count, last(ctl ORDER BY date) AS end_ctl,
            count(*) FILTER (round(acwr, 9) > 1.3 AND round(chronic, 9) >= 10) AS flagged_days
        FROM curves JOIN workload USING (athlete_id, date) GROUP BY 1, 2
    )""",
    """SELECT athlete_id, week_start, session_count AS sessions, mins_total, load_total,
        coalesce(z1_min, 0) AS z1_min, coalesce(z2_min, 0) AS z2_min, coalesce(z3_min, 0) AS z3_min,
        coalesce(z4_min, 0) AS z4_min, coalesce(z5_min, 0) AS z5_min, end_ctl, flagged_days
    FROM volume LEFT JOIN zone_time USING (athlete_id, week_start)
    JOIN closing USING (athlete_id, week_start)""",
)

STORE_DASHBOARD = statement(
    RAW_EXPORTS,
    CLEANING,
    DAYS,
    CURVES,
    STANDINGS,
    LOAD_SHARES,
    FORM,
    f"""SELECT panel, athlete_id, week_start, place, ctl, atl, tsb, season_load, percentile,
        mean_ctl, median_ctl, athletes, last7, prior7, delta
    FROM (
        SELECT 'leaderboard' AS panel, * FROM standings WHERE place <= 10
        UNION ALL BY NAME SELECT 'percentiles' AS panel, * FROM shares
        UNION ALL BY NAME SELECT 'totals' AS panel, athlete_id, season_load FROM shares
        UNION ALL BY NAME SELECT 'form' AS panel, * FROM form
        UNION ALL BY NAME SELECT 'fitness' AS panel, {truncate_to_week("date")} AS week_start,
            avg(ctl) AS mean_ctl, median(ctl) AS median_ctl, count(DISTINCT athlete_id) AS athletes
        FROM curves GROUP BY 2)""",
)

SEASON_WITH_RETENTION = statement(
    LOADED_EXPORTS,
    """nights AS (
        SELECT received_at, row_number() OVER (ORDER BY received_at) AS night,
            max(max(loaded.start_time)) OVER (ORDER BY received_at) - to_hours(140 * 24) AS horizon
        FROM export_rows LEFT JOIN loaded USING (row_id) GROUP BY received_at
    ),
    cutoffs AS (FROM nights WHERE night % 30 = 0),
    marked AS (
        SELECT loaded.*, coalesce(loaded.start_time < (
            SELECT max(horizon) FROM cutoffs WHERE cutoffs.received_at < export_rows.received_at),
            false) AS is_overdue
        FROM loaded JOIN export_rows USING (row_id)
    ),
    raw AS (SELECT * EXCLUDE (is_overdue) FROM marked WHERE NOT is_overdue)""",
    CLEANING,
    DAILY_METRICS,
    """overdue AS (
        SELECT athlete_id, count(*) FILTER (is_overdue) AS overdue_rows,
            coalesce(sum(load) FILTER (is_overdue), 0) AS overdue_load
        FROM marked GROUP BY 1
    ),
    totals AS (
        SELECT athlete_id, sum(load) AS whole_load,
            count(*) - count(*) FILTER (start_time < (SELECT max(horizon) FROM cutoffs)) AS kept
        FROM sessions GROUP BY 1
    ),
    last_days AS (FROM daily QUALIFY date = max(date) OVER (PARTITION BY athlete_id))""",
    """SELECT athlete_id, overdue_rows, overdue_load, coalesce(kept, 0) AS kept_sessions,
        coalesce(whole_load, 0) AS season_load, date AS last_date, ctl, atl, tsb, acwr, flag
    FROM overdue LEFT JOIN totals USING (athlete_id) LEFT JOIN last_days USING (athlete_id)""",
)

ERASE_ATHLETE = statement(
    f"""raw AS (
        FROM ({statement(RAW_HISTORY, "FROM raw")})
        WHERE athlete_id IN (SELECT athlete_id FROM athletes)
    )""",
    CLEANING,
    DAYS,
    COHORT,
    RAMP,
    LOAD_SHARES,
    """SELECT athlete_id, date, load, load_trend, cohort_size, load_z, outlier,
        ramp, place AS ramp_place, season_load, percentile
    FROM scores JOIN ramps USING (athlete_id) JOIN shares USING (athlete_id)""",
)

_WORKOUT_COLUMNS = """workout_id AS row_id, start_time, sport, NULL::VARCHAR AS source, duration_min, load,
    hr_mean, ftp, lthr, NULL::DOUBLE AS css_pace_s_per_100m"""
_SESSIONS_PER_ACCOUNT = statement(
    f"raw AS (SELECT athlete_id, {_WORKOUT_COLUMNS} FROM workouts)",
    CLEANING,
    "FROM sessions",
)

MERGE_ACCOUNTS = statement(
    f"""people AS MATERIALIZED ({LINKED_ACCOUNTS_QUERY}),
    apart AS (
        SELECT group_id AS athlete_id, max(group_size) AS accounts, count(*) AS sessions_before
        FROM ({_SESSIONS_PER_ACCOUNT}) JOIN people USING (athlete_id) GROUP BY 1
    ),
    raw AS (
        SELECT group_id AS athlete_id, {_WORKOUT_COLUMNS} FROM workouts JOIN people USING (athlete_id)
    )""",
    CLEANING,
    DAILY_METRICS,
    RAMP,
    LOAD_SHARES,
    """SELECT athlete_id, accounts, sessions_before,
        (sum(daily.sessions) OVER own)::BIGINT AS sessions, season_load, percentile,
        date AS last_date, ctl, atl, tsb, acwr, flag, ramp
    FROM daily JOIN ramps USING (athlete_id) JOIN shares USING (athlete_id)
    JOIN apart USING (athlete_id)
    WINDOW own AS (PARTITION BY athlete_id) QUALIFY date = max(date) OVER own""",
)

_COMPLETE_FILES = (
    "export_files AS (FROM main.export_files WHERE suffix(csv_text, chr(10)))"
)
_NUMERIC_COLUMNS = "duration_min load hr_mean ftp lthr css_pace_s_per_100m".split()
_ANY_NUMBER_DIFFERS = " OR ".join(
    f"""coalesce(abs(earlier.{name} - later.{name}) > 1e-6,
        (earlier.{name} IS NULL) <> (later.{name} IS NULL))"""
    for name in _NUMERIC_COLUMNS
)

WITHDRAW_EXPORTS = f"""
SELECT athlete_id, start_time, sport,
    CASE WHEN earlier.sport IS NULL THEN 'insert' WHEN later.sport IS NULL THEN 'delete'
        WHEN earlier.source IS DISTINCT FROM later.source OR {_ANY_NUMBER_DIFFERS} THEN 'update'
        ELSE 'same' END AS change_kind,
    later.source, {", ".join(f"later.{name}" for name in _NUMERIC_COLUMNS)}
FROM ({SAFE_STORE_UPDATE}) earlier
FULL JOIN ({statement(_COMPLETE_FILES, RAW_FILES, CLEANING, "FROM sessions")}) later
    USING (athlete_id, start_time, sport)"""

STORE_HOUSEKEEPING = statement(
    RAW_FILES,
    MERGE_DUPLICATES,
    CLEANING,
    DAYS,
    CURVES,
    f"""cutoff AS (SELECT max(start_time) - to_hours(140 * 24) AS instant FROM raw),
    applied AS (
        SELECT min(file_id) AS file_id FROM export_files JOIN headers USING (file_id)
        WHERE len(missing_columns) = 0 GROUP BY csv_text
    ),
    held (holding, date, amount) AS (
        SELECT 'raw', {START_DAY}, coalesce(load, 0) FROM merged WHERE start_time >= (FROM cutoff)
        UNION ALL SELECT 'fitness', date, ctl FROM curves WHERE date > {day("(FROM cutoff)")}
        UNION ALL SELECT 'ledger', NULL, NULL FROM applied
        UNION ALL SELECT 'quarantine', NULL, NULL FROM checked JOIN applied USING (file_id)
        WHERE reason IS NOT NULL
    )""",
    """SELECT holding, date_trunc('month', date)::DATE AS month_start, count(*) AS entries,
        sum(amount) AS total
    FROM held GROUP BY 1, 2""",
)
