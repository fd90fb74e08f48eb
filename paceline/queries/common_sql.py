"""Building blocks of the DuckDB statements that the tests compare the queries with.

They spell each rule out in the most direct way, with no regard for speed: recursions go row by
row, and windows span whole tables. Each block is a list of common table expressions.
"""

from __future__ import annotations

SESSION_COLUMNS_SQL = """athlete_id, start_time, sport, source, duration_min, load, hr_mean,
    ftp, lthr, css_pace_s_per_100m"""


def statement(*blocks: str) -> str:
    """Join blocks of common table expressions and a final SELECT into one statement."""
    *tables, select = (block.strip() for block in blocks)
    return "WITH RECURSIVE\n" + ",\n".join(tables) + "\n" + select


def parse_number(column: str) -> str:
    """The finite decimal number in a text column, or null."""
    return f"""CASE
        WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
         AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


def day(column: str) -> str:
    """The UTC day of an instant."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def truncate_to_week(date: str) -> str:
    """The Monday on or before a date."""
    return f"date_trunc('week', {date})::DATE"


START_DAY = day("start_time")
START_WEEK = truncate_to_week(START_DAY)

# From `lines` of export text to `checked` lines with a reason, and `loaded` activities.
LOAD_CTES = f"""
timed AS (
    SELECT *,
        coalesce(source = 'garmin', false) AS is_local,
        regexp_extract(start_time, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') AS suffix,
        CASE WHEN start_time NOT LIKE '0000%' AND regexp_full_match(start_time,
            '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'
            || '([.][0-9]{{1,6}})?(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))?')
        THEN try_cast(left(start_time, length(start_time) - length(suffix)) AS TIMESTAMP)
        END AS clock
    FROM lines
),
checked AS (
    SELECT *, CASE
        WHEN coalesce(athlete_id, '') = '' THEN 'no_athlete'
        WHEN coalesce(start_time, '') = '' THEN 'no_time'
        WHEN clock IS NULL THEN 'bad_time'
        WHEN is_local AND suffix <> '' THEN 'offset_on_local_time' END AS reason
    FROM timed
),
loaded AS (
    SELECT row_id, athlete_id,
        CASE
            WHEN NOT is_local THEN timezone('UTC', clock - to_minutes(coalesce(
                try_cast(suffix[1:3] AS INT) * 60 + try_cast(suffix[1] || suffix[5:6] AS INT), 0)))
            WHEN timezone('America/New_York', timezone('UTC', clock + INTERVAL 4 HOUR)) = clock
                THEN timezone('UTC', clock + INTERVAL 4 HOUR)
            ELSE timezone('UTC', clock + INTERVAL 5 HOUR) END AS start_time,
        if(lower(sport) IN ('run', 'ride', 'swim'), lower(sport), 'other') AS sport,
        nullif(source, '') AS source,
        {parse_number("duration_min")} AS duration_min,
        {parse_number("load")} AS load,
        {parse_number("hr_mean")} AS hr_mean,
        {parse_number("ftp")} AS ftp,
        {parse_number("lthr")} AS lthr,
        {parse_number("css_pace_s_per_100m")} AS css_pace_s_per_100m
    FROM checked WHERE reason IS NULL
)"""

LOADED_EXPORTS = f"lines AS (FROM export_rows), {LOAD_CTES}"

_FIELDS = """list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda f: nullif(
        if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f), ''))"""

# From export_files to each file's `headers` and the `records` of the valid ones.
FILE_RECORDS = f"""
file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
    FROM (
        SELECT file_id, list_filter(string_split(
            replace(regexp_replace(csv_text, '^' || chr(65279), ''), chr(13) || chr(10), chr(10)),
            chr(10)), lambda line: line <> '') AS lines
        FROM export_files)
),
file_fields AS (SELECT file_id, record_no, {_FIELDS} AS fields FROM file_lines),
headers AS (
    SELECT file_id, fields AS names,
        list_filter(['athlete_id', 'source', 'start_time', 'sport', 'duration_min', 'load'],
            lambda name: NOT coalesce(list_contains(fields, name), false)) AS missing_columns
    FROM export_files LEFT JOIN (FROM file_fields WHERE record_no = 0) USING (file_id)
),
records AS (
    SELECT file_id, record_no::BIGINT AS record_no,
        fields[list_position(names, 'athlete_id')] AS athlete_id,
        fields[list_position(names, 'source')] AS source,
        fields[list_position(names, 'start_time')] AS start_time,
        fields[list_position(names, 'sport')] AS sport,
        fields[list_position(names, 'duration_min')] AS duration_min,
        fields[list_position(names, 'load')] AS load,
        fields[list_position(names, 'hr_mean')] AS hr_mean,
        fields[list_position(names, 'ftp')] AS ftp,
        fields[list_position(names, 'lthr')] AS lthr,
        fields[list_position(names, 'css_pace_s_per_100m')] AS css_pace_s_per_100m
    FROM file_fields JOIN headers USING (file_id)
    WHERE record_no > 0 AND len(missing_columns) = 0
)"""

# Ways to fill `raw`, the input of cleaning.
RAW_STORED = "raw AS (FROM stored_activities)"
RAW_EXPORTS = f"{LOADED_EXPORTS}, raw AS (FROM loaded)"
RAW_HISTORY = f"""{LOADED_EXPORTS},
raw AS (
    SELECT [0, row_id] AS row_id, {SESSION_COLUMNS_SQL} FROM stored_activities
    UNION ALL SELECT [1, row_id], {SESSION_COLUMNS_SQL} FROM loaded
)"""
RAW_FILES = f"""{FILE_RECORDS},
lines AS (SELECT [file_id, record_no] AS row_id, * FROM records), {LOAD_CTES},
raw AS (FROM loaded)"""

# From `raw` to `merged`, one row per set of exact repeats.
MERGE_DUPLICATES = """
merged AS (
    SELECT min(row_id) AS first_id, athlete_id, start_time, sport, source, duration_min, load,
        first(hr_mean ORDER BY row_id) AS hr_mean,
        any_value(ftp ORDER BY row_id) AS ftp,
        any_value(lthr ORDER BY row_id) AS lthr,
        any_value(css_pace_s_per_100m ORDER BY row_id) AS css_pace_s_per_100m,
        count(*) AS submissions
    FROM raw GROUP BY athlete_id, start_time, sport, source, duration_min, load
)"""

DEFAULT_CLEANING_RULES = """
cleaning_rules AS (
    SELECT DISTINCT athlete_id, 40 AS tolerance_s,
        230.0 AS usual_ftp, 165.0 AS usual_lthr, 95.0 AS usual_css
    FROM raw
)"""

# From `raw` and `cleaning_rules` to `ranked` rows in groups of copies, and their `survivors`.
DEDUP = """
grouped AS (
    SELECT *, count(*) FILTER (is_first) OVER (
        PARTITION BY athlete_id, sport ORDER BY start_time) AS copy_group
    FROM (
        SELECT *, coalesce(
            epoch_us(start_time) - epoch_us(lag(start_time) OVER (
                PARTITION BY athlete_id, sport ORDER BY start_time)) > tolerance_s * 1e6,
            true) AS is_first
        FROM raw JOIN cleaning_rules USING (athlete_id))
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY athlete_id, sport, copy_group
        ORDER BY CASE source WHEN 'strava' THEN 0 WHEN 'garmin' THEN 1 ELSE 2 END,
            start_time, duration_min NULLS LAST, load NULLS LAST, row_id) AS choice
    FROM grouped
),
survivors AS (
    SELECT row_id, athlete_id, start_time, sport, source, duration_min, load, hr_mean,
        first_value(ftp IGNORE NULLS) OVER copies AS ftp,
        first_value(lthr IGNORE NULLS) OVER copies AS lthr,
        first_value(css_pace_s_per_100m IGNORE NULLS) OVER copies AS css_pace_s_per_100m,
        count(*) OVER copies AS copies, copy_group
    FROM ranked
    WINDOW copies AS (PARTITION BY athlete_id, sport, copy_group ORDER BY choice
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
    QUALIFY choice = 1
)"""

# From `survivors` to `walk`, each row with its session so far, and the `stitched` sessions.
# The walk starts afresh after an hour without any row, which no session can bridge.
STITCH = """
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER timeline AS n,
        coalesce(epoch(start_time) - lag(epoch(start_time) + duration_min * 60) OVER timeline
            > 3600 OR sport <> lag(sport) OVER timeline, true) AS is_fresh
    FROM survivors WINDOW timeline AS (PARTITION BY athlete_id ORDER BY start_time, sport, row_id)
),
walk AS (
    SELECT athlete_id, n, n AS head, start_time AS head_start,
        duration_min AS minutes, load AS points, hr_mean AS pulse
    FROM numbered WHERE is_fresh
    UNION ALL
    SELECT athlete_id, n, if(joins, head, n), if(joins, head_start, start_time),
        if(joins, minutes + duration_min, duration_min), if(joins, points + load, load),
        if(joins, coalesce((pulse + hr_mean) / 2, pulse), hr_mean)
    FROM (
        SELECT later.*, head, head_start, minutes, points, pulse,
            round((epoch_us(later.start_time) - epoch_us(head_start)) / 1000 - minutes * 60000)
                BETWEEN 0 AND 360000 AS joins
        FROM walk JOIN numbered later
          ON later.athlete_id = walk.athlete_id AND later.n = walk.n + 1 AND NOT later.is_fresh)
),
stitched AS (
    SELECT row_id, athlete_id, start_time, sport, source,
        minutes AS duration_min, points AS load, pulse AS hr_mean,
        ftp, lthr, css_pace_s_per_100m, last_n - n + 1 AS pieces, n AS head
    FROM numbered JOIN (
        SELECT athlete_id, head AS n, walk.n AS last_n, minutes, points, pulse FROM walk
        QUALIFY walk.n = max(walk.n) OVER (PARTITION BY athlete_id, head)) USING (athlete_id, n)
)"""

# From `stitched` and `cleaning_rules` to `filled`.
FILL_THRESHOLDS = """
filled AS (
    SELECT stitched.* REPLACE (
        coalesce(last_value(ftp IGNORE NULLS) OVER so_far,
            first_value(ftp IGNORE NULLS) OVER whole, usual_ftp) AS ftp,
        coalesce(last_value(lthr IGNORE NULLS) OVER so_far,
            first_value(lthr IGNORE NULLS) OVER whole, usual_lthr) AS lthr,
        coalesce(last_value(css_pace_s_per_100m IGNORE NULLS) OVER so_far,
            first_value(css_pace_s_per_100m IGNORE NULLS) OVER whole, usual_css)
            AS css_pace_s_per_100m)
    FROM stitched JOIN cleaning_rules USING (athlete_id)
    WINDOW so_far AS (PARTITION BY athlete_id ORDER BY start_time, sport, row_id),
        whole AS (PARTITION BY athlete_id ORDER BY start_time, sport, row_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)"""

# From `raw` to clean `sessions`, the input of all metrics.
CLEANING = f"""{DEFAULT_CLEANING_RULES}, {DEDUP}, {STITCH}, {FILL_THRESHOLDS},
sessions AS MATERIALIZED (SELECT {SESSION_COLUMNS_SQL} FROM filled)"""

WORKOUTS = "sessions AS (FROM workouts)"

# From `sessions` to `active_days` and the unbroken `days`.
DAYS = f"""
active_days AS (
    SELECT athlete_id, {START_DAY} AS date, count(*) AS sessions,
        coalesce(sum(load), 0) AS load, coalesce(sum(duration_min), 0) AS minutes
    FROM sessions GROUP BY ALL
),
days AS MATERIALIZED (
    SELECT athlete_id, date, coalesce(active_days.sessions, 0) AS sessions,
        coalesce(load, 0) AS load, coalesce(minutes, 0) AS minutes,
        row_number() OVER (PARTITION BY athlete_id ORDER BY date) AS day_no
    FROM (
        SELECT athlete_id,
            unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
        FROM active_days GROUP BY athlete_id)
    LEFT JOIN active_days USING (athlete_id, date)
)"""


def build_ewma_expr(span: str) -> str:
    """A curve on a row of `days`: the recursion, run through all of the athlete's days so far."""
    return f"""list_reduce(
        list(load) OVER (PARTITION BY athlete_id ORDER BY date),
        lambda level, today: level + (today - level) * 2 / ({span} + 1), 0::DOUBLE)"""


def build_curves_cte(ctl_days: int) -> str:
    """From `days` to `curves`."""
    return f"""
curves AS MATERIALIZED (
    SELECT *, lag(ctl - atl) OVER (PARTITION BY athlete_id ORDER BY date) AS tsb
    FROM (SELECT *, {build_ewma_expr(str(ctl_days))} AS ctl, {build_ewma_expr("7")} AS atl FROM days)
)"""


CURVES = build_curves_cte(42)

# From `days` to `workload`.
WORKLOAD = """
workload AS (
    SELECT athlete_id, date,
        sum(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS 6 PRECEDING) AS acute,
        CASE WHEN day_no >= 7
            THEN 7 * avg(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS 27 PRECEDING)
        END AS chronic,
        acute / nullif(chronic, 0) AS acwr,
        coalesce(round(acwr, 9) > 1.5 AND round(chronic, 9) >= 10, false) AS flag
    FROM days
)"""

# From `curves` to `freshness`.
READINESS = """
freshness AS (
    SELECT athlete_id, date, tsb,
        CASE WHEN count(tsb) OVER recent >= 5 THEN avg(tsb) OVER recent END AS tsb_baseline,
        CASE WHEN count(tsb) OVER recent >= 5 THEN stddev_samp(tsb) OVER recent END AS tsb_spread,
        CASE WHEN tsb_spread >= 1e-9 THEN (tsb - tsb_baseline) / tsb_spread END AS readiness
    FROM curves WINDOW recent AS (PARTITION BY athlete_id ORDER BY date ROWS 20 PRECEDING)
)"""

# From `sessions` to `daily`, which has all per-day figures.
DAILY_METRICS = f"""{DAYS}, {CURVES}, {WORKLOAD}, {READINESS},
daily AS (
    SELECT curves.*, acute, chronic, acwr, flag, readiness
    FROM curves JOIN workload USING (athlete_id, date) JOIN freshness USING (athlete_id, date)
)"""

# From `days` to `trends` and `scores`.
COHORT = """
trends AS (
    SELECT athlete_id, date, load,
        CASE WHEN day_no >= 7
            THEN avg(load) OVER (PARTITION BY athlete_id ORDER BY date ROWS 27 PRECEDING)
        END AS load_trend
    FROM days QUALIFY days.sessions > 0
),
scores AS (
    SELECT *, count(load_trend) OVER cohort AS cohort_size,
        avg(load_trend) OVER cohort AS cohort_mean,
        stddev_samp(load_trend) OVER cohort AS cohort_sd,
        CASE WHEN cohort_sd >= 1e-9 THEN (load_trend - cohort_mean) / cohort_sd END AS load_z,
        coalesce(round(load_z, 9) > 1.5, false) AS outlier
    FROM trends WINDOW cohort AS (PARTITION BY date)
)"""

# From `days` to `ramps`.
RAMP = """
ramps AS (
    SELECT *, row_number() OVER (ORDER BY round(ramp, 9) DESC NULLS LAST, athlete_id) AS place
    FROM (
        SELECT athlete_id,
            coalesce(sum(load) FILTER (age <= 13), 0) / 14 AS recent_load,
            coalesce(sum(load) FILTER (age BETWEEN 14 AND 27), 0) / 14 AS prior_load,
            recent_load / nullif(prior_load, 0) AS ramp
        FROM (SELECT *, max(date) OVER () - date AS age FROM days) GROUP BY athlete_id)
)"""

# From `sessions` to `zoned` sessions.
HR_ZONES = """
zoned AS (
    SELECT *, hr_mean / nullif(lthr, 0) AS hr_ratio,
        CASE WHEN hr_ratio >= 2 THEN NULL WHEN hr_ratio >= 1.05 THEN 5 WHEN hr_ratio >= 0.94 THEN 4
            WHEN hr_ratio >= 0.83 THEN 3 WHEN hr_ratio >= 0.68 THEN 2 WHEN hr_ratio >= 0 THEN 1
        END AS zone_no
    FROM sessions
)"""
ZONE_MINUTES = ", ".join(
    f"coalesce(sum(duration_min) FILTER (zone_no = {zone}), 0) AS z{zone}_min"
    for zone in range(1, 6)
)

_SPORT_TOTALS = ", ".join(
    f"coalesce(sum({column}) FILTER (sport = '{sport}'), 0) AS {kind}_{sport}"
    for sport in ("run", "ride", "swim", "other")
    for kind, column in (("mins", "duration_min"), ("load", "load"))
)


def _build_week_spine(condition: str) -> str:
    rows = f"(SELECT *, {START_WEEK} AS week_start FROM zoned WHERE {condition})"
    return f"""(
        SELECT athlete_id, unnest(generate_series(
            min(week_start), max(week_start), INTERVAL 7 DAY))::DATE AS week_start
        FROM {rows} GROUP BY athlete_id)
    LEFT JOIN {rows} USING (athlete_id, week_start)"""


# From `sessions` to `volume` and `zone_time`.
WEEKS = f"""{HR_ZONES},
volume AS (
    SELECT athlete_id, week_start, {_SPORT_TOTALS},
        coalesce(sum(duration_min), 0) AS mins_total, coalesce(sum(load), 0) AS load_total
    FROM {_build_week_spine("true")} GROUP BY ALL
),
zone_time AS (
    SELECT athlete_id, week_start, {ZONE_MINUTES}
    FROM {_build_week_spine("hr_mean IS NOT NULL AND lthr IS NOT NULL")} GROUP BY ALL
)"""

# From training_plans to `plan`.
PLAN = """
plan AS (
    SELECT athlete_id, date AS week_start, max(planned_load) AS planned_load,
        count(*) AS plan_rows, isodow(date) = 1 AS is_monday
    FROM (SELECT *, try_cast(week_start AS DATE) AS date FROM training_plans) given
    WHERE athlete_id <> '' AND date IS NOT NULL AND given.week_start NOT LIKE '0000%'
      AND regexp_full_match(given.week_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    GROUP BY athlete_id, date
)"""

# From `sessions` and `curves` to the dashboard's `standings`, `shares` and `form`.
STANDINGS = """
standings AS (
    SELECT row_number() OVER (ORDER BY round(ctl, 6) DESC, athlete_id) AS place,
        athlete_id, date AS last_date, ctl, atl, tsb
    FROM (FROM curves QUALIFY date = max(date) OVER (PARTITION BY athlete_id))
)"""
LOAD_SHARES = """
shares AS (
    SELECT *, 100 * cume_dist() OVER (ORDER BY round(season_load, 4)) AS percentile
    FROM (SELECT athlete_id, coalesce(sum(load), 0) AS season_load FROM sessions GROUP BY ALL)
)"""
FORM = """
form AS (
    SELECT athlete_id, coalesce(sum(load) FILTER (age_us < 7 * 86400e6), 0) AS last7,
        coalesce(sum(load) FILTER (age_us >= 7 * 86400e6), 0) AS prior7, last7 - prior7 AS delta
    FROM (
        SELECT *, max(epoch_us(start_time)) OVER () - epoch_us(start_time) AS age_us FROM sessions)
    WHERE age_us < 14 * 86400e6 GROUP BY athlete_id
)"""
