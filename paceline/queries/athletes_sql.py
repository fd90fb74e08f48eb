"""DuckDB reference queries for ``paceline.queries.athletes``."""

from paceline.queries.common_sql import (
    COHORT,
    CURVES,
    DAILY_METRICS,
    DAYS,
    PLAN,
    READINESS,
    START_DAY,
    START_WEEK,
    WEEKS,
    WORKLOAD,
    WORKOUTS,
    HR_ZONES,
    build_ewma_expr,
    day,
    truncate_to_week,
    statement,
)

DAILY_LOAD = statement(
    WORKOUTS, DAYS, "SELECT athlete_id, date, sessions, load FROM days"
)

TRAINING_DAY_LOAD = statement(
    WORKOUTS, DAYS, "SELECT * EXCLUDE (minutes) FROM active_days"
)

WEEKLY_VOLUME = statement(WORKOUTS, WEEKS, "SELECT * FROM volume")

# Shift workouts forward six days so that week_start becomes their week-ending Monday.
VOLUME_BY_WEEK_ENDING = statement(
    "sessions AS (SELECT * REPLACE (start_time + to_hours(6 * 24) AS start_time) FROM workouts)",
    WEEKS,
    "SELECT * RENAME (week_start AS week_end) FROM volume",
)

SESSION_ZONES = statement(
    WORKOUTS,
    HR_ZONES,
    """SELECT workout_id, athlete_id, hr_ratio, 'Z' || zone_no AS zone_label
    FROM zoned WHERE hr_mean IS NOT NULL AND lthr IS NOT NULL""",
)

TIME_IN_ZONES = statement(WORKOUTS, WEEKS, "SELECT * FROM zone_time")

CONFIGURED_ZONES = statement(
    f"""stated AS (
        SELECT athlete_id, duration_min, hr_mean / nullif(lthr, 0) AS ratio, {START_DAY} AS date,
            [0, 0.68, 0.83, 0.94, 1.05, 2]::DOUBLE[] AS usual_edges,
            ['Z1', 'Z2', 'Z3', 'Z4', 'Z5'] AS usual_labels,
            coalesce(zones.edges_pct_lthr, usual_edges) AS own_edges,
            coalesce(zones.labels, usual_labels) AS own_labels,
            own_edges = list_sort(list_distinct(own_edges))
                AND list_count(own_labels) = len(own_labels)
                AND len(own_labels) = len(own_edges) - 1 AS is_usable,
            if(is_usable, own_edges, usual_edges) AS edges,
            if(is_usable, own_labels, usual_labels) AS labels,
            coalesce(list_position(
                ['MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT', 'SUN'], upper(week_anchor)), 1) AS anchor
        FROM workouts LEFT JOIN athletes USING (athlete_id) LEFT JOIN club_settings USING (club_id)
    )""",
    """SELECT athlete_id, date - ((isodow(date) - anchor + 7) % 7)::INT AS week_start,
        zone_no, labels[zone_no] AS zone_label,
        count(*) AS sessions, coalesce(sum(duration_min), 0) AS minutes
    FROM (SELECT *, generate_subscripts(labels, 1)::INT AS zone_no FROM stated)
    WHERE ratio >= edges[zone_no] AND ratio < edges[zone_no + 1] GROUP BY ALL""",
)

MONTHLY_SUMMARIES = f"""
SELECT athlete_id, sport, date_trunc('month', {START_DAY})::DATE AS month_start,
    count(*) AS sessions, count(DISTINCT {START_DAY}) AS active_days,
    coalesce(sum(duration_min), 0) AS duration_min, coalesce(sum(load), 0) AS load,
    avg(hr_mean) AS hr_mean, any_value(ftp ORDER BY start_time DESC, workout_id DESC) AS ftp
FROM workouts GROUP BY 1, 2, 3"""

SEASON_OVER_SEASON = statement(
    f"""weeks AS (
        SELECT athlete_id, isoyear({START_DAY})::INT AS iso_year,
            week({START_DAY})::INT AS iso_week, coalesce(sum(load), 0) AS load
        FROM workouts GROUP BY ALL
    )""",
    """SELECT athlete_id, own.iso_year, own.iso_week, own.load,
        sum(other.load) FILTER (other.iso_year = own.iso_year) AS year_to_date,
        sum(other.load) FILTER (other.iso_year = own.iso_year - 1 AND other.iso_week = own.iso_week)
            AS prior_load,
        sum(other.load) FILTER (other.iso_year = own.iso_year - 1) AS prior_year_to_date
    FROM weeks own JOIN weeks other USING (athlete_id)
    WHERE other.iso_week <= own.iso_week GROUP BY 1, 2, 3, 4""",
)

FITNESS_CURVES = statement(
    WORKOUTS, DAYS, CURVES, "SELECT athlete_id, date, ctl, atl, tsb FROM curves"
)

ACWR_FLAGS = statement(WORKOUTS, DAYS, WORKLOAD, "SELECT * FROM workload")

CONFIGURED_LOAD_MODEL = statement(
    WORKOUTS,
    DAYS,
    f"""configured AS (
        SELECT days.*,
            if(pmc.ctl_days > 0, pmc.ctl_days, 42) AS ctl_days,
            if(pmc.atl_days > 0, pmc.atl_days, 7) AS atl_days,
            if(acwr.acute_days > 0, acwr.acute_days, 7) AS acute_days,
            if(acwr.chronic_days > 0, acwr.chronic_days, 28) AS chronic_days,
            if(acwr.flag_threshold >= 0, acwr.flag_threshold, 1.5) AS flag_threshold,
            if(acwr.min_chronic_load >= 0, acwr.min_chronic_load, 10) AS min_chronic_load
        FROM days LEFT JOIN athletes USING (athlete_id) LEFT JOIN club_settings USING (club_id)
    ),
    model AS (
        SELECT *, {build_ewma_expr("ctl_days")} AS ctl, {build_ewma_expr("atl_days")} AS atl,
            sum(load) OVER (
                PARTITION BY athlete_id ORDER BY date ROWS acute_days - 1 PRECEDING) AS acute,
            CASE WHEN day_no >= acute_days THEN acute_days * avg(load) OVER (
                PARTITION BY athlete_id ORDER BY date ROWS chronic_days - 1 PRECEDING)
            END AS chronic
        FROM configured
    )""",
    """SELECT athlete_id, date, ctl, atl,
        lag(ctl - atl) OVER (PARTITION BY athlete_id ORDER BY date) AS tsb,
        acute, chronic, acute / nullif(chronic, 0) AS acwr,
        coalesce(round(acwr, 9) > flag_threshold AND round(chronic, 9) >= min_chronic_load, false)
            AS flag
    FROM model""",
)

LOAD_TREND = statement(
    WORKOUTS,
    DAYS,
    COHORT,
    """SELECT *, CASE WHEN count(*) OVER recent >= 7 THEN avg(load) OVER recent END
        AS active_day_trend
    FROM trends WINDOW recent AS (PARTITION BY athlete_id ORDER BY date ROWS 27 PRECEDING)""",
)

READINESS_SCORES = statement(
    WORKOUTS, DAYS, CURVES, READINESS, "SELECT * FROM freshness"
)

READINESS_GRID = statement(
    WORKOUTS,
    DAYS,
    CURVES,
    READINESS,
    """cells AS (
        SELECT athlete_id, unnest((SELECT max(DISTINCT date, 21) FROM days)) AS date
        FROM (SELECT DISTINCT athlete_id FROM workouts)
    )""",
    """SELECT date, athlete_id, dense_rank() OVER (ORDER BY date)::INT AS date_no, readiness
    FROM cells LEFT JOIN freshness USING (athlete_id, date)""",
)

OVERREACH_EPISODES = statement(
    WORKOUTS,
    DAILY_METRICS,
    """episodes AS (
        SELECT athlete_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
            max(acwr) AS peak_acwr, sum(load) AS load, min(tsb) AS lowest_tsb
        FROM (
            SELECT *, count(*) FILTER (NOT flag) OVER (PARTITION BY athlete_id ORDER BY date) AS run
            FROM daily)
        WHERE flag GROUP BY athlete_id, run
    )""",
    """SELECT *, start_date - lag(end_date) OVER (PARTITION BY athlete_id ORDER BY start_date)
        AS days_since_previous
    FROM episodes""",
)

TRAINING_BREAKS = statement(
    WORKOUTS,
    DAILY_METRICS,
    """breaks AS (
        SELECT athlete_id, date AS last_date,
            lead(date) OVER (PARTITION BY athlete_id ORDER BY date) AS return_date,
            return_date - last_date - 1 AS idle_days
        FROM active_days QUALIFY idle_days >= 14
    )""",
    """SELECT athlete_id, last_date, return_date, idle_days,
        max(ctl) FILTER (date = last_date) AS ctl_before,
        max(ctl) FILTER (date = return_date - 1) AS ctl_after,
        count(*) FILTER (flag AND date BETWEEN return_date AND return_date + 13) AS comeback_flags
    FROM breaks JOIN daily USING (athlete_id) GROUP BY 1, 2, 3, 4""",
)

LATE_FLAG_REVISIONS = statement(
    WORKOUTS,
    DAYS,
    WORKLOAD,
    f"""bearings AS (
        SELECT athlete_id, load, age, {START_DAY} + age::INT AS date,
            {day("received_at")} < date + 2 AS is_known
        FROM (SELECT *, unnest(range(28)) AS age FROM workouts)
    ),
    known AS (
        SELECT athlete_id, date, count(*) FILTER (NOT is_known) AS missing_sessions,
            coalesce(sum(bearings.load) FILTER (is_known AND age < 7), 0) AS known_acute,
            CASE WHEN day_no >= 7
                THEN 7 * coalesce(sum(bearings.load) FILTER (is_known), 0) / least(day_no, 28)
            END AS known_chronic,
            known_acute / nullif(known_chronic, 0) AS known_acwr,
            coalesce(round(known_acwr, 9) > 1.5 AND round(known_chronic, 9) >= 10, false)
                AS known_flag
        FROM days LEFT JOIN bearings USING (athlete_id, date) GROUP BY athlete_id, date, day_no
    )""",
    """SELECT athlete_id, date, known_acwr, known_flag, acwr AS final_acwr, flag AS final_flag,
        missing_sessions
    FROM known JOIN workload USING (athlete_id, date) WHERE known_flag <> flag""",
)

_ACTUAL_WEEKLY_LOAD = f"""
trained AS (
    SELECT athlete_id, {START_WEEK} AS week_start, coalesce(sum(load), 0) AS actual_load
    FROM workouts GROUP BY ALL
)"""
_LAST_DAY = f"(SELECT max({START_DAY}) FROM workouts)"

PLAN_VS_ACTUAL = statement(
    PLAN,
    _ACTUAL_WEEKLY_LOAD,
    """SELECT trained.*, planned_load, 100 * actual_load / nullif(planned_load, 0) AS pct_of_plan
    FROM trained LEFT JOIN plan USING (athlete_id, week_start)""",
)

PLAN_ADHERENCE = statement(
    PLAN,
    _ACTUAL_WEEKLY_LOAD,
    f"""totals AS (
        SELECT athlete_id, count(planned_load) AS planned_weeks,
            count(*) FILTER (actual_load IS NULL) AS missed_weeks,
            count(*) FILTER (planned_load IS NULL) AS unplanned_weeks,
            coalesce(sum(planned_load), 0) AS planned_load,
            coalesce(sum(actual_load) FILTER (planned_load IS NOT NULL), 0) AS actual_load
        FROM trained FULL JOIN (
            FROM plan WHERE is_monday AND planned_load > 0 AND week_start <= {_LAST_DAY})
            USING (athlete_id, week_start)
        GROUP BY athlete_id
    )""",
    "SELECT *, 100 * actual_load / nullif(planned_load, 0) AS pct_of_plan FROM totals",
)

FITNESS_PROJECTION = statement(
    PLAN,
    f"""actual AS (
        SELECT athlete_id, {START_DAY} AS date, sum(load) AS load FROM workouts GROUP BY ALL
    ),
    days AS (
        SELECT athlete_id, date, coalesce(if(date > {_LAST_DAY}, planned_load / 7, load), 0) AS load
        FROM (
            SELECT *, {truncate_to_week("date")} AS week_start
            FROM (
                SELECT athlete_id, unnest(
                    generate_series(min(date), {_LAST_DAY} + 28, INTERVAL 1 DAY))::DATE AS date
                FROM actual GROUP BY athlete_id))
        LEFT JOIN actual USING (athlete_id, date) LEFT JOIN plan USING (athlete_id, week_start)
    )""",
    CURVES,
    f"SELECT athlete_id, date, load, ctl, atl, tsb FROM curves WHERE date > {_LAST_DAY}",
)

SAFE_LOAD_SCHEDULE = statement(
    f"""aged AS (
        SELECT athlete_id, coalesce(load, 0) AS load, {_LAST_DAY} - {START_DAY} AS age FROM workouts
    ),
    recent AS (
        SELECT athlete_id, age, coalesce(sum(load), 0) AS load
        FROM (
            SELECT athlete_id, unnest(range(27)) AS age FROM aged
            GROUP BY athlete_id HAVING max(aged.age) >= 26 AND min(aged.age) <= 26)
        LEFT JOIN aged USING (athlete_id, age) GROUP BY ALL
    ),
    schedule AS (
        SELECT athlete_id, 0 AS ahead, list(load ORDER BY age) AS loads,
            NULL::DOUBLE AS allowance, NULL::DOUBLE AS acwr
        FROM recent GROUP BY athlete_id
        UNION ALL
        SELECT athlete_id, ahead + 1, list_prepend(room, loads[1:26]), room,
            4 * (list_sum(loads[1:6]) + room) / nullif(list_sum(loads) + room, 0)
        FROM (
            SELECT *, greatest(0, list_min(list_transform(range(7), lambda k:
                0.6 * list_sum(loads[1:27 - k]) - 1.6 * coalesce(list_sum(loads[1:6 - k]), 0)
            ))) AS room
            FROM schedule WHERE ahead < 14)
    )""",
    f"""SELECT athlete_id, {_LAST_DAY} + ahead AS date, allowance, acwr
    FROM schedule WHERE ahead > 0""",
)
