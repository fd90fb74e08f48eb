"""DuckDB reference queries for ``paceline.queries.reports``."""

from paceline.queries.common_sql import (
    CLEANING,
    COHORT,
    CURVES,
    DAILY_METRICS,
    DAYS,
    FORM,
    PLAN,
    RAMP,
    RAW_EXPORTS,
    LOAD_SHARES,
    STANDINGS,
    WEEKS,
    truncate_to_week,
    statement,
)

BATCH_REPORT = statement(
    RAW_EXPORTS,
    CLEANING,
    DAILY_METRICS,
    WEEKS,
    "peak AS (FROM curves ORDER BY round(ctl, 6) DESC, athlete_id, date LIMIT 1)",
    """SELECT count(*) AS activities, count(DISTINCT athlete_id) AS athletes,
        (SELECT count(*) FROM volume) AS weekly_rows,
        (SELECT avg(load_total) FROM volume) AS mean_weekly_load,
        (SELECT ctl FROM peak) AS peak_ctl,
        (SELECT athlete_id FROM peak) AS peak_athlete_id,
        (SELECT date FROM peak) AS peak_date,
        (SELECT count(*) FROM workload WHERE flag) AS overreach_flags
    FROM sessions""",
)

FULL_REBUILD = statement(
    RAW_EXPORTS,
    CLEANING,
    DAILY_METRICS,
    """SELECT athlete_id, date, sessions, load, ctl, atl, tsb, acute, chronic, acwr, flag, readiness
    FROM daily""",
)

SHARDED_REBUILD = statement(
    RAW_EXPORTS,
    CLEANING,
    DAYS,
    COHORT,
    RAMP,
    """SELECT athlete_id, date, ('0x' || right(md5(athlete_id), 1))::INT % 4 AS shard,
        load, load_trend, load_z, outlier, ramp, place AS ramp_place
    FROM scores JOIN ramps USING (athlete_id)""",
)

CLUB_DASHBOARD = statement(
    RAW_EXPORTS,
    CLEANING,
    DAYS,
    CURVES,
    STANDINGS,
    LOAD_SHARES,
    FORM,
    """SELECT athlete_id, ctl, atl, tsb, CASE WHEN place <= 10 THEN place END AS place,
        season_load, percentile, last7, prior7, delta
    FROM standings JOIN shares USING (athlete_id) LEFT JOIN form USING (athlete_id)""",
)

COACH_WEEKLY_REPORT = statement(
    RAW_EXPORTS,
    CLEANING,
    DAILY_METRICS,
    PLAN,
    f"""weeks AS (
        SELECT athlete_id, {truncate_to_week("date")} AS week_start, sum(daily.sessions)::BIGINT AS sessions,
            sum(load) AS actual_load, count(*) FILTER (flag) AS flagged_days,
            last(readiness ORDER BY date) AS readiness
        FROM daily GROUP BY 1, 2
    )""",
    """SELECT athlete_id, week_start, sessions, actual_load, planned_load,
        100 * actual_load / nullif(planned_load, 0) AS pct_of_plan, flagged_days, readiness
    FROM weeks LEFT JOIN plan USING (athlete_id, week_start) WHERE sessions > 0""",
)
