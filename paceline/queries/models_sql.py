"""DuckDB reference queries for ``paceline.queries.models``.

For machine learning models, SQL can only specify which rows must be scored, not the predictions.
"""

from paceline.queries.common_sql import (
    DAYS,
    DEDUP,
    LOADED_EXPORTS,
    RAW_STORED,
    START_DAY,
    DEFAULT_CLEANING_RULES,
    WEEKS,
    WORKLOAD,
    WORKOUTS,
    build_ewma_expr,
    statement,
)

CALIBRATE_SOURCE_LOAD = statement(
    RAW_STORED,
    DEFAULT_CLEANING_RULES,
    DEDUP,
    """both_sources AS (
        SELECT sport, first(load ORDER BY choice) FILTER (source = 'garmin') AS x,
            first(load ORDER BY choice) FILTER (source = 'strava') AS y
        FROM ranked WHERE load > 0 GROUP BY athlete_id, sport, copy_group
        HAVING x IS NOT NULL AND y IS NOT NULL
    )""",
    """SELECT sport, count(*) AS pairs, avg(x - y) AS mean_gap,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r2
    FROM both_sources GROUP BY sport""",
)

_SPAN_CURVES = " UNION ALL ".join(
    f"SELECT athlete_id, date, {span} AS span_days, {build_ewma_expr(str(span))} AS x FROM days"
    for span in (14, 28, 42, 56, 84, 112)
)
FIT_FITNESS_SPAN = statement(
    WORKOUTS,
    DAYS,
    f"""observed AS (
        SELECT athlete_id, {START_DAY} AS date, max(ftp) AS y
        FROM workouts WHERE ftp IS NOT NULL GROUP BY ALL
    ),
    fits AS (
        SELECT athlete_id, span_days, corr(x, y) AS correlation, regr_slope(y, x) AS slope,
            regr_intercept(y, x) AS intercept, count(*) AS observations
        FROM observed JOIN ({_SPAN_CURVES}) USING (athlete_id, date)
        GROUP BY athlete_id, span_days
        HAVING count(*) >= 30 AND min(y) < max(y) AND max(x) - min(x) > 1e-6
    )""",
    """SELECT * FROM fits QUALIFY row_number() OVER (
        PARTITION BY athlete_id ORDER BY round(correlation, 9) DESC, span_days) = 1""",
)

MISSING_LOAD_CASES = f"""
SELECT workout_id, if(load IS NULL, 'missing', 'test') AS subset, load
FROM (SELECT *, max({START_DAY}) OVER () - {START_DAY} AS age FROM workouts)
WHERE duration_min > 0 AND (load IS NULL OR load > 0 AND age < 90)"""

SPORT_LABEL_CASES = statement(
    LOADED_EXPORTS,
    f"""aged AS (SELECT row_id, max({START_DAY}) OVER () - {START_DAY} AS age FROM loaded),
    stated AS (
        SELECT row_id, lower(sport) AS sport
        FROM export_rows WHERE lower(sport) IN ('run', 'ride', 'swim', 'other')
    )""",
    """SELECT row_id, if(sport IS NULL, 'unknown', 'test') AS subset, sport
    FROM aged LEFT JOIN stated USING (row_id) WHERE sport IS NULL OR age < 90""",
)

WEEKLY_FORECAST_CASES = statement(
    WORKOUTS,
    WEEKS,
    """SELECT athlete_id, week_start, load_total AS actual_load,
        lag(load_total) OVER weeks AS previous_load
    FROM volume WINDOW weeks AS (PARTITION BY athlete_id ORDER BY week_start)
    QUALIFY row_number() OVER weeks > 4
        AND max(week_start) OVER () - week_start BETWEEN 7 AND 84""",
)

OVERREACH_CASES = statement(
    WORKOUTS,
    DAYS,
    WORKLOAD,
    """SELECT athlete_id, date, bool_or(flag) OVER (
        PARTITION BY athlete_id ORDER BY date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
        AS flagged_soon
    FROM workload
    QUALIFY NOT flag AND round(chronic, 9) >= 10 AND date > max(date) OVER () - 90
        AND date + 7 <= max(date) OVER (PARTITION BY athlete_id)""",
)

SPORT_MIXES = """
SELECT athlete_id, avg((sport = 'run')::INT) AS run_share, avg((sport = 'ride')::INT) AS ride_share,
    avg((sport = 'swim')::INT) AS swim_share, 1 - run_share - ride_share - swim_share AS other_share
FROM workouts GROUP BY athlete_id HAVING count(*) >= 20"""
