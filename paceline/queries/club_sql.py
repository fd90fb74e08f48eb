"""DuckDB reference queries for ``paceline.queries.club``, excluding the approximate queries."""

from paceline.queries.common_sql import (
    COHORT,
    CURVES,
    DAYS,
    FORM,
    RAMP,
    LOAD_SHARES,
    STANDINGS,
    START_DAY,
    START_WEEK,
    WORKOUTS,
    day,
    truncate_to_week,
    statement,
)

WEEKLY_COHORT_SUMMARY = f"""
SELECT {START_WEEK} AS week_start, athlete_id, coalesce(sum(load), 0) AS load
FROM workouts GROUP BY ALL"""

COHORT_ZSCORES = statement(WORKOUTS, DAYS, COHORT, "SELECT * FROM scores")

PER_CLUB_ZSCORES = statement(
    WORKOUTS,
    DAYS,
    COHORT,
    """SELECT athlete_id, date, club_id, load_trend, count(load_trend) OVER cohort AS cohort_size,
        CASE WHEN stddev_samp(load_trend) OVER cohort >= 1e-9
            THEN (load_trend - avg(load_trend) OVER cohort) / stddev_samp(load_trend) OVER cohort
        END AS load_z,
        coalesce(round(load_z, 9) > 1.5, false) AS outlier
    FROM trends JOIN athletes USING (athlete_id) WHERE club_id IS NOT NULL
    WINDOW cohort AS (PARTITION BY club_id, date)""",
)

RAMP_RANKING = statement(WORKOUTS, DAYS, RAMP, "SELECT * FROM ramps")

CLUB_LEADERBOARD = statement(
    WORKOUTS, DAYS, CURVES, STANDINGS, "SELECT * FROM standings WHERE place <= 10"
)

LEADERBOARD_HISTORY = statement(
    WORKOUTS,
    DAYS,
    CURVES,
    """lists AS (
        SELECT date, athlete_id, ctl,
            row_number() OVER (PARTITION BY date ORDER BY round(ctl, 6) DESC, athlete_id) AS place
        FROM curves WHERE isodow(date) = 7 QUALIFY place <= 10
    )""",
    """SELECT own.date, own.place, own.athlete_id, own.ctl, earlier.place AS previous_place,
        count(*) OVER (PARTITION BY own.athlete_id ORDER BY own.date) AS weeks_listed
    FROM lists own LEFT JOIN lists earlier
      ON earlier.athlete_id = own.athlete_id AND earlier.date = own.date - 7""",
)

CLUB_PERCENTILES = statement(WORKOUTS, LOAD_SHARES, "SELECT * FROM shares")

PER_CLUB_STANDINGS = """
SELECT *, count(*) OVER (PARTITION BY club_id) AS club_size,
    rank() OVER (PARTITION BY club_id ORDER BY round(season_load, 4) DESC) AS club_rank,
    100 * cume_dist() OVER (PARTITION BY club_id ORDER BY round(season_load, 4)) AS percentile,
    season_load / nullif(sum(season_load) OVER (PARTITION BY club_id), 0) AS load_share
FROM (
    SELECT athlete_id, club_id, coalesce(sum(load), 0) AS season_load
    FROM athletes LEFT JOIN workouts USING (athlete_id) WHERE club_id IS NOT NULL GROUP BY ALL)"""

CLUB_FITNESS_SUMMARY = statement(
    WORKOUTS,
    DAYS,
    CURVES,
    f"""SELECT {truncate_to_week("date")} AS week_start, isoyear(date)::INT AS iso_year,
        week(date)::INT AS iso_week, avg(ctl) AS mean_ctl, median(ctl) AS median_ctl,
        count(DISTINCT athlete_id) AS athletes
    FROM curves GROUP BY ALL""",
)

SEASON_LOAD_TOTALS = f"""
SELECT athlete_id, night, night_load, sum(night_load) OVER so_far AS season_load,
    (sum(arrived) OVER so_far)::BIGINT AS sessions
FROM (
    SELECT athlete_id, {day("received_at")} AS night,
        coalesce(sum(load), 0) AS night_load, count(*) AS arrived
    FROM workouts GROUP BY ALL)
WINDOW so_far AS (PARTITION BY athlete_id ORDER BY night)"""

RECENT_FORM = statement(WORKOUTS, FORM, "SELECT * FROM form")

CLUB_VOLUME_ROLLUP = f"""
SELECT CASE grouping(club_id, month_start, sport)
        WHEN 0 THEN 'sport' WHEN 1 THEN 'month' WHEN 3 THEN 'club' ELSE 'all' END AS grain,
    club_id, month_start, sport, count(*) AS sessions, count(DISTINCT athlete_id) AS athletes,
    coalesce(sum(duration_min), 0) AS duration_min, coalesce(sum(load), 0) AS load
FROM (SELECT *, date_trunc('month', {START_DAY})::DATE AS month_start FROM workouts)
LEFT JOIN athletes USING (athlete_id)
GROUP BY ROLLUP (club_id, month_start, sport) HAVING count(*) > 0"""

LINKED_ACCOUNTS_QUERY = statement(
    """held AS (
        SELECT DISTINCT athlete_id, start_time, sport, duration_min, load
        FROM workouts WHERE duration_min > 0 AND load > 0
    ),
    links AS MATERIALIZED (
        SELECT own.athlete_id, other.athlete_id AS other_id
        FROM held own JOIN held other USING (start_time, sport, duration_min, load)
        WHERE own.athlete_id <> other.athlete_id GROUP BY ALL HAVING count(*) >= 3
    ),
    reach AS (
        SELECT DISTINCT athlete_id, athlete_id AS reached FROM workouts
        UNION
        SELECT reach.athlete_id, other_id FROM reach JOIN links ON links.athlete_id = reached
    )""",
    """SELECT athlete_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
        coalesce(partners, 0) AS direct_links
    FROM (SELECT athlete_id, min(reached) AS group_id FROM reach GROUP BY ALL)
    LEFT JOIN (SELECT athlete_id, count(*) AS partners FROM links GROUP BY ALL)
        USING (athlete_id)""",
)
