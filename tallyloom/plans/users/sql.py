"""DuckDB reference SQL that the tests compare the user queries against.

The statements use one row per user, browser and active date instead of date lists or bitmasks.
"""

ACTIVITY = """
WITH seen AS (
    SELECT user_id::TEXT AS user_id, browser_type, event_time::DATE AS day, count(*) AS n_events
    FROM web_events JOIN (SELECT DISTINCT * FROM devices) USING (device_id)
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND browser_type IS NOT NULL
    GROUP BY ALL
), active AS (
    SELECT DISTINCT user_id, day FROM seen
), aged AS (
    SELECT *, DATE '2023-01-31' - day AS age FROM seen WHERE age >= 0
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM seen
)
"""

_MASKS = """, masks AS (
    SELECT user_id, list(age) AS ages,
           coalesce(sum(DISTINCT 2 ** (31 - age)) FILTER (age < 30), 0)::BIGINT AS datelist_int,
           coalesce(sum(2 ** (32 - age)) FILTER (age < 30), 0)::BIGINT % 4294967296 AS summed,
           count(DISTINCT age) FILTER (age < 30)::INT AS n_days
    FROM aged GROUP BY user_id
)
"""

USER_DATELIST_DAILY_LOAD = f"""{ACTIVITY}
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist,
       DATE '2023-01-31' AS date
FROM aged GROUP BY user_id, browser_type
"""

USER_DATELIST_BACKFILL = f"""{ACTIVITY}
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist, date
FROM seen JOIN calendar ON day <= date GROUP BY ALL
"""

USER_DATELIST_APPEND_UPSERT = f"""{ACTIVITY}
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist,
       CASE WHEN min(day) > '2023-01-31' THEN 'inserted'
            WHEN max(day) > '2023-01-31' THEN 'appended' ELSE 'kept' END AS action
FROM seen GROUP BY user_id, browser_type
"""

USER_ACTIVITY_BITMASK = f"""{ACTIVITY}{_MASKS}
SELECT user_id, datelist_int, lpad(bin(datelist_int), 32, '0') AS datelist_bits,
       n_days AS dim_is_monthly_active
FROM masks
"""

USER_BITMASK_ROLL_FORWARD = f"""{ACTIVITY}{_MASKS}
SELECT user_id, datelist_int, list_contains(ages, 0) AS active_today,
       list_has_any(ages, range(0, 7)) AS active_this_week,
       list_has_any(ages, range(7, 14)) AS active_previous_week, n_days > 0 AS active_this_month
FROM masks
"""

USER_BITMASK_SUMMED_WEIGHTS = f"""{ACTIVITY}{_MASKS}
SELECT user_id, summed AS datelist_int, lpad(bin(summed), 32, '0') AS datelist_bits,
       bit_count(summed)::INT AS dim_is_monthly_active, n_days AS true_active_days,
       bit_count(summed) <> n_days AS miscounted
FROM masks
"""

USER_BROWSER_HISTORY = f"""{ACTIVITY}, main AS (
    SELECT user_id, day, first(browser_type ORDER BY n_events DESC, browser_type) AS browser_type
    FROM seen GROUP BY user_id, day
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day)
            - row_number() OVER (PARTITION BY user_id, browser_type ORDER BY day) AS island
    FROM main
)
SELECT user_id, browser_type, min(day) AS start_date, max(day) AS end_date,
       count(*)::INT AS active_days,
       row_number() OVER (PARTITION BY user_id ORDER BY min(day)) AS streak_identifier
FROM islands GROUP BY user_id, browser_type, island
"""

USER_ACTIVITY_CALENDAR = f"""{ACTIVITY}
SELECT user_id, browser_type, series_date, bool_or(day = series_date) AS is_active,
       min(series_date - day) FILTER (day <= series_date)::INT AS days_since_active
FROM (SELECT *, DATE '2023-01-02' + unnest(range(30))::INT AS series_date FROM aged)
GROUP BY ALL
"""

ACTIVE_DAYS_HISTOGRAM = f"""{ACTIVITY}, counted AS (
    SELECT user_id, browser_type, count(*) FILTER (age < 30) AS n_days FROM aged GROUP BY ALL
)
SELECT browser_type, active_days, count(*) FILTER (n_days = active_days) AS n_users,
       avg((n_days >= active_days)::INT) AS share_at_least
FROM (SELECT *, unnest(range(31))::INT AS active_days FROM counted)
GROUP BY browser_type, active_days
"""

ACTIVE_USERS_ROLLING = f"""{ACTIVITY}
SELECT date, count(DISTINCT user_id) FILTER (day = date) AS daily_active,
       count(DISTINCT user_id) FILTER (day > date - 7) AS weekly_active,
       count(DISTINCT user_id) AS monthly_active,
       daily_active / nullif(monthly_active, 0) AS stickiness
FROM calendar LEFT JOIN active ON day BETWEEN date - 29 AND date
GROUP BY date
"""

USER_GROWTH_ACCOUNTING = f"""{ACTIVITY}, known AS (
    SELECT date, user_id, min(day) = date AS is_new, bool_or(day = date) AS today,
           bool_or(day = date - 1) AS day_before
    FROM calendar JOIN active ON day <= date GROUP BY date, user_id
)
SELECT date, count(*) FILTER (is_new) AS n_new,
       count(*) FILTER (today AND day_before) AS n_retained,
       count(*) FILTER (today AND NOT day_before AND NOT is_new) AS n_resurrected,
       count(*) FILTER (day_before AND NOT today) AS n_churned,
       count(*) FILTER (NOT day_before AND NOT today) AS n_stale
FROM known GROUP BY date
"""

USER_COHORT_RETENTION = f"""{ACTIVITY}, cohorts AS (
    SELECT user_id, min(day) AS cohort_date FROM active GROUP BY user_id
)
SELECT cohort_date, (date - cohort_date)::INT AS day_offset, count(*) AS cohort_size,
       count(day) AS n_active, n_active / cohort_size AS retention
FROM cohorts JOIN calendar ON date >= cohort_date
LEFT JOIN active ON active.user_id = cohorts.user_id AND day = date
GROUP BY cohort_date, date
"""

USER_ACTIVITY_STREAKS = f"""{ACTIVITY}, streaks AS (
    SELECT user_id, min(day) AS began, max(day) AS ended, count(*)::INT AS n
    FROM (SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS island
          FROM active)
    GROUP BY user_id, island
)
SELECT user_id, sum(n)::INT AS active_days, count(*)::INT AS n_streaks, max(n) AS longest_streak,
       first(began ORDER BY n DESC, began) AS longest_start,
       max(if(ended = (SELECT max(day) FROM active), n, 0)) AS current_streak
FROM streaks GROUP BY user_id
"""

BROWSER_AUDIENCE_OVERLAP = f"""{ACTIVITY}, pairs AS (
    SELECT a.browser_type AS browser_a, b.browser_type AS browser_b,
           count(DISTINCT user_id) AS shared_users,
           count(DISTINCT user_id) FILTER (a.day = b.day) AS same_day_users
    FROM seen a JOIN seen b USING (user_id) WHERE a.browser_type < b.browser_type GROUP BY ALL
)
SELECT *, shared_users / (
    SELECT count(DISTINCT user_id) FROM seen WHERE browser_type IN (browser_a, browser_b)
) AS overlap
FROM pairs
"""

USER_BROWSER_DAYS = f"""{ACTIVITY}
SELECT user_id, browser_type, day AS active_on,
       (day - lag(day) OVER (PARTITION BY user_id, browser_type ORDER BY day))::INT
           AS days_since_previous
FROM seen
"""
