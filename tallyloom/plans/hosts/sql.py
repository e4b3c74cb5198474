"""DuckDB reference SQL that the tests use to validate the host queries.

The statements use a dense grid with one row per host and day instead of arrays.
"""

_GRID = """
WITH hits AS (
    SELECT host, user_id, event_time::DATE AS day, received_at::DATE > event_time::DATE AS is_late
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL
), daily AS (
    SELECT host, day, count(*) AS n, count(DISTINCT user_id) AS visitors,
           count(*) - count(user_id) AS anonymous, count(*) FILTER (is_late) AS late,
           visitors - count(DISTINCT user_id) FILTER (NOT is_late) AS late_visitors
    FROM hits WHERE day <= {last_day} GROUP BY host, day
), days AS (
    SELECT host, min(day) AS opened, unnest(generate_series(
        (SELECT date_trunc('month', min(day)) FROM hits), {last_day}, INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY host
), grid AS (
    SELECT host, opened, day, date_trunc('month', day)::DATE AS month_start,
           coalesce(n, 0) AS n, coalesce(visitors, 0) AS visitors,
           coalesce(anonymous, 0) AS anonymous, late, late_visitors
    FROM days LEFT JOIN daily USING (host, day)
)
"""


def _build_grid_sql(last_day: str | None = None) -> str:
    end_date_sql = f"DATE '{last_day}'" if last_day else "(SELECT max(day) FROM hits)"
    return _GRID.format(last_day=end_date_sql)


def build_hit_arrays_sql(last_day: str | None) -> str:
    """Build SQL for the host arrays as of an ISO date, or the last day with a hit if None."""
    return f"""{_build_grid_sql(last_day)}
    SELECT host, opened AS host_activity_datelist, 'host_activity' AS metric_name,
           list(n ORDER BY day) AS metric_array
    FROM grid WHERE day >= opened GROUP BY host, opened
    """


def build_monthly_arrays_sql(last_day: str | None) -> str:
    """Build SQL for the monthly arrays as of an ISO date, or the last day with a hit if None."""
    return f"""{_build_grid_sql(last_day)}
    SELECT month_start, host, list(n ORDER BY day) AS daily_hits_array,
           list(visitors ORDER BY day) AS daily_unique_visitors, max(day) AS date
    FROM grid GROUP BY month_start, host HAVING sum(n) > 0
    """


HOST_HITS_DAILY_LOAD = build_hit_arrays_sql("2023-01-03")

HOST_HITS_BACKFILL = build_hit_arrays_sql(None)

HOST_MONTHLY_DAILY_LOAD = build_monthly_arrays_sql("2023-01-03")

HOST_MONTHLY_BACKFILL = build_monthly_arrays_sql(None)

HOST_METRICS_SHARED_ANCHOR = f"""{_build_grid_sql()}
SELECT host, min(day) AS host_activity_datelist, metric_name,
       list(value ORDER BY day) AS metric_array
FROM (
    SELECT host, day, unnest(['host_activity', 'unique_visitors', 'anonymous_hits']) AS metric_name,
           unnest([n, visitors, anonymous]) AS value
    FROM grid WHERE day >= (SELECT min(day) FROM hits)
)
GROUP BY host, metric_name
"""

LATE_EVENTS_REPAIR = f"""{_build_grid_sql()}
SELECT month_start, host, list(n ORDER BY day) AS daily_hits_array,
       list(visitors ORDER BY day) AS daily_unique_visitors,
       min(day) FILTER (late > 0) AS first_changed_date,
       sum(late)::BIGINT AS added_hits, sum(late_visitors)::BIGINT AS added_visitors
FROM grid GROUP BY month_start, host HAVING added_hits > 0
"""

NETWORK_DAILY_TOTALS = f"""{_build_grid_sql()}
SELECT day AS date, sum(n)::BIGINT AS hits, sum(visitors)::BIGINT AS host_visitors,
       count(*) FILTER (n > 0) AS active_hosts,
       (sum(sum(n)) OVER (PARTITION BY month_start ORDER BY day))::BIGINT AS month_to_date_hits
FROM grid GROUP BY month_start, day
QUALIFY sum(sum(n)) OVER (PARTITION BY month_start) > 0
"""

HOST_MONTH_OVER_MONTH = f"""{_build_grid_sql()}, months AS (
    SELECT host, month_start, sum(n)::BIGINT AS hits, count(*) FILTER (n > 0)::INT AS active_days,
           first(day ORDER BY n DESC, day) AS peak_date, max(visitors) AS peak_visitors
    FROM grid GROUP BY host, month_start HAVING sum(n) > 0
)
SELECT m.*, coalesce(p.hits, 0) AS previous_hits, m.hits / p.hits AS hits_ratio
FROM months m
LEFT JOIN months p ON p.host = m.host AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

TOP_HOSTS_PER_DAY = f"""{_build_grid_sql()}, weeks AS (
    SELECT g.day AS date, host, sum(d.n)::BIGINT AS week_hits
    FROM grid g JOIN daily d USING (host) WHERE d.day BETWEEN g.day - 6 AND g.day GROUP BY ALL
)
SELECT date, row_number() OVER (PARTITION BY date ORDER BY week_hits DESC, host)::INT AS place,
       host, week_hits, week_hits / sum(week_hits) OVER (PARTITION BY date) AS share
FROM weeks QUALIFY place <= 10
"""

HOST_TRAFFIC_SPIKES = f"""{_build_grid_sql()}, weeks AS (
    SELECT host, g.day AS date, g.n AS hits, sum(p.n)::BIGINT AS prior_week_hits
    FROM grid g JOIN grid p USING (host)
    WHERE p.day BETWEEN g.day - 7 AND g.day - 1 AND g.day >= g.opened + 7 GROUP BY ALL
)
SELECT host, date,
       CASE WHEN hits >= 20 AND 7 * hits > 3 * prior_week_hits THEN 'spike'
            WHEN prior_week_hits >= 140 AND prior_week_hits > 21 * hits THEN 'drop' END AS kind,
       hits, prior_week_hits
FROM weeks WHERE kind IS NOT NULL
"""

HOST_DAILY_METRICS = f"""{_build_grid_sql()}
SELECT host, day AS date, n AS host_activity, visitors AS unique_visitors,
       anonymous AS anonymous_hits
FROM daily
"""
