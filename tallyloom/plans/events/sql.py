"""DuckDB reference SQL that the tests compare the event queries against."""

from tallyloom.plans.hosts.sql import build_hit_arrays_sql, build_monthly_arrays_sql
from tallyloom.plans.users.sql import ACTIVITY

STAGED_EVENTS_TYPED_LOAD = r"""
WITH stripped AS (
    SELECT line_id, host, nullif(trim(user_id, ' '), '') AS user_text,
           nullif(trim(device_id, ' '), '') AS device_text, trim(event_time, ' ') AS time_text
    FROM staged_events
)
SELECT line_id,
       if(user_text ~ '^-?[0-9]+$', try_cast(user_text AS BIGINT), NULL) AS user_id,
       if(device_text ~ '^-?[0-9]+$', try_cast(device_text AS BIGINT), NULL) AS device_id,
       host,
       if(time_text ~ '^\d{4}-\d\d-\d\d[ T]\d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?$'
          AND time_text[:4] > '0000' AND time_text[12:13] < '24',
          try_cast(time_text AS TIMESTAMP), NULL) AS event_time,
       CASE WHEN event_time IS NULL THEN 'bad_event_time'
            WHEN user_id IS NULL AND user_text IS NOT NULL THEN 'bad_user_id'
            WHEN device_id IS NULL AND device_text IS NOT NULL THEN 'bad_device_id'
            ELSE 'loaded' END AS status
FROM stripped
"""


def _build_traffic_stats_sql(day: str) -> str:
    return f"""
    ({ACTIVITY}
     SELECT 'user_devices_cumulated' AS table_name, DATE '{day}' AS load_date,
            count(DISTINCT (user_id, browser_type)) AS n_rows, count(*) AS n_elements,
            count(*) FILTER (day = '{day}') AS day_total
     FROM seen WHERE day <= '{day}')
    UNION ALL
    SELECT 'hosts_cumulated', DATE '{day}', count(*), coalesce(sum(len(metric_array)), 0)::BIGINT,
           coalesce(sum(metric_array[-1]), 0)::BIGINT
    FROM ({build_hit_arrays_sql(day)})
    UNION ALL
    SELECT 'host_activity_reduced', DATE '{day}', count(*),
           coalesce(sum(len(daily_hits_array)), 0)::BIGINT,
           coalesce(sum(daily_hits_array[-1]) FILTER (date = '{day}'), 0)::BIGINT
    FROM ({build_monthly_arrays_sql(day)})
    """


TRAFFIC_TABLES_RESUMABLE_RUN = "UNION ALL".join(
    _build_traffic_stats_sql(day) for day in ("2023-01-31", "2023-02-01", "2023-02-02")
)

_DEVICE_SETS = """
WITH known AS (SELECT device_id FROM devices WHERE device_id IS NOT NULL),
     with_browser AS (
         SELECT device_id FROM devices WHERE device_id IS NOT NULL AND browser_type IS NOT NULL)
"""

TRAFFIC_LOAD_RECONCILIATION = f"""{_DEVICE_SETS}
SELECT event_time::DATE AS date, count(*) AS n_events,
       count(*) FILTER (host IS NULL) AS no_host, count(host) AS with_host,
       count(*) FILTER (fate = 1) AS anonymous, count(*) FILTER (fate = 2) AS no_device,
       count(*) FILTER (fate = 3) AS unknown_device, count(*) FILTER (fate = 4) AS no_browser,
       count(*) FILTER (fate IS NULL) AS listed,
       count(*) FILTER (received_at::DATE > event_time::DATE) AS n_late
FROM (
    SELECT *, CASE WHEN user_id IS NULL THEN 1 WHEN device_id IS NULL THEN 2
                   WHEN device_id NOT IN (FROM known) THEN 3
                   WHEN device_id NOT IN (FROM with_browser) THEN 4 END AS fate
    FROM web_events
)
GROUP BY 1
"""

EVENT_LATENESS_PROFILE = """
WITH delays AS (
    SELECT event_time::DATE AS date,
           greatest(received_at::DATE - event_time::DATE, 0)::INT AS days_late, count(*) AS hits
    FROM web_events WHERE host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
)
SELECT *, (SELECT sum(if(o.days_late <= d.days_late, o.hits, 0)) / sum(o.hits)
           FROM delays o WHERE o.date = d.date) AS share_received
FROM delays d
"""

UNKNOWN_DEVICE_REPORT = f"""{_DEVICE_SETS}
SELECT device_id, if(device_id IN (FROM known), 'no_browser', 'unlisted') AS reason,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM web_events WHERE device_id IS NOT NULL AND device_id NOT IN (FROM with_browser)
GROUP BY device_id
"""

USER_VISIT_SESSIONS = """
WITH moments AS (
    SELECT user_id, host, event_time, count(*) AS n FROM web_events
    WHERE user_id IS NOT NULL AND host IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY user_id, host ORDER BY event_time)
              AS idle
    FROM moments
), numbered AS (
    SELECT *, count(*) FILTER (idle IS NULL OR idle > INTERVAL 30 MINUTE)
              OVER (PARTITION BY user_id, host ORDER BY event_time) AS visit_number
    FROM gaps
)
SELECT user_id, host, visit_number, min(event_time) AS visit_start, max(event_time) AS visit_end,
       sum(n)::BIGINT AS hits
FROM numbered GROUP BY ALL
"""


def _build_traffic_tables_sql(condition: str) -> str:
    """Return SQL that builds all three tables through January from events matching a condition."""
    return f"""
    WITH web_events AS (FROM main.web_events WHERE {condition})
    FROM ({ACTIVITY}
          SELECT 'user_devices_cumulated' AS table_name, user_id AS entity, browser_type, row_date,
                 list(day ORDER BY day) AS active_dates, NULL::BIGINT[] AS daily_hits,
                 NULL::BIGINT[] AS daily_visitors
          FROM (SELECT *, day + unnest(range(age + 1))::INT AS row_date FROM aged)
          GROUP BY user_id, browser_type, row_date)
    UNION ALL SELECT 'hosts_cumulated', host, NULL, host_activity_datelist, NULL, metric_array, NULL
    FROM ({build_hit_arrays_sql("2023-01-31")})
    UNION ALL SELECT 'host_activity_reduced', host, NULL, month_start, NULL, daily_hits_array,
                     daily_unique_visitors
    FROM ({build_monthly_arrays_sql("2023-01-31")})
    """


TRAFFIC_TABLES_LATE_REPAIR = f"""
WITH repaired AS ({_build_traffic_tables_sql("true")}), stored AS (
    {_build_traffic_tables_sql("received_at::DATE <= event_time::DATE OR received_at < '2023-01-01'")}
)
SELECT *, if(EXISTS (
    FROM stored WHERE (table_name, entity, row_date) = (new.table_name, new.entity, new.row_date)
                      AND browser_type IS NOT DISTINCT FROM new.browser_type
), 'updated', 'inserted') AS action
FROM (FROM repaired EXCEPT FROM stored) AS new
"""
