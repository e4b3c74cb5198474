"""DuckDB reference queries that tests compare with the final output of each streaming job."""

from tallyloom.plans.actors.sql import ACTOR_HISTORY_BACKFILL
from tallyloom.plans.albums.sql import FROM_RESPONSES
from tallyloom.plans.hosts.sql import HOST_MONTHLY_BACKFILL
from tallyloom.plans.users.sql import ACTIVITY

# Events are replayed in arrival order, so deduplication keeps the row that was received first.
STREAM_EVENT_DEDUP = """
SELECT user_id, device_id, host, event_time, url, min(received_at) AS received_at
FROM web_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

STREAM_HOST_DAILY_METRICS = """
SELECT host, event_time::DATE AS date, count(*) AS hits, count(DISTINCT user_id) AS unique_visitors
FROM web_events WHERE host IS NOT NULL AND received_at::DATE <= event_time::DATE + 2 GROUP BY ALL
"""

STREAM_HOST_MONTHLY_ARRAYS = HOST_MONTHLY_BACKFILL

STREAM_USER_DATELISTS = f"""{ACTIVITY}
SELECT user_id, browser_type, list(day ORDER BY day) AS device_activity_datelist,
       max(day) AS last_active
FROM seen GROUP BY ALL
"""

STREAM_ACTOR_HISTORY = (
    f"SELECT * EXCLUDE (streak_identifier) FROM ({ACTOR_HISTORY_BACKFILL})"
)

STREAM_ALBUM_LENGTHS = f"""{FROM_RESPONSES}
SELECT album_uri, response_id, year_released, album_length, album_name, artist
FROM facts JOIN documents ON uri = album_uri
"""
