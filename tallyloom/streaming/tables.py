"""Table definitions for the streaming jobs. Each records its last committed batch as progress."""

from dataclasses import replace

from tallyloom.plans.actors.model import ACTOR_KEYS
from tallyloom.plans.actors.tables import ACTOR_HISTORY
from tallyloom.plans.albums.tables import BAD_RESPONSES
from tallyloom.plans.hosts.tables import HOST_MONTHS
from tallyloom.sources.raw import SCHEMAS
from tallyloom.sources.warehouse import Table

LANDED_EVENTS = Table(
    "landed_events",
    f"{SCHEMAS['web_events']}, event_date date",
    partition_by="event_date",
)
UNDATED_EVENTS = Table("undated_events", SCHEMAS["web_events"])

LIVE_DATE_LISTS = Table(
    "live_user_date_lists",
    "user_id string, browser_type string, device_activity_datelist array<date>, last_active date",
    key=("user_id", "browser_type"),
    amend_by=("user_id", "browser_type"),
)

LIVE_HOST_DAYS = Table(
    "live_host_days",
    "month_start date, host string, date date, hits bigint, unique_visitors bigint",
    key=("month_start", "host", "date"),
    partition_by="month_start",
)
HOST_DAY_VISITORS = Table(
    "live_host_days_visitors",
    "host string, date date, user_id bigint",
    partition_by="date",
)
TOO_LATE_EVENTS = Table("too_late_events", SCHEMAS["web_events"])

LIVE_HOST_MONTHS = replace(HOST_MONTHS, name="live_host_months")
HOST_MONTH_VISITORS = replace(HOST_DAY_VISITORS, name="live_host_months_visitors")

LIVE_WORKING_YEARS = Table(
    "live_actor_years",
    "actor string, actorid string, year int, n_films bigint, n_ratings bigint, rating_sum double,"
    " total_votes bigint",
    key=(*ACTOR_KEYS, "year"),
    amend_by=(*ACTOR_KEYS, "year"),
)
LIVE_ACTOR_HISTORY = replace(
    ACTOR_HISTORY, name="live_actor_history", partition_by=None, amend_by=ACTOR_KEYS
)

LIVE_ALBUM_LENGTHS = Table(
    "live_album_lengths",
    "album_uri string, fetched_at timestamp_ntz, response_id bigint, year_released string,"
    " album_length bigint, album_name string, artist string",
    key=("album_uri",),
    amend_by=("album_uri",),
)
LIVE_BAD_RESPONSES = replace(
    BAD_RESPONSES, name="live_bad_responses", partition_by=None
)
