"""Warehouse table definitions for user activity."""

from tallyloom.sources.warehouse import Table

DATE_LIST_SNAPSHOTS = Table(
    "user_devices_cumulated",
    "user_id string, browser_type string, device_activity_datelist array<date>, date date",
    key=("user_id", "browser_type", "date"),
    partition_by="date",
)

DATE_LISTS = Table(
    "user_date_lists",
    "user_id string, browser_type string, device_activity_datelist array<date>",
    key=("user_id", "browser_type"),
)

ACTIVITY_MASKS = Table(
    "user_activity_masks",
    "user_id string, datelist_int bigint, date date",
    key=("user_id", "date"),
    partition_by="date",
)

BROWSER_HISTORY = Table(
    "user_browser_history",
    "user_id string, browser_type string, start_date date, end_date date, active_days int,"
    " streak_identifier bigint, is_latest boolean, date date",
    key=("user_id", "start_date", "date"),
    partition_by="date",
)
