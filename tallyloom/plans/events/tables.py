"""Warehouse table definitions for events."""

from tallyloom.sources.raw import SCHEMAS
from tallyloom.sources.warehouse import Table

TYPED_EVENTS = Table(
    "typed_events",
    "line_id bigint, user_id bigint, device_id bigint, host string, event_time timestamp_ntz,"
    " event_date date",
    partition_by="event_date",
)

REJECTED_LINES = Table(
    "rejected_event_lines", f"{SCHEMAS['staged_events']}, status string"
)

# Rows changed by the last repair. The `progress` watermark is the latest received date processed.
REPAIRED_ROWS = Table(
    "traffic_repairs",
    "table_name string, entity string, browser_type string, row_date date,"
    " active_dates array<date>, daily_hits array<bigint>, daily_visitors array<bigint>,"
    " action string",
)
