"""Host table definitions. The array tables record their last loaded day as a watermark."""

from dataclasses import replace

from tallyloom.sources.warehouse import Table

HOST_ARRAYS = Table(
    "hosts_cumulated",
    "host string, host_activity_datelist date, metric_name string, metric_array array<bigint>",
    key=("host", "host_activity_datelist", "metric_name"),
)

ALIGNED_HOST_ARRAYS = replace(HOST_ARRAYS, name="hosts_aligned")

HOST_MONTHS = Table(
    "host_activity_reduced",
    "month_start date, host string, daily_hits_array array<bigint>,"
    " daily_unique_visitors array<bigint>, date date",
    key=("month_start", "host"),
    partition_by="month_start",
)

VISITOR_SKETCHES = Table(
    "host_visitor_sketches",
    "month_start date, host string, date date, hits bigint, visitors binary",
    key=("host", "date"),
    partition_by="month_start",
)
