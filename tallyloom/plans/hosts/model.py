"""Daily metric definitions for hosts.

Host names are matched exactly. Every event with a host and a timestamp is a hit, including
duplicate, late and anonymous events. Visitors are distinct user ids, so daily visitor counts are
not additive.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.constraints import any_null
from tallyloom.operators.metric_arrays import (
    MetricArrays,
    MonthlyArrays,
    aggregate_daily_metrics,
)

HITS = "host_activity"
VISITORS = "unique_visitors"
ANONYMOUS_HITS = "anonymous_hits"

METRICS: dict[str, Callable[[], Column]] = {
    HITS: lambda: F.count("*"),
    VISITORS: lambda: F.count_distinct("user_id"),
    ANONYMOUS_HITS: lambda: F.count_if(F.col("user_id").isNull()),
}

HOST_METRIC_ARRAYS = MetricArrays(keys=("host",), anchor="host_activity_datelist")
HOST_MONTHLY_ARRAYS = MonthlyArrays(
    keys=("host",), arrays={HITS: "daily_hits_array", VISITORS: "daily_unique_visitors"}
)


def hits(events: DataFrame) -> DataFrame:
    """Return the events that count as hits: those with a non-null host and event time."""
    return events.filter(~any_null(["host", "event_time"]))


def host_days(events: DataFrame, *metric_names: str, **extra_aggs: Column) -> DataFrame:
    """Aggregate hits by host and date, computing the named metrics and any extra aggregates."""
    metrics = {name: METRICS[name]() for name in metric_names} | extra_aggs
    return aggregate_daily_metrics(events, ["host"], "event_time", metrics)
