"""Approximate distinct visitor counts from one mergeable HyperLogLog sketch per host and day."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.bits import ACTIVITY_WINDOW_DAYS
from tallyloom.plans.events.model import get_event_date_column
from tallyloom.plans.hosts.model import host_days
from tallyloom.plans.hosts.tables import VISITOR_SKETCHES
from tallyloom.sources.warehouse import Warehouse

# HyperLogLog sketches of 2^13 registers: at most 8 KB each, with a standard error near 1.15%.
_HLL_LG_CONFIG_K = 13


def build_daily_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events into exact ``hits`` and a ``visitors`` HLL sketch per host and date."""
    return host_days(
        events,
        hits=F.count("*"),
        visitors=F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K),
    )


def store_sketches(
    warehouse: Warehouse, events: DataFrame, first_day: date | None = None
) -> None:
    """Write daily sketches for all months, or overwrite partitions from ``first_day``'s month on."""
    if first_day is not None:
        events = events.filter(
            get_event_date_column(events) >= first_day.replace(day=1)
        )
    sketches = build_daily_sketches(events).withColumn(
        "month_start", F.trunc("date", "month")
    )
    warehouse.open(VISITOR_SKETCHES).replace_partitions(sketches, [])


def monthly_visitors(sketches: DataFrame) -> DataFrame:
    """Return exact hits and estimated distinct visitors per month and host."""
    return sketches.groupBy("month_start", "host").agg(
        F.sum("hits").alias("hits"), _estimate_visitors(F.hll_union_agg("visitors"))
    )


def rolling_visitors(
    sketches: DataFrame, days: int = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Return rolling hits and estimated visitors for every day since each host's first hit.

    Sketches are merged in a sliding window per host, so each is shuffled once rather than once
    per window that contains it. ``sketches`` is scanned twice and should be materialized.
    """
    host_window = Window.partitionBy("host").orderBy("date")
    last_day = sketches.agg(F.max("date")).scalar()
    fill_end_date = F.coalesce(
        F.date_sub(F.lead("date").over(host_window), 1), "last_day"
    )
    has_hits = F.col("idle_days") == 0
    dense_sketches = (
        sketches.withColumn("last_day", last_day)
        .withColumn("days", F.sequence("date", fill_end_date))
        .select(
            "host", "hits", "visitors", F.posexplode("days").alias("idle_days", "date")
        )
        .withColumn("hits", F.when(has_hits, F.col("hits")).otherwise(0))
        .withColumn("visitors", F.when(has_hits, F.col("visitors")))
    )
    rolling_window = host_window.rowsBetween(1 - days, 0)
    return dense_sketches.select(
        "host",
        "date",
        F.sum("hits").over(rolling_window).alias("window_hits"),
        _estimate_visitors(F.hll_union_agg("visitors").over(rolling_window)),
    )


def _estimate_visitors(sketch: Column) -> Column:
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias(
        "visitors_estimate"
    )
