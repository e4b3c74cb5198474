"""Reports that need event-level data rather than the stored daily tables."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_if
from tallyloom.operators.graph import connected_components
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.sessions import sessionize
from tallyloom.plans.events.model import days_late, event_date
from tallyloom.plans.hosts.model import hits
from tallyloom.sources.scratch import materialize


def _flag_known_devices(devices: DataFrame) -> DataFrame:
    has_browser = F.bool_or(F.col("browser_type").isNotNull()).alias("has_browser")
    return devices.groupBy("device_id").agg(has_browser)


def build_load_reconciliation(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Count each day's events loaded into the host tables and date lists, and exclusions by reason.

    Events are pre-aggregated by day and device before the join to devices, so hot or null device
    ids do not skew the join.
    """
    is_signed_in = F.col("user_id").isNotNull()
    event_counts = events.groupBy(
        event_date().alias("date"),
        is_signed_in.alias("signed_in"),
        F.when(is_signed_in, F.col("device_id")).alias("device_id"),
    ).agg(
        F.count("*").alias("n_events"),
        F.count("host").alias("with_host"),
        F.count_if(days_late() > 0).alias("n_late"),
    )
    outcome = (
        F.when(~F.col("signed_in"), "anonymous")
        .when(F.col("device_id").isNull(), "no_device")
        .when(F.col("has_browser").isNull(), "unknown_device")
        .when(~F.col("has_browser"), "no_browser")
        .otherwise("listed")
    )
    outcomes = ("anonymous", "no_device", "unknown_device", "no_browser", "listed")
    return (
        event_counts.join(_flag_known_devices(devices), "device_id", "left")
        .groupBy("date")
        .agg(
            F.sum("n_events").alias("n_events"),
            (F.sum("n_events") - F.sum("with_host")).alias("no_host"),
            F.sum("with_host").alias("with_host"),
            *(sum_if(outcome == name, "n_events").alias(name) for name in outcomes),
            F.sum("n_late").alias("n_late"),
        )
    )


def build_lateness_profile(events: DataFrame) -> DataFrame:
    """Return the hit count and cumulative share received for each event date and delay in days.

    Use this to choose the allowed lateness and the lookback window for repairs. Hits with a
    negative delay count as on time.
    """
    date_window = Window.partitionBy("date")
    cumulative_hits = F.sum("hits").over(date_window.orderBy("days_late"))
    return (
        hits(events)
        .groupBy(
            event_date().alias("date"),
            F.greatest(days_late(), F.lit(0)).alias("days_late"),
        )
        .agg(F.count("*").alias("hits"))
        .withColumn("share_received", cumulative_hits / F.sum("hits").over(date_window))
    )


def find_unknown_devices(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return usage stats for devices excluded from the date lists for having no known browser."""
    device_stats = (
        events.filter(F.col("device_id").isNotNull())
        .groupBy("device_id")
        .agg(
            F.count("*").alias("n_events"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
    has_browser = F.col("has_browser")
    reason = F.when(has_browser.isNull(), "unlisted").when(~has_browser, "no_browser")
    return (
        device_stats.join(_flag_known_devices(devices), "device_id", "left")
        .filter(reason.isNotNull())
        .select("device_id", reason.alias("reason"), *device_stats.columns[1:])
    )


def visits(events: DataFrame, idle_minutes: int = 30) -> DataFrame:
    """Sessionize hits by user and host, starting a new visit after a gap over ``idle_minutes``."""
    sessions = sessionize(events, ["user_id", "host"], "event_time", idle_minutes)
    return sessions.toDF(
        "user_id", "host", "visit_number", "visit_start", "visit_end", "hits"
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the signed-in users who account for at least ``min_share`` of a month's hits.

    The result is approximate: it includes every such user and none below half that share. Each task
    keeps a frequent-items sketch per month, so only sketches are shuffled, not per-user rows. A
    sketch tracking k items has an error below 3.5 / k of all hits, and k is chosen to make this
    bound a quarter of ``min_share``.
    """
    max_error = min_share / 4
    num_top_items = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(3.5 / max_error)
    top_users = F.call_function(
        "approx_top_k", F.col("user_id"), F.lit(num_top_items), F.lit(max_items_tracked)
    )
    return (
        hits(events)
        .filter(F.col("user_id").isNotNull())
        .groupBy(F.trunc(event_date(), "month").alias("month_start"))
        .agg(F.count("*").alias("month_hits"), top_users.alias("top"))
        .select(
            "month_start",
            "month_hits",
            F.inline("top").alias("user_id", "hits_estimate"),
        )
        .filter(F.col("hits_estimate") >= (min_share - max_error) * F.col("month_hits"))
        .select("month_start", "user_id", "month_hits", "hits_estimate")
    )


def build_identity_groups(events: DataFrame) -> DataFrame:
    """Group users transitively linked by shared devices. The group id is the minimum user id."""
    signed_in_events = events.filter(F.col("user_id").isNotNull())
    edges = materialize(signed_in_events.select("user_id", "device_id").distinct())
    components = connected_components(edges, "user_id", "device_id")
    labeled_edges = materialize(
        edges.join(components, "user_id", "left").withColumn(
            "component", F.coalesce("component", "user_id")
        )
    )
    group_stats = labeled_edges.groupBy("component").agg(
        F.min("user_id").alias("group_id"),
        F.count_distinct("user_id").alias("group_users"),
        F.count_distinct("device_id").alias("group_devices"),
    )
    user_components = labeled_edges.select("user_id", "component").distinct()
    return join_lookup(user_components, group_stats, ["component"]).drop("component")
