"""Host traffic reports, computed from the metric arrays rather than from raw events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_total
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.plans.hosts.model import (
    HOST_METRIC_ARRAYS,
    HITS,
    HOST_MONTHLY_ARRAYS,
    VISITORS,
)

DAYS_PER_WEEK = 7


def network_totals(months: DataFrame) -> DataFrame:
    """Aggregate the monthly arrays of all hosts into daily totals and month-to-date hits."""
    month_to_date_window = Window.partitionBy("month_start").orderBy("date")
    return (
        HOST_MONTHLY_ARRAYS.unfold(months)
        .groupBy("month_start", "date")
        .agg(
            F.sum(HITS).alias("hits"),
            F.sum(VISITORS).alias("host_visitors"),
            F.count_if(F.col(HITS) > 0).alias("active_hosts"),
        )
        .withColumn("month_to_date_hits", F.sum("hits").over(month_to_date_window))
        .drop("month_start")
    )


def month_over_month(months: DataFrame) -> DataFrame:
    """Summarise each host's monthly traffic and compare hits with the previous calendar month."""
    daily_hits = HOST_MONTHLY_ARRAYS.arrays[HITS]
    peak_day = F.array_position(daily_hits, F.array_max(daily_hits)).cast("int")
    host_window = Window.partitionBy("host").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(host_window) == F.add_months(
        "month_start", -1
    )
    return (
        months.select(
            "host",
            "month_start",
            array_total(daily_hits).alias("hits"),
            F.size(F.array_remove(daily_hits, 0)).alias("active_days"),
            F.date_add("month_start", peak_day - 1).alias("peak_date"),
            F.array_max(HOST_MONTHLY_ARRAYS.arrays[VISITORS]).alias("peak_visitors"),
        )
        .withColumn(
            "previous_hits",
            F.when(is_consecutive, F.lag("hits").over(host_window)).otherwise(0),
        )
        .withColumn("hits_ratio", F.try_divide("hits", "previous_hits"))
    )


def _with_rolling_week_totals(hit_arrays: DataFrame) -> DataFrame:
    """Explode arrays to daily ``hits`` and add rolling ``week_hits`` and ``prior_week_hits``."""
    host_window = Window.partitionBy("host").orderBy("date")
    week_window = host_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    prior_week_window = host_window.rowsBetween(-DAYS_PER_WEEK, -1)
    return HOST_METRIC_ARRAYS.unfold(hit_arrays, "hits").withColumns(
        {
            "week_hits": F.sum("hits").over(week_window),
            "prior_week_hits": F.sum("hits").over(prior_week_window),
        }
    )


def top_hosts(hit_arrays: DataFrame, places: int = 10) -> DataFrame:
    """Return each day's top hosts by trailing-week hits, with their share of that week's total."""
    rolling_hits = _with_rolling_week_totals(hit_arrays).filter(F.col("week_hits") > 0)
    totals = rolling_hits.groupBy("date").agg(F.sum("week_hits").alias("all_hits"))
    share = (F.col("week_hits") / F.col("all_hits")).alias("share")
    ranked_hosts = top_n_per_group(
        rolling_hits, ["date"], [F.desc("week_hits"), "host"], places
    )
    return ranked_hosts.join(totals, "date").select(
        "date", "place", "host", "week_hits", share
    )


def traffic_spikes(
    hit_arrays: DataFrame, factor: int = 3, min_daily_hits: int = 20
) -> DataFrame:
    """Find days when a host's hits are over ``factor`` times above or below its prior week's mean.

    Either the day's hits or that mean must reach ``min_daily_hits``. A host's first week is
    excluded.
    """
    weekly_rate = DAYS_PER_WEEK * F.col("hits")
    prior_week_hits = F.col("prior_week_hits")
    meets_min_hits = (
        F.greatest(weekly_rate, prior_week_hits) >= DAYS_PER_WEEK * min_daily_hits
    )
    is_spike = weekly_rate > factor * prior_week_hits
    is_drop = prior_week_hits > factor * weekly_rate
    anomaly_type = F.when(is_spike, "spike").otherwise("drop").alias("kind")
    return (
        _with_rolling_week_totals(hit_arrays)
        .filter((F.col("age") >= DAYS_PER_WEEK) & meets_min_hits & (is_spike | is_drop))
        .select("host", "date", anomaly_type, "hits", prior_week_hits)
    )
