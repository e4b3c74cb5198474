"""Event sessionization based on inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.operators.constraints import any_null


def sessionize(
    events: DataFrame, keys: Sequence[str], time_column: str, gap_minutes: int
) -> DataFrame:
    """Return one row per key and session: 1-based ``number``, ``start``, ``end``, ``n_events``.

    A session ends after more than ``gap_minutes`` of inactivity. Events in the same time bucket of
    that length always share a session, so they are pre-aggregated before the shuffle. Each window
    partition then has at most one row per bucket, regardless of the key's event count.
    """
    buckets = (
        events.filter(~any_null([*keys, time_column]))
        .groupBy(
            *keys,
            F.window(time_column, f"{gap_minutes} minutes")["start"].alias("_slot"),
        )
        .agg(
            F.min(time_column).alias("start"),
            F.max(time_column).alias("end"),
            F.count("*").alias("n_events"),
        )
    )
    key_window = Window.partitionBy(*keys).orderBy("start")
    idle_time = F.col("start") - F.lag("end").over(key_window)
    is_new_session = F.when(
        idle_time <= F.make_dt_interval(mins=F.lit(gap_minutes)), 0
    ).otherwise(1)
    return (
        buckets.withColumn("number", F.sum(is_new_session).over(key_window))
        .groupBy(*keys, "number")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("n_events").alias("n_events"),
        )
    )
