"""Forecast each host's daily hits for the next week.

Weekly seasonality is estimated across all hosts, and each host's level from its full history with
exponentially decaying weights. Medians and trimmed means make both robust to spikes and outages.
The more traffic a host has, the more its own weekday means outweigh the global seasonality.
"""

from collections import defaultdict
from datetime import date
from statistics import mean, median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_total
from tallyloom.plans.hosts.model import HOST_METRIC_ARRAYS
from tallyloom.plans.hosts.reports import DAYS_PER_WEEK
from tallyloom.sources.scratch import materialize

# Number of days over which an observation's weight halves.
_HALF_LIFE_DAYS = 2 * DAYS_PER_WEEK

# Daily hit level at which a host's own weekday means and the global seasonality have equal weight.
_HOST_SEASONALITY_HITS = 100


def forecast_hits(hit_arrays: DataFrame, day: date) -> DataFrame:
    """Return a seven-day forecast for each host seen by ``day``, using only hits through that day.

    ``actual_hits`` and the ``last_week_hits`` baseline are included for evaluation.
    """
    # `past` runs backwards from `day`, so an index modulo 7 maps to the same weekday for all hosts.
    day_index = F.datediff(F.lit(day), HOST_METRIC_ARRAYS.anchor)
    past_hits = F.reverse(F.slice(HOST_METRIC_ARRAYS.values, 1, day_index + 1))
    upcoming_hits = F.slice(HOST_METRIC_ARRAYS.values, day_index + 2, DAYS_PER_WEEK)
    known_hosts = hit_arrays.filter(day_index >= 0)
    host_series = materialize(
        known_hosts.select(
            "host", past_hits.alias("past"), upcoming_hits.alias("upcoming")
        )
    )

    seasonality = F.lit(_compute_weekly_seasonality(host_series))
    deseasonalized = F.transform(
        "past", lambda hits, i: F.try_divide(hits, seasonality[i % DAYS_PER_WEEK])
    )
    level, horizon = F.col("level"), F.col("ahead")
    weekday_index = DAYS_PER_WEEK - horizon
    global_forecast = level * seasonality[weekday_index]
    weekday_mean = _weighted_trimmed_mean(
        F.filter("past", lambda _, i: i % DAYS_PER_WEEK == weekday_index)
    )
    host_forecast = weekday_mean * F.try_divide(level, "usual_level")
    forecast = global_forecast + level / (level + _HOST_SEASONALITY_HITS) * F.coalesce(
        host_forecast - global_forecast, F.lit(0)
    )
    return (
        host_series.withColumn(
            "level",
            F.coalesce(
                _weighted_trimmed_mean(deseasonalized, _HALF_LIFE_DAYS), F.lit(0)
            ),
        )
        .withColumn("usual_level", _weighted_trimmed_mean(deseasonalized))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(DAYS_PER_WEEK))))
        .select(
            "host",
            F.date_add(F.lit(day), horizon).alias("date"),
            F.coalesce(F.get("upcoming", horizon - 1), F.lit(0)).alias("actual_hits"),
            F.coalesce(F.get("past", weekday_index), F.lit(0)).alias("last_week_hits"),
            forecast.alias("forecast_hits"),
        )
    )


def _compute_weekly_seasonality(host_series: DataFrame) -> list[float]:
    """Return each weekday's median total hits over the mean of those medians, or 1 if unknown."""
    daily_hits = host_series.select(F.posexplode("past").alias("age", "hits"))
    totals_by_weekday = defaultdict(list)
    for age, hits in daily_hits.groupBy("age").agg(F.sum("hits")).collect():
        totals_by_weekday[age % DAYS_PER_WEEK].append(hits)
    weekday_medians = {
        weekday: median(hits) for weekday, hits in totals_by_weekday.items()
    }
    if not any(weekday_medians.values()):
        return [1.0] * DAYS_PER_WEEK
    overall_mean = mean(weekday_medians.values())
    return [
        weekday_medians.get(weekday, overall_mean) / overall_mean
        for weekday in range(DAYS_PER_WEEK)
    ]


def _weighted_trimmed_mean(values: Column, half_life: float = float("inf")) -> Column:
    """Return the exponentially weighted trimmed mean of an array ordered from newest to oldest.

    The lowest and highest values are trimmed, 25% by weight each. Returns null if all are null.
    """

    def attach_weight(value: Column, i: Column) -> Column:
        weight = F.pow(F.lit(0.5), i / half_life)
        return F.when(
            value.isNotNull(), F.struct(value.alias("value"), weight.alias("weight"))
        )

    def accumulate(acc: Column, item: Column) -> Column:
        trim_weight = acc["whole"] / 4
        cumulative_weight = acc["below"]
        retained_weight = F.least(
            cumulative_weight + item["weight"], 3 * trim_weight
        ) - F.greatest(cumulative_weight, trim_weight)
        weighted_sum = acc["total"] + item["value"] * F.greatest(
            retained_weight, F.lit(0)
        )
        return acc.withField("below", cumulative_weight + item["weight"]).withField(
            "total", weighted_sum
        )

    weighted_values = F.array_compact(F.transform(values, attach_weight))
    total_weight = array_total(weighted_values["weight"], "double")
    zero = F.lit(0.0)
    initial_acc = F.struct(
        total_weight.alias("whole"), zero.alias("below"), zero.alias("total")
    )
    return F.aggregate(
        F.sort_array(weighted_values),
        initial_acc,
        accumulate,
        lambda acc: F.try_divide(acc["total"], acc["whole"] / 2),
    )
