"""End-to-end host jobs and reports that run on the raw tables in ``data_dir``.

Jobs write to a scratch warehouse and read their results back from the stored tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.periods import shift_period
from tallyloom.plans.events.model import (
    get_date_range,
    days_late,
    filter_events_through,
)
from tallyloom.plans.hosts import loads, reports, visitors
from tallyloom.plans.hosts.forecast import forecast_hits
from tallyloom.plans.hosts.model import (
    HOST_METRIC_ARRAYS,
    HITS,
    METRICS,
    hits,
    host_days,
)
from tallyloom.plans.hosts.tables import (
    ALIGNED_HOST_ARRAYS,
    HOST_ARRAYS,
    HOST_MONTHS,
    VISITOR_SKETCHES,
)
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Warehouse

LOAD_DAY = date(2023, 1, 3)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "web_events")


def _build_hit_arrays(
    spark: SparkSession, data_dir: str, last_day: date | None = None
) -> DataFrame:
    events = filter_events_through(_read_events(spark, data_dir), last_day)
    return HOST_METRIC_ARRAYS.backfill(host_days(events, HITS), last_day)


def _backfill_and_read_months(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    loads.backfill_months(warehouse, _read_events(spark, data_dir))
    return warehouse.open(HOST_MONTHS).read()


def _backfill_and_read_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    visitors.store_sketches(warehouse, _read_events(spark, data_dir))
    return warehouse.open(VISITOR_SKETCHES).read()


def host_hits_daily_load(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Backfill the host arrays through the previous day, then load the hits for ``day``."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, data_dir)
    loads.backfill_hits(warehouse, events, shift_period(day, -1))
    loads.load_hits(warehouse, events, day)
    return warehouse.open(HOST_ARRAYS).read()


def host_hits_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each host's full array of daily hits in one job."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_hits(warehouse, _read_events(spark, data_dir))
    return warehouse.open(HOST_ARRAYS).read()


def host_metrics_shared_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hit, visitor and anonymous-hit arrays with a common start date for all hosts."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_aligned_metrics(warehouse, _read_events(spark, data_dir))
    return warehouse.open(ALIGNED_HOST_ARRAYS).read()


def host_monthly_daily_load(
    spark: SparkSession, data_dir: str, day: date = LOAD_DAY
) -> DataFrame:
    """Backfill the monthly hit and visitor arrays through the previous day, then load ``day``."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, data_dir)
    loads.backfill_months(warehouse, events, shift_period(day, -1))
    loads.load_month_day(warehouse, events, day)
    return warehouse.open(HOST_MONTHS).read()


def host_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the monthly arrays from all events, with one row per month and host."""
    return _backfill_and_read_months(spark, data_dir)


def late_events_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair monthly arrays that are missing late-arriving hits and return the changed rows."""
    warehouse = Warehouse.scratch(spark)
    events = _read_events(spark, data_dir)
    _, last_day = get_date_range(hits(events))
    loads.backfill_months(warehouse, events.filter(days_late() <= 0), last_day)
    return loads.repair_months(warehouse, events).drop("date")


def network_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily totals across all hosts by exploding the monthly arrays."""
    return reports.network_totals(_backfill_and_read_months(spark, data_dir))


def host_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host's monthly arrays and compare its hits with the previous month."""
    return reports.month_over_month(_backfill_and_read_months(spark, data_dir))


def top_hosts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten hosts by hits over the trailing week."""
    return reports.top_hosts(_build_hit_arrays(spark, data_dir))


def host_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each host's daily hits relative to its prior week's mean."""
    return reports.traffic_spikes(_build_hit_arrays(spark, data_dir))


def host_monthly_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each host's distinct visitors per month from stored daily sketches."""
    return visitors.monthly_visitors(_backfill_and_read_sketches(spark, data_dir))


def host_rolling_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per host and day over a rolling 30-day window."""
    return visitors.rolling_visitors(_backfill_and_read_sketches(spark, data_dir))


def host_hits_forecast(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 31)
) -> DataFrame:
    """Return each host's forecast and actual hits for the week after ``day``."""
    return forecast_hits(
        _build_hit_arrays(spark, data_dir, shift_period(day, reports.DAYS_PER_WEEK)),
        day,
    )


def host_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily metrics used to build the arrays, one row per host and date with a hit."""
    return host_days(_read_events(spark, data_dir), *METRICS)
