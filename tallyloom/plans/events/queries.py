"""Event jobs and reports, each run end to end on the raw tables in ``data_dir``.

Jobs write to a scratch warehouse, and their results are read back from the stored tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.periods import shift_period
from tallyloom.plans.events import daily_run, repair, reports, staging
from tallyloom.plans.events.model import (
    EVENT_DATE,
    days_late,
    event_date,
    filter_events_through,
)
from tallyloom.plans.hosts import loads as hosts
from tallyloom.plans.users import loads as users
from tallyloom.sources.raw import read_raw
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "web_events")


def _read_events_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_events(spark, data_dir), read_raw(spark, data_dir, "devices")


def staged_events_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load text events into a typed, date-partitioned table and return each line's status."""
    warehouse = Warehouse.scratch(spark)
    staging.load_staged_events(warehouse, read_raw(spark, data_dir, "staged_events"))
    return staging.get_staged_line_statuses(warehouse)


def traffic_tables_resumable_run(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 30)
) -> DataFrame:
    """Load the three days after ``day``, stopping and resuming partway through the second."""
    warehouse = Warehouse.scratch(spark)
    inputs = _read_events_and_devices(spark, data_dir)
    daily_run.backfill_traffic(warehouse, *inputs, day)
    # Load all three tables for the first day, then only the date lists for the second.
    daily_run.run_daily(warehouse, *inputs, shift_period(day, 3), max_loads=4)
    daily_run.run_daily(warehouse, *inputs, shift_period(day, 3))
    return daily_run.build_stored_days_report(
        warehouse, shift_period(day, 1), shift_period(day, 3)
    )


def traffic_tables_late_repair(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2023, 1, 31),
    received_since: date = date(2023, 1, 1),
) -> DataFrame:
    """Backfill all three tables through ``day`` without recent late arrivals, then repair them."""
    warehouse = Warehouse.scratch(spark)
    events, devices = _read_events_and_devices(spark, data_dir)
    dated_events = (
        filter_events_through(events, day)
        .drop("url")
        .withColumn(EVENT_DATE, event_date())
    )
    landed_events = materialize(dated_events, EVENT_DATE)
    initial_events = landed_events.filter(
        (days_late() <= 0) | (F.col("received_at").cast("date") < received_since)
    )
    users.backfill_date_lists(warehouse, initial_events, devices, last_day=day)
    hosts.backfill_hits(warehouse, initial_events, day)
    hosts.backfill_months(warehouse, initial_events, day)
    return repair.repair_traffic(
        warehouse, landed_events, devices, received_since=received_since
    )


def traffic_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily event counts by target table and exclusion reason."""
    return reports.build_load_reconciliation(*_read_events_and_devices(spark, data_dir))


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of each day's hits received after 0, 1, 2 or more days."""
    return reports.build_lateness_profile(_read_events(spark, data_dir))


def unknown_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the devices with no known browser and their traffic volume."""
    return reports.find_unknown_devices(*_read_events_and_devices(spark, data_dir))


def user_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize hits by user and host with a 30-minute inactivity timeout."""
    return reports.visits(_read_events(spark, data_dir))


def heavy_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, such as crawlers, with a disproportionate share of a month's hits."""
    return reports.find_heavy_hitters(_read_events(spark, data_dir))


def user_device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users by shared devices to measure how much visitor counts overstate households."""
    return reports.build_identity_groups(_read_events(spark, data_dir))
