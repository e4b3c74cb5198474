"""Daily job that loads web events into all three traffic tables."""

from collections.abc import Callable, Iterator
from datetime import date
from functools import partial, reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import total
from tallyloom.functions.periods import period_range, shift_period
from tallyloom.plans.events.model import (
    EVENT_DATE,
    get_event_date_column,
    get_date_range,
    event_date,
)
from tallyloom.plans.hosts import loads as hosts
from tallyloom.plans.hosts.tables import HOST_ARRAYS, HOST_MONTHS
from tallyloom.plans.users import loads as users
from tallyloom.plans.users.model import DATE_LIST_COLUMN
from tallyloom.plans.users.tables import DATE_LIST_SNAPSHOTS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Table, Warehouse


def backfill_traffic(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Backfill all three tables as of ``day``, as the starting point for daily runs."""
    users.backfill_date_lists(warehouse, events, devices, day, day)
    hosts.backfill_hits(warehouse, events, day)
    hosts.backfill_months(warehouse, events, day)


def get_last_loaded_days(warehouse: Warehouse) -> dict[str, date | None]:
    """Return the last loaded day of each traffic table, keyed by table name."""
    snapshot_days = warehouse.open(DATE_LIST_SNAPSHOTS).partitions()
    return {
        DATE_LIST_SNAPSHOTS.name: max(snapshot_days, default=None),
        HOST_ARRAYS.name: warehouse.open(HOST_ARRAYS).progress,
        HOST_MONTHS.name: warehouse.open(HOST_MONTHS).progress,
    }


def get_last_complete_day(warehouse: Warehouse) -> date | None:
    """Return the last day loaded into all three tables. Read as of this day for consistency."""
    days = list(get_last_loaded_days(warehouse).values())
    return None if None in days else min(days)


def run_daily(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    last_day: date,
    max_loads: int | None = None,
) -> None:
    """Incrementally load all three tables through ``last_day``, resuming from their watermarks.

    An empty warehouse starts from the earliest event date. The run stops early after ``max_loads``
    table loads. Days already loaded into a table are skipped, so an interrupted or failed run
    resumes at the first pending load.
    """
    for load in islice(
        _iter_pending_loads(warehouse, events, devices, last_day), max_loads
    ):
        load()


def _iter_pending_loads(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, last_day: date
) -> Iterator[Callable[[], None]]:
    watermarks = get_last_loaded_days(warehouse)
    last_complete_day = get_last_complete_day(warehouse)
    days = period_range(
        (
            get_date_range(events)[0]
            if last_complete_day is None
            else shift_period(last_complete_day, 1)
        ),
        last_day,
    )
    if days and EVENT_DATE not in events.columns:
        # Materialize by date so an unpartitioned source is scanned once, not three times per day.
        dated_events = events.drop("url", "received_at").withColumn(
            EVENT_DATE, event_date()
        )
        events = materialize(
            dated_events.filter(
                get_event_date_column(dated_events).between(days[0], days[-1])
            ),
            EVENT_DATE,
        )

    def needs_load(table: Table, day: date) -> bool:
        return watermarks[table.name] is None or watermarks[table.name] < day

    for day in days:
        if needs_load(DATE_LIST_SNAPSHOTS, day):
            yield partial(users.load_date_lists, warehouse, events, devices, day)
        if needs_load(HOST_ARRAYS, day):
            yield partial(hosts.load_hits, warehouse, events, day)
        if needs_load(HOST_MONTHS, day):
            yield partial(hosts.load_month_day, warehouse, events, day)


def build_stored_days_report(
    warehouse: Warehouse, first_day: date, last_day: date
) -> DataFrame:
    """Return the row count, array element count and daily total for each table and load date."""
    lists_table, arrays_table, months_table = map(
        warehouse.open, (DATE_LIST_SNAPSHOTS, HOST_ARRAYS, HOST_MONTHS)
    )

    def compute_stats(
        table: Table, day: date, df: DataFrame, array_col: str, day_value: Column
    ) -> DataFrame:
        return df.agg(
            F.lit(table.name).alias("table_name"),
            F.lit(day).alias("load_date"),
            F.count("*").alias("n_rows"),
            total(F.size(array_col)).alias("n_elements"),
            total(day_value).alias("day_total"),
        )

    def get_day_value(day: date, array_col: str, start_col: str) -> Column:
        return F.get(array_col, F.datediff(F.lit(day), start_col))

    stats_dfs = []
    for day in period_range(first_day, last_day):
        active_flag = F.array_contains(DATE_LIST_COLUMN, F.lit(day)).cast("int")
        hits_from_arrays = get_day_value(day, "metric_array", "host_activity_datelist")
        hits_from_months = get_day_value(day, "daily_hits_array", "month_start")
        stats_dfs += [
            compute_stats(
                lists_table.table,
                day,
                lists_table.snapshot(day),
                DATE_LIST_COLUMN,
                active_flag,
            ),
            compute_stats(
                arrays_table.table,
                day,
                arrays_table.read_as_of(day),
                "metric_array",
                hits_from_arrays,
            ),
            compute_stats(
                months_table.table,
                day,
                months_table.read_as_of(day),
                "daily_hits_array",
                hits_from_months,
            ),
        ]
    return reduce(DataFrame.union, stats_dfs)
