"""Reports that only require a warehouse. Each reads the latest state of one stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.actors import reports as actors
from tallyloom.plans.actors.tables import ACTOR_HISTORY, ACTORS
from tallyloom.plans.hosts import reports as hosts
from tallyloom.plans.hosts import visitors
from tallyloom.plans.hosts.tables import HOST_ARRAYS, HOST_MONTHS, VISITOR_SKETCHES
from tallyloom.plans.users import reports as users
from tallyloom.plans.users.model import DATE_LIST_COLUMN
from tallyloom.plans.users.tables import DATE_LIST_SNAPSHOTS
from tallyloom.sources.warehouse import Table, Warehouse

_SourceReader = Callable[[Warehouse], DataFrame]


def _make_table_reader(table: Table) -> _SourceReader:
    return lambda warehouse: warehouse.open(table).read()


def _make_latest_snapshot_reader(table: Table) -> _SourceReader:
    return lambda warehouse: warehouse.open(table).latest_snapshot()


def _read_browser_date_lists(warehouse: Warehouse) -> DataFrame:
    return warehouse.open(DATE_LIST_SNAPSHOTS).latest_snapshot().drop("date")


def _read_user_date_lists(warehouse: Warehouse) -> DataFrame:
    active_dates = F.sort_array(
        F.array_distinct(F.flatten(F.collect_list(DATE_LIST_COLUMN)))
    )
    return (
        _read_browser_date_lists(warehouse)
        .groupBy("user_id")
        .agg(active_dates.alias(DATE_LIST_COLUMN))
    )


# Maps each report name to its source reader and transformation.
STORED_REPORTS: dict[str, tuple[_SourceReader, Callable[[DataFrame], DataFrame]]] = {
    "actor_class_tenures": (
        _make_latest_snapshot_reader(ACTOR_HISTORY),
        actors.class_tenures,
    ),
    "actor_filmography_summary": (
        _make_latest_snapshot_reader(ACTORS),
        actors.filmography_summary,
    ),
    "active_users_rolling": (_read_user_date_lists, users.rolling_active_users),
    "user_growth_accounting": (_read_user_date_lists, users.growth_accounting),
    "user_cohort_retention": (_read_user_date_lists, users.cohort_retention),
    "user_activity_streaks": (_read_user_date_lists, users.activity_streaks),
    "browser_audience_overlap": (_read_browser_date_lists, users.browser_overlap),
    "network_daily_totals": (_make_table_reader(HOST_MONTHS), hosts.network_totals),
    "host_month_over_month": (_make_table_reader(HOST_MONTHS), hosts.month_over_month),
    "top_hosts_per_day": (_make_table_reader(HOST_ARRAYS), hosts.top_hosts),
    "host_traffic_spikes": (_make_table_reader(HOST_ARRAYS), hosts.traffic_spikes),
    "host_monthly_visitors_approx": (
        _make_table_reader(VISITOR_SKETCHES),
        visitors.monthly_visitors,
    ),
    "host_rolling_visitors_approx": (
        _make_table_reader(VISITOR_SKETCHES),
        visitors.rolling_visitors,
    ),
}


def stored_report(warehouse: Warehouse, report: str) -> DataFrame:
    """Run the named report on the warehouse tables without reading any raw table."""
    read_source, build_report = STORED_REPORTS[report]
    return build_report(read_source(warehouse))
