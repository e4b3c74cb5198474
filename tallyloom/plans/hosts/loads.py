"""Idempotent jobs that load the host arrays and the monthly reduced fact table."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import LoadOrderError
from tallyloom.functions.arrays import array_total
from tallyloom.functions.periods import shift_period
from tallyloom.plans.events.model import (
    get_event_date_column,
    get_date_range,
    days_late,
    event_date,
    filter_events_on,
    filter_events_through,
)
from tallyloom.plans.hosts.model import (
    HOST_METRIC_ARRAYS,
    HITS,
    METRICS,
    HOST_MONTHLY_ARRAYS,
    VISITORS,
    hits,
    host_days,
)
from tallyloom.plans.hosts.tables import ALIGNED_HOST_ARRAYS, HOST_ARRAYS, HOST_MONTHS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import StoredTable, Warehouse


def backfill_hits(
    warehouse: Warehouse, events: DataFrame, last_day: date | None = None
) -> None:
    """Backfill every host's daily hits through ``last_day``, by default the date of the latest hit."""
    daily_metrics, last_day = _aggregate_daily_through(events, last_day, HITS)
    warehouse.open(HOST_ARRAYS).overwrite(
        HOST_METRIC_ARRAYS.backfill(daily_metrics, last_day), progress=last_day
    )


def load_hits(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Append one day's hit count to every host's stored array, using zero for inactive hosts."""
    table = warehouse.open(HOST_ARRAYS)
    _validate_next_day(table, day)
    daily_metrics = host_days(filter_events_on(events, day), HITS)
    table.overwrite(
        HOST_METRIC_ARRAYS.step(table.read(), daily_metrics, day), progress=day
    )


def backfill_aligned_metrics(warehouse: Warehouse, events: DataFrame) -> None:
    """Backfill all metrics for all hosts as equal-length arrays with a common start date."""
    daily_metrics = materialize(host_days(events, *METRICS))
    first_day, last_day = get_date_range(daily_metrics, "date")
    aligned_arrays = HOST_METRIC_ARRAYS.backfill(
        daily_metrics, last_day, anchor=first_day
    )
    warehouse.open(ALIGNED_HOST_ARRAYS).overwrite(aligned_arrays, progress=last_day)


def backfill_months(
    warehouse: Warehouse, events: DataFrame, last_day: date | None = None
) -> None:
    """Backfill the monthly arrays through ``last_day``, by default the date of the latest hit."""
    daily_metrics, last_day = _aggregate_daily_through(events, last_day, HITS, VISITORS)
    warehouse.open(HOST_MONTHS).overwrite(
        HOST_MONTHLY_ARRAYS.backfill(daily_metrics, last_day), progress=last_day
    )


def load_month_day(warehouse: Warehouse, events: DataFrame, day: date) -> None:
    """Append one day's hits and visitors, reading and writing only that month's partition."""
    table = warehouse.open(HOST_MONTHS)
    partitions = [day.replace(day=1)]
    _validate_next_day(table, day)
    daily_metrics = host_days(filter_events_on(events, day), HITS, VISITORS)
    table.replace_partitions(
        HOST_MONTHLY_ARRAYS.step(table.read(partitions), daily_metrics, day),
        partitions,
        progress=day,
    )


def repair_months(
    warehouse: Warehouse, events: DataFrame, received_since: date | None = None
) -> DataFrame:
    """Recompute the metrics for each already loaded host and day that has late-arriving hits.

    A late visitor may already have been counted, so these days are recomputed from all their
    events. With ``received_since``, only days with a late hit received since then are read. Returns
    the repaired rows, with their first changed date and the increase in their totals.
    """
    table = warehouse.open(HOST_MONTHS)
    events = events.filter(get_event_date_column(events) <= F.lit(table.progress))
    if received_since is not None:
        recent_hits = hits(events).filter(
            F.col("received_at").cast("date") >= received_since
        )
        affected_days = (
            recent_hits.filter(days_late() > 0)
            .agg(F.collect_set(event_date()))
            .first()[0]
        )
        events = events.filter(get_event_date_column(events).isin(affected_days))
    daily_metrics = host_days(
        events, HITS, VISITORS, has_late_hit=F.bool_or(days_late() > 0)
    )
    recomputed_metrics = materialize(daily_metrics.filter("has_late_hit"))
    changes = recomputed_metrics.groupBy(
        F.trunc("date", "month").alias("month_start"), "host"
    ).agg(F.min("date").alias("first_changed_date"))
    affected_months = changes.agg(F.collect_set("month_start")).first()[0]
    old_rows = table.read(affected_months)
    table.replace_partitions(
        HOST_MONTHLY_ARRAYS.overlay(old_rows, recomputed_metrics, table.progress),
        affected_months,
    )

    delta_source_cols = {
        "added_hits": HOST_MONTHLY_ARRAYS.arrays[HITS],
        "added_visitors": HOST_MONTHLY_ARRAYS.arrays[VISITORS],
    }
    totals = {
        name: array_total(array_col) for name, array_col in delta_source_cols.items()
    }
    key_cols = list(HOST_MONTHLY_ARRAYS.row_key)
    return (
        table.read(affected_months)
        .join(changes, key_cols)
        .join(old_rows.withColumns(totals).select(*key_cols, *totals), key_cols, "left")
        .withColumns(
            {
                name: new_total - F.coalesce(name, F.lit(0))
                for name, new_total in totals.items()
            }
        )
    )


def _aggregate_daily_through(
    events: DataFrame, last_day: date | None, *metrics: str
) -> tuple[DataFrame, date | None]:
    """Return daily metrics and ``last_day``, inferring it from them if None to avoid a rescan."""
    daily_metrics = host_days(filter_events_through(events, last_day), *metrics)
    if last_day is None:
        daily_metrics = materialize(daily_metrics)
        _, last_day = get_date_range(daily_metrics, "date")
    return daily_metrics, last_day


def _validate_next_day(table: StoredTable, day: date) -> None:
    """Reject out-of-order loads: a gap would look like inactivity, an earlier day would truncate."""
    if table.progress is not None and day not in (
        table.progress,
        shift_period(table.progress, 1),
    ):
        raise LoadOrderError(
            f"{table.table.name} is loaded through {table.progress} and cannot go on with {day}"
        )
