"""Reprocess past days in all three traffic tables to include late-arriving events."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import ConstraintError, LoadOrderError
from tallyloom.functions.periods import period_range
from tallyloom.operators.merge import diff_rows, upsert
from tallyloom.plans.events.daily_run import get_last_loaded_days
from tallyloom.plans.events.model import get_event_date_column
from tallyloom.plans.events.tables import REPAIRED_ROWS
from tallyloom.plans.hosts.model import (
    HOST_METRIC_ARRAYS,
    HITS,
    HOST_MONTHLY_ARRAYS,
    VISITORS,
    host_days,
)
from tallyloom.plans.hosts.tables import HOST_ARRAYS, HOST_MONTHS
from tallyloom.plans.users.model import (
    BROWSER_DATE_LISTS,
    DATE_LIST_COLUMN,
    build_browser_date_lists,
)
from tallyloom.plans.users.tables import DATE_LIST_SNAPSHOTS
from tallyloom.sources.scratch import Workspace
from tallyloom.sources.warehouse import Table, Warehouse

# Maps the columns of the three tables to their names in the repair report.
_REPORT_COLUMN_ALIASES = {
    "user_id": "entity",
    "host": "entity",
    "date": "row_date",
    HOST_METRIC_ARRAYS.anchor: "row_date",
    "month_start": "row_date",
    DATE_LIST_COLUMN: "active_dates",
    HOST_METRIC_ARRAYS.values: "daily_hits",
    HOST_MONTHLY_ARRAYS.arrays[HITS]: "daily_hits",
    HOST_MONTHLY_ARRAYS.arrays[VISITORS]: "daily_visitors",
}


def repair_traffic(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    days: Sequence[date] | None = None,
    received_since: date | None = None,
) -> DataFrame:
    """Reprocess past days so that the date lists and both host tables match a full backfill.

    ``days`` defaults to the days with late events received since ``received_since``, or since the
    last repair if that is not given. Only events on those days are aggregated, and earlier snapshot
    and month partitions are left untouched. All three tables are written and validated before any
    is committed. The repair is idempotent and safe to interrupt.

    Returns the stored rows that this repair ``inserted`` or ``updated``.
    """
    report_table = warehouse.open(REPAIRED_ROWS)
    last_day = _get_common_last_day(warehouse)
    received_through = None
    if days is None:
        days, received_through = _find_late_event_days(
            events, received_since or report_table.progress
        )
    days = sorted(day for day in days if last_day and day <= last_day)
    if not days:
        report_table.overwrite(report_table.read([]), progress=received_through)
        return report_table.read()

    lists_table, arrays_table, months_table = map(
        warehouse.open, (DATE_LIST_SNAPSHOTS, HOST_ARRAYS, HOST_MONTHS)
    )
    snapshot_days = period_range(days[0], last_day)
    month_starts = {day.replace(day=1) for day in days}
    old_lists = lists_table.read(snapshot_days)
    old_arrays = arrays_table.read()
    old_months = months_table.read()
    events = events.filter(get_event_date_column(events).isin(days))
    key_cols = list(BROWSER_DATE_LISTS.keys)
    with Workspace() as workspace:
        # The latest snapshot has the full date history, so upsert into it and derive the others.
        latest_lists = lists_table.read([last_day]).drop("date")
        merged_lists = upsert(
            latest_lists,
            build_browser_date_lists(events, devices),
            key_cols,
            append=[DATE_LIST_COLUMN],
            distinct=True,
        )
        merged_lists = workspace.store(
            merged_lists.select(
                *key_cols, F.sort_array(DATE_LIST_COLUMN).alias(DATE_LIST_COLUMN)
            )
        )
        recomputed_metrics = workspace.store(host_days(events, HITS, VISITORS))
        unaffected_hits = _explode_daily_hits(old_arrays).filter(
            ~F.col("date").isin(days)
        )
        snapshots = BROWSER_DATE_LISTS.backfill(merged_lists, days[0], last_day)
        drafts = lists_draft, arrays_draft, months_draft = (
            lists_table.draft(snapshots, snapshot_days, keys_checked=True),
            arrays_table.draft(
                HOST_METRIC_ARRAYS.backfill(
                    unaffected_hits.union(recomputed_metrics.drop(VISITORS)), last_day
                )
            ),
            months_table.draft(
                HOST_MONTHLY_ARRAYS.overlay(
                    months_table.read(month_starts), recomputed_metrics, last_day
                ),
                month_starts,
            ),
        )
        _validate_host_tables_match(
            arrays_draft.read(), months_draft.read(month_starts), month_starts
        )

        changed_keys = workspace.store(
            merged_lists.join(
                latest_lists, [*key_cols, DATE_LIST_COLUMN], "left_anti"
            ).select(*key_cols)
        )
        lists_before, lists_after = (
            df.join(changed_keys, key_cols, "left_semi")
            for df in (old_lists, lists_draft.read(snapshot_days))
        )
        changed_rows = _get_changed_rows(DATE_LIST_SNAPSHOTS, lists_before, lists_after)
        for host_changes in (
            _get_changed_rows(HOST_ARRAYS, old_arrays, arrays_draft.read()),
            _get_changed_rows(
                HOST_MONTHS, old_months, months_draft.read(month_starts).drop("date")
            ),
        ):
            changed_rows = changed_rows.unionByName(
                host_changes, allowMissingColumns=True
            )
        report_draft = report_table.draft(changed_rows)
    for draft in drafts:
        draft.commit()
    report_draft.commit(progress=received_through)
    return report_table.read()


def _get_common_last_day(warehouse: Warehouse) -> date | None:
    watermarks = get_last_loaded_days(warehouse)
    if len(set(watermarks.values()) - {None}) > 1:
        raise LoadOrderError(
            f"finish the daily run first; the tables stand at {watermarks}"
        )
    return watermarks[HOST_ARRAYS.name]


def _find_late_event_days(
    events: DataFrame, since: date | None
) -> tuple[list[date], date | None]:
    """Return the dates of late events received on or after ``since``, and the max received date."""
    received_date = F.col("received_at").cast("date")
    event_day = get_event_date_column(events)
    recent_events = events if since is None else events.filter(received_date >= since)
    return tuple(
        recent_events.agg(
            F.collect_set(F.when(received_date > event_day, event_day)),
            F.max(received_date),
        ).first()
    )


def _explode_daily_hits(hit_arrays: DataFrame) -> DataFrame:
    return (
        HOST_METRIC_ARRAYS.unfold(hit_arrays, HITS)
        .filter(F.col(HITS) > 0)
        .select("host", "date", HITS)
    )


def _validate_host_tables_match(
    hit_arrays: DataFrame, monthly_arrays: DataFrame, month_starts: set[date]
) -> None:
    hits_from_arrays = _explode_daily_hits(hit_arrays).filter(
        F.trunc("date", "month").isin(month_starts)
    )
    hits_from_months = (
        HOST_MONTHLY_ARRAYS.unfold(monthly_arrays)
        .filter(F.col(HITS) > 0)
        .select(*hits_from_arrays.columns)
    )
    if mismatch := diff_rows(hits_from_arrays, hits_from_months).first():
        raise ConstraintError(
            f"the host tables disagree on {mismatch.host} for {mismatch.date}"
        )


def _get_changed_rows(table: Table, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the rows inserted or updated in ``new_df``, using the report's column names."""
    key_cols = list(table.key)
    value_struct = F.struct(*new_df.drop(*key_cols).columns)
    action = F.when(F.col("old").isNull(), "inserted").otherwise("updated")
    return (
        new_df.join(
            old_df.select(*key_cols, value_struct.alias("old")), key_cols, "left"
        )
        .filter(~value_struct.eqNullSafe(F.col("old")))
        .select(
            F.lit(table.name).alias("table_name"),
            *new_df.columns,
            action.alias("action"),
        )
        .withColumnsRenamed(_REPORT_COLUMN_ALIASES)
    )
