"""Idempotent load jobs for date lists, activity bitmasks and the browser history."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tallyloom.functions.periods import period_range
from tallyloom.operators.merge import ACTION_COLUMN
from tallyloom.plans.events.model import filter_events_on, filter_events_through
from tallyloom.plans.users import model
from tallyloom.plans.users.model import (
    BROWSER_DATE_LISTS,
    DATE_LIST_COLUMN,
    MAIN_BROWSER_HISTORY,
)
from tallyloom.plans.users.tables import (
    ACTIVITY_MASKS,
    BROWSER_HISTORY,
    DATE_LIST_SNAPSHOTS,
    DATE_LISTS,
)
from tallyloom.sources.scratch import Workspace
from tallyloom.sources.warehouse import Warehouse


def backfill_date_lists(
    warehouse: Warehouse,
    events: DataFrame,
    devices: DataFrame,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Backfill the date-list snapshots for a date range in one job, defaulting to all days."""
    with Workspace() as workspace:
        date_lists = workspace.store(
            model.build_browser_date_lists(
                filter_events_through(events, last_day), devices
            )
        )
        date_lists = BROWSER_DATE_LISTS.spread(date_lists, first_day, last_day)
        warehouse.open(DATE_LIST_SNAPSHOTS).replace_partitions(
            BROWSER_DATE_LISTS.backfill(date_lists, first_day, last_day),
            period_range(first_day, last_day),
        )


def load_date_lists(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Incrementally load a day's date lists from its events and the previous day's snapshot."""
    table = warehouse.open(DATE_LIST_SNAPSHOTS)
    daily_activity = model.aggregate_activity(filter_events_on(events, day), devices)
    table.advance(
        day,
        partial(BROWSER_DATE_LISTS.step, active=daily_activity, day=day),
        keys_checked=True,
    )


def append_date_lists(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Upsert a batch of date lists covering multiple later days into the keyed date-list table.

    Dates are deduplicated, so a batch can safely be redelivered. Returns the stored table with
    each row's ``action``: ``inserted``, ``appended`` or ``kept``.
    """
    merged = warehouse.open(DATE_LISTS).upsert(
        batch, append=[DATE_LIST_COLUMN], distinct=True
    )
    return merged.replace("updated", "appended", ACTION_COLUMN)


def append_events(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame
) -> DataFrame:
    """Build date lists from a batch of later events and upsert them into the keyed table."""
    return append_date_lists(warehouse, model.build_browser_date_lists(events, devices))


def stored_day_masks(warehouse: Warehouse, day: date) -> DataFrame:
    """Build each user's 30-day activity bitmask from the stored date-list snapshot for ``day``."""
    return model.build_activity_bitmasks(
        warehouse.open(DATE_LIST_SNAPSHOTS).snapshot(day), day
    )


def backfill_masks(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Backfill the activity bitmask snapshot for ``day`` from all events through that day."""
    masks = model.build_activity_bitmasks(
        model.build_user_date_lists(filter_events_through(events, day), devices), day
    )
    warehouse.open(ACTIVITY_MASKS).store_snapshot(masks, day)


def roll_masks(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Incrementally load a day's bitmasks from its events and the previous day's snapshot."""
    table = warehouse.open(ACTIVITY_MASKS)
    daily_activity = model.aggregate_activity(filter_events_on(events, day), devices)
    table.advance(
        day, lambda previous: model.roll_bitmasks_forward(previous, daily_activity)
    )


def backfill_browser_history(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Backfill the SCD Type 2 history of users' main browsers from all events through ``day``."""
    main_browsers = model.get_daily_main_browsers(
        filter_events_through(events, day), devices
    )
    history = MAIN_BROWSER_HISTORY.backfill(main_browsers, "date")
    warehouse.open(BROWSER_HISTORY).store_snapshot(history, day)


def advance_browser_history(
    warehouse: Warehouse, events: DataFrame, devices: DataFrame, day: date
) -> None:
    """Incrementally load a day's browser history from its events and the previous day's snapshot."""
    table = warehouse.open(BROWSER_HISTORY)
    main_browsers = model.get_daily_main_browsers(
        filter_events_on(events, day), devices
    )
    update_history = partial(
        MAIN_BROWSER_HISTORY.advance, snapshot=main_browsers, period=day
    )
    table.advance(day, update_history, keys_checked=True)
