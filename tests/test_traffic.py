"""Tests for date lists, activity bitmasks, host metric arrays and their load jobs."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallyloom.errors import ConstraintError, LoadOrderError
from tallyloom.plans.events import daily_run, repair, reports, staging
from tallyloom.plans.events.model import (
    days_late,
    filter_events_after,
    filter_events_on,
    filter_events_through,
)
from tallyloom.plans.events.tables import REJECTED_LINES, TYPED_EVENTS
from tallyloom.plans.hosts import loads as host_loads
from tallyloom.plans.hosts.model import (
    HOST_METRIC_ARRAYS,
    HITS,
    HOST_MONTHLY_ARRAYS,
    VISITORS,
    host_days,
)
from tallyloom.plans.hosts.tables import HOST_ARRAYS, HOST_MONTHS
from tallyloom.plans.users import loads as user_loads
from tallyloom.plans.users.model import (
    BROWSER_DATE_LISTS,
    build_activity_bitmasks,
    build_browser_date_lists,
)
from tallyloom.plans.users.reports import build_summed_weight_bitmasks
from tallyloom.plans.users.tables import DATE_LIST_SNAPSHOTS, DATE_LISTS
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Warehouse
from tests.support import (
    assert_constraint_violation,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
)

JAN_1, JAN_29, JAN_30, JAN_31 = (date(2023, 1, day) for day in (1, 29, 30, 31))
FEB_1 = date(2023, 2, 1)


def make_event(user_id, device_id, host, time, received=None):
    event_time, received_time = (
        datetime.fromisoformat(f"2023-{t}") for t in (time, received or time)
    )
    return user_id, device_id, host, event_time, "/", received_time


EVENTS = [
    make_event(10, 1, "a.test", "01-29 08:00"),
    make_event(10, 1, "a.test", "01-29 23:59:59", received="01-31 06:00"),
    make_event(10, 2, "a.test", "01-29 12:00"),
    make_event(None, 1, "a.test", "01-29 13:00"),
    make_event(20, 1, "b.test", "01-30 00:00", received="02-01 06:00"),
    make_event(10, 1, "a.test", "01-31 09:00"),
    make_event(30, 9, "a.test", "01-31 10:00"),
    make_event(40, 2, None, "01-31 11:00"),
    make_event(10, 1, "a.test", "02-01 09:00"),
]
IDLE_DAY_COUNTS = [0] * 28
HOST_MONTH_ROWS = [
    (JAN_1, "a.test", [*IDLE_DAY_COUNTS, 4, 0, 2], [*IDLE_DAY_COUNTS, 1, 0, 2], JAN_31),
    (JAN_1, "b.test", [*IDLE_DAY_COUNTS, 0, 1, 0], [*IDLE_DAY_COUNTS, 0, 1, 0], JAN_31),
    (FEB_1, "a.test", [1], [1], FEB_1),
]


@pytest.fixture
def events(spark):
    return make_df(spark, "web_events", EVENTS)


@pytest.fixture
def devices(spark):
    return make_df(spark, "devices", [(1, "Fox"), (1, "Fox"), (2, "Owl")])


def test_date_lists_deduplicate_dates(events, devices):
    assert collect_sorted_rows(
        BROWSER_DATE_LISTS.backfill(
            build_browser_date_lists(events, devices), JAN_31, JAN_31
        )
    ) == [
        ("10", "Fox", [JAN_29, JAN_31], JAN_31),
        ("10", "Owl", [JAN_29], JAN_31),
        ("20", "Fox", [JAN_30], JAN_31),
        ("40", "Owl", [JAN_31], JAN_31),
    ]


def test_date_lists_handle_block_boundaries_and_pre_epoch_dates(spark, devices):
    days = [
        date.fromordinal(date(1970, 1, 1).toordinal() + n)
        for n in (-65, -64, -1, 0, 63, 64)
    ]
    event_rows = [
        (1, 1, "a.test", datetime(day.year, day.month, day.day)) for day in days
    ]
    date_lists_df = build_browser_date_lists(
        make_df(spark, "web_events", event_rows), devices
    )
    assert collect_sorted_rows(date_lists_df) == [("1", "Fox", days)]


def test_activity_bitmasks_merge_browsers_while_summed_weights_carry_bits(
    events, devices
):
    date_lists_df = build_browser_date_lists(events, devices)
    assert collect_sorted_rows(
        build_activity_bitmasks(date_lists_df, JAN_31).drop("datelist_bits")
    ) == [
        ("10", 2684354560, 2),
        ("20", 1073741824, 1),
        ("40", 2147483648, 1),
    ]
    assert collect_sorted_rows(
        build_summed_weight_bitmasks(date_lists_df, JAN_31).drop("datelist_bits")
    ) == [
        ("10", 2147483648, 1, 2, True),
        ("20", 2147483648, 1, 1, False),
        ("40", 0, 0, 1, True),
    ]


def test_shared_anchor_date_zero_pads_new_hosts_and_ignores_earlier_days(events):
    daily_df = host_days(events, HITS)
    anchor_date = JAN_29
    first_day_df = HOST_METRIC_ARRAYS.backfill(daily_df, JAN_29, anchor_date)
    incremental_df = HOST_METRIC_ARRAYS.step(
        first_day_df, daily_df, JAN_30, anchor_date
    )
    assert collect_sorted_rows(incremental_df) == [
        ("a.test", anchor_date, HITS, [4, 0]),
        ("b.test", anchor_date, HITS, [0, 1]),
    ]
    later_anchor_df = HOST_METRIC_ARRAYS.backfill(
        daily_df, JAN_31, anchor=JAN_30
    ).select("host", "metric_array")
    assert collect_sorted_rows(later_anchor_df) == [
        ("a.test", [0, 2]),
        ("b.test", [1, 0]),
    ]


def test_incremental_step_leaves_other_metrics_unchanged(events):
    both_metrics_df = HOST_METRIC_ARRAYS.backfill(
        host_days(events, HITS, VISITORS), JAN_29
    )
    incremental_df = HOST_METRIC_ARRAYS.step(
        both_metrics_df, host_days(events, HITS), JAN_30
    ).filter("host = 'a.test'")
    assert collect_sorted_rows(
        incremental_df.select(HOST_METRIC_ARRAYS.name, HOST_METRIC_ARRAYS.values)
    ) == [(HITS, [4, 0]), (VISITORS, [1])]


@pytest.mark.parametrize("day", [date(2022, 12, 1), JAN_1, date(2023, 1, 3), FEB_1])
def test_incremental_array_step_matches_backfill(spark, odd_dir, day):
    daily_df = host_days(read_raw(spark, odd_dir, "web_events"), HITS, VISITORS)
    for layout in (HOST_METRIC_ARRAYS, HOST_MONTHLY_ARRAYS):
        previous_df = layout.backfill(daily_df, date.fromordinal(day.toordinal() - 1))
        assert_same_rows(
            layout.step(previous_df, daily_df, day), layout.backfill(daily_df, day)
        )


def test_interrupted_run_resumes_and_reloading_a_day_is_idempotent(
    warehouse, events, devices, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    daily_run.run_daily(warehouse, events, devices, FEB_1, max_loads=5)
    assert list(daily_run.get_last_loaded_days(warehouse).values()) == [
        JAN_30,
        JAN_30,
        JAN_29,
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(host_loads, "load_hits", raise_interrupted)
        daily_run.run_daily(warehouse, events, devices, FEB_1)
    assert daily_run.get_last_complete_day(warehouse) == JAN_30
    paths_before_resume = warehouse.open(DATE_LIST_SNAPSHOTS).paths()

    daily_run.run_daily(warehouse, events, devices, FEB_1)
    day_events_df = filter_events_on(events, FEB_1)
    user_loads.load_date_lists(warehouse, day_events_df, devices, FEB_1)
    host_loads.load_hits(warehouse, day_events_df, FEB_1)
    host_loads.load_month_day(warehouse, day_events_df, FEB_1)

    snapshot_table = warehouse.open(DATE_LIST_SNAPSHOTS)
    assert len(paths_before_resume) == 3 and set(paths_before_resume) < set(
        snapshot_table.paths()
    )
    assert_same_rows(
        snapshot_table.read(),
        BROWSER_DATE_LISTS.backfill(build_browser_date_lists(events, devices)),
    )
    assert collect_sorted_rows(warehouse.open(HOST_MONTHS).read()) == HOST_MONTH_ROWS
    assert collect_sorted_rows(warehouse.open(HOST_ARRAYS).read()) == [
        ("a.test", JAN_29, HITS, [4, 0, 2, 1]),
        ("b.test", JAN_30, HITS, [1, 0, 0]),
    ]


def test_host_loads_reject_out_of_order_days(warehouse, events):
    host_loads.backfill_hits(warehouse, events, JAN_30)
    for day in (JAN_29, FEB_1):
        with pytest.raises(LoadOrderError, match="loaded through 2023-01-30"):
            host_loads.load_hits(warehouse, events, day)


def test_repair_adds_late_hits_without_double_counting_visitors(warehouse, events):
    def run_repair(received_since=None):
        report_df = host_loads.repair_months(warehouse, events, received_since)
        return collect_sorted_rows(
            report_df.select(
                "host", "first_changed_date", "added_hits", "added_visitors"
            )
        )

    host_loads.backfill_months(warehouse, events.filter(days_late() <= 0))
    february_paths = warehouse.open(HOST_MONTHS).paths([FEB_1])
    assert run_repair(received_since=FEB_1) == [("b.test", JAN_30, 1, 1)]
    assert run_repair() == [("a.test", JAN_29, 1, 0), ("b.test", JAN_30, 0, 0)]
    assert collect_sorted_rows(warehouse.open(HOST_MONTHS).read()) == HOST_MONTH_ROWS
    assert warehouse.open(HOST_MONTHS).paths([FEB_1]) == february_paths


def test_append_date_lists_is_idempotent_and_rejects_duplicate_keys(
    warehouse, events, devices
):
    initial_df = build_browser_date_lists(
        filter_events_through(events, JAN_30), devices
    )
    batch_df = build_browser_date_lists(filter_events_after(events, JAN_30), devices)
    for date_lists_df in (initial_df, batch_df, batch_df):
        user_loads.append_date_lists(warehouse, date_lists_df)
    with pytest.raises(ConstraintError):
        user_loads.append_date_lists(warehouse, batch_df.union(batch_df))
    assert_same_rows(
        warehouse.open(DATE_LISTS).read(), build_browser_date_lists(events, devices)
    )


def test_monthly_arrays_reject_truncating_stored_days(spark):
    events = make_df(spark, "web_events", [make_event(1, 1, "a.test", "01-30 10:00")])
    daily_df = host_days(events, HITS, VISITORS)
    assert_constraint_violation(
        HOST_MONTHLY_ARRAYS.add(
            HOST_MONTHLY_ARRAYS.backfill(daily_df), daily_df, JAN_29
        ),
        "would cut",
    )


def backfill_traffic_tables(warehouse, events, devices):
    user_loads.backfill_date_lists(warehouse, events, devices, last_day=FEB_1)
    host_loads.backfill_hits(warehouse, events, FEB_1)
    host_loads.backfill_months(warehouse, events, FEB_1)


def test_repair_matches_backfill_and_is_idempotent(spark, warehouse, tmp_path):
    def make_row(user_id, host, event_day, received):
        return (
            user_id,
            1,
            host,
            datetime(2023, *event_day),
            "/",
            datetime(2023, *received),
        )

    rows = [make_row(1, "a", (1, 29), (1, 29)), make_row(1, "b", (2, 1), (2, 1))]
    rows += [make_row(1, "b", (1, 30), (2, 2)), make_row(2, "a", (1, 31), (2, 3))]
    events = make_df(spark, "web_events", rows)
    devices = make_df(spark, "devices", [(1, "Owl")])
    expected_warehouse = Warehouse(spark, str(tmp_path / "complete"))
    backfill_traffic_tables(expected_warehouse, events, devices)
    backfill_traffic_tables(warehouse, events.filter(days_late() == 0), devices)
    unaffected_paths = warehouse.open(DATE_LIST_SNAPSHOTS).paths([JAN_29])

    late_events_df = events.filter(days_late() > 0)
    changes_df = repair.repair_traffic(warehouse, late_events_df, devices)
    host_changes_df = changes_df.filter("table_name = 'hosts_cumulated'").select(
        "entity", "row_date", "action"
    )
    assert collect_sorted_rows(host_changes_df) == [
        ("a", JAN_29, "updated"),
        ("b", JAN_30, "inserted"),
    ]
    repaired_paths = warehouse.open(DATE_LIST_SNAPSHOTS).paths([JAN_30])
    assert repair.repair_traffic(warehouse, events, devices).count() == 0
    assert (
        warehouse.open(DATE_LIST_SNAPSHOTS).paths([JAN_29, JAN_30])
        == unaffected_paths + repaired_paths
    )
    for table in (DATE_LIST_SNAPSHOTS, HOST_ARRAYS, HOST_MONTHS):
        assert_same_rows(
            warehouse.open(table).read(), expected_warehouse.open(table).read()
        )

    host_loads.backfill_hits(warehouse, late_events_df, FEB_1)
    paths_before = warehouse.open(DATE_LIST_SNAPSHOTS).paths()
    with pytest.raises(ConstraintError, match="disagree on a for 2023-01-29"):
        repair.repair_traffic(warehouse, events, devices, days=[JAN_31])
    assert warehouse.open(DATE_LIST_SNAPSHOTS).paths() == paths_before


def test_staging_load_is_idempotent_and_quarantines_invalid_lines_as_raw_text(
    spark, warehouse
):
    # Synthetic test data; the second line is intentionally malformed.
    lines = [
        (1, " 007", "", "h", "2023-01-30T01:02:03"),
        (2, " 1e3", "1", "h", "2023-01-30 00:00:00"),
    ]
    for _ in range(2):
        staging.load_staged_events(warehouse, make_df(spark, "staged_events", lines))
    expected_row = (1, 7, None, "h", datetime(2023, 1, 30, 1, 2, 3), JAN_30)
    assert collect_sorted_rows(warehouse.open(TYPED_EVENTS).read([JAN_30])) == [
        expected_row
    ]
    assert collect_sorted_rows(warehouse.open(REJECTED_LINES).read()) == [
        (*lines[1], "bad_user_id")
    ]


def test_sessionization_splits_visits_only_on_gaps_over_thirty_minutes(spark):
    times = ["01-29 23:45", "01-30 00:15", "01-30 00:15", "01-30 00:45:00.000001"]
    events = make_df(
        spark, "web_events", [make_event(1, 1, "a.test", time) for time in times]
    )
    visits_df = reports.visits(events).select(
        "visit_number", F.minute("visit_end"), "hits"
    )
    assert collect_sorted_rows(visits_df) == [(1, 15, 3), (2, 45, 1)]
