"""End-to-end user jobs and reports that run on the raw tables in ``data_dir``.

Jobs write to a scratch warehouse and read their results back from the stored tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.functions.bits import ACTIVITY_WINDOW_DAYS
from tallyloom.functions.periods import shift_period
from tallyloom.operators.history import IS_LATEST
from tallyloom.plans.events.model import (
    get_date_range,
    filter_events_after,
    filter_events_through,
)
from tallyloom.plans.users import learning, loads, model, reports
from tallyloom.plans.users.model import BROWSER_DATE_LISTS
from tallyloom.plans.users.tables import (
    ACTIVITY_MASKS,
    BROWSER_HISTORY,
    DATE_LIST_SNAPSHOTS,
)
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Warehouse

REPORT_DAY = date(2023, 1, 31)


def _read_events_and_devices(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_raw(spark, data_dir, "web_events"), read_raw(spark, data_dir, "devices")


def _build_browser_date_lists(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    events, devices = _read_events_and_devices(spark, data_dir)
    return model.build_browser_date_lists(filter_events_through(events, day), devices)


def _build_user_date_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.build_user_date_lists(*_read_events_and_devices(spark, data_dir))


def user_datelist_daily_load(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Backfill the previous day's date-list snapshot, then load the events for ``day``."""
    warehouse = Warehouse.scratch(spark)
    inputs = _read_events_and_devices(spark, data_dir)
    previous_day = shift_period(day, -1)
    loads.backfill_date_lists(warehouse, *inputs, previous_day, previous_day)
    loads.load_date_lists(warehouse, *inputs, day)
    return warehouse.open(DATE_LIST_SNAPSHOTS).snapshot(day)


def user_datelist_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily date-list snapshots in one job."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_date_lists(warehouse, *_read_events_and_devices(spark, data_dir))
    return warehouse.open(DATE_LIST_SNAPSHOTS).read()


def user_datelist_append_upsert(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Load the date lists through ``day``, then upsert all later days as a single batch."""
    warehouse = Warehouse.scratch(spark)
    events, devices = _read_events_and_devices(spark, data_dir)
    loads.append_date_lists(
        warehouse,
        model.build_browser_date_lists(filter_events_through(events, day), devices),
    )
    batch = model.build_browser_date_lists(filter_events_after(events, day), devices)
    return loads.append_date_lists(warehouse, batch)


def user_activity_bitmask(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build each user's 30-day activity bitmask from the stored date lists for ``day``."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_date_lists(
        warehouse, *_read_events_and_devices(spark, data_dir), day, day
    )
    return loads.stored_day_masks(warehouse, day)


def user_bitmask_roll_forward(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Roll the previous day's bitmasks forward and add daily, weekly and monthly activity flags."""
    warehouse = Warehouse.scratch(spark)
    inputs = _read_events_and_devices(spark, data_dir)
    loads.backfill_masks(warehouse, *inputs, shift_period(day, -1))
    loads.roll_masks(warehouse, *inputs, day)
    return model.with_activity_flags(
        warehouse.open(ACTIVITY_MASKS).snapshot(day).drop("date")
    )


def user_browser_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored SCD Type 2 history of users' main browsers with the last day of events."""
    warehouse = Warehouse.scratch(spark)
    events, devices = _read_events_and_devices(spark, data_dir)
    _, last_day = get_date_range(events)
    if last_day is not None:
        loads.backfill_browser_history(
            warehouse, events, devices, shift_period(last_day, -1)
        )
        loads.advance_browser_history(warehouse, events, devices, last_day)
    return warehouse.open(BROWSER_HISTORY).latest_snapshot().drop("date", IS_LATEST)


def user_bitmask_summed_weights(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Build legacy export bitmasks, which sum weights across browsers, and flag miscounted users."""
    return reports.build_summed_weight_bitmasks(
        _build_browser_date_lists(spark, data_dir, day), day
    )


def user_activity_calendar(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Expand the date lists into a dense calendar of the 30 days ending on ``day``."""
    return reports.build_activity_calendar(
        _build_browser_date_lists(spark, data_dir, day), day
    )


def active_days_histogram(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Count users per browser by their number of active days (0 to 30) in the last 30 days."""
    return reports.build_active_days_histogram(
        _build_browser_date_lists(spark, data_dir, day), day
    )


def active_users_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and 30-day active user counts for every day."""
    return reports.rolling_active_users(_build_user_date_lists(spark, data_dir))


def user_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, resurrected, churned and stale users per day."""
    return reports.growth_accounting(_build_user_date_lists(spark, data_dir))


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily retention curve for each user cohort."""
    return reports.cohort_retention(_build_user_date_lists(spark, data_dir))


def user_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's longest and current streak of consecutive active days."""
    return reports.activity_streaks(_build_user_date_lists(spark, data_dir))


def browser_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users shared by each pair of browsers, overall and on the same day."""
    return reports.browser_overlap(_build_browser_date_lists(spark, data_dir))


def user_return_model(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Predict each user's probability of returning in the week after ``day``."""
    return learning.predict_return_probabilities(
        _build_user_date_lists(spark, data_dir), day
    )


def user_activity_segments(
    spark: SparkSession, data_dir: str, day: date = REPORT_DAY
) -> DataFrame:
    """Cluster users into four segments by their activity over the 30 days ending on ``day``."""
    events, devices = _read_events_and_devices(spark, data_dir)
    recent_events = filter_events_through(
        filter_events_after(events, shift_period(day, -ACTIVITY_WINDOW_DAYS)), day
    )
    return learning.cluster_users_by_activity(
        model.build_user_date_lists(recent_events, devices), day
    )


def user_browser_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user, browser and active date, with days since the pair's prior visit."""
    days_since_previous = F.datediff("active_on", "previously_on").alias(
        "days_since_previous"
    )
    visits = BROWSER_DATE_LISTS.visits(_build_browser_date_lists(spark, data_dir))
    return visits.select(*BROWSER_DATE_LISTS.keys, "active_on", days_since_previous)
