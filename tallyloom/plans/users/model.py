"""Data model for user activity by date and browser.

An event marks its user as active on the date of its ``event_time`` for every browser known for
its device. Events without a user, a timestamp or a known browser are excluded.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.bits import (
    ACTIVITY_WINDOW_DAYS,
    bit_string,
    filter_mask_by_age,
    advance_mask,
)
from tallyloom.operators.datelists import DateListBuilder, pack_dates
from tallyloom.operators.history import Scd2History
from tallyloom.operators.merge import full_outer_join_by_key
from tallyloom.operators.metric_arrays import aggregate_daily_metrics

DATE_LIST_COLUMN = "device_activity_datelist"
BROWSER_DATE_LISTS = DateListBuilder(
    keys=("user_id", "browser_type"), dates=DATE_LIST_COLUMN
)
USER_DATE_LISTS = DateListBuilder(keys=("user_id",), dates=DATE_LIST_COLUMN)

MAIN_BROWSER_HISTORY = Scd2History(
    keys=("user_id",),
    tracked=("browser_type",),
    start="start_date",
    end="end_date",
    observed="active_days",
)

# Maps each flag to the inclusive (min, max) range of days ago in which activity sets it.
ACTIVITY_FLAGS = {
    "active_today": (0, 0),
    "active_this_week": (0, 6),
    "active_previous_week": (7, 13),
    "active_this_month": (0, ACTIVITY_WINDOW_DAYS - 1),
}


def join_browsers(device_activity: DataFrame, devices: DataFrame) -> DataFrame:
    """Join user-device rows to each browser of the device and cast ``user_id`` to string.

    Callers pre-aggregate the events, so a crawler contributes only a few rows. Adaptive query
    execution handles the skew from devices with very many users.
    """
    browsers = devices.filter(F.col("browser_type").isNotNull()).select(
        "device_id", "browser_type"
    )
    joined = device_activity.join(browsers.distinct(), "device_id")
    return joined.withColumn("user_id", F.col("user_id").cast("string"))


def aggregate_activity(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Aggregate events into packed active dates per user, device and browser."""
    return join_browsers(
        pack_dates(events, ["user_id", "device_id"], "event_time"), devices
    )


def build_browser_date_lists(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Build one date list per user and browser."""
    return BROWSER_DATE_LISTS.collect(aggregate_activity(events, devices))


def build_user_date_lists(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Build one date list per user across all browsers."""
    return USER_DATE_LISTS.collect(aggregate_activity(events, devices))


def get_daily_main_browsers(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the browser with the most events per user and active date, breaking ties by name."""
    device_counts = aggregate_daily_metrics(
        events, ["user_id", "device_id"], "event_time", {"n": F.count("*")}
    )
    return (
        join_browsers(device_counts, devices)
        .groupBy("user_id", "date", "browser_type")
        .agg(F.sum("n").alias("n"))
        # Each user now has at most one row per day and browser; the history needs them co-located.
        .repartition("user_id")
        .groupBy("user_id", "date")
        .agg(
            F.min(F.struct(-F.col("n"), "browser_type"))["browser_type"].alias(
                "browser_type"
            )
        )
    )


def get_bitmask_columns(mask: Column) -> list[Column]:
    """Return columns for a bitmask's integer value, binary string and active-day count."""
    return [
        mask.alias("datelist_int"),
        bit_string(mask).alias("datelist_bits"),
        F.bit_count(mask).alias("dim_is_monthly_active"),
    ]


def build_activity_bitmasks(date_lists: DataFrame, day: date) -> DataFrame:
    """Build each user's bitmask for the 30 days ending on ``day``, including inactive users."""
    return date_lists.groupBy("user_id").agg(
        *get_bitmask_columns(BROWSER_DATE_LISTS.mask(day))
    )


def roll_bitmasks_forward(masks: DataFrame, active: DataFrame) -> DataFrame:
    """Shift the bitmasks by one day and set the new day's bit for the users in ``active``."""
    active_users = active.select("user_id").distinct().withColumn("active", F.lit(True))
    next_mask = advance_mask(
        F.col("stored.datelist_int"), F.col("incoming").isNotNull()
    )
    return full_outer_join_by_key(
        masks.select("user_id", "datelist_int"), active_users, ["user_id"]
    ).select("user_id", next_mask.alias("datelist_int"))


def with_activity_flags(masks: DataFrame) -> DataFrame:
    """Add daily, weekly and monthly activity flags derived from the bitmask."""
    mask = F.col("datelist_int")
    flags = {
        name: filter_mask_by_age(mask, *age_range) != 0
        for name, age_range in ACTIVITY_FLAGS.items()
    }
    return masks.withColumns(flags)
