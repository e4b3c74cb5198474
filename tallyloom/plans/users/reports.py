"""User activity reports, all computed from date lists rather than raw events.

Daily reports first aggregate users by a few date columns. Only those aggregates, whose row count
is bounded by the date range, are then exploded into one row per day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_if
from tallyloom.functions.arrays import consecutive_runs, longest_run
from tallyloom.functions.bits import (
    MASK_WIDTH,
    ACTIVITY_WINDOW_DAYS,
    build_activity_mask,
)
from tallyloom.functions.periods import shift_period
from tallyloom.plans.users.model import (
    BROWSER_DATE_LISTS,
    DATE_LIST_COLUMN,
    USER_DATE_LISTS,
    get_bitmask_columns,
)

# Maps each active-user metric to the length of its trailing window, in days.
ACTIVE_USER_WINDOWS = {
    "daily_active": 1,
    "weekly_active": 7,
    "monthly_active": ACTIVITY_WINDOW_DAYS,
}


def build_summed_weight_bitmasks(browser_lists: DataFrame, day: date) -> DataFrame:
    """Build the legacy export bitmasks and flag those that miscount the user's active days.

    Legacy masks sum the day weights across a user's browsers, and the bit for ``day`` falls just
    outside the 32-bit range.
    """
    legacy_mask = BROWSER_DATE_LISTS.mask(day, top_bit=MASK_WIDTH, combine="sum")
    true_active_days = F.bit_count(BROWSER_DATE_LISTS.mask(day))
    return browser_lists.groupBy("user_id").agg(
        *get_bitmask_columns(legacy_mask),
        true_active_days.alias("true_active_days"),
        (F.bit_count(legacy_mask) != true_active_days).alias("miscounted"),
    )


def build_activity_calendar(
    browser_lists: DataFrame, day: date, days: int = ACTIVITY_WINDOW_DAYS
) -> DataFrame:
    """Return one row per user, browser and day in the window, for tools without array support."""
    return BROWSER_DATE_LISTS.calendar(
        browser_lists, shift_period(day, 1 - days), day
    ).select(
        *BROWSER_DATE_LISTS.keys,
        F.col("date").alias("series_date"),
        F.col("active_on").eqNullSafe(F.col("date")).alias("is_active"),
        F.datediff("date", "active_on").alias("days_since_active"),
    )


def build_active_days_histogram(browser_lists: DataFrame, day: date) -> DataFrame:
    """Count users per browser and number of active days (0-30) in the 30 days ending on ``day``."""
    n_days = F.col("n_days")
    active_days = F.col("active_days")
    return (
        browser_lists.withColumn(
            "n_days", F.bit_count(build_activity_mask(DATE_LIST_COLUMN, F.lit(day)))
        )
        .groupBy("browser_type", n_days)
        .count()
        .withColumn(
            "active_days", F.explode(F.sequence(F.lit(0), F.lit(ACTIVITY_WINDOW_DAYS)))
        )
        .groupBy("browser_type", active_days)
        .agg(
            sum_if(n_days == active_days, "count").alias("n_users"),
            (sum_if(n_days >= active_days, "count") / F.sum("count")).alias(
                "share_at_least"
            ),
        )
    )


def _count_users_by_recency(user_lists: DataFrame) -> DataFrame:
    """Count known users per ``date`` by ``idle_days`` and the type of their latest visit.

    The visit type, ``came_as``, is ``new``, ``retained`` (also active the day before that visit)
    or ``resurrected``.
    """
    visit_type = (
        F.when(F.col("previously_on").isNull(), "new")
        .when(F.datediff("active_on", "previously_on") == 1, "retained")
        .otherwise("resurrected")
    )
    return (
        USER_DATE_LISTS.visits(user_lists)
        .groupBy("active_on", "latest_until", visit_type.alias("came_as"))
        .count()
        .withColumn("date", F.explode_outer(F.sequence("active_on", "latest_until")))
        .withColumn("idle_days", F.datediff("date", "active_on"))
    )


def rolling_active_users(user_lists: DataFrame) -> DataFrame:
    """Compute exact daily, weekly and 30-day active user counts for every day.

    A user is active in a window if and only if their latest visit falls within it, which avoids a
    distinct count over overlapping windows.
    """
    active_user_counts = (
        sum_if(F.col("idle_days") < window_days, "count").alias(metric)
        for metric, window_days in ACTIVE_USER_WINDOWS.items()
    )
    return (
        _count_users_by_recency(user_lists)
        .groupBy("date")
        .agg(*active_user_counts)
        .withColumn("stickiness", F.try_divide("daily_active", "monthly_active"))
    )


def growth_accounting(user_lists: DataFrame) -> DataFrame:
    """Count the new, retained, resurrected, churned and stale users for each day."""
    idle_days = F.col("idle_days")
    visit_type = F.col("came_as")
    state = (
        F.when(idle_days > 1, "stale")
        .when(idle_days == 1, "churned")
        .otherwise(visit_type)
    )
    states = ("new", "retained", "resurrected", "churned", "stale")
    state_counts = (
        sum_if(state == name, "count").alias(f"n_{name}") for name in states
    )
    return _count_users_by_recency(user_lists).groupBy("date").agg(*state_counts)


def cohort_retention(user_lists: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of users who share a first active date."""
    cohort_date = F.col("cohort_date")
    day_offset = F.col("day_offset")
    cohort_counts = (
        USER_DATE_LISTS.visits(user_lists)
        .groupBy(
            F.get(DATE_LIST_COLUMN, 0).alias("cohort_date"), "active_on", "last_day"
        )
        .count()
    )
    cohort_window = Window.partitionBy(cohort_date).orderBy("active_on")
    end_date = F.coalesce(
        F.date_sub(F.lead("active_on").over(cohort_window), 1), "last_day"
    )
    start_offset = F.datediff("active_on", cohort_date)
    end_offset = F.datediff("until", cohort_date)
    n_active = F.when(day_offset == start_offset, F.col("count")).otherwise(0)
    return (
        cohort_counts.withColumns(
            {"cohort_size": F.first("count").over(cohort_window), "until": end_date}
        )
        .withColumn("day_offset", F.explode(F.sequence(start_offset, end_offset)))
        .select(cohort_date, day_offset, "cohort_size", n_active.alias("n_active"))
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )


def activity_streaks(user_lists: DataFrame) -> DataFrame:
    """Compute each user's longest and current streaks of consecutive active days.

    A streak is current if it includes the latest active date in the data.
    """
    streaks = F.col("streaks")
    is_ongoing = F.array_max(DATE_LIST_COLUMN) == USER_DATE_LISTS.last_active(
        user_lists
    )
    current_streak = F.when(is_ongoing, F.element_at(streaks, -1)["length"]).otherwise(
        0
    )
    epoch_days = F.transform(DATE_LIST_COLUMN, lambda day: F.unix_date(day))
    return (
        user_lists.withColumn("day_numbers", epoch_days)
        .withColumn("streaks", consecutive_runs(F.col("day_numbers")))
        .select(
            "user_id",
            F.size(DATE_LIST_COLUMN).alias("active_days"),
            F.size(streaks).alias("n_streaks"),
            longest_run(streaks)["length"].alias("longest_streak"),
            F.date_from_unix_date(longest_run(streaks)["start"]).alias("longest_start"),
            current_streak.alias("current_streak"),
        )
    )


def browser_overlap(browser_lists: DataFrame) -> DataFrame:
    """For each browser pair, count the users active on both, at any time and on the same day.

    Users are first grouped by a profile without dates: the browsers they used and, for each, the
    browsers used on the same day. Profiles have low cardinality, so browser pairs are exploded per
    profile rather than per user.
    """
    used_browsers = F.col("used")

    def with_same_day_browsers(browser: Column) -> Column:
        same_day = F.filter(
            used_browsers,
            lambda other: F.arrays_overlap(
                browser[DATE_LIST_COLUMN], other[DATE_LIST_COLUMN]
            ),
        )
        return F.struct(
            browser["browser_type"].alias("browser_a"),
            same_day["browser_type"].alias("same_day"),
        )

    profiles = (
        browser_lists.groupBy("user_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("browser_type", DATE_LIST_COLUMN))
            ).alias("used")
        )
        .groupBy(F.transform(used_browsers, with_same_day_browsers).alias("profile"))
        .count()
    )
    browser_a = F.col("browser_a")
    browser_b = F.col("browser_b")
    pairs = (
        profiles.select(
            "count", F.col("profile.browser_a").alias("browsers"), F.inline("profile")
        )
        .withColumn("browser_b", F.explode("browsers"))
        .filter(browser_a <= browser_b)
        .groupBy(browser_a, browser_b)
        .agg(
            F.sum("count").alias("shared_users"),
            sum_if(F.array_contains("same_day", browser_b), "count").alias(
                "same_day_users"
            ),
        )
    )
    # For a browser paired with itself, shared_users is that browser's total user count.
    audience_size = F.max(F.when(browser_a == browser_b, F.col("shared_users")))
    audience_sum = audience_size.over(
        Window.partitionBy(browser_a)
    ) + audience_size.over(Window.partitionBy(browser_b))
    jaccard_index = F.col("shared_users") / (audience_sum - F.col("shared_users"))
    return pairs.withColumn("overlap", jaccard_index).filter(browser_a < browser_b)
