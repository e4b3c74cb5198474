"""Date lists: the distinct dates on which each key was active, in ascending order."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import concat_arrays, inclusive_range
from tallyloom.functions.bits import (
    TOP_BIT,
    ACTIVITY_WINDOW_DAYS,
    bit_value,
    build_activity_mask,
    truncate_to_mask_width,
)
from tallyloom.operators.constraints import any_null
from tallyloom.operators.merge import full_outer_join_by_key

# Approximate upper limit on the number of dates written by one backfill task.
DATES_PER_TASK = 50_000_000

_BLOCK_DAYS = 64


def pack_dates(events: DataFrame, keys: Sequence[str], time_column: str) -> DataFrame:
    """Aggregate events to one row per key and 64-day ``block``, with active days as ``bits``.

    This bitmap is the cheapest representation of activity to shuffle or join: it is fixed-width,
    aggregates with whole-stage codegen, and is no larger for a key with a billion events. Null keys
    and timestamps are ignored.
    """
    epoch_day = F.unix_date(F.col(time_column).cast("date"))
    offset = F.pmod(epoch_day, F.lit(_BLOCK_DAYS))
    return (
        events.filter(~any_null([*keys, time_column]))
        .groupBy(*keys, F.date_from_unix_date(epoch_day - offset).alias("block"))
        .agg(F.bit_or(bit_value(offset)).alias("bits"))
    )


@dataclass(frozen=True)
class DateListBuilder:
    """Builds, updates and explodes date lists. Daily loads and a backfill give the same result.

    Attributes:
        keys: Columns that identify the entity whose activity is tracked.
        dates: Name of the date list column.
        day: Name of the snapshot date column.
    """

    keys: tuple[str, ...]
    dates: str = "dates"
    day: str = "date"

    def collect(self, packed_df: DataFrame) -> DataFrame:
        """Build one date list per key from :func:`pack_dates` rows at the same or a finer grain."""
        offsets = F.filter(
            F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1)),
            lambda i: F.getbit("bits", i) == 1,
        )
        return (
            packed_df.groupBy(*self.keys, "block")
            .agg(F.bit_or("bits").alias("bits"))
            .withColumn(
                self.dates, F.transform(offsets, lambda i: F.date_add("block", i))
            )
            .groupBy(*self.keys)
            .agg(F.sort_array(F.flatten(F.collect_list(self.dates))).alias(self.dates))
        )

    def last_active(self, date_lists_df: DataFrame) -> Column:
        """Return the latest date in any list, as a scalar subquery reusing the input's shuffle."""
        return date_lists_df.agg(F.max(F.array_max(self.dates))).scalar()

    def step(self, previous_df: DataFrame, active: DataFrame, day: date) -> DataFrame:
        """Build the snapshot for ``day`` from the previous snapshot and that day's active keys."""
        active_keys_df = (
            active.select(*self.keys).filter(~any_null(self.keys)).distinct()
        )
        incoming_df = active_keys_df.withColumn(self.dates, F.array(F.lit(day)))
        merged_dates = concat_arrays(
            F.col("stored")[self.dates], F.col("incoming")[self.dates]
        )
        return full_outer_join_by_key(
            previous_df.select(*incoming_df.columns), incoming_df, self.keys
        ).select(*self.keys, merged_dates.alias(self.dates), F.lit(day).alias(self.day))

    def spread(
        self,
        date_lists_df: DataFrame,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Repartition materialized date lists by the estimated output size of :meth:`backfill`.

        Adaptive query execution would use the input size, but each list is written once per day.
        """
        n_dates, min_date, max_date = date_lists_df.agg(
            F.sum(F.size(self.dates)),
            F.min(F.array_min(self.dates)),
            F.max(F.array_max(self.dates)),
        ).first()
        if not n_dates:
            return date_lists_df
        n_days = ((last or max_date) - (first or min_date)).days + 1
        parallelism = date_lists_df.sparkSession.sparkContext.defaultParallelism
        return date_lists_df.repartition(
            max(n_dates * n_days // DATES_PER_TASK, parallelism), *self.keys
        )

    def backfill(
        self,
        date_lists_df: DataFrame,
        first: date | None = None,
        last: date | None = None,
    ) -> DataFrame:
        """Build the snapshots from ``first`` through ``last``, defaulting to the full range."""
        return (
            self.visits(date_lists_df, last)
            .withColumn(self.dates, F.slice(self.dates, 1, F.col("visit") + 1))
            .select(*self.keys, self.dates, self._days_covered(first).alias(self.day))
        )

    def calendar(self, date_lists_df: DataFrame, first: date, last: date) -> DataFrame:
        """Return one row per key and day in the range, with the latest ``active_on``, if any."""
        padded_dates = F.array_prepend(self.dates, F.lit(None).cast("date"))
        return self.visits(
            date_lists_df.withColumn(self.dates, padded_dates), last
        ).select(*self.keys, self._days_covered(first).alias(self.day), "active_on")

    def visits(self, date_lists_df: DataFrame, last: date | None = None) -> DataFrame:
        """Explode the lists to one row per active date, without a shuffle.

        Adds the array index ``visit``, the date ``active_on``, the previous active date
        ``previously_on``, and ``latest_until``: the last day, capped at ``last_day``, on which
        ``active_on`` is still the key's latest active date.
        """
        next_visit = F.get(self.dates, F.col("visit") + 1)
        return (
            date_lists_df.withColumn(
                "last_day",
                self.last_active(date_lists_df) if last is None else F.lit(last),
            )
            .select("*", F.posexplode_outer(self.dates).alias("visit", "active_on"))
            .withColumns(
                {
                    "previously_on": F.get(self.dates, F.col("visit") - 1),
                    "latest_until": F.least(
                        F.date_sub(next_visit, 1), F.col("last_day")
                    ),
                }
            )
        )

    def mask(
        self,
        as_of: date,
        days: int = ACTIVITY_WINDOW_DAYS,
        top_bit: int = TOP_BIT,
        combine: Literal["or", "sum"] = "or",
    ) -> Column:
        """Aggregate a group's date lists into one 32-bit mask of the ``days`` ending on ``as_of``.

        ``combine="sum"`` adds the masks, so a date present in several lists carries into another
        day's bit. It exists to reproduce masks that were built that way.
        """
        agg_func = {"or": F.bit_or, "sum": F.sum}[combine]
        return truncate_to_mask_width(
            agg_func(build_activity_mask(self.dates, F.lit(as_of), days, top_bit))
        )

    @staticmethod
    def _days_covered(first: date | None) -> Column:
        start = F.greatest(F.col("active_on"), F.lit(first))
        return F.explode(inclusive_range(start, F.col("latest_until")))
