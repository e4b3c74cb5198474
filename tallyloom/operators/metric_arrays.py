"""Daily counts stored as arrays indexed by day.

Both layouts are built from *daily* rows: the keys, ``date`` and one count column per metric. Events
are pre-aggregated to that grain, so even a hot key has few rows when the arrays are built.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import resize_array
from tallyloom.operators.constraints import any_null, fail_on_violation
from tallyloom.operators.merge import full_outer_join_by_key


def aggregate_daily_metrics(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Aggregate events per key and ``date``. Events with a null key or timestamp are ignored."""
    return (
        events.filter(~any_null([*keys, time_column]))
        .groupBy(*keys, F.col(time_column).cast("date").alias("date"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )


@dataclass(frozen=True)
class MetricArrays:
    """One array per key and metric, where element ``i`` is the count ``i`` days after the anchor.

    The anchor is either the key's first active day or a date shared by all keys. With a shared
    anchor, earlier days are ignored and keys that start later are left-padded. Inactive days are 0.
    Incremental daily loads produce the same result as a backfill.

    Attributes:
        keys: Columns that identify the measured entity.
        anchor, name, values: Names of the anchor date, metric name and array columns.
    """

    keys: tuple[str, ...]
    anchor: str = "anchor"
    name: str = "metric_name"
    values: str = "metric_array"

    def backfill(
        self, daily: DataFrame, last_day: date | None = None, anchor: date | None = None
    ) -> DataFrame:
        """Build the arrays through ``last_day``, which defaults to the latest date of any key."""
        metrics = self._metrics(daily)
        if anchor is not None:
            daily = daily.filter(F.col("date") >= anchor)
        start = F.col(self.anchor)
        length = F.datediff("_last_day", start) + 1
        arrays = {
            name: resize_array(_to_dense_array(name, start, F.lit(0)), length)
            for name in metrics
        }
        return (
            _collect_daily_rows(daily, self.keys, metrics, last_day)
            .withColumn(
                self.anchor, F.coalesce(F.lit(anchor), F.get("_days", 0)["date"])
            )
            .select(*self.keys, self.anchor, self._row_per_metric(arrays))
        )

    def step(
        self,
        previous: DataFrame,
        daily: DataFrame,
        day: date,
        anchor: date | None = None,
    ) -> DataFrame:
        """Upsert ``day``, extending the arrays of existing keys and inserting rows for new keys.

        The count is written at the day's index, so reloading the latest day is idempotent. Rows for
        metrics missing from ``daily`` are unchanged.
        """
        metrics = self._metrics(daily)
        day_counts = daily.filter(
            (F.col("date") == day) & (F.col("date") >= (anchor or day))
        ).select(
            *self.keys, self._row_per_metric({name: F.col(name) for name in metrics})
        )
        stored = F.col("stored")
        incoming = F.col("incoming")
        start = F.coalesce(stored[self.anchor], F.lit(anchor or day))
        prior_values = resize_array(stored[self.values], F.datediff(F.lit(day), start))
        extended = F.array_append(
            prior_values, F.coalesce(incoming[self.values], F.lit(0))
        )
        values = F.when(F.col(self.name).isin(metrics), extended).otherwise(
            stored[self.values]
        )
        return full_outer_join_by_key(
            previous, day_counts, [*self.keys, self.name]
        ).select(
            *self.keys, start.alias(self.anchor), self.name, values.alias(self.values)
        )

    def unfold(self, arrays: DataFrame, value_column: str = "value") -> DataFrame:
        """Explode to one row per element, with its ``date`` and ``age`` (days since the anchor)."""
        return arrays.select(
            *self.keys,
            self.name,
            self.anchor,
            F.posexplode(self.values).alias("age", value_column),
        ).select(
            *self.keys,
            self.name,
            F.date_add(self.anchor, "age").alias("date"),
            "age",
            value_column,
        )

    def _metrics(self, daily: DataFrame) -> list[str]:
        return [name for name in daily.columns if name not in (*self.keys, "date")]

    def _row_per_metric(self, values: Mapping[str, Column]) -> Column:
        structs = (
            F.struct(F.lit(name).alias(self.name), value.alias(self.values))
            for name, value in values.items()
        )
        return F.inline(F.array(*structs))


@dataclass(frozen=True)
class MonthlyArrays:
    """One row per ``month_start`` and key, with parallel arrays whose first element is day 1.

    The arrays end on ``date``, the last loaded day of that month. Inactive days are 0. Incremental
    daily loads produce the same result as a backfill.

    Attributes:
        keys: Columns that identify the measured entity.
        arrays: Mapping from each daily metric column to its array column.
    """

    keys: tuple[str, ...]
    arrays: Mapping[str, str]

    @property
    def row_key(self) -> tuple[str, ...]:
        """The columns that uniquely identify a row."""
        return ("month_start", *self.keys)

    def backfill(self, daily: DataFrame, last_day: date | None = None) -> DataFrame:
        """Build all months through ``last_day``, which defaults to the latest date of any key."""
        start = F.col("month_start")
        counts = {
            array: _to_dense_array(name, start, F.lit(0))
            for name, array in self.arrays.items()
        }
        return self._rows(self._gather(daily, last_day), counts, F.col("_last_day"))

    def step(self, previous: DataFrame, daily: DataFrame, day: date) -> DataFrame:
        """Upsert ``day``. Earlier months are unchanged; reloading the latest day is idempotent."""
        return self.overlay(previous, daily.filter(F.col("date") == day), day)

    def overlay(self, stored: DataFrame, daily: DataFrame, last_day: date) -> DataFrame:
        """Overwrite only the days present in ``daily`` and extend the arrays to ``last_day``."""
        return self._merge(
            stored, daily, last_day, lambda old, new: F.coalesce(new, old, F.lit(0))
        )

    def add(self, stored: DataFrame, daily: DataFrame, last_day: date) -> DataFrame:
        """Like :meth:`overlay`, but add the counts in ``daily`` to the stored counts."""
        return self._merge(
            stored,
            daily,
            last_day,
            lambda old, new: F.coalesce(old + new, old, new, F.lit(0)),
        )

    def unfold(self, monthly: DataFrame) -> DataFrame:
        """Explode the monthly arrays into daily rows, including inactive days."""
        days = F.posexplode_outer(F.arrays_zip(*self.arrays.values())).alias(
            "_age", "_counts"
        )
        return monthly.select(*self.row_key, days).select(
            *self.row_key,
            F.date_add("month_start", "_age").alias("date"),
            *(
                F.col("_counts")[array].alias(name)
                for name, array in self.arrays.items()
            ),
        )

    def _gather(self, daily: DataFrame, last_day: date | None) -> DataFrame:
        with_month = daily.withColumn("month_start", F.trunc("date", "month"))
        return _collect_daily_rows(with_month, self.row_key, self.arrays, last_day)

    def _merge(
        self,
        stored: DataFrame,
        daily: DataFrame,
        last_day: date,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        start = F.col("month_start")
        null_fill = F.lit(None)
        updates = self._gather(daily, last_day).select(
            *self.row_key,
            *(
                _to_dense_array(name, start, null_fill).alias(array)
                for name, array in self.arrays.items()
            ),
        )
        counts = {
            array: F.zip_with(
                F.coalesce(F.col("stored")[array], F.array()),
                F.coalesce(F.col("incoming")[array], F.array()),
                combine,
            )
            for array in self.arrays.values()
        }
        joined = fail_on_violation(
            full_outer_join_by_key(stored, updates, self.row_key),
            F.col("stored.date") > last_day,
            f"ending on {last_day} would cut the stored days of",
            self.row_key,
        )
        return self._rows(joined, counts, F.lit(last_day))

    def _rows(
        self, df: DataFrame, counts: Mapping[str, Column], last_day: Column
    ) -> DataFrame:
        end_date = F.least(F.last_day("month_start"), last_day)
        return df.select(
            *self.row_key,
            *(
                resize_array(value, F.dayofmonth(end_date)).alias(array)
                for array, value in counts.items()
            ),
            end_date.alias("date"),
        )


def _collect_daily_rows(
    daily: DataFrame, keys: Sequence[str], metrics: Iterable[str], last_day: date | None
) -> DataFrame:
    """Collect each key's sorted daily rows as ``_days`` and add the end date ``_last_day``."""
    if last_day is not None:
        daily = daily.filter(F.col("date") <= last_day)
    days = F.sort_array(F.collect_list(F.struct("date", *metrics)))
    grouped = daily.groupBy(*keys).agg(days.alias("_days"))
    if last_day is not None:
        return grouped.withColumn("_last_day", F.lit(last_day))
    return grouped.withColumn(
        "_last_day", grouped.agg(F.max(F.array_max("_days.date"))).scalar()
    )


def _to_dense_array(metric: str, start: Column, fill_value: Column) -> Column:
    """Build a metric's dense array from ``_days``, from ``start`` with ``fill_value`` in gaps."""

    def pad_preceding_gap(day: Column, i: Column) -> Column:
        gap_start = F.coalesce(F.date_add(F.get("_days", i - 1)["date"], 1), start)
        padding = F.array_repeat(fill_value, F.datediff(day["date"], gap_start))
        return F.concat(padding, F.array(day[metric]))

    return F.flatten(F.transform("_days", pad_preceding_gap))
