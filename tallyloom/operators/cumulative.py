"""Cumulative dimensions: all items to date, a label and an activity flag per key and period."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import collect_ordered, concat_arrays, inclusive_range
from tallyloom.functions.labels import ScoreBuckets
from tallyloom.functions.periods import Period
from tallyloom.operators.constraints import any_null
from tallyloom.operators.merge import full_outer_join_by_key

# Number of snapshots per key that a single backfill task builds.
PERIODS_PER_TASK = 6


@dataclass(frozen=True)
class CumulativeDimension:
    """Accumulates facts into snapshots. Incremental loads and a backfill give the same result.

    A key has a row in every period from its first fact onward. Its label is derived from the mean
    score of that period alone and is forward-filled over periods without a score. Facts with a
    null key or period are ignored.

    Attributes:
        keys: Columns that identify an entity.
        fact_period: The year or date column of the facts.
        item_fields: Mapping from each item field to its source fact column.
        item_order: Fact columns that order the items within a period.
        score: The fact column whose mean determines the label.
        bands: Buckets that map the mean score to a label.
        period, items, label, active: Names of the remaining snapshot columns.
    """

    keys: tuple[str, ...]
    fact_period: str
    item_fields: Mapping[str, str]
    item_order: tuple[str, ...]
    score: str
    bands: ScoreBuckets
    period: str = "period"
    items: str = "items"
    label: str = "label"
    active: str = "is_active"

    def increments(self, facts: DataFrame) -> DataFrame:
        """Aggregate facts per key and period into ordered items and a nullable label."""
        item = F.struct(
            *(F.col(source).alias(name) for name, source in self.item_fields.items())
        )
        return (
            facts.filter(~any_null([*self.keys, self.fact_period]))
            .groupBy(*self.keys, self.fact_period)
            .agg(
                collect_ordered(item, self.item_order).alias(self.items),
                self.bands.label(F.avg(self.score)).alias(self.label),
            )
        )

    def step(
        self, previous_df: DataFrame, facts: DataFrame, period: Period
    ) -> DataFrame:
        """Build the snapshot for ``period`` from the previous snapshot and that period's facts."""
        incoming_df = self.increments(facts.filter(F.col(self.fact_period) == period))
        stored_df = previous_df.select(*self.keys, self.items, self.label)
        stored = F.col("stored")
        incoming = F.col("incoming")
        return full_outer_join_by_key(stored_df, incoming_df, self.keys).select(
            *self.keys,
            F.lit(period).alias(self.period),
            concat_arrays(stored[self.items], incoming[self.items]).alias(self.items),
            F.coalesce(incoming[self.label], stored[self.label]).alias(self.label),
            incoming.isNotNull().alias(self.active),
        )

    def backfill(
        self, facts: DataFrame, first: Period | None = None, last: Period | None = None
    ) -> DataFrame:
        """Build the snapshots from ``first`` through ``last``, defaulting to the facts' full range.

        Snapshots repeat their items, so they are far larger than the facts. They are exploded only
        after the final shuffle, and only for the requested periods. That shuffle partitions by key
        and period range, so a hot key is spread over several tasks and no task writes more than a
        few times what it reads. This lets adaptive query execution size the tasks.
        """
        if last is not None:
            facts = facts.filter(F.col(self.fact_period) <= last)
        entry = F.struct(self.fact_period, self.label, self.items)
        valid_df = facts.filter(~any_null(self.keys))
        end = (
            valid_df.agg(F.max(self.fact_period)).scalar()
            if last is None
            else F.lit(last)
        )
        # Ranges are numbered backwards from the end. Copy each increment to its own and later ones.
        periods_to_end = (
            F.col("_end") - F.greatest(self.fact_period, F.lit(first))
        ).cast("int")
        range_ids = inclusive_range(
            F.lit(0), F.floor(periods_to_end / PERIODS_PER_TASK).cast("int")
        )
        timelines_df = (
            self.increments(facts)
            .withColumn("_end", end)
            .withColumn("_range", F.explode(range_ids))
            .withColumn("_end", F.col("_end") - F.col("_range") * PERIODS_PER_TASK)
            .repartition(*self.keys, "_end")
            .groupBy(*self.keys, "_end")
            .agg(F.sort_array(F.collect_list(entry)).alias("_timeline"))
        )
        first_fact_period = F.get("_timeline", 0)[self.fact_period]
        start = F.greatest(
            first_fact_period, F.lit(first), F.col("_end") - (PERIODS_PER_TASK - 1)
        )
        period = F.col(self.period)
        entries_to_date = F.col("_so_far")
        return (
            timelines_df.withColumn(
                self.period, F.explode(inclusive_range(start, F.col("_end")))
            )
            .withColumn(
                "_so_far",
                F.filter("_timeline", lambda e: e[self.fact_period] <= period),
            )
            .select(
                *self.keys,
                period,
                F.flatten(entries_to_date[self.items]).alias(self.items),
                F.try_element_at(
                    F.array_compact(entries_to_date[self.label]), F.lit(-1)
                ).alias(self.label),
                F.array_contains(entries_to_date[self.fact_period], period).alias(
                    self.active
                ),
            )
        )
