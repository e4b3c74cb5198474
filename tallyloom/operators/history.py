"""Type 2 slowly changing dimensions: one row per key and run of periods with equal attributes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyloom.functions.periods import Period
from tallyloom.operators.constraints import any_null, fail_on_violation

VERSION_NUMBER = "streak_identifier"
# Flags the latest version of each key, which is the only one that a later period can change.
IS_LATEST = "is_latest"


@dataclass(frozen=True)
class Scd2History:
    """Builds SCD2 versions from snapshots. Incremental loads and a backfill give the same result.

    Comparisons are null-safe, reverting to an earlier state starts a new version, and a key's
    absence from a period does not close its version. A key has at most one row per period, so its
    window partition is bounded by the number of periods regardless of fact volume.

    Attributes:
        keys: Columns that identify an entity.
        tracked: Columns whose change starts a new version.
        start, end: Names of the columns holding a version's inclusive bounds.
        observed: Optional name of a column that counts the periods a version was observed in.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    start: str = "start"
    end: str = "end"
    observed: str | None = None

    def backfill(self, snapshots_df: DataFrame, period_column: str) -> DataFrame:
        """Build all versions from snapshots that are unique on the keys and ``period_column``."""
        return self.collapse(self._as_spans(snapshots_df, F.col(period_column)))

    def advance(
        self, history_df: DataFrame, snapshot: DataFrame, period: Period
    ) -> DataFrame:
        """Merge the snapshot for ``period`` into a history that ends before it.

        Closed versions and those of absent keys are kept as is, an unchanged key's latest version
        is extended, and a changed or new key gets a new version. Only the snapshot and the latest
        versions are shuffled, once. A version with a null ``is_latest`` flag may be the latest.
        """
        spans_df = self._as_spans(snapshot, F.lit(period))
        stored_df = history_df.select(*spans_df.columns, VERSION_NUMBER, IS_LATEST)
        is_closed = F.col(IS_LATEST).eqNullSafe(False)
        is_already_loaded = F.col(self.end) >= F.lit(period)
        latest_df = fail_on_violation(
            stored_df.filter(~is_closed),
            is_already_loaded,
            "period already stored for",
            self.keys,
        )
        merged_df = self.collapse(
            latest_df.unionByName(spans_df, allowMissingColumns=True)
        )
        return merged_df.unionByName(stored_df.filter(is_closed))

    def collapse(self, spans_df: DataFrame) -> DataFrame:
        """Merge each key's consecutive spans with equal tracked values into versions."""
        span_aggs = {self.start: F.min(self.start), self.end: F.max(self.end)}
        if self.observed:
            span_aggs[self.observed] = F.sum(self.observed).cast("int")
        all_aggs = {**span_aggs, IS_LATEST: F.bool_or(IS_LATEST)}
        return (
            self.number_versions(
                spans_df.withColumn(IS_LATEST, self._next_start.isNull())
            )
            .groupBy(*self.keys, VERSION_NUMBER, *self.tracked)
            .agg(*(expr.alias(name) for name, expr in all_aggs.items()))
            .select(*self.keys, *self.tracked, *span_aggs, VERSION_NUMBER, IS_LATEST)
        )

    def number_versions(self, spans_df: DataFrame) -> DataFrame:
        """Assign a version number to each span, failing on null keys and overlapping spans.

        Numbering starts at 1, or at the existing version number of the key's first span.
        """
        tracked_values = F.struct(*self.tracked)
        flagged_df = spans_df.withColumns(
            {
                "_changed": ~tracked_values.eqNullSafe(
                    F.lag(tracked_values).over(self._in_order)
                ),
                "_overlaps": F.lag(self.end).over(self._in_order) >= F.col(self.start),
            }
        )
        primary_key = [*self.keys, self.start]
        is_invalid = any_null(primary_key) | F.col("_overlaps")
        version_number = F.sum(F.col("_changed").cast("int")).over(self._in_order)
        if VERSION_NUMBER in spans_df.columns:
            version_number += F.coalesce(
                F.first(VERSION_NUMBER).over(self._in_order) - 1, F.lit(0)
            )
        validated_df = fail_on_violation(
            flagged_df, is_invalid, "null or repeated key", primary_key
        )
        return validated_df.withColumn(VERSION_NUMBER, version_number).drop(
            "_changed", "_overlaps"
        )

    def enforce_continuity(self, history_df: DataFrame, as_of: Period) -> DataFrame:
        """Fail unless each key's versions have no gaps or overlaps and end at ``as_of``."""
        expected_end = F.coalesce(self._next_start - 1, F.lit(as_of))
        is_invalid = (F.col(self.end) != F.col("_due_end")) | (
            F.col(self.start) > F.col(self.end)
        )
        return fail_on_violation(
            history_df.withColumn("_due_end", expected_end),
            is_invalid,
            "versions overlap or leave a gap after",
            [*self.keys, self.start],
        ).drop("_due_end")

    @property
    def _in_order(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(self.start)

    @property
    def _next_start(self) -> Column:
        return F.lead(self.start).over(self._in_order)

    def _as_spans(self, snapshots_df: DataFrame, period: Column) -> DataFrame:
        observed_columns = [F.lit(1).alias(self.observed)] if self.observed else []
        return snapshots_df.select(
            *self.keys,
            *self.tracked,
            period.alias(self.start),
            period.alias(self.end),
            *observed_columns
        )
