"""Streaming jobs that maintain exact hit and distinct visitor counts per host and day.

Distinct counts are not additive across batches, so each job keeps an append-only table of the
visitors seen per host and day, and each batch counts only new visitors. That table is written
last, so retrying a partially applied batch identifies the same visitors as new.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.events.model import get_date_range, days_late, event_date
from tallyloom.plans.hosts.model import HITS, HOST_MONTHLY_ARRAYS, VISITORS, hits
from tallyloom.sources.scratch import cached
from tallyloom.sources.warehouse import StoredTable
from tallyloom.streaming.runner import MicroBatch, StreamJob, prefilter_candidates
from tallyloom.streaming.tables import (
    HOST_DAY_VISITORS,
    HOST_MONTH_VISITORS,
    LIVE_HOST_DAYS,
    LIVE_HOST_MONTHS,
    TOO_LATE_EVENTS,
)

# Daily counts exclude events received more than this many days after their event date.
ALLOWED_LATENESS_DAYS = 2


def update_host_days(batch: MicroBatch) -> None:
    """Add the batch to the daily counts, and quarantine events that exceed the allowed lateness."""
    is_too_late = days_late() > ALLOWED_LATENESS_DAYS
    batch.append(TOO_LATE_EVENTS, hits(batch.rows).filter(is_too_late))
    if not (seen := batch.pending(HOST_DAY_VISITORS)):
        return
    with _iter_daily_increments(batch, batch.rows.filter(~is_too_late), seen) as (
        increments_df,
        days,
    ):
        if table := batch.pending(LIVE_HOST_DAYS):
            incoming_df = increments_df.withColumn(
                "month_start", F.trunc("date", "month")
            )
            counts_df = (
                table.read(_get_month_starts(days))
                .unionByName(incoming_df.withColumnRenamed(HITS, "hits"))
                .groupBy(*LIVE_HOST_DAYS.key)
                .agg(F.sum("hits").alias("hits"), F.sum(VISITORS).alias(VISITORS))
            )
            table.replace_partitions(
                counts_df, _get_month_starts(days), progress=batch.number
            )


def update_host_months(batch: MicroBatch) -> None:
    """Add the batch to the monthly arrays, including all late events."""
    if not (seen := batch.pending(HOST_MONTH_VISITORS)):
        return
    with _iter_daily_increments(batch, batch.rows, seen) as (increments_df, days):
        if days and (table := batch.pending(LIVE_HOST_MONTHS)):
            # The latest stored month may need padding even if the batch has no hits in it.
            affected_months = _get_month_starts(days + table.partitions()[-1:])
            _, max_stored_date = get_date_range(table.latest_snapshot(), "date")
            arrays_df = HOST_MONTHLY_ARRAYS.add(
                table.read(affected_months),
                increments_df,
                max({*days, max_stored_date} - {None}),
            )
            table.replace_partitions(arrays_df, affected_months, progress=batch.number)


def _get_month_starts(days: list[date]) -> set[date]:
    return {day.replace(day=1) for day in days}


@contextmanager
def _iter_daily_increments(
    batch: MicroBatch, events: DataFrame, seen: StoredTable
) -> Iterator[tuple[DataFrame, list[date]]]:
    """Yield hit and new visitor counts per host and day, along with the affected dates.

    On successful exit, the new visitors are appended to ``seen``.
    """
    hits_df = hits(events).withColumn("date", event_date())
    days = seen.partitions_of(hits_df)
    visit_keys = ["host", "date", "user_id"]
    known_df = prefilter_candidates(seen.read(days), events, ["host", "user_id"])
    known_df = known_df.withColumn("known", F.lit(True))
    is_new = F.col("user_id").isNotNull() & F.col("known").isNull()
    with cached(
        hits_df.groupBy(*visit_keys).count().join(known_df, visit_keys, "left")
    ) as visits_df:
        agg_exprs = F.sum("count").alias(HITS), F.count_if(is_new).alias(VISITORS)
        yield visits_df.groupBy("host", "date").agg(*agg_exprs), days
        seen.append(visits_df.filter(is_new), progress=batch.number)


HOST_DAYS_JOB = StreamJob(
    "host_days", "web_events", "received_at", LIVE_HOST_DAYS, update_host_days
)
HOST_MONTHS_JOB = StreamJob(
    "host_months", "web_events", "received_at", LIVE_HOST_MONTHS, update_host_months
)
