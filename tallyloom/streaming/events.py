"""Streaming job that deduplicates events and lands them in a date-partitioned table."""

from pyspark.sql import functions as F

from tallyloom.plans.events.model import EVENT_DATE, event_date
from tallyloom.streaming.runner import MicroBatch, StreamJob, prefilter_candidates
from tallyloom.streaming.tables import LANDED_EVENTS, UNDATED_EVENTS

# Rows that match on these columns, using null-safe equality, are duplicates.
EVENT_DEDUP_KEY = ("user_id", "device_id", "host", "event_time", "url")


def land_events(batch: MicroBatch) -> None:
    """Append events not seen in earlier batches, and quarantine rows with a null event time.

    Duplicates share an event date, so only the batch's date partitions are read, regardless of age.
    """
    has_event_time = F.col("event_time").isNotNull()
    batch.append(UNDATED_EVENTS, batch.rows.filter(~has_event_time))
    if table := batch.pending(LANDED_EVENTS):
        incoming_df = batch.rows.filter(has_event_time).withColumn(
            EVENT_DATE, event_date()
        )
        stored_df = prefilter_candidates(
            table.read(table.partitions_of(incoming_df)), batch.rows, EVENT_DEDUP_KEY
        )
        deduped_df = incoming_df.groupBy(*EVENT_DEDUP_KEY, EVENT_DATE).agg(
            F.min("received_at").alias("received_at")
        )
        join_condition = [
            deduped_df[name].eqNullSafe(stored_df[name]) for name in EVENT_DEDUP_KEY
        ]
        table.append(
            deduped_df.join(stored_df, join_condition, "left_anti"),
            progress=batch.number,
        )


EVENT_LANDING_JOB = StreamJob(
    "event_landing", "web_events", "received_at", LANDED_EVENTS, land_events
)
