"""Streaming job that maintains the list of active dates for each user and browser."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.operators.merge import ACTION_COLUMN, upsert
from tallyloom.plans.users.model import (
    BROWSER_DATE_LISTS,
    DATE_LIST_COLUMN,
    build_browser_date_lists,
)
from tallyloom.sources.scratch import cached
from tallyloom.streaming.runner import MicroBatch, StreamJob, read_stored_candidates
from tallyloom.streaming.tables import LIVE_DATE_LISTS

DATE_LIST_JOB_NAME = "user_date_lists"


def update_date_lists(batch: MicroBatch, devices: DataFrame) -> None:
    """Merge the batch's active dates into the stored lists, re-sorting to handle late arrivals."""
    if not (table := batch.pending(LIVE_DATE_LISTS)):
        return
    with cached(build_browser_date_lists(batch.rows, devices)) as incoming_df:
        stored_df = read_stored_candidates(
            table, incoming_df, BROWSER_DATE_LISTS.keys
        ).drop("last_active")
        merged_df = upsert(
            stored_df,
            incoming_df,
            BROWSER_DATE_LISTS.keys,
            append=[DATE_LIST_COLUMN],
            distinct=True,
        )
        date_lists_df = merged_df.withColumns(
            {
                DATE_LIST_COLUMN: F.sort_array(DATE_LIST_COLUMN),
                "last_active": F.array_max(DATE_LIST_COLUMN),
            }
        )
        table.amend(
            date_lists_df.filter(F.col(ACTION_COLUMN) != "kept"), progress=batch.number
        )


def build_date_list_job(devices: DataFrame) -> StreamJob:
    """Build the date list job with ``devices`` as its static lookup table."""
    batch_handler = partial(update_date_lists, devices=devices)
    return StreamJob(
        DATE_LIST_JOB_NAME, "web_events", "received_at", LIVE_DATE_LISTS, batch_handler
    )
