"""Streaming job that maintains album lengths from responses that may arrive out of fetch order."""

from pyspark.sql import functions as F

from tallyloom.operators.ranking import get_latest_per_key
from tallyloom.plans.albums.model import album_facts
from tallyloom.plans.albums.responses import (
    ALBUM,
    RECENCY_COLUMNS,
    is_valid_response,
    parse_responses,
)
from tallyloom.sources.scratch import cached
from tallyloom.streaming.runner import MicroBatch, StreamJob, read_stored_candidates
from tallyloom.streaming.tables import LIVE_ALBUM_LENGTHS, LIVE_BAD_RESPONSES


def update_album_lengths(batch: MicroBatch) -> None:
    """Upsert the batch's albums unless a newer response is stored, and quarantine bad responses."""
    with cached(parse_responses(batch.rows, [ALBUM])) as parsed_df:
        batch.append(LIVE_BAD_RESPONSES, parsed_df.filter(~is_valid_response()))
        if table := batch.pending(LIVE_ALBUM_LENGTHS):
            incoming_df = (
                parsed_df.filter(is_valid_response())
                .select(
                    F.col("request_uri").alias("album_uri"),
                    *RECENCY_COLUMNS,
                    f"{ALBUM}.*",
                )
                .select("album_uri", *RECENCY_COLUMNS, *album_facts())
                .withColumn("is_new", F.lit(True))
            )
            stored_df = read_stored_candidates(table, incoming_df, ["album_uri"])
            combined_df = stored_df.unionByName(incoming_df, allowMissingColumns=True)
            latest_df = get_latest_per_key(combined_df, ["album_uri"], RECENCY_COLUMNS)
            table.amend(latest_df.filter("is_new"), progress=batch.number)


ALBUM_LENGTHS_JOB = StreamJob(
    "album_lengths",
    "catalog_responses",
    "response_id",
    LIVE_ALBUM_LENGTHS,
    update_album_lengths,
)
