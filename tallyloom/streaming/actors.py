"""Streaming job that maintains the actor history from film credits arriving out of year order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.plans.actors.model import (
    ACTOR_KEYS,
    YEARLY_SUM_COLUMNS,
    build_history_as_of,
    aggregate_actor_years,
    get_year_range,
)
from tallyloom.sources.scratch import cached
from tallyloom.streaming.runner import MicroBatch, StreamJob, read_stored_candidates
from tallyloom.streaming.tables import LIVE_ACTOR_HISTORY, LIVE_WORKING_YEARS


def update_actor_history(batch: MicroBatch) -> None:
    """Add the batch to each actor's yearly totals and rebuild their history from those totals.

    A late credit can split or merge past versions, so versions are replaced rather than patched.
    Only actors in the batch are rewritten, unless it advances the current year for all actors.
    """
    if not (history_table := batch.pending(LIVE_ACTOR_HISTORY)):
        return
    with cached(aggregate_actor_years(batch.rows)) as incoming_df:

        def read_matching_years(*join_keys: str) -> DataFrame:
            stored_df = read_stored_candidates(
                batch.warehouse.open(LIVE_WORKING_YEARS), incoming_df, join_keys
            )
            return stored_df.join(incoming_df, list(join_keys), "left_semi")

        if years_table := batch.pending(LIVE_WORKING_YEARS):
            totals_df = (
                read_matching_years(*ACTOR_KEYS, "year")
                .unionByName(incoming_df)
                .groupBy(*ACTOR_KEYS, "year")
                .agg(*(F.sum(name).alias(name) for name in YEARLY_SUM_COLUMNS))
            )
            years_table.amend(totals_df, progress=batch.number)

        # A new year overwrites the whole table, so all stored rows have the same current_year.
        stored_years = {
            row[0]
            for row in history_table.read_unresolved().select("current_year").take(1)
        }
        year = max(
            {*stored_years, get_year_range(incoming_df)[1]} - {None}, default=None
        )
        if year in stored_years:
            history_table.amend(
                build_history_as_of(read_matching_years(*ACTOR_KEYS), year),
                progress=batch.number,
            )
        else:
            all_actors_df = batch.warehouse.open(LIVE_WORKING_YEARS).read()
            history_table.overwrite(
                build_history_as_of(all_actors_df, year), progress=batch.number
            )


ACTOR_HISTORY_JOB = StreamJob(
    "actor_history",
    "actor_films",
    "delivery_year",
    LIVE_ACTOR_HISTORY,
    update_actor_history,
)
