"""Idempotent jobs that load the yearly actor snapshots and their history."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.periods import period_range
from tallyloom.operators.merge import diff_rows
from tallyloom.plans.actors.model import (
    ACTOR_KEYS,
    HISTORY,
    SNAPSHOTS,
    build_history_as_of,
    filter_valid_credits,
    aggregate_actor_years,
    get_year_range,
)
from tallyloom.plans.actors.tables import ACTOR_HISTORY, ACTORS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse


def backfill_snapshots(
    warehouse: Warehouse,
    credits: DataFrame,
    first_year: int | None = None,
    last_year: int | None = None,
) -> None:
    """Backfill the actor snapshots for a range of years (default: all years) in one job."""
    if first_year is None or last_year is None:
        min_year, max_year = get_year_range(credits)
        first_year = min_year if first_year is None else first_year
        last_year = max_year if last_year is None else last_year
    if years := period_range(first_year, last_year):
        snapshots = SNAPSHOTS.backfill(credits, first_year, last_year)
        warehouse.open(ACTORS).draft(snapshots, years, keys_checked=True).commit()


def load_snapshot(warehouse: Warehouse, credits: DataFrame, year: int) -> None:
    """Load the snapshot for ``year`` using only the previous snapshot and that year's credits."""
    step = partial(SNAPSHOTS.step, facts=credits, period=year)
    warehouse.open(ACTORS).advance(year, step, keys_checked=True)


def backfill_history(
    warehouse: Warehouse, credits: DataFrame, year: int | None = None
) -> None:
    """Backfill the full actor history as of ``year`` (default: the latest year) in one job."""
    if year is None:
        _, year = get_year_range(credits)
    if year is not None:
        history = build_history_as_of(aggregate_actor_years(credits), year)
        warehouse.open(ACTOR_HISTORY).store_snapshot(history, year)


def rebuild_history(warehouse: Warehouse) -> None:
    """Rebuild the actor history as of the latest year using only the stored snapshots.

    The film arrays are not read. Fails on null keys, duplicate keys or missing years.
    """
    snapshot_table = warehouse.open(ACTORS)
    if years := snapshot_table.partitions():
        history = HISTORY.backfill(snapshot_table.read(), "current_year")
        history = HISTORY.enforce_continuity(history, years[-1])
        warehouse.open(ACTOR_HISTORY).store_snapshot(history, years[-1])


def advance_history(
    warehouse: Warehouse, year: int, snapshot: DataFrame | None = None
) -> None:
    """Load the history for ``year`` by applying its snapshot to the previous year's history.

    ``snapshot`` defaults to the stored snapshot for ``year``.
    """
    if snapshot is None:
        snapshot = warehouse.open(ACTORS).snapshot(year)
    step = partial(HISTORY.advance, snapshot=snapshot, period=year)
    warehouse.open(ACTOR_HISTORY).advance(year, step, keys_checked=True)


def restate_history(
    warehouse: Warehouse, credits: DataFrame, year: int, delivered_after: int
) -> DataFrame:
    """Rebuild the stored history as of ``year`` for actors with late-arriving credits.

    A credit is late if its delivery year is after ``delivered_after``. Returns the versions that
    were ``removed`` or ``added``.
    """
    is_late = (F.col("delivery_year") > delivered_after) & (F.col("year") <= year)
    affected_keys = materialize(
        filter_valid_credits(credits).filter(is_late).select(*ACTOR_KEYS).distinct()
    )

    def filter_affected(df: DataFrame) -> DataFrame:
        return df.join(affected_keys, list(ACTOR_KEYS), "left_semi")

    history_table = warehouse.open(ACTOR_HISTORY)
    old = history_table.snapshot(year)
    rebuilt = build_history_as_of(filter_affected(aggregate_actor_years(credits)), year)
    restated = old.join(affected_keys, list(ACTOR_KEYS), "left_anti").unionByName(
        rebuilt
    )
    history_table.store_snapshot(HISTORY.enforce_continuity(restated, year), year)
    new = history_table.snapshot(year)

    version_columns = [*HISTORY.tracked, HISTORY.start, HISTORY.end]
    before, after = (
        filter_affected(df).select(*ACTOR_KEYS, *version_columns) for df in (old, new)
    )
    return diff_rows(before, after).select(*ACTOR_KEYS, "change", *version_columns)


def get_loaded_years(warehouse: Warehouse) -> list[int]:
    """Return the years that have both a snapshot partition and a history partition."""
    snapshot_years = set(warehouse.open(ACTORS).partitions())
    return [
        year
        for year in warehouse.open(ACTOR_HISTORY).partitions()
        if year in snapshot_years
    ]


def run_yearly(
    warehouse: Warehouse,
    credits: DataFrame,
    last_year: int,
    max_loads: int | None = None,
) -> None:
    """Load both actor tables year by year through ``last_year``, resuming from the stored state.

    An empty warehouse starts at the earliest year in ``credits``. The run stops early after
    ``max_loads`` table loads. Years already loaded into a table are skipped, so an interrupted run
    always resumes at the first missing partition.
    """
    for load in islice(_iter_pending_loads(warehouse, credits, last_year), max_loads):
        load()


def _iter_pending_loads(
    warehouse: Warehouse, credits: DataFrame, last_year: int
) -> Iterator[Callable[[], None]]:
    loaded_years = get_loaded_years(warehouse)
    snapshot_years = set(warehouse.open(ACTORS).partitions())
    for year in period_range(
        loaded_years[-1] + 1 if loaded_years else get_year_range(credits)[0], last_year
    ):
        if year not in snapshot_years:
            yield partial(load_snapshot, warehouse, credits, year)
        yield partial(advance_history, warehouse, year)


def stored_years_report(warehouse: Warehouse, first_year: int) -> DataFrame:
    """Summarize both stored tables per actor and fully loaded year, starting at ``first_year``."""
    years = [year for year in get_loaded_years(warehouse) if year >= first_year]
    join_keys = [*ACTOR_KEYS, "current_year"]
    snapshots = warehouse.open(ACTORS).read(years)
    version_stats = (
        warehouse.open(ACTOR_HISTORY)
        .read(years)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("n_versions"),
            F.max(HISTORY.start).alias("version_start_year"),
        )
    )
    n_films = F.size("films.votes").cast("bigint").alias("n_films")
    return snapshots.select(*join_keys, *HISTORY.tracked, n_films).join(
        version_stats, join_keys
    )
