"""Entry points that run the actor jobs and reports end to end on the raw tables in ``data_dir``.

Jobs write to a scratch warehouse, and their results are read back from the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.history import IS_LATEST, VERSION_NUMBER
from tallyloom.plans.actors import loads, model, reports
from tallyloom.plans.actors.deliveries import merge_deliveries
from tallyloom.plans.actors.forecast import forecast_ratings
from tallyloom.plans.actors.model import ACTOR_KEYS, HISTORY, SNAPSHOTS
from tallyloom.plans.actors.tables import ACTOR_HISTORY, ACTORS, FILM_CREDITS
from tallyloom.plans.stored_reports import stored_report
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Warehouse


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "actor_films")


def _read_actor_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.aggregate_actor_years(_read_credits(spark, data_dir))


def actors_yearly_load(
    spark: SparkSession, data_dir: str, year: int = 1978
) -> DataFrame:
    """Merge one year of credits into the previous year's stored snapshot."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    loads.backfill_snapshots(warehouse, credits, year - 1, year - 1)
    loads.load_snapshot(warehouse, credits, year)
    return warehouse.open(ACTORS).snapshot(year)


def actors_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all yearly actor snapshots in one job."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_snapshots(warehouse, _read_credits(spark, data_dir))
    return warehouse.open(ACTORS).read()


def actor_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the class and activity history as of the latest year, returned sorted by actor."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_history(warehouse, _read_credits(spark, data_dir))
    return (
        warehouse.open(ACTOR_HISTORY)
        .read()
        .drop(IS_LATEST)
        .orderBy(*ACTOR_KEYS, HISTORY.start)
    )


def actor_history_incremental(
    spark: SparkSession, data_dir: str, year: int = 1971
) -> DataFrame:
    """Apply one year's stored snapshot to the previous year's stored history."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    loads.backfill_history(warehouse, credits, year - 1)
    loads.backfill_snapshots(warehouse, credits, year, year)
    loads.advance_history(warehouse, year)
    return warehouse.open(ACTOR_HISTORY).snapshot(year).drop(VERSION_NUMBER, IS_LATEST)


def actor_tables_resumable_run(
    spark: SparkSession, data_dir: str, year: int = 1977
) -> DataFrame:
    """Load the three years after ``year``, stopping and resuming midway through the second."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    loads.backfill_snapshots(warehouse, credits, year, year)
    loads.backfill_history(warehouse, credits, year)
    # Load both tables for the first year, but only the snapshot for the second.
    loads.run_yearly(warehouse, credits, year + 3, max_loads=3)
    loads.run_yearly(warehouse, credits, year + 3)
    return loads.stored_years_report(warehouse, year + 1)


def actor_history_restatement(
    spark: SparkSession, data_dir: str, year: int = 1980
) -> DataFrame:
    """Restate the history for ``year`` with late-arriving credits and return changed versions."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    loads.backfill_history(
        warehouse, credits.filter(F.col("delivery_year") <= year), year
    )
    return loads.restate_history(warehouse, credits, year, delivered_after=year)


def actor_warehouse_tenure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report actor tenure in each class, using a history rebuilt from stored snapshots only."""
    warehouse = Warehouse.scratch(spark)
    loads.backfill_snapshots(warehouse, _read_credits(spark, data_dir))
    loads.rebuild_history(warehouse)
    return stored_report(warehouse, "actor_class_tenures")


def film_credits_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest delivery into the credits table built from all earlier deliveries."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    latest_delivery = credits.agg(F.max("delivery_year")).first()[0]
    if latest_delivery is not None:
        merge_deliveries(warehouse, credits, latest_delivery - 1)
        merge_deliveries(warehouse, credits, latest_delivery)
    return warehouse.open(FILM_CREDITS).read()


def actor_snapshot_changes(
    spark: SparkSession, data_dir: str, year: int = 1978
) -> DataFrame:
    """Return the change feed between the snapshots for ``year`` and the previous year."""
    return reports.get_snapshot_changes(_read_actor_years(spark, data_dir), year)


def actor_class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and active actors per quality class and year."""
    _, latest_year = model.get_year_range(_read_credits(spark, data_dir))
    return reports.count_actors_by_class(
        _read_actor_years(spark, data_dir), latest_year
    )


def actor_class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count year-over-year quality class transitions of active actors."""
    return reports.count_class_transitions(_read_actor_years(spark, data_dir))


def film_cast_prior_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each film's cast by their quality class in the year before its release."""
    return reports.count_cast_by_prior_class(_read_credits(spark, data_dir))


def actor_career_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's streaks of consecutive active years, gaps and comebacks."""
    return reports.summarize_career_streaks(_read_actor_years(spark, data_dir))


def actor_filmography_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's career from the film arrays of the latest snapshot."""
    warehouse = Warehouse.scratch(spark)
    credits = _read_credits(spark, data_dir)
    _, latest_year = model.get_year_range(credits)
    loads.backfill_snapshots(warehouse, credits, latest_year, latest_year)
    return stored_report(warehouse, "actor_filmography_summary")


def top_actors_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated actors per year."""
    return reports.get_top_actors(_read_actor_years(spark, data_dir))


def actor_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names with multiple ids and ids with multiple names, which merge or split histories."""
    return reports.find_identity_conflicts(_read_credits(spark, data_dir))


def actor_costar_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank in the co-star graph."""
    return reports.compute_costar_pagerank(_read_credits(spark, data_dir))


def actor_rating_forecast(
    spark: SparkSession, data_dir: str, year: int = 1978
) -> DataFrame:
    """Return each actor's predicted mean rating for ``year``, with the last and actual ratings."""
    return forecast_ratings(_read_actor_years(spark, data_dir), year)


def actor_working_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's active years, with their quality class and underlying metrics."""
    return model.classify_actor_years(_read_actor_years(spark, data_dir)).select(
        *ACTOR_KEYS,
        "year",
        "n_films",
        "total_votes",
        model.mean_rating().alias("avg_rating"),
        "quality_class",
        "is_debut",
    )


def actor_yearly_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's yearly snapshot increments: the films and, if rated, the class."""
    return SNAPSHOTS.increments(_read_credits(spark, data_dir))


def actor_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each actor's active and inactive spans, with their history version numbers."""
    _, latest_year = model.get_year_range(_read_credits(spark, data_dir))
    return HISTORY.number_versions(
        model.build_state_spans(_read_actor_years(spark, data_dir), latest_year)
    )
