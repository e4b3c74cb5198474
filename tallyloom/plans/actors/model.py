"""Shared definitions of an actor's state in a given year.

Actors are keyed by exact name and id. Credits with a null name, id or year are ignored, and
duplicate credits are counted. From their debut onwards, actors are active in the years in which
they have a credit, and their quality class is carried forward from their latest rated year.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import total
from tallyloom.functions.arrays import inclusive_range
from tallyloom.functions.labels import ScoreBuckets
from tallyloom.operators.constraints import any_null
from tallyloom.operators.cumulative import CumulativeDimension
from tallyloom.operators.history import Scd2History

ACTOR_KEYS = ("actor", "actorid")

# Quality classes and their exclusive lower bounds on the yearly mean rating.
QUALITY_CLASSES = ScoreBuckets(above={"star": 8, "good": 7, "average": 6}, lowest="bad")

SNAPSHOTS = CumulativeDimension(
    keys=ACTOR_KEYS,
    fact_period="year",
    item_fields={
        "film_name": "film",
        "votes": "votes",
        "rating": "rating",
        "filmid": "filmid",
    },
    item_order=("filmid", "film", "votes", "rating"),
    score="rating",
    bands=QUALITY_CLASSES,
    period="current_year",
    items="films",
    label="quality_class",
)

HISTORY = Scd2History(
    keys=ACTOR_KEYS,
    tracked=("quality_class", "is_active"),
    start="start_film_year",
    end="end_film_year",
)

YEARLY_SUM_COLUMNS = ("n_films", "n_ratings", "rating_sum", "total_votes")


def filter_valid_credits(credits: DataFrame) -> DataFrame:
    """Drop credits with a null actor key or year."""
    return credits.filter(~any_null([*ACTOR_KEYS, "year"]))


def get_year_range(credits: DataFrame) -> tuple[int | None, int | None]:
    """Return the earliest and latest year among the valid credits."""
    return tuple(
        filter_valid_credits(credits).agg(F.min("year"), F.max("year")).first()
    )


def aggregate_actor_years(credits: DataFrame) -> DataFrame:
    """Aggregate credits per actor and year into measures that are additive across deliveries.

    Everything except the film arrays is derived from these rows. Each actor has at most one row per
    year, regardless of their number of credits.
    """
    return (
        filter_valid_credits(credits)
        .groupBy(*ACTOR_KEYS, "year")
        .agg(
            F.count("*").alias("n_films"),
            F.count("rating").alias("n_ratings"),
            total("rating").alias("rating_sum"),
            total("votes").alias("total_votes"),
        )
    )


def mean_rating() -> Column:
    """Return the unweighted mean rating of an active year, or null if it has no ratings."""
    return F.try_divide("rating_sum", "n_ratings")


def classify_actor_years(actor_years: DataFrame) -> DataFrame:
    """Add ``quality_class``, ``prior_class``, ``is_debut`` and ``next_year`` to active years."""
    actor_window = Window.partitionBy(*ACTOR_KEYS).orderBy("year")
    yearly_class = QUALITY_CLASSES.label(mean_rating())
    prior_years_window = actor_window.rowsBetween(Window.unboundedPreceding, -1)
    return actor_years.withColumns(
        {
            "prior_class": F.last(yearly_class, ignorenulls=True).over(
                prior_years_window
            ),
            "is_debut": F.lag("year").over(actor_window).isNull(),
            "next_year": F.lead("year").over(actor_window),
        }
    ).withColumn("quality_class", F.coalesce(yearly_class, "prior_class"))


def build_state_spans(actor_years: DataFrame, as_of: int | None) -> DataFrame:
    """Build spans through ``as_of``: one per active year and one per run of inactive years."""

    def build_span(is_active: bool, start: Column, end: Column) -> Column:
        active_flag = F.lit(is_active).alias("is_active")
        return F.struct(active_flag, start.alias(HISTORY.start), end.alias(HISTORY.end))

    year = F.col("year")
    gap_end = F.least(F.col("next_year") - 1, F.lit(as_of))
    spans = F.array(build_span(True, year, year), build_span(False, year + 1, gap_end))
    return (
        classify_actor_years(actor_years.filter(year <= F.lit(as_of)))
        .select(*ACTOR_KEYS, "quality_class", F.inline(spans))
        .filter(F.col(HISTORY.start) <= F.col(HISTORY.end))
    )


def explode_span_years() -> Column:
    """Explode a span or version into one row per year."""
    return F.explode(inclusive_range(F.col(HISTORY.start), F.col(HISTORY.end)))


def build_history_as_of(actor_years: DataFrame, as_of: int | None) -> DataFrame:
    """Build the full SCD Type 2 history as of the given year."""
    versions = HISTORY.collapse(build_state_spans(actor_years, as_of))
    return versions.withColumn("current_year", F.lit(as_of).cast("int"))
