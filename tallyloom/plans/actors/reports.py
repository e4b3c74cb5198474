"""Actor class and career reports. ``actor_years`` is the output of ``model.aggregate_actor_years``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import sum_if
from tallyloom.functions.arrays import array_total, consecutive_runs, longest_run
from tallyloom.functions.labels import round_score
from tallyloom.operators.constraints import any_null
from tallyloom.operators.graph import page_rank
from tallyloom.operators.history import VERSION_NUMBER
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import top_n_per_group
from tallyloom.plans.actors.model import (
    ACTOR_KEYS,
    HISTORY,
    QUALITY_CLASSES,
    classify_actor_years,
    mean_rating,
    build_state_spans,
    filter_valid_credits,
    aggregate_actor_years,
    explode_span_years,
)

UNRATED = "unrated"


def _class_or_unrated(class_col: str) -> Column:
    return F.coalesce(class_col, F.lit(UNRATED))


def _share_of_group(count_col: str, *group_cols: str) -> Column:
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*group_cols))


def get_snapshot_changes(actor_years: DataFrame, year: int) -> DataFrame:
    """Return actors who are new in ``year`` or whose class or activity changed from the prior year.

    Both states are computed in one aggregation, which avoids building and joining two snapshots.
    """
    yearly_class = QUALITY_CLASSES.label(mean_rating())

    def class_as_of(as_of_year: int) -> Column:
        is_rated_as_of = yearly_class.isNotNull() & (F.col("year") <= as_of_year)
        return F.max_by(yearly_class, F.when(is_rated_as_of, F.col("year")))

    def is_active_in(as_of_year: int) -> Column:
        return F.when(
            F.min("year") <= as_of_year, F.bool_or(F.col("year") == as_of_year)
        )

    states = (
        actor_years.filter(F.col("year") <= year)
        .groupBy(*ACTOR_KEYS)
        .agg(
            F.when(F.min("year") == year, "new").otherwise("changed").alias("change"),
            class_as_of(year - 1).alias("old_class"),
            class_as_of(year).alias("new_class"),
            is_active_in(year - 1).alias("old_active"),
            is_active_in(year).alias("new_active"),
            sum_if(F.col("year") == year, "n_films").alias("films_added"),
        )
    )
    is_same_class = F.col("old_class").eqNullSafe(F.col("new_class"))
    return states.filter(
        ~(is_same_class & F.col("old_active").eqNullSafe(F.col("new_active")))
    )


def count_actors_by_class(actor_years: DataFrame, last_year: int | None) -> DataFrame:
    """Count total and active actors per year and quality class.

    Identical spans are aggregated first, so only their counts are exploded into years.
    """
    return (
        build_state_spans(actor_years, last_year)
        .groupBy(*HISTORY.tracked, HISTORY.start, HISTORY.end)
        .count()
        .withColumn("year", explode_span_years())
        .groupBy("year", _class_or_unrated("quality_class").alias("quality_class"))
        .agg(
            F.sum("count").alias("n_actors"),
            sum_if(F.col("is_active"), "count").alias("n_active"),
        )
        .withColumn("share", _share_of_group("n_actors", "year"))
    )


def count_class_transitions(actor_years: DataFrame) -> DataFrame:
    """Count active actors per year, prior class and current class, excluding debuts."""
    return (
        classify_actor_years(actor_years)
        .filter(~F.col("is_debut"))
        .groupBy(
            "year",
            _class_or_unrated("prior_class").alias("from_class"),
            _class_or_unrated("quality_class").alias("to_class"),
        )
        .agg(F.count("*").alias("n_actors"))
        .withColumn("share", _share_of_group("n_actors", "year", "from_class"))
    )


def class_tenures(history: DataFrame) -> DataFrame:
    """Compute class tenure lengths and Kaplan-Meier ``survival`` from one year's SCD history.

    A tenure is a run of consecutive years in one class, active or not. A tenure that includes
    ``current_year`` is right-censored: it counts as at risk up to its length, but not as ended.
    """
    duration = F.col(HISTORY.end) - F.col(HISTORY.start) + 1
    tenure_spec = replace(
        HISTORY,
        keys=(*ACTOR_KEYS, "current_year"),
        tracked=("quality_class",),
        observed="active_years",
    )
    versions = history.withColumn(
        "active_years", F.when(F.col("is_active"), duration).otherwise(0)
    )
    is_open = F.col(HISTORY.end) == F.col("current_year")
    class_window = Window.partitionBy("quality_class")
    n_at_risk = F.sum(F.col("n_ended") + F.col("n_open")).over(
        class_window.orderBy(F.desc("years"))
    )
    survival = F.product(1 - F.col("n_ended") / F.col("n_reached")).over(
        class_window.orderBy("years")
    )
    return (
        tenure_spec.collapse(versions.drop(VERSION_NUMBER))
        .groupBy(
            _class_or_unrated("quality_class").alias("quality_class"),
            duration.alias("years"),
        )
        .agg(
            F.count_if(~is_open).alias("n_ended"),
            F.count_if(is_open).alias("n_open"),
            F.sum("active_years").alias("active_years"),
        )
        .withColumn("n_reached", n_at_risk)
        .withColumn("survival", survival)
    )


def count_cast_by_prior_class(credits: DataFrame) -> DataFrame:
    """Count cast members per film and year by their prior-year quality class."""
    prior_class = F.when(F.col("is_debut"), "debut").otherwise(
        _class_or_unrated("prior_class")
    )
    join_keys = [*ACTOR_KEYS, "year"]
    prior_classes = classify_actor_years(aggregate_actor_years(credits)).select(
        *join_keys, prior_class.alias("standing")
    )
    cast_members = (
        filter_valid_credits(credits)
        .filter(F.col("filmid").isNotNull())
        .select("filmid", *join_keys)
    )
    class_counts = (
        F.count_if(F.col("standing") == label).alias(f"n_{label}")
        for label in (*QUALITY_CLASSES.labels, UNRATED, "debut")
    )
    return (
        cast_members.distinct()
        .join(prior_classes, join_keys)
        .groupBy("filmid", "year")
        .agg(F.count("*").alias("cast_size"), *class_counts)
    )


def summarize_career_streaks(actor_years: DataFrame) -> DataFrame:
    """Summarize each actor's streaks of consecutive active years and the gaps between them."""
    active_years = F.col("worked")
    streaks = F.col("spells")
    gap_lengths = F.transform(
        active_years, lambda year, i: year - F.get(active_years, i - 1) - 1
    )
    return (
        actor_years.groupBy(*ACTOR_KEYS)
        .agg(F.sort_array(F.collect_set("year")).alias("worked"))
        .withColumn("spells", consecutive_runs(active_years))
        .select(
            *ACTOR_KEYS,
            F.array_min(active_years).alias("first_year"),
            F.array_max(active_years).alias("last_year"),
            F.size(active_years).alias("active_years"),
            F.size(streaks).alias("n_spells"),
            longest_run(streaks)["length"].alias("longest_spell"),
            longest_run(streaks)["start"].alias("longest_spell_start"),
            F.coalesce(F.array_max(gap_lengths), F.lit(0)).alias("longest_break"),
            F.when(F.size(streaks) > 1, F.array_max(streaks["start"])).alias(
                "last_comeback"
            ),
        )
    )


def filmography_summary(snapshot: DataFrame) -> DataFrame:
    """Compute career totals and the best film from one snapshot's film arrays, without a shuffle."""
    films_with_votes = F.filter(
        "films", lambda film: film["rating"].isNotNull() & (film["votes"] > 0)
    )
    sort_keys = F.transform(
        F.filter(
            "films",
            lambda film: film["rating"].isNotNull() & film["filmid"].isNotNull(),
        ),
        lambda film: F.struct(
            -film["rating"],
            film["votes"].isNull(),
            -film["votes"],
            film["filmid"].alias("filmid"),
        ),
    )
    weighted_ratings = F.transform(
        "weighted", lambda film: film["rating"] * film["votes"]
    )
    ratings = F.col("films.rating")
    mean = F.try_divide(
        array_total(ratings, "double"), F.size(F.array_compact(ratings))
    )
    weighted_mean = F.try_divide(
        array_total(weighted_ratings, "double"), array_total("weighted.votes")
    )
    return snapshot.withColumn("weighted", films_with_votes).select(
        *ACTOR_KEYS,
        F.size("films").cast("bigint").alias("n_credits"),
        F.size(F.array_compact(F.array_distinct("films.filmid")))
        .cast("bigint")
        .alias("n_films"),
        array_total("films.votes").alias("total_votes"),
        mean.alias("mean_rating"),
        weighted_mean.alias("weighted_rating"),
        F.array_min(sort_keys)["filmid"].alias("best_filmid"),
    )


def get_top_actors(actor_years: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` top-rated actors per year, breaking ties by most votes, then id and name."""
    rated = actor_years.filter(F.col("n_ratings") > 0).withColumn(
        "avg_rating", mean_rating()
    )
    order_by = [
        round_score(F.col("avg_rating")).desc(),
        F.desc("total_votes"),
        "actorid",
        "actor",
    ]
    return top_n_per_group(rated, ["year"], order_by, n).select(
        "year", "place", *ACTOR_KEYS, "avg_rating", "n_films", "total_votes"
    )


def find_identity_conflicts(credits: DataFrame) -> DataFrame:
    """Find names with multiple ids and ids with multiple names, with each id's most frequent name."""
    pair_counts = (
        credits.filter(~any_null(ACTOR_KEYS))
        .groupBy(*ACTOR_KEYS)
        .agg(F.count("*").alias("n_rows"))
    )
    name_conflicts = (
        pair_counts.groupBy("actor")
        .agg(F.count_if(F.col("n_rows") > 0).alias("ids_for_name"))
        .filter(F.col("ids_for_name") > 1)
    )
    most_frequent_name = F.min(F.struct(-F.col("n_rows"), "actor"))["actor"]
    id_conflicts = (
        pair_counts.groupBy("actorid")
        .agg(F.count("*").alias("names_for_id"), most_frequent_name.alias("main_name"))
        .filter(F.col("names_for_id") > 1)
    )
    with_name_conflicts = join_lookup(pair_counts, name_conflicts, ["actor"], "left")
    return (
        join_lookup(with_name_conflicts, id_conflicts, ["actorid"], "left")
        .filter(F.col("ids_for_name").isNotNull() | F.col("names_for_id").isNotNull())
        .fillna(1, ["ids_for_name", "names_for_id"])
        .withColumn("main_name", F.coalesce("main_name", "actor"))
        .select(*ACTOR_KEYS, "ids_for_name", "names_for_id", "n_rows", "main_name")
    )


def compute_costar_pagerank(credits: DataFrame) -> DataFrame:
    """Compute the PageRank of each actor id in the co-star graph. Scores average 1."""
    return page_rank(credits, "actorid", "filmid").withColumnRenamed(
        "degree", "n_films"
    )
