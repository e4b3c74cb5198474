"""Reports on album length trends and on the listings that the extract filters out."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import regression_slope
from tallyloom.operators.graph import nearest_seeds
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.statistics import exact_median, fit_least_squares
from tallyloom.plans.albums import model
from tallyloom.plans.albums.model import DEFAULT_LISTING_FILTER, Catalog, ListingFilter
from tallyloom.plans.albums.reissues import match_reissues
from tallyloom.sources.scratch import materialize


def _trend_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_albums"),
        F.avg("album_length").alias("avg_length_ms"),
        regression_slope("album_length", "year").alias("slope_ms_per_year"),
    ]


def _join_dated_albums(df: DataFrame, catalog: Catalog) -> DataFrame:
    return join_lookup(df, model.get_dated_albums(catalog.albums), ["album_uri"])


def yearly_trend(albums: DataFrame) -> DataFrame:
    """Compute the mean ``album_length`` per ``year`` and the overall least-squares slope.

    The slope is derived from the yearly aggregates, weighted by album count. Years have four
    digits, so the aggregates fit in one array and the albums are scanned only once.
    """
    yearly_stats = albums.groupBy("year").agg(
        F.count("*").alias("n_albums"), F.avg("album_length").alias("avg_length_ms")
    )

    def weighted_sum(term: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "years", F.lit(0.0), lambda acc, y: acc + y["n_albums"] * term(y)
        )

    def centre_year(row: Column) -> Column:
        return row["year"] - F.col("mean_year")

    cross_product_sum = weighted_sum(
        lambda y: centre_year(y) * (y["avg_length_ms"] - F.col("mean_length"))
    )
    overall_slope = cross_product_sum / weighted_sum(
        lambda y: centre_year(y) * centre_year(y)
    )
    n_albums = F.col("n_albums")
    overall_stats = yearly_stats.agg(
        F.collect_list(F.struct(*yearly_stats.columns)).alias("years"),
        (F.sum(n_albums * F.col("year")) / F.sum(n_albums)).alias("mean_year"),
        (F.sum(n_albums * F.col("avg_length_ms")) / F.sum(n_albums)).alias(
            "mean_length"
        ),
    )
    return overall_stats.select(
        F.inline("years"),
        F.when(F.size("years") > 1, overall_slope).alias("slope_ms_per_year"),
    )


def trend_of_originals(
    catalog: Catalog, listing_filter: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Compute the yearly trend after mapping reissues to their originals and deduplicating."""
    originals = (
        match_reissues(catalog.albums)
        .join(model.get_selected_albums(catalog, listing_filter), "album_uri")
        .filter(F.col("original_year").isNotNull())
        .select("original_uri", "original_year", "original_length")
    )
    return yearly_trend(originals.distinct().toDF("album_uri", "year", "album_length"))


def trend_by_playlist(
    catalog: Catalog, listing_filter: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Compute the album length trend for each configured playlist."""
    albums = _join_dated_albums(
        model.get_playlist_albums(catalog, listing_filter), catalog
    )
    return model.join_playlist_names(
        albums.groupBy("playlist_uri").agg(*_trend_aggregates()), catalog
    )


def trend_by_market(
    catalog: Catalog, limit: int = DEFAULT_LISTING_FILTER.limit
) -> DataFrame:
    """Compute the length trend of the playlist artists' albums for each market."""
    album_markets = (
        model.limit_listings_per_artist(
            catalog.artist_albums, limit, "available_markets"
        )
        .join(model.get_playlist_artists(catalog), "artist_uri", "left_semi")
        .select("album_uri", F.explode("available_markets").alias("market"))
        .groupBy("album_uri")
        .agg(F.collect_set("market").alias("markets"))
    )
    albums = model.get_dated_albums(catalog.albums).join(album_markets, "album_uri")
    return (
        albums.withColumn("market", F.explode("markets"))
        .groupBy("market")
        .agg(*_trend_aggregates())
    )


def trend_by_artist(
    catalog: Catalog, listing_filter: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Compute the album length trend for each listed artist, including those on no playlist."""
    listings = model.filter_listings(catalog.artist_albums, listing_filter)
    return (
        _join_dated_albums(
            listings.select("artist_uri", "album_uri").distinct(), catalog
        )
        .groupBy("artist_uri")
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            *_trend_aggregates(),
        )
    )


def get_regular_albums(catalog: Catalog) -> DataFrame:
    """Return the dated albums that any artist lists as a regular album, in any market."""
    regular_album_uris = (
        catalog.artist_albums.filter(model.is_album()).select("album_uri").distinct()
    )
    return (
        model.get_dated_albums(catalog.albums)
        .join(regular_album_uris, "album_uri")
        .drop("album_uri")
    )


def album_stats_by_decade(albums: DataFrame) -> DataFrame:
    """Compute mean track count, mean track length and exact median album length per decade."""
    decade = F.col("year") - F.pmod("year", F.lit(10))
    albums = materialize(albums.withColumn("decade", decade))
    decade_stats = albums.groupBy("decade").agg(
        F.count("*").alias("n_albums"),
        F.avg("tracks").alias("avg_tracks"),
        F.try_divide(F.avg("album_length"), F.avg("tracks")).alias("avg_track_ms"),
    )
    medians = exact_median(albums, ["decade"], "album_length", "median_length_ms")
    return decade_stats.join(medians, "decade")


def compute_length_quantiles(albums: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p10, p50 and p90 album length per year, to within ``rank_error``."""
    percentiles = (10, 50, 90)
    accuracy = round(1 / rank_error)
    quantiles = F.percentile_approx(
        "album_length", [p / 100 for p in percentiles], accuracy
    )
    return albums.groupBy("year").agg(
        F.count("*").alias("n_albums"),
        *(
            quantiles[i].alias(f"p{percentile}_ms")
            for i, percentile in enumerate(percentiles)
        ),
    )


def fit_length_regression(albums: DataFrame, base_year: int = 2000) -> DataFrame:
    """Regress album length on years since ``base_year``, its square and track count, as one row."""
    t = F.col("year") - base_year
    features = {"per_year": t, "per_year_squared": t * t, "per_track": F.col("tracks")}
    fit = fit_least_squares(
        albums.withColumns(features), list(features), "album_length"
    )
    slopes = fit.slopes or dict.fromkeys(features)
    fit_summary = {"intercept": fit.intercept, **slopes, "r_squared": fit.r_squared}
    return albums.sparkSession.range(1, numPartitions=1).select(
        F.lit(fit.n_rows).cast("bigint").alias("n_albums"),
        *(
            F.lit(value).cast("double").alias(name)
            for name, value in fit_summary.items()
        ),
    )


def build_extract_funnel(
    catalog: Catalog, listing_filter: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Count the listings dropped by each filter of the extract, per playlist artist."""
    listing_counts = (
        catalog.artist_albums.select(
            "artist_uri", "position", model.is_album().alias("is_album")
        )
        .distinct()
        .groupBy("artist_uri")
        .agg(F.count("*").alias("n_listings"), F.count_if("is_album").alias("of_type"))
    )
    limited_listings = model.limit_listings_per_artist(
        catalog.artist_albums,
        listing_filter.limit,
        model.in_market(listing_filter.market),
    )
    fetched_albums = model.deduplicate_albums(catalog.albums).withColumn(
        "fetched", F.lit(True)
    )
    stage_counts = (
        join_lookup(limited_listings, fetched_albums, ["album_uri"], "left")
        .groupBy("artist_uri")
        .agg(
            F.count("*").alias("within_limit"),
            F.count_if("in_market").alias("in_market"),
            F.count_if(F.col("in_market") & F.col("fetched")).alias("exported"),
        )
    )
    return (
        model.get_playlist_artists(catalog)
        .join(listing_counts, "artist_uri", "left")
        .join(stage_counts, "artist_uri", "left")
        .fillna(0)
        .select(
            "artist_uri",
            "n_listings",
            (F.col("n_listings") - F.col("of_type")).alias("other_type"),
            (F.col("of_type") - F.col("within_limit")).alias("over_limit"),
            (F.col("within_limit") - F.col("in_market")).alias("other_market"),
            (F.col("in_market") - F.col("exported")).alias("no_document"),
            "exported",
        )
    )


def find_connected_artists(catalog: Catalog) -> DataFrame:
    """Find the artists connected to a playlist artist through shared albums, with hop counts."""
    seeds = model.get_playlist_artists(catalog)
    reachable_artists = nearest_seeds(
        catalog.artist_albums, "artist_uri", "album_uri", seeds
    )
    return reachable_artists.withColumnRenamed("seed", "seed_uri")
