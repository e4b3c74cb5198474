"""Transformations that join playlists to their albums and compute album metrics.

A playlist's artists are the first-credited artists of its tracks. Each artist's listings are limited
to the first N of type ``album``, then filtered to those available in the chosen market. Duplicate
rows count once and string comparisons are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.errors import UnknownPlaylistError
from tallyloom.functions.arrays import array_length, array_total
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import filter_groups_by_first_row, top_n_per_group
from tallyloom.sources.raw import read_raw

ALBUM_FACT_COLUMNS = ("year_released", "album_length", "album_name", "artist")
MARKET_RULES = ("album", "first")


@dataclass(frozen=True)
class ListingFilter:
    """Criteria for selecting which of an artist's listings to extract.

    Attributes:
        market: The country code that a listing must be available in.
        limit: The maximum number of album listings per artist, applied before the market filter.
        market_rule: ``album`` checks each listing's markets. ``first`` keeps or drops all of an
            artist's listings based on the first one, matching legacy exports.
    """

    market: str = "US"
    limit: int = 50
    market_rule: str = "album"

    def __post_init__(self) -> None:
        if self.market_rule not in MARKET_RULES:
            raise ValueError(
                f"market_rule must be one of {MARKET_RULES}, not {self.market_rule!r}"
            )


DEFAULT_LISTING_FILTER = ListingFilter()


@dataclass(frozen=True)
class Catalog:
    """The four source tables of the album extract."""

    playlists: DataFrame
    playlist_items: DataFrame
    artist_albums: DataFrame
    albums: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, file_format: str = "parquet"
    ) -> "Catalog":
        """Read the raw catalog tables from a folder."""
        return cls(
            *(read_raw(spark, folder, table.name, file_format) for table in fields(cls))
        )

    def only(self, names: Sequence[str] | None) -> "Catalog":
        """Filter the catalog to the named playlists, or keep all if None. Raises on unknown names."""
        if names is None:
            return self
        selected_playlists = self.playlists.filter(F.col("name").isin(list(names)))
        if unknown_names := set(names) - {
            row.name for row in selected_playlists.select("name").collect()
        }:
            raise UnknownPlaylistError(
                f"no such playlist: {', '.join(sorted(unknown_names))}"
            )
        return replace(self, playlists=selected_playlists)


def first_artist(artists_col: str = "artists") -> Column:
    """Return the first-credited artist, or null if there is none."""
    return F.get(artists_col, 0)


def is_album() -> Column:
    """Return whether a listing is a regular album rather than a single or a compilation."""
    return F.col("album_type") == "album"


def release_year(date_col: str = "release_date") -> Column:
    """Parse the year as an integer; null unless the date starts with four digits other than 0000."""
    has_valid_year = F.col(date_col).rlike(r"\A(?!0000)[0-9]{4}")
    return F.when(has_valid_year, F.substring(date_col, 1, 4).try_cast("int"))


def track_durations() -> Column:
    """Return an album's track durations in milliseconds, in track order."""
    return F.col("tracks.items.duration_ms")


def album_facts() -> list[Column]:
    """Return the extract's fact columns for an album document. Strings are not normalized."""
    return [
        F.substring("release_date", 1, 4).alias("year_released"),
        array_total(track_durations()).alias("album_length"),
        F.col("name").alias("album_name"),
        first_artist()["name"].alias("artist"),
    ]


def deduplicate_albums(albums: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``album_uri``, projecting to ``columns`` before dropping duplicates."""
    return albums.select(F.col("uri").alias("album_uri"), *columns).dropDuplicates(
        ["album_uri"]
    )


def get_dated_albums(albums: DataFrame) -> DataFrame:
    """Return albums with a known ``year``, with ``album_length`` and the count of timed ``tracks``."""
    return deduplicate_albums(
        albums.filter(release_year().isNotNull()),
        release_year().alias("year"),
        array_total(track_durations()).alias("album_length"),
        array_length(F.array_compact(track_durations())).alias("tracks"),
    )


def get_items_with_artist(catalog: Catalog) -> DataFrame:
    """Return the items of the configured playlists whose track has a first artist with a URI."""
    artist = first_artist("track.artists")
    items = catalog.playlist_items.select(
        "playlist_uri",
        "position",
        artist["uri"].alias("artist_uri"),
        artist["name"].alias("name"),
    )
    configured_items = join_lookup(
        items, catalog.playlists, ["playlist_uri"], "left_semi"
    )
    return configured_items.filter(F.col("artist_uri").isNotNull())


def playlist_artists(catalog: Catalog, names: Sequence[str] | None = None) -> DataFrame:
    """Return each playlist's distinct artists, with their last-listed name and first position."""
    return (
        get_items_with_artist(catalog.only(names))
        .groupBy("playlist_uri", "artist_uri")
        .agg(
            F.max_by("name", "position").alias("artist_name"),
            F.min("position").alias("first_position"),
        )
    )


def get_playlist_artists(catalog: Catalog) -> DataFrame:
    """Return the distinct ``artist_uri`` values across all configured playlists."""
    return get_items_with_artist(catalog).select("artist_uri").distinct()


def limit_listings_per_artist(
    listings: DataFrame, limit: int, *extra_columns: Column | str
) -> DataFrame:
    """Return each artist's first ``limit`` listings of type album, with any ``extra_columns``."""
    albums = listings.filter(is_album()).select(
        "artist_uri", "position", "album_uri", *extra_columns
    )
    return top_n_per_group(albums.distinct(), ["artist_uri"], ["position"], limit).drop(
        "place"
    )


def in_market(market: str) -> Column:
    """Return whether a listing is available in ``market``; null if ``available_markets`` is null."""
    return F.array_contains("available_markets", market).alias("in_market")


def filter_listings(
    listings: DataFrame, selection: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Filter listings by album type, per-artist limit and market, in that order."""
    limited_listings = limit_listings_per_artist(
        listings, selection.limit, in_market(selection.market)
    )
    if selection.market_rule == "first":
        market_listings = filter_groups_by_first_row(
            limited_listings, ["artist_uri"], ["position"], F.col("in_market")
        )
    else:
        market_listings = limited_listings.filter("in_market")
    return market_listings.drop("in_market")


def get_selected_listings(
    catalog: Catalog, selection: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Return the playlist artists' listings that match ``selection``."""
    listings = filter_listings(catalog.artist_albums, selection)
    return listings.join(get_playlist_artists(catalog), "artist_uri", "left_semi")


def get_selected_albums(
    catalog: Catalog, selection: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Return the distinct ``album_uri`` values of the selected listings."""
    return get_selected_listings(catalog, selection).select("album_uri").distinct()


def get_playlist_albums(
    catalog: Catalog, selection: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Return the distinct pairs of ``playlist_uri`` and selected ``album_uri``."""
    playlist_artist_pairs = (
        get_items_with_artist(catalog).select("playlist_uri", "artist_uri").distinct()
    )
    listings = filter_listings(catalog.artist_albums, selection)
    playlist_listings = join_lookup(playlist_artist_pairs, listings, ["artist_uri"])
    return playlist_listings.select("playlist_uri", "album_uri").distinct()


def join_playlist_names(df: DataFrame, catalog: Catalog) -> DataFrame:
    """Replace ``playlist_uri`` with ``playlist_name``, producing one row per name of the playlist.

    Apply this join last, so that a playlist with multiple names is computed only once.
    """
    names = catalog.playlists.withColumnRenamed("name", "playlist_name")
    joined = join_lookup(df, names, ["playlist_uri"])
    return joined.select("playlist_name", *df.drop("playlist_uri").columns)


def album_lengths(
    catalog: Catalog, selection: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Return the facts for each selected album, deduplicated across artists and playlists."""
    selected_albums = get_selected_albums(catalog, selection)
    return deduplicate_albums(catalog.albums, *album_facts()).join(
        selected_albums, "album_uri"
    )


def get_listing_lengths(
    catalog: Catalog, selection: ListingFilter = DEFAULT_LISTING_FILTER
) -> DataFrame:
    """Return the album facts for each selected listing. An album listed twice appears twice."""
    facts = deduplicate_albums(catalog.albums, *album_facts())
    listing_facts = join_lookup(
        get_selected_listings(catalog, selection), facts, ["album_uri"]
    )
    return listing_facts.select(
        "artist_uri", "position", "album_uri", *ALBUM_FACT_COLUMNS
    )
