"""Parse the raw JSON responses landed by the catalogue fetcher.

A response is valid if its body is a single well-formed JSON object with no ``error`` field. Only
the latest valid response to each request is used, so a later failure never overrides it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_length
from tallyloom.functions.parsing import parse_json_object
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.ranking import get_latest_per_key
from tallyloom.plans.albums import model
from tallyloom.plans.albums.model import DEFAULT_LISTING_FILTER, Catalog, ListingFilter
from tallyloom.sources.raw import ARTISTS_TYPE, TRACK_LIST_TYPE, TRACK_TYPE

PLAYLIST_PAGE = "playlist_tracks"
LISTING_PAGE = "artist_albums"
ALBUM = "album"

_LISTING_TYPE = "struct<uri:string,album_type:string,available_markets:array<string>>"

# Schema of the fields read from each endpoint's response body.
BODY_SCHEMAS = {
    PLAYLIST_PAGE: f"items:array<struct<track:{TRACK_TYPE}>>,limit:bigint,total:bigint",
    LISTING_PAGE: f"items:array<{_LISTING_TYPE}>,limit:bigint,total:bigint",
    ALBUM: f"name:string,release_date:string,artists:{ARTISTS_TYPE},tracks:{TRACK_LIST_TYPE}",
}

REQUEST_KEY_COLUMNS = ("endpoint", "request_uri", "page_offset")
RECENCY_COLUMNS = ("fetched_at", "response_id")


def parse_responses(responses: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Parse the responses from ``endpoints`` into one struct column per endpoint, named after it.

    ``problem`` is ``malformed``, ``refused``, or null for a valid response. Only invalid responses
    keep their ``body``. Parsing is expensive, so materialize the result before reusing it.
    """
    parsed_columns = {
        name: F.when(
            F.col("endpoint") == name,
            parse_json_object(F.col("body"), f"{BODY_SCHEMAS[name]},error:string"),
        )
        for name in endpoints
    }
    has_error = F.coalesce(
        *(
            F.when(F.col(name).isNotNull(), F.col(name)["error"].isNotNull())
            for name in endpoints
        )
    )
    return (
        responses.filter(F.col("endpoint").isin(*endpoints))
        .withColumns(parsed_columns)
        .withColumn(
            "problem",
            F.when(has_error.isNull(), "malformed").when(has_error, "refused"),
        )
        .withColumn("body", F.when(~is_valid_response(), F.col("body")))
    )


def is_valid_response() -> Column:
    """Return a predicate that is true for valid parsed responses."""
    return F.col("problem").isNull()


def get_latest_valid_responses(parsed: DataFrame, endpoint: str) -> DataFrame:
    """Return the latest valid response per request to ``endpoint``, with body fields as columns."""
    valid_responses = parsed.filter(
        (F.col("endpoint") == endpoint) & is_valid_response()
    )
    dedup_keys = (
        ["request_uri"] if endpoint == ALBUM else ["request_uri", "page_offset"]
    )
    return get_latest_per_key(
        valid_responses.select(*REQUEST_KEY_COLUMNS, *RECENCY_COLUMNS, f"{endpoint}.*"),
        dedup_keys,
        RECENCY_COLUMNS,
    )


def _explode_page_items(pages: DataFrame) -> DataFrame:
    items = pages.select("*", F.posexplode("items").alias("index", "item"))
    return items.withColumn("position", F.col("page_offset") + F.col("index"))


def playlist_items(parsed: DataFrame) -> DataFrame:
    """Return one row per item of the latest valid playlist pages, including null tracks."""
    return _explode_page_items(
        get_latest_valid_responses(parsed, PLAYLIST_PAGE)
    ).select(F.col("request_uri").alias("playlist_uri"), "position", "item.track")


def artist_albums(parsed: DataFrame) -> DataFrame:
    """Return one row per item of the latest valid listing pages.

    ``is_complete`` is true if the artist's item count equals the ``total`` reported by their pages.
    """
    pages = get_latest_valid_responses(parsed, LISTING_PAGE)
    is_complete = F.sum(array_length("items")).eqNullSafe(F.max("total"))
    artist_completeness = pages.groupBy("request_uri").agg(
        is_complete.alias("is_complete")
    )
    return _explode_listing_items(
        join_lookup(pages, artist_completeness, ["request_uri"]), "is_complete"
    )


def _explode_listing_items(pages: DataFrame, *extra_columns: str) -> DataFrame:
    return _explode_page_items(pages).select(
        F.col("request_uri").alias("artist_uri"),
        "position",
        F.col("item.uri").alias("album_uri"),
        "item.album_type",
        "item.available_markets",
        *extra_columns,
    )


def albums(parsed: DataFrame) -> DataFrame:
    """Return the latest valid document for each album, in the schema of the albums table."""
    return get_latest_valid_responses(parsed, ALBUM).select(
        F.col("request_uri").alias("uri"), "name", "release_date", "artists", "tracks"
    )


def build_catalog(playlists: DataFrame, parsed: DataFrame) -> Catalog:
    """Build a catalogue from the parsed responses of all three endpoints."""
    listings = _explode_listing_items(get_latest_valid_responses(parsed, LISTING_PAGE))
    return Catalog(playlists, playlist_items(parsed), listings, albums(parsed))


def find_missing_requests(
    playlists: DataFrame,
    parsed: DataFrame,
    listing_filter: ListingFilter = DEFAULT_LISTING_FILTER,
) -> DataFrame:
    """Return the required requests that have no valid response, with their failed attempt counts.

    For each required URI, the extract needs the first page and the page after each valid one,
    until ``total`` is reached.
    """

    def select_request_uris(endpoint: str, df: DataFrame, uri_column: str) -> DataFrame:
        rows_with_uri = df.filter(F.col(uri_column).isNotNull())
        return rows_with_uri.select(
            F.lit(endpoint).alias("endpoint"), F.col(uri_column).alias("request_uri")
        )

    def get_next_pages(endpoint: str) -> DataFrame:
        next_offset = F.try_add("page_offset", "limit")
        pages = get_latest_valid_responses(parsed, endpoint).filter(
            next_offset < F.col("total")
        )
        return pages.select("endpoint", "request_uri", next_offset.alias("page_offset"))

    catalog = build_catalog(playlists, parsed)
    required_uris = (
        select_request_uris(PLAYLIST_PAGE, playlists, "playlist_uri")
        .union(
            select_request_uris(
                LISTING_PAGE, model.get_playlist_artists(catalog), "artist_uri"
            )
        )
        .union(
            select_request_uris(
                ALBUM, model.get_selected_listings(catalog, listing_filter), "album_uri"
            )
        )
        .distinct()
    )
    next_pages = get_next_pages(PLAYLIST_PAGE).union(get_next_pages(LISTING_PAGE))
    required_requests = (
        join_lookup(next_pages, required_uris, required_uris.columns, "left_semi")
        .unionByName(required_uris.withColumn("page_offset", F.lit(0)))
        .withColumn("needed", F.lit(True))
    )
    attempts = parsed.select(*REQUEST_KEY_COLUMNS, is_valid_response().alias("good"))
    return (
        required_requests.unionByName(attempts, allowMissingColumns=True)
        .groupBy(*REQUEST_KEY_COLUMNS)
        .agg(
            F.count("good").alias("n_failed"),
            (F.bool_or("needed") & (F.count_if("good") == 0)).alias("open"),
        )
        .filter("open")
        .drop("open")
    )
