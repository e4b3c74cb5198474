"""End-to-end entry points for the album jobs and reports, run on the raw tables in ``data_dir``.

Jobs write to a scratch warehouse and return their results by reading the output tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.functions.arrays import array_length, array_total
from tallyloom.operators.merge import ACTION_COLUMN
from tallyloom.plans.albums import (
    editions,
    extract,
    ingest,
    model,
    publishing,
    reissues,
    reports,
    tables,
)
from tallyloom.plans.albums.model import Catalog, ListingFilter
from tallyloom.sources.raw import read_raw
from tallyloom.sources.scratch import create_scratch_folder
from tallyloom.sources.warehouse import Warehouse


def _read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "catalog_responses")


def _read_regular_albums(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.get_regular_albums(Catalog.read(spark, data_dir))


def playlist_primary_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct primary (first-credited) artists of each configured playlist."""
    return model.playlist_artists(Catalog.read(spark, data_dir))


def album_lengths_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the year, length, name and artist of every playlist artist's US albums."""
    warehouse = Warehouse.scratch(spark)
    extract.extract_album_lengths(warehouse, Catalog.read(spark, data_dir))
    return warehouse.open(tables.ALBUM_LENGTHS).read()


def album_lengths_first_listing_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce the legacy export: filter by each artist's first listing's market, keeping duplicates."""
    return model.get_listing_lengths(
        Catalog.read(spark, data_dir), ListingFilter(market_rule="first")
    )


def playlist_csv_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one CSV export per playlist, and read the published files back."""
    destination = create_scratch_folder(spark)
    publishing.publish_playlists(destination, Catalog.read(spark, data_dir))
    return publishing.read_published(destination)


def playlist_exports_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish only the playlist exports changed by newly landed album documents."""
    destination = create_scratch_folder(spark)
    catalog = Catalog.read(spark, data_dir)
    publishing.publish_playlists(destination, catalog)
    raw_responses = _read_raw_responses(spark, data_dir)
    return ingest.refresh_from_responses(
        Warehouse.scratch(spark), destination, catalog, raw_responses
    )


def album_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export album lengths to CSV and load the yearly length trend from that export."""
    warehouse = Warehouse.scratch(spark)
    extract.export_album_lengths(
        warehouse, model.album_lengths(Catalog.read(spark, data_dir))
    )
    extract.load_yearly_trend(warehouse)
    return warehouse.open(tables.YEARLY_TREND).read()


def playlist_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw playlist pages into a typed table, quarantining invalid responses."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_playlist_pages(warehouse, _read_raw_responses(spark, data_dir))
    return warehouse.open(tables.PLAYLIST_ITEMS).read()


def listing_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw listing pages into a typed table, flagging artists with incomplete listings."""
    warehouse = Warehouse.scratch(spark)
    ingest.ingest_listing_pages(warehouse, _read_raw_responses(spark, data_dir))
    return warehouse.open(tables.ARTIST_ALBUMS).read()


def album_documents_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw album documents into the albums table and summarise the result."""
    warehouse = Warehouse.scratch(spark)
    ingest.store_albums(warehouse, read_raw(spark, data_dir, "albums"))
    return ingest.merge_album_documents(
        warehouse, _read_raw_responses(spark, data_dir)
    ).select(
        "uri",
        "name",
        "release_date",
        model.first_artist()["name"].alias("artist"),
        array_length("tracks.items").alias("n_tracks"),
        array_total(model.track_durations()).alias("album_length"),
        ACTION_COLUMN,
    )


def album_lengths_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the album extract end to end, from raw JSON responses to a CSV export."""
    warehouse = Warehouse.scratch(spark)
    playlists = read_raw(spark, data_dir, "playlists")
    raw_responses = _read_raw_responses(spark, data_dir)
    ingest.extract_from_responses(
        warehouse, create_scratch_folder(spark), playlists, raw_responses
    )
    return warehouse.open(tables.ALBUM_LENGTHS).read()


def catalog_fetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the backlog of requests for which an interrupted extract has no valid response."""
    warehouse = Warehouse.scratch(spark)
    playlists = read_raw(spark, data_dir, "playlists")
    ingest.store_fetch_backlog(
        warehouse, playlists, _read_raw_responses(spark, data_dir)
    )
    return warehouse.open(tables.FETCH_BACKLOG).read()


def album_extract_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each playlist artist's listings dropped by type, limit, market or missing document."""
    return reports.build_extract_funnel(Catalog.read(spark, data_dir))


def playlist_album_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the album length trend for each playlist."""
    return reports.trend_by_playlist(Catalog.read(spark, data_dir))


def album_trend_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the album length trend for each market."""
    return reports.trend_by_market(Catalog.read(spark, data_dir))


def artist_album_length_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the album length trend over each listed artist's career."""
    return reports.trend_by_artist(Catalog.read(spark, data_dir))


def album_shape_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down album length by decade into track count and track length."""
    return reports.album_stats_by_decade(_read_regular_albums(spark, data_dir))


def album_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate yearly album length quantiles, which are robust to box sets and empty albums."""
    return reports.compute_length_quantiles(_read_regular_albums(spark, data_dir))


def album_length_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quadratic album length trend, controlling for track count."""
    return reports.fit_length_regression(_read_regular_albums(spark, data_dir))


def artist_crawl_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all artists reachable from the playlist artists through shared album listings."""
    return reports.find_connected_artists(Catalog.read(spark, data_dir))


def album_duplicate_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicates of an album with different URIs to one canonical edition."""
    return editions.find_duplicate_editions(read_raw(spark, data_dir, "albums"))


def album_reissue_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deluxe, remastered and renamed reissues to their original album."""
    return reissues.match_reissues(read_raw(spark, data_dir, "albums"))


def release_reissue_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reissues in the second supplier's documents, where editions share recordings."""
    return reissues.match_reissues(read_raw(spark, data_dir, "album_releases"))


def album_trend_without_reissues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly length trend of the extracted albums, mapping reissues to originals."""
    return reports.trend_of_originals(Catalog.read(spark, data_dir))


def album_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year, length, name and primary artist of every fetched album, listed or not."""
    return model.deduplicate_albums(
        read_raw(spark, data_dir, "albums"), *model.album_facts()
    )


def artist_selected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter each artist's first 50 album listings to those available in the US."""
    return model.filter_listings(read_raw(spark, data_dir, "artist_albums"))


def playlist_album_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each playlist name to its albums, including those not yet fetched."""
    catalog = Catalog.read(spark, data_dir)
    return model.join_playlist_names(model.get_playlist_albums(catalog), catalog)
