"""Jobs that ingest landed catalog API responses into tables. None of them calls the API."""

from pyspark.sql import DataFrame

from tallyloom.plans.albums import extract, publishing, responses
from tallyloom.plans.albums.model import DEFAULT_LISTING_FILTER, Catalog, ListingFilter
from tallyloom.plans.albums.responses import (
    ALBUM,
    BODY_SCHEMAS,
    LISTING_PAGE,
    PLAYLIST_PAGE,
)
from tallyloom.plans.albums.tables import (
    ALBUMS,
    ARTIST_ALBUMS,
    BAD_RESPONSES,
    FETCH_BACKLOG,
    PLAYLIST_ITEMS,
)
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import Warehouse


def ingest_playlist_pages(warehouse: Warehouse, landed: DataFrame) -> None:
    """Overwrite the playlist items table with the items parsed from the landed pages."""
    parsed = _parse_and_quarantine(warehouse, landed, PLAYLIST_PAGE)
    warehouse.open(PLAYLIST_ITEMS).overwrite(responses.playlist_items(parsed))


def ingest_listing_pages(warehouse: Warehouse, landed: DataFrame) -> None:
    """Overwrite the artist albums table with the listings parsed from the landed pages."""
    parsed = _parse_and_quarantine(warehouse, landed, LISTING_PAGE)
    warehouse.open(ARTIST_ALBUMS).overwrite(responses.artist_albums(parsed))


def store_albums(warehouse: Warehouse, albums: DataFrame) -> None:
    """Overwrite the albums table with raw album documents, deduplicated by URI."""
    warehouse.open(ALBUMS).overwrite(albums.dropDuplicates(["uri"]))


def merge_album_documents(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Upsert landed album documents, replacing all non-key columns of existing albums.

    Returns the stored table with the ``action`` taken on each album.
    """
    documents = responses.albums(_parse_and_quarantine(warehouse, landed, ALBUM))
    return warehouse.open(ALBUMS).upsert(
        documents, replace=documents.drop("uri").columns
    )


def extract_from_responses(
    warehouse: Warehouse,
    destination: Folder,
    playlists: DataFrame,
    landed: DataFrame,
    selection: ListingFilter = DEFAULT_LISTING_FILTER,
) -> None:
    """Run the album extract directly on landed responses and publish its CSV export."""
    catalog = responses.build_catalog(
        playlists, _parse_and_quarantine(warehouse, landed, *BODY_SCHEMAS)
    )
    extract.extract_album_lengths(warehouse, catalog, selection=selection)
    publishing.publish_album_lengths(warehouse, destination)


def refresh_from_responses(
    warehouse: Warehouse,
    destination: Folder,
    catalog: Catalog,
    landed: DataFrame,
    selection: ListingFilter = DEFAULT_LISTING_FILTER,
) -> DataFrame:
    """Refresh the published playlist exports from landed album documents."""
    documents = responses.albums(_parse_and_quarantine(warehouse, landed, ALBUM))
    return publishing.refresh_playlists(
        warehouse, destination, catalog, documents, selection
    )


def store_fetch_backlog(
    warehouse: Warehouse,
    playlists: DataFrame,
    landed: DataFrame,
    selection: ListingFilter = DEFAULT_LISTING_FILTER,
) -> None:
    """Store the requests that the fetcher still has to make before the extract is complete."""
    parsed = materialize(responses.parse_responses(landed, list(BODY_SCHEMAS)))
    backlog = responses.find_missing_requests(playlists, parsed, selection)
    warehouse.open(FETCH_BACKLOG).overwrite(backlog)


def _parse_and_quarantine(
    warehouse: Warehouse, landed: DataFrame, *endpoints: str
) -> DataFrame:
    """Parse responses once and overwrite the endpoints' quarantine partitions with the invalid ones."""
    parsed = materialize(responses.parse_responses(landed, endpoints))
    warehouse.open(BAD_RESPONSES).replace_partitions(
        parsed.filter(~responses.is_valid_response()), endpoints
    )
    return parsed
