"""Definitions of the album warehouse tables and CSV exports."""

from dataclasses import replace

from tallyloom.sources.exports import CSV_OPTIONS
from tallyloom.sources.raw import SCHEMAS
from tallyloom.sources.warehouse import Table

# Maps each source column to its header in the album CSV export.
CSV_HEADER = {
    "year_released": "Year Released",
    "album_length": "Album Length",
    "album_name": "Album Name",
    "artist": "Artist",
}
CSV_COLUMNS = (
    "`Year Released` string, `Album Length` bigint, `Album Name` string, Artist string"
)

ALBUM_EXPORT = Table(
    "album_lengths_csv", CSV_COLUMNS, file_format="csv", options=CSV_OPTIONS
)

ALBUM_LENGTHS = Table(
    "album_lengths",
    "album_uri string, year_released string, album_length bigint, album_name string, artist string",
    key=("album_uri",),
)

# Albums whose published records come from newer documents than those in the catalogue.
REFRESHED_ALBUMS = replace(ALBUM_LENGTHS, name="refreshed_albums")

YEARLY_TREND = Table(
    "album_length_trend",
    "year int, n_albums bigint, avg_length_ms double, slope_ms_per_year double",
    key=("year",),
)

ALBUMS = Table("albums", SCHEMAS["albums"], key=("uri",))

PLAYLIST_ITEMS = Table(
    "playlist_items", SCHEMAS["playlist_items"], key=("playlist_uri", "position")
)

ARTIST_ALBUMS = Table(
    "artist_albums",
    f"{SCHEMAS['artist_albums']}, is_complete boolean",
    key=("artist_uri", "position"),
)

FETCH_BACKLOG = Table(
    "fetch_backlog",
    "endpoint string, request_uri string, page_offset bigint, n_failed bigint",
    key=("endpoint", "request_uri", "page_offset"),
)

BAD_RESPONSES = Table(
    "bad_responses",
    f"{SCHEMAS['catalog_responses']}, problem string",
    partition_by="endpoint",
)
