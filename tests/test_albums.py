"""Tests for the album extract, yearly trend and API response ingestion."""

import json
from datetime import datetime

import pytest

from tallyloom.errors import UnknownPlaylistError
from tallyloom.plans.albums import extract, ingest, model, queries, tables
from tallyloom.plans.albums.model import Catalog, ListingFilter
from tests.support import make_df, collect_sorted_rows, write_raw_tables


def make_artist_credits(*artists):
    return [{"uri": uri, "name": name} for uri, name in artists]


def make_album(uri, name, release_date, artists, durations_ms):
    tracks = {"items": [{"duration_ms": duration_ms} for duration_ms in durations_ms]}
    return uri, name, release_date, make_artist_credits(*artists), tracks


RAE, SOL = ("r1", "Rae"), ("r2", "Sol")
TABLES = {
    "playlists": [("jazz", "p1"), ("solo", "p2")],
    "playlist_items": [
        (
            "p1",
            0,
            {"artists": make_artist_credits(("r1", "Old Name"), ("r3", "Guest"))},
        ),
        ("p1", 1, None),
        ("p1", 2, {"artists": make_artist_credits(SOL)}),
        ("p1", 3, {"artists": make_artist_credits(RAE)}),
        ("p2", 0, {"artists": make_artist_credits(RAE)}),
    ],
    "artist_albums": [
        ("r1", 0, "x1", "album", ["US", "GB"]),
        ("r1", 1, "x2", "album", ["GB"]),
        ("r1", 2, "x5", "single", ["US"]),
        ("r2", 0, "x3", "album", ["GB"]),
        ("r2", 1, "x4", "album", ["US"]),
        ("r2", 2, "x1", "album", ["US", "GB"]),
    ],
    "albums": [
        make_album("x1", 'Live, "Loud"', "1999-05-01", [RAE, SOL], [1000, 2000]),
        make_album("x2", "Import", "2001", [RAE], [4000]),
        make_album("x3", "Abroad", "2005-07", [SOL], [500]),
        make_album("x4", " Si\\lent\r\nnight\n😀 ", "2001-03", [SOL], []),
        make_album("x5", "Short", "2010", [RAE], [700]),
    ],
}


@pytest.fixture
def catalog(spark):
    return Catalog(
        **{name: make_df(spark, name, rows) for name, rows in TABLES.items()}
    )


def test_playlist_artists_keep_latest_name_and_first_position(catalog):
    artists_df = model.playlist_artists(catalog, ["jazz"])
    assert collect_sorted_rows(artists_df) == [
        ("p1", "r1", "Rae", 0),
        ("p1", "r2", "Sol", 2),
    ]


def test_rejects_unknown_playlist_name(catalog):
    with pytest.raises(UnknownPlaylistError, match="no such playlist: Jazz"):
        model.playlist_artists(catalog, ["jazz", "Jazz"])


@pytest.mark.parametrize(
    ("selection", "listed"),
    [
        (ListingFilter(), ["x1", "x1", "x4"]),
        (ListingFilter(limit=1), ["x1"]),
        (ListingFilter(market="GB", limit=2), ["x1", "x2", "x3"]),
        (ListingFilter(market_rule="first"), ["x1", "x2"]),
    ],
)
def test_listing_filter_applies_type_then_limit_then_market(catalog, selection, listed):
    def collect_uris(df):
        return [uri for (uri,) in collect_sorted_rows(df.select("album_uri"))]

    assert collect_uris(model.get_listing_lengths(catalog, selection)) == listed
    assert collect_uris(model.album_lengths(catalog, selection)) == sorted(set(listed))


def test_rejects_invalid_market_rule():
    with pytest.raises(ValueError, match="frist"):
        ListingFilter(market_rule="frist")


def test_yearly_trend_loads_from_exported_extract(warehouse, catalog):
    extract.extract_album_lengths(warehouse, catalog, ["jazz"])
    extract.export_album_lengths(warehouse)
    extract.load_yearly_trend(warehouse)
    trend_df = warehouse.open(tables.YEARLY_TREND).read()
    assert collect_sorted_rows(trend_df) == [
        (1999, 1, 3000.0, -1500.0),
        (2001, 1, 0.0, -1500.0),
    ]


def test_merge_idempotently_upserts_latest_valid_document_and_quarantines_invalid(
    spark, warehouse, catalog
):
    # Synthetic responses; the last two are intentionally invalid.
    bodies = [{"name": "Newest"}, {"name": "Older"}, {"error": {"status": 429}}]
    bodies = [*map(json.dumps, bodies), '{"name": "Cut o']
    rows = [
        (response_id, "album", "x1", 0, datetime(2023, 1, day), body)
        for response_id, (day, body) in enumerate(
            zip((2, 1, 3, 4), bodies, strict=True)
        )
    ]
    ingest.store_albums(warehouse, catalog.albums.union(catalog.albums))
    for _ in range(2):
        ingest.merge_album_documents(
            warehouse, make_df(spark, "catalog_responses", rows)
        )
    expected_albums = [
        ("x1", "Newest", None, None, None),
        *collect_sorted_rows(catalog.albums)[1:],
    ]
    assert collect_sorted_rows(warehouse.open(tables.ALBUMS).read()) == expected_albums
    expected_quarantined = [(*rows[2], "refused"), (*rows[3], "malformed")]
    assert (
        collect_sorted_rows(warehouse.open(tables.BAD_RESPONSES).read())
        == expected_quarantined
    )


def test_trend_deduplicates_reissues_to_original_album(spark, tmp_path):
    reissue = make_album("x6", "Import (Deluxe Edition)", "2020", [RAE], [4000, 90_000])
    raw_tables = TABLES | {
        "albums": [*TABLES["albums"], reissue],
        "artist_albums": [*TABLES["artist_albums"], ("r1", 3, "x6", "album", ["US"])],
    }
    trend_df = queries.album_trend_without_reissues(
        spark, write_raw_tables(tmp_path, raw_tables)
    )
    assert collect_sorted_rows(trend_df) == [
        (1999, 1, 3000.0, pytest.approx(-500)),
        (2001, 2, 2000.0, pytest.approx(-500)),
    ]
