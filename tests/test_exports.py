"""Test published CSV exports as an external consumer would read them, without this library."""

import csv
import json
from datetime import datetime
from pathlib import Path
from urllib.parse import unquote

import pytest

from tallyloom.plans.albums import extract, ingest, publishing, tables
from tallyloom.plans.albums.model import Catalog, ListingFilter
from tallyloom.sources import exports
from tallyloom.sources.exports import CsvExports
from tallyloom.sources.files import Folder
from tests.support import make_df, collect_sorted_rows
from tests.test_albums import TABLES

HEADER = ["Year Released", "Album Length", "Album Name", "Artist"]
LOUD = ["1999", "3000", 'Live, "Loud"', "Rae"]
IMPORT = ["2001", "4000", "Import", "Rae"]
SPECIAL_CHARS_RECORD = ["2001", "0", " Si\\lent\r\nnight\n😀 ", "Sol"]


@pytest.fixture
def catalog(spark):
    return Catalog(
        **{name: make_df(spark, name, rows) for name, rows in TABLES.items()}
    )


@pytest.fixture
def destination(spark, tmp_path):
    return Folder(spark, f"{tmp_path}/my exports [1] 100%+")


def read_exports(destination, expected_header=HEADER):
    """Return the sorted records of each export, keyed by the name decoded from its path."""
    records_by_name = {}
    for path in filter(Path.is_file, Path(destination.uri).rglob("*")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == expected_header
        encoded_name = str(path.parent.relative_to(destination.uri)).replace("+/", "")
        records_by_name.setdefault(
            unquote(encoded_name).removesuffix(".csv"), []
        ).extend(records)
    return {name: sorted(records) for name, records in records_by_name.items()}


def get_modification_times(destination):
    part_files = Path(destination.uri).rglob("part-*")
    return {path.parent.name: path.stat().st_mtime_ns for path in part_files}


def test_rerun_overwrites_named_exports_in_place(destination, catalog):
    for _ in range(2):
        publishing.publish_playlists(destination, catalog)
    assert read_exports(destination) == {
        "jazz": [LOUD, SPECIAL_CHARS_RECORD],
        "solo": [LOUD],
    }
    jazz_path = Path(destination.uri, "jazz.csv", "part-00000.csv")
    assert b'\n1999,3000,"Live, ""Loud""",Rae\n' in jazz_path.read_bytes()

    publishing.publish_playlists(
        destination, catalog, ["solo"], ListingFilter(market="GB")
    )
    publishing.publish_playlists(
        destination, catalog, ["jazz"], ListingFilter(market="nowhere")
    )
    assert read_exports(destination) == {"jazz": [], "solo": [LOUD, IMPORT]}


def test_export_names_round_trip_through_paths(spark, destination):
    names = [
        "best blues 2021",
        "",
        ".",
        "..",
        "_a",
        "a/b",
        "a%2Fb",
        "a+b",
        "k=v",
        "a.csv",
    ]
    names += [
        "x" * 80,
        "x" * 80 + ".",
        "x" * 400,
        "x" * 401,
        "プレイリスト😀" * 30,
        "a\n*?[:]\\",
    ]
    df = make_df(
        spark, "export string, n int", [(name, n) for n, name in enumerate(names)]
    )
    csv_exports = CsvExports(destination, "n int")
    csv_exports.publish(df, df)
    assert Path(destination.uri, "best blues 2021.csv").is_dir()
    assert read_exports(destination, ["n"]) == {
        name: [[str(n)]] for n, name in enumerate(names)
    }
    assert collect_sorted_rows(csv_exports.read()) == collect_sorted_rows(df)


def test_large_export_splits_into_part_files_and_leaves_no_stale_records(
    warehouse, destination, catalog, monkeypatch
):
    monkeypatch.setattr(exports, "RECORDS_PER_FILE", 1)
    for names, listing_filter in [
        (None, ListingFilter(market="GB")),
        (["solo"], ListingFilter()),
    ]:
        extract.extract_album_lengths(warehouse, catalog, names, listing_filter)
        publishing.publish_album_lengths(warehouse, destination)
    assert len(list(Path(destination.uri).rglob("part-*"))) == 3
    assert read_exports(destination) == {"album_lengths": [LOUD]}


def test_refresh_rewrites_only_changed_exports_and_is_idempotent(
    spark, warehouse, destination, catalog
):
    # Synthetic responses; the second is intentionally malformed.
    bodies = [("x4", json.dumps({"name": "Fresh"})), ("x1", "<html>")]
    fetched_at = datetime(2023, 1, 1)
    rows = [
        (n, "album", uri, 0, fetched_at, body) for n, (uri, body) in enumerate(bodies)
    ]
    responses_df = make_df(spark, "catalog_responses", rows)
    publishing.publish_playlists(destination, catalog)
    initial_mtimes = get_modification_times(destination)

    report_df = ingest.refresh_from_responses(
        warehouse, destination, catalog, responses_df
    )
    assert collect_sorted_rows(report_df) == [
        ("jazz", 0, 1, True, 2, 3000),
        ("solo", 0, 0, False, 1, 3000),
    ]
    assert read_exports(destination) == {
        "jazz": [["", "0", "Fresh", ""], LOUD],
        "solo": [LOUD],
    }
    assert warehouse.open(tables.BAD_RESPONSES).read().count() == 1
    refreshed_mtimes = get_modification_times(destination)
    assert refreshed_mtimes["solo.csv"] == initial_mtimes["solo.csv"]

    ingest.refresh_from_responses(warehouse, destination, catalog, responses_df)
    assert get_modification_times(destination) == refreshed_mtimes
