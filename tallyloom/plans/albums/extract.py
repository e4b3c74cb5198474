"""Jobs that extract album lengths into warehouse tables. A rerun overwrites their output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyloom.plans.albums import model
from tallyloom.plans.albums.model import DEFAULT_LISTING_FILTER, Catalog, ListingFilter
from tallyloom.plans.albums.reports import yearly_trend
from tallyloom.plans.albums.tables import (
    ALBUM_EXPORT,
    ALBUM_LENGTHS,
    CSV_HEADER,
    YEARLY_TREND,
)
from tallyloom.sources.warehouse import Warehouse

_HEADER_TO_COLUMN = {header: column for column, header in CSV_HEADER.items()}


def extract_album_lengths(
    warehouse: Warehouse,
    catalog: Catalog,
    names: Sequence[str] | None = None,
    selection: ListingFilter = DEFAULT_LISTING_FILTER,
) -> None:
    """Write album lengths for the artists on the named playlists (all playlists by default)."""
    warehouse.open(ALBUM_LENGTHS).overwrite(
        model.album_lengths(catalog.only(names), selection)
    )


def export_album_lengths(
    warehouse: Warehouse, lengths: DataFrame | None = None
) -> None:
    """Write album lengths (the stored extract by default) to the warehouse as CSV."""
    if lengths is None:
        lengths = warehouse.open(ALBUM_LENGTHS).read()
    warehouse.open(ALBUM_EXPORT).overwrite(lengths.withColumnsRenamed(CSV_HEADER))


def load_yearly_trend(warehouse: Warehouse) -> None:
    """Read the CSV export and write the yearly trend table for the dashboard."""
    exported = warehouse.open(ALBUM_EXPORT).read().withColumnsRenamed(_HEADER_TO_COLUMN)
    dated_albums = exported.withColumn(
        "year", model.release_year("year_released")
    ).dropna(subset=["year"])
    warehouse.open(YEARLY_TREND).overwrite(yearly_trend(dated_albums))
