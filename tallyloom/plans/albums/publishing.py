"""Jobs that publish album lengths as CSV at fixed paths for downstream dashboards and loaders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.aggregates import total
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.merge import ACTION_COLUMN, upsert
from tallyloom.plans.albums import model
from tallyloom.plans.albums.model import (
    ALBUM_FACT_COLUMNS,
    DEFAULT_LISTING_FILTER,
    Catalog,
    ListingFilter,
)
from tallyloom.plans.albums.tables import (
    ALBUM_LENGTHS,
    CSV_COLUMNS,
    CSV_HEADER,
    REFRESHED_ALBUMS,
)
from tallyloom.sources.exports import EXPORT, CsvExports
from tallyloom.sources.files import Folder
from tallyloom.sources.scratch import Workspace, materialize
from tallyloom.sources.warehouse import Warehouse


def publish_album_lengths(warehouse: Warehouse, destination: Folder) -> None:
    """Publish the stored extract as ``album_lengths.csv``, overwriting the previous export."""
    export_name = F.lit(ALBUM_LENGTHS.name).alias(EXPORT)
    records = (
        warehouse.open(ALBUM_LENGTHS)
        .read()
        .withColumnsRenamed(CSV_HEADER)
        .select(export_name, "*")
    )
    CsvExports(destination, CSV_COLUMNS).publish(
        warehouse.spark.range(1).select(export_name), records
    )


def publish_playlists(
    destination: Folder,
    catalog: Catalog,
    names: Sequence[str] | None = None,
    selection: ListingFilter = DEFAULT_LISTING_FILTER,
) -> None:
    """Publish one CSV export per playlist in ``names`` (all by default), named after the playlist.

    Each export overwrites the previous one at its path. A playlist without albums gets a header-only
    export, and the exports of other playlists are left unchanged.
    """
    catalog = catalog.only(names)
    facts = model.deduplicate_albums(catalog.albums, *model.album_facts())
    _publish_exports(
        destination,
        catalog.playlists,
        model.get_playlist_albums(catalog, selection),
        facts,
    )


def refresh_playlists(
    warehouse: Warehouse,
    destination: Folder,
    catalog: Catalog,
    incoming_albums: DataFrame,
    selection: ListingFilter = DEFAULT_LISTING_FILTER,
) -> DataFrame:
    """Republish the exports in which incoming album documents add or change a record.

    Incoming albums are upserted into the warehouse only after their exports are written, so the next
    run recovers an interrupted refresh and repeating a completed one writes no file. Returns, per
    playlist, the added and changed album counts and the published record count and total length.
    """
    refreshed_table = warehouse.open(REFRESHED_ALBUMS)
    key_columns = ["album_uri"]
    # CSV cannot distinguish null from an empty string, so treat them as equal when detecting changes.
    normalized_record = F.struct(
        *(
            F.nullif(F.col(name).cast("string"), F.lit(""))
            for name in ALBUM_FACT_COLUMNS
        )
    )

    def upsert_facts(facts: DataFrame, updates: DataFrame) -> DataFrame:
        return upsert(facts, updates, key_columns, replace=ALBUM_FACT_COLUMNS).drop(
            ACTION_COLUMN
        )

    with Workspace() as workspace:
        incoming_facts = workspace.store(
            model.deduplicate_albums(incoming_albums, *model.album_facts())
        )
        existing_facts = model.deduplicate_albums(catalog.albums, *model.album_facts())
        existing_facts = workspace.store(
            upsert_facts(existing_facts, refreshed_table.read())
        )
        changes = (
            incoming_facts.select(*key_columns, normalized_record.alias("new"))
            .join(
                existing_facts.select(*key_columns, normalized_record.alias("old")),
                key_columns,
                "left",
            )
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .select(*key_columns, F.col("old").isNull().alias("is_new"))
        )
        playlist_albums = workspace.store(model.get_playlist_albums(catalog, selection))
        change_counts = materialize(
            join_lookup(playlist_albums, changes, key_columns)
            .groupBy("playlist_uri")
            .agg(
                F.count_if("is_new").alias("n_added"),
                F.count_if(~F.col("is_new")).alias("n_changed"),
            )
        )
        stale_playlists = catalog.playlists.join(
            change_counts, "playlist_uri", "left_semi"
        )
        _publish_exports(
            destination,
            stale_playlists,
            playlist_albums,
            upsert_facts(existing_facts, incoming_facts),
        )
        refreshed_table.upsert(incoming_facts, replace=ALBUM_FACT_COLUMNS)

    published_by_playlist = read_published(destination).groupBy("playlist_name")
    export_totals = published_by_playlist.agg(
        F.count("*").alias("n_records"), total("album_length").alias("total_length_ms")
    )
    is_republished = F.col("n_added").isNotNull().alias("republished")
    return (
        catalog.playlists.join(change_counts, "playlist_uri", "left")
        .select(
            F.col("name").alias("playlist_name"), "n_added", "n_changed", is_republished
        )
        .join(export_totals, "playlist_name", "left")
        .fillna(0)
    )


def read_published(destination: Folder) -> DataFrame:
    """Read the published records of all playlists. Empty strings are read back from CSV as null."""
    return (
        CsvExports(destination, CSV_COLUMNS).read().toDF("playlist_name", *CSV_HEADER)
    )


def _publish_exports(
    destination: Folder,
    playlists: DataFrame,
    playlist_albums: DataFrame,
    facts: DataFrame,
) -> None:
    names = playlists.withColumnRenamed("name", EXPORT)
    records = join_lookup(
        join_lookup(playlist_albums, names, ["playlist_uri"]), facts, ["album_uri"]
    )
    CsvExports(destination, CSV_COLUMNS).publish(
        names, records.withColumnsRenamed(CSV_HEADER)
    )
