"""Schemas and readers for the raw input tables. Schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

ARTISTS_TYPE = "array<struct<uri:string,name:string>>"
TRACK_TYPE = f"struct<artists:{ARTISTS_TYPE}>"
TRACK_LIST_TYPE = "struct<items:array<struct<duration_ms:bigint>>>"

SCHEMAS = {
    "actor_films": (
        "actor string, actorid string, film string, year int, votes bigint, rating double,"
        " filmid string, delivery_year int"
    ),
    "web_events": (
        "user_id bigint, device_id bigint, host string, event_time timestamp_ntz, url string,"
        " received_at timestamp_ntz"
    ),
    "devices": "device_id bigint, browser_type string",
    "staged_events": (
        "line_id bigint, user_id string, device_id string, host string, event_time string"
    ),
    "playlists": "name string, playlist_uri string",
    "playlist_items": f"playlist_uri string, position bigint, track {TRACK_TYPE}",
    "artist_albums": (
        "artist_uri string, position bigint, album_uri string, album_type string,"
        " available_markets array<string>"
    ),
    "albums": (
        f"uri string, name string, release_date string, artists {ARTISTS_TYPE},"
        f" tracks {TRACK_LIST_TYPE}"
    ),
    "catalog_responses": (
        "response_id bigint, endpoint string, request_uri string, page_offset bigint,"
        " fetched_at timestamp_ntz, body string"
    ),
}
# Album documents from a second provider, in which editions of an album share the same recordings.
SCHEMAS["album_releases"] = SCHEMAS["albums"]

# Approximate maximum size of a streaming micro-batch, regardless of the backlog.
BYTES_PER_BATCH = 64 * 2**30


def read_raw(
    spark: SparkSession, folder: str, table_name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the Parquet, ORC or JSON Lines file or folder ``<folder>/<table_name>.<file_format>``."""
    reader = (
        spark.read.format(file_format)
        .schema(SCHEMAS[table_name])
        .option("mode", "FAILFAST")
    )
    return reader.load(f"{folder}/{table_name}.{file_format}")


def stream_raw(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files for ``table_name`` as they arrive anywhere under ``input_dir``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(input_dir)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(input_dir)
