"""Detect duplicate editions of an album across URIs, so the trend counts each album once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.parsing import trim_to_null
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.albums.model import first_artist, release_year


def earliest_album_value(value: Column | str, *tie_breakers: str) -> Column:
    """Aggregate to the earliest album's ``value``, by year (nulls last), ``tie_breakers``, then URI."""
    return F.min_by(
        value, F.struct(F.col("year").isNull(), "year", *tie_breakers, "album_uri")
    )


def find_duplicate_editions(albums: DataFrame) -> DataFrame:
    """Map each album to the earliest edition with the same first artist and name.

    Names are trimmed and compared case-insensitively. An album with no artist or name maps to itself.
    """
    artist_uri = first_artist()["uri"]
    normalized_title = F.lower(trim_to_null("name"))
    fallback_key = F.when(artist_uri.isNull() | normalized_title.isNull(), F.col("uri"))
    dedup_key = F.struct(
        artist_uri.alias("artist"),
        normalized_title.alias("title"),
        fallback_key.alias("alone"),
    )
    editions = albums.select(
        F.col("uri").alias("album_uri"),
        dedup_key.alias("work"),
        release_year().alias("year"),
    ).distinct()
    duplicate_groups = (
        editions.groupBy("work")
        .agg(
            earliest_album_value("album_uri").alias("kept_uri"),
            F.count("*").alias("n_editions"),
        )
        .filter(F.col("n_editions") > 1)
    )
    return join_lookup(editions, duplicate_groups, ["work"], "left").select(
        F.col("album_uri").alias("uri"),
        F.coalesce("kept_uri", "album_uri").alias("kept_uri"),
        F.coalesce("n_editions", F.lit(1)).alias("n_editions"),
    )
