"""Data quality checks for the raw tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.operators.constraints import find_key_violations
from tallyloom.sources.raw import read_raw

INTENDED_KEYS = {
    "actor_films": ("actorid", "filmid"),
    "devices": ("device_id",),
    "playlist_items": ("playlist_uri", "position"),
    "artist_albums": ("artist_uri", "position"),
    "albums": ("uri",),
}

# DuckDB reference SQL that the tests use to validate primary_key_violations.
PRIMARY_KEY_VIOLATIONS = """
WITH keyed AS (
    SELECT 'actor_films' AS table_name, actorid AS key_1, filmid AS key_2,
           actorid IS NULL OR filmid IS NULL AS has_null, to_json(t) AS content
    FROM actor_films t
    UNION ALL
    SELECT 'devices', device_id::TEXT, NULL, device_id IS NULL, to_json(t) FROM devices t
    UNION ALL
    SELECT 'playlist_items', playlist_uri, position::TEXT,
           playlist_uri IS NULL OR position IS NULL, to_json(t)
    FROM playlist_items t
    UNION ALL
    SELECT 'artist_albums', artist_uri, position::TEXT,
           artist_uri IS NULL OR position IS NULL, to_json(t)
    FROM artist_albums t
    UNION ALL
    SELECT 'albums', uri, NULL, uri IS NULL, to_json(t) FROM albums t
)
SELECT table_name, key_1, key_2, if(has_null, 'null_key', 'repeated') AS problem,
       count(*) AS n_rows, count(DISTINCT content) AS n_variants
FROM keyed
GROUP BY table_name, key_1, key_2, has_null
HAVING has_null OR count(*) > 1
"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the primary keys in the raw tables that contain a null or are duplicated."""

    def check_table(table_name: str, key_columns: Sequence[str]) -> DataFrame:
        key_values = F.array(*(F.col(column).cast("string") for column in key_columns))
        return find_key_violations(
            read_raw(spark, data_dir, table_name), key_columns
        ).select(
            F.lit(table_name).alias("table_name"),
            F.get(key_values, 0).alias("key_1"),
            F.get(key_values, 1).alias("key_2"),
            "problem",
            "n_rows",
            "n_variants",
        )

    return reduce(
        DataFrame.union, (check_table(name, key) for name, key in INTENDED_KEYS.items())
    )
