"""Schemas and readers for the corpus input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COLUMN_TYPES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "pages": {"page_id": "bigint", "url": "string"},
    "benchmark": {"item_id": "string", "text": "string"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, casting columns in ``COLUMN_TYPES`` and keeping others."""
    casts = {
        column: F.col(column).cast(dtype)
        for column, dtype in COLUMN_TYPES[name].items()
    }
    return spark.read.parquet(f"{data_dir}/{name}.parquet").withColumns(casts)


def is_held_out(id_column: str) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never trained on."""
    return F.crc32(F.col(id_column).cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not in the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out("doc_id"))
