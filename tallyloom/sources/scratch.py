"""Scratch storage for intermediate results, under the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import TallyloomError
from tallyloom.sources.files import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's checkpoint folder, which must be configured except in local mode."""
    sc = spark.sparkContext
    uri = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if uri:
        return Folder(spark, uri)
    if sc.master.partition("[")[0] != "local":
        raise TallyloomError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyloom-"))
    return Folder(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create an empty folder shared by all executors and deleted when the application exits."""
    return TemporaryFolder(get_checkpoint_folder(spark), "tallyloom")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage. The checkpoint survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_checkpoint_folder(spark).uri)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table and read it back.

    This costs slightly more than :func:`checkpoint`, but gives the planner accurate size statistics
    and enables column pruning.
    """
    return _round_trip_parquet(
        rows, create_scratch_folder(rows.sparkSession), partition_by
    )


def _round_trip_parquet(
    rows: DataFrame, folder: Folder, partition_by: str | None = None
) -> DataFrame:
    path = (folder / "rows").uri
    if partition_by is not None:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Workspace:
    """A set of materialized tables that are deleted on request or when the ``with`` block exits."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *error: object) -> None:
        self.free(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`materialize`, keeping the table until it is freed."""
        folder = create_scratch_folder(rows.sparkSession)
        table = _round_trip_parquet(rows, folder)
        self._folders[table] = folder
        return table

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Store ``rows``, which may be derived from the stored ``table``, then free ``table``."""
        new_table = self.store(rows)
        self.free(table)
        return new_table

    def free(self, *tables: DataFrame) -> None:
        """Delete stored tables. They must not be read afterwards."""
        for table in tables:
            self._folders.pop(table).discard()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
