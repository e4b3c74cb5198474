"""Utilities for starting, resuming and replaying streaming jobs."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyloom.errors import LoadOrderError
from tallyloom.sources.raw import stream_raw
from tallyloom.sources.scratch import create_scratch_folder
from tallyloom.sources.warehouse import StoredTable, Table, Warehouse

# Maximum batch size, in rows, for broadcasting the batch's 8-byte key hashes.
BROADCAST_ROWS = 2_000_000

# Small row groups let many tasks read a delivery in parallel even if it has only a few files.
_ROW_GROUP_BYTES = 4 << 20


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the warehouse it is written to."""

    warehouse: Warehouse
    rows: DataFrame
    number: int

    def pending(self, table: Table) -> StoredTable | None:
        """Return the opened table, or None if this batch has already been committed to it."""
        stored_table = self.warehouse.open(table)
        if stored_table.progress is not None and stored_table.progress > self.number:
            raise LoadOrderError(
                f"{table.name} holds batch {stored_table.progress} but the stream is at {self.number};"
                " its saved progress is missing or out of date"
            )
        return None if stored_table.progress == self.number else stored_table

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table unless this batch has already been committed to it."""
        if stored_table := self.pending(table):
            stored_table.append(rows, progress=self.number)


def prefilter_candidates(
    stored_df: DataFrame, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Filter ``stored_df`` to the rows that may match ``incoming_df`` on ``columns``.

    For a small batch, the key hashes are broadcast and applied at the scan, so the downstream join
    avoids shuffling all stored rows. For a larger batch, ``stored_df`` is returned unfiltered and
    the downstream join does all the matching.
    """
    if incoming_df.count() > BROADCAST_ROWS:
        return stored_df
    key_hash = F.xxhash64(*columns)
    hashes_df = F.broadcast(incoming_df.select(key_hash.alias("_digest")))
    return stored_df.join(hashes_df, key_hash == F.col("_digest"), "left_semi")


def read_stored_candidates(
    table: StoredTable, incoming_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Apply :func:`prefilter_candidates` to the current rows of a table amended by ``columns``."""
    return table.read_narrowed(
        lambda stored_df: prefilter_candidates(stored_df, incoming_df, columns)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming job, defined by a raw source table and a micro-batch handler.

    Attributes:
        name: The name of the job's checkpoint directory within the warehouse.
        source: The raw table to read as a file stream.
        arrival: The source column that defines arrival order.
        table: The job's output table.
        apply: Writes one batch. It must be idempotent, skipping tables that already have the batch.
    """

    name: str
    source: str
    arrival: str
    table: Table
    apply: Callable[[MicroBatch], None]

    def start(
        self,
        warehouse: Warehouse,
        inbox: str,
        every: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start streaming files from ``inbox``, resuming from the last checkpoint.

        ``every`` sets the trigger interval, for example ``"10 minutes"``. By default, the query
        processes all available files and then stops.
        """
        checkpoint_dir = warehouse.folder / "_streams" / self.name
        if not checkpoint_dir.names():
            self._require_empty(warehouse, "the stream's saved progress is missing")
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_raw(warehouse.spark, inbox, self.source, files_per_batch)
            .writeStream.foreachBatch(
                lambda df, batch_id: self.apply(MicroBatch(warehouse, df, batch_id))
            )
            .option("checkpointLocation", checkpoint_dir.uri)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, warehouse: Warehouse, inbox: str) -> None:
        """Process the files added to ``inbox`` since the last run, then stop."""
        self.start(warehouse, inbox).awaitTermination()

    def replay(
        self, warehouse: Warehouse, archive_df: DataFrame, num_deliveries: int = 3
    ) -> None:
        """Replay archived data through the job, in arrival order, into an empty warehouse.

        The stream stops after each delivery and resumes from its checkpoint for the next one.
        """
        self._require_empty(warehouse, "a replay would count them again")
        quantiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
        bounds = archive_df.agg(
            F.percentile_approx(self.arrival, quantiles, 100)
        ).scalar()
        bound_conditions = [
            F.col(self.arrival) > F.col("bounds")[i] for i in range(num_deliveries - 1)
        ]
        delivery_index = sum(
            (condition.cast("int") for condition in bound_conditions), F.lit(0)
        )
        scratch_dir = create_scratch_folder(warehouse.spark)
        staging_dir = scratch_dir / "waiting"
        inbox = scratch_dir / "inbox"
        deliveries_df = archive_df.withColumn("bounds", bounds).withColumn(
            "delivery", delivery_index
        )
        writer = deliveries_df.drop("bounds").write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(staging_dir.uri)
        for name in staging_dir.names():
            if not name.startswith("delivery="):
                continue
            if not (staging_dir / name).move_to(inbox / name.replace("=", "-")):
                raise OSError(f"could not move {name} into {inbox.uri}")
            self.catch_up(warehouse, inbox.uri)

    def _require_empty(self, warehouse: Warehouse, reason: str) -> None:
        if warehouse.open(self.table).progress is not None:
            raise LoadOrderError(
                f"{self.table.name} already holds batches, and {reason}"
            )
