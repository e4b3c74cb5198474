"""Incremental upserts of yearly deliveries into the film credits table.

The key is the actor id and film id. Within a delivery, exact duplicates are deduplicated.
Conflicting rows for the same key are all rejected, since there is no way to tell which is correct.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import LoadOrderError
from tallyloom.operators.constraints import any_null
from tallyloom.operators.merge import upsert
from tallyloom.plans.actors.tables import FILM_CREDITS, REJECTED_CREDITS
from tallyloom.sources.scratch import materialize
from tallyloom.sources.warehouse import StoredTable, Warehouse

_KEY = FILM_CREDITS.key
_DELIVERY_KEY = [*_KEY, "delivery_year"]
_INSERT_ONLY_COLUMNS = ("actor", "film", "year")
_UPDATABLE_COLUMNS = ("votes", "rating")


def merge_deliveries(
    warehouse: Warehouse, credits: DataFrame, last_delivery: int
) -> None:
    """Upsert unprocessed deliveries through ``last_delivery`` into the credits table.

    New keys are inserted; existing keys take only the incoming votes and rating. Rejected rows are
    written to the quarantine table with a rejection reason.
    """
    table = warehouse.open(FILM_CREDITS)
    quarantine = warehouse.open(REJECTED_CREDITS)
    if quarantine.progress is not None and quarantine.progress > last_delivery:
        raise LoadOrderError(
            f"the delivery of {quarantine.progress} has already been taken in"
        )
    if table.progress == last_delivery:
        return
    pending = _unseen(credits.filter(F.col("delivery_year") <= last_delivery), table)
    ambiguous_keys = materialize(find_ambiguous_keys(pending))
    rejected = get_rejected_credits(_unseen(pending, quarantine), ambiguous_keys)
    quarantine.append(rejected, progress=last_delivery)
    accepted = get_accepted_credits(pending, ambiguous_keys)
    merged = upsert(
        table.read(), accepted, _KEY, replace=[*_UPDATABLE_COLUMNS, "last_delivery"]
    )
    table.overwrite(merged, progress=last_delivery)


def find_ambiguous_keys(deliveries: DataFrame) -> DataFrame:
    """Return the keys with conflicting rows within a delivery, along with its ``delivery_year``."""
    credit = F.struct(*_INSERT_ONLY_COLUMNS, *_UPDATABLE_COLUMNS)
    return (
        deliveries.filter(~any_null(_KEY))
        .groupBy(*_DELIVERY_KEY)
        .agg((F.min(credit) != F.max(credit)).alias("differs"))
        .filter("differs")
        .drop("differs")
    )


def get_rejected_credits(deliveries: DataFrame, ambiguous_keys: DataFrame) -> DataFrame:
    """Return distinct rejected rows, with ``reason`` set to ``null_key`` or ``ambiguous_key``."""
    conflicting = deliveries.join(ambiguous_keys, _DELIVERY_KEY, "left_semi")
    rejected = deliveries.filter(any_null(_KEY)).unionByName(conflicting)
    reason = F.when(any_null(_KEY), "null_key").otherwise("ambiguous_key")
    return rejected.distinct().withColumn("reason", reason)


def get_accepted_credits(deliveries: DataFrame, ambiguous_keys: DataFrame) -> DataFrame:
    """Reduce valid rows to one per key, equivalent to upserting the deliveries oldest first."""
    return (
        deliveries.filter(~any_null(_KEY))
        .join(ambiguous_keys, _DELIVERY_KEY, "left_anti")
        .groupBy(*_KEY)
        .agg(
            *(
                F.min_by(name, "delivery_year").alias(name)
                for name in _INSERT_ONLY_COLUMNS
            ),
            *(
                F.max_by(name, "delivery_year").alias(name)
                for name in _UPDATABLE_COLUMNS
            ),
            F.min("delivery_year").alias("first_delivery"),
            F.max("delivery_year").alias("last_delivery"),
        )
    )


def _unseen(credits: DataFrame, table: StoredTable) -> DataFrame:
    if table.progress is None:
        return credits
    return credits.filter(F.col("delivery_year") > table.progress)
