"""Key-based merge operators: full outer join, upsert and row diff."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import concat_arrays
from tallyloom.operators.constraints import any_null, fail_on_violation

ACTION_COLUMN = "action"
_SIDES = ("stored", "incoming")


def full_outer_join_by_key(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join one-to-one, returning the keys and ``stored`` and ``incoming`` structs.

    A struct is null when the key is missing on that side. Null or duplicate keys fail the job.

    Uses a union and group-by because Spark loses the output partitioning after a full outer join.
    Preserving it lets the downstream write validate its keys without a second shuffle.
    """

    def pack_values(df: DataFrame, side: str) -> DataFrame:
        value_columns = [name for name in df.columns if name not in keys]
        return df.select(*keys, F.struct(*value_columns).alias(side))

    joined = (
        pack_values(stored, "stored")
        .unionByName(pack_values(incoming, "incoming"), allowMissingColumns=True)
        .repartition(*keys)
        .groupBy(*keys)
        .agg(
            *(F.first(side, ignorenulls=True).alias(side) for side in _SIDES),
            F.greatest(*(F.count(side) for side in _SIDES)).alias("_copies"),
        )
    )
    is_invalid_key = any_null(keys) | (F.col("_copies") > 1)
    return fail_on_violation(joined, is_invalid_key, "null or repeated key", keys).drop(
        "_copies"
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    *,
    replace: Sequence[str] = (),
    append: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Insert source rows with new keys and update target rows with matching keys.

    On a key conflict, ``replace`` columns take the incoming value, even if it is null. ``append``
    columns are concatenated with the incoming array, and deduplicated if ``distinct`` is set. All
    other columns are unchanged. Adds an ``action`` column: ``inserted``, ``updated`` or ``kept``.
    """
    value_columns = [name for name in target.columns if name not in keys]
    if unknown_columns := {*replace, *append} - set(value_columns):
        raise ValueError(f"not value columns of the target: {sorted(unknown_columns)}")
    stored = F.col("stored")
    incoming = F.col("incoming")

    def choose_by_action(inserted: Column, kept: Column, updated: Column) -> Column:
        return (
            F.when(stored.isNull(), inserted)
            .when(incoming.isNull(), kept)
            .otherwise(updated)
        )

    def resolve_conflict(name: str) -> Column:
        if name in append:
            appended = concat_arrays(stored[name], incoming[name])
            return F.array_distinct(appended) if distinct else appended
        return incoming[name] if name in replace else stored[name]

    merged = {
        name: choose_by_action(incoming[name], stored[name], resolve_conflict(name))
        for name in value_columns
    }
    merged[ACTION_COLUMN] = choose_by_action(
        F.lit("inserted"), F.lit("kept"), F.lit("updated")
    )
    joined = full_outer_join_by_key(target, source.select(*target.columns), keys)
    return joined.withColumns(merged).select(*target.columns, ACTION_COLUMN)


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the null-safe symmetric difference, with ``change`` as ``removed`` or ``added``."""
    signed = old.withColumn("_sign", F.lit(-1)).unionByName(
        new.withColumn("_sign", F.lit(1))
    )
    change = F.when(F.max("_sign") < 0, "removed").when(F.min("_sign") > 0, "added")
    return (
        signed.groupBy(*old.columns)
        .agg(change.alias("change"))
        .dropna(subset=["change"])
    )
