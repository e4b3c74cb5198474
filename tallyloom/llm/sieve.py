"""Bloom filter joins for large inputs where few rows match, using only built-in functions.

Joining a table that is too large to broadcast would shuffle every row on the other side. Instead,
a blocked Bloom filter of its keys is broadcast, in which each key sets a few bits of one 64-bit
block (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Only
rows that pass the filter are joined. There are no false negatives, so a saturated filter slows the
join down but never loses rows.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.bits import bit_value
from tallyloom.llm.columns import unique_column_name

# Maximum number of Bloom filter rows (block index and bits), regardless of table size. The false
# positive rate is about 1% with 10 million keys and 10% with 25 million.
BLOCKS = 2**21

_BITS_PER_KEY = 4


def add_prefilter_flag(
    rows: DataFrame, lookup: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` that is false only if ``lookup`` has no matching ``key``.

    The join key must have the same type on both sides. No row is shuffled, dropped or duplicated.
    """
    block_column = unique_column_name(rows, "block")
    bits_column = unique_column_name(rows, "bits")
    key_hash = F.xxhash64(key)
    block_index = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % BLOCKS
    mask = F.lit(0)
    for i in range(_BITS_PER_KEY):
        mask = mask.bitwiseOR(
            bit_value(F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int"))
        )
    bloom_filter = lookup.groupBy(block_index.alias(block_column)).agg(
        F.bit_or(mask).alias(bits_column)
    )
    return (
        rows.join(F.broadcast(bloom_filter), block_index == F.col(block_column), "left")
        .withColumn(flag_column, F.col(bits_column).bitwiseAND(mask).eqNullSafe(mask))
        .drop(block_column, bits_column)
    )


def join_with_prefilter(
    rows: DataFrame, lookup: DataFrame, key: str, how: Literal["left", "left_anti"]
) -> DataFrame:
    """Compute ``rows.join(lookup, key, how)``, reading both twice to avoid shuffling most rows."""
    flag_column = unique_column_name(rows, "passes")
    flagged = add_prefilter_flag(rows, lookup, key, flag_column)
    joined = flagged.filter(flag_column).drop(flag_column).join(lookup, key, how)
    return joined.unionByName(
        flagged.filter(~F.col(flag_column)).drop(flag_column), allowMissingColumns=True
    )
