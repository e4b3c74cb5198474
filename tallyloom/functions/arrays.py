"""Array expressions that handle null and empty arrays safely."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_arrays(left: Column, right: Column) -> Column:
    """Concatenate ``left`` and ``right``, treating a null side as empty."""
    return F.coalesce(F.concat(left, right), left, right)


def array_length(values: Column | str) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return F.coalesce(F.array_size(values), F.lit(0))


def array_total(values: Column | str, data_type: str = "bigint") -> Column:
    """Sum the non-null elements, returning 0 if there are none."""
    zero = F.lit(0).cast(data_type)
    total = F.aggregate(values, zero, lambda acc, x: acc + F.coalesce(x, zero))
    return F.coalesce(total, zero)


def resize_array(counts: Column, length: Column) -> Column:
    """Truncate or zero-pad an array of counts to exactly ``length`` elements."""
    zeros = F.array_repeat(F.lit(0).cast("bigint"), length - array_length(counts))
    return F.slice(concat_arrays(counts, zeros), 1, length)


def inclusive_range(start: Column, end: Column) -> Column:
    """Return the integers or dates from ``start`` to ``end`` inclusive, or null if there are none.

    An unguarded ``sequence`` would return a descending range when ``start`` is after ``end``.
    """
    return F.when(start <= end, F.sequence(start, end))


def collect_ordered(item: Column, order_by: Sequence[str]) -> Column:
    """Collect a group's items into an array, sorted ascending by ``order_by`` with nulls last."""
    sort_keys = [
        key for name in order_by for key in (F.col(name).isNull(), F.col(name))
    ]
    return F.sort_array(F.collect_list(F.struct(*sort_keys, item.alias("_item"))))[
        "_item"
    ]


def consecutive_runs(numbers: Column) -> Column:
    """Group sorted, distinct integers into consecutive runs, as an array of (start, length)."""
    starts = F.filter(
        numbers, lambda value, i: ~F.get(numbers, i - 1).eqNullSafe(value - 1)
    )
    ends = F.filter(
        numbers, lambda value, i: ~F.get(numbers, i + 1).eqNullSafe(value + 1)
    )
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start + 1).alias("length")
        ),
    )


def longest_run(runs: Column) -> Column:
    """Return the longest run from :func:`consecutive_runs`, choosing the earliest on ties."""
    position = F.array_position(runs["length"], F.array_max(runs["length"]))
    return F.get(runs, position.cast("int") - 1)
