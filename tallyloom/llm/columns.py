"""Column expressions for strings and arrays. All run in near-linear time in the input length."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    An alias does not guarantee this: the optimizer may inline it into a lambda, where it would be
    re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def text_or_empty(column: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    slow_path = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(slow_path)


def split_words(text: Column, separator: str = r"\s") -> Column:
    """Split text on the ``separator`` regex (default: ASCII whitespace), dropping empty tokens."""
    return F.array_remove(F.split(text, separator), "")


def index_range(count: Column) -> Column:
    """Return the integers in ``[0, count)``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def map_sliding_windows(
    items: Column, size: int, func: Callable[..., Column]
) -> Column:
    """Apply ``func(*window)`` to each sliding window of ``size`` consecutive items, in order."""

    def map_windows(arr: Column) -> Column:
        return F.transform(
            index_range(F.size(arr) - size + 1),
            lambda i: func(arr[i], *(arr[i + offset] for offset in range(1, size))),
        )

    return bind_once(items, map_windows)


def phrase(*parts: Column) -> Column:
    """Join words or arrays of words with spaces."""
    return F.concat_ws(" ", *parts)


def between(items: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice ``[start, end)`` of an array, clamped to its bounds."""
    clamped_start = F.greatest(start, F.lit(0))
    return F.slice(items, clamped_start + 1, F.greatest(end - clamped_start, F.lit(0)))


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of an array.

    Uses a stride-doubling (Hillis-Steele) scan to avoid growing an array one element at a time.
    """

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            sums, lambda x, i: F.when(i < stride, x).otherwise(x + sums[i - stride])
        )

    return bind_once(
        numbers,
        lambda arr: F.aggregate(
            index_range(F.length(F.bin(F.size(arr)))), arr, scan_step
        ),
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a document's join key: a struct of its ``id`` and the ``hash`` of its text.

    The key is never null and distinguishes different texts that have the same id or a null id.
    """
    return F.struct(
        F.col(id_column).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("hash"),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of ``struct`` into top-level columns, replacing any of the same name."""
    temp_column = unique_column_name(df, "fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: F.col(temp_column)[field] for field in fields}).drop(
        temp_column
    )
