"""Primary key and allowed-value constraints, which Parquet does not enforce.

The ``enforce`` functions add their check to the query plan, so it needs no extra pass and fails the
action on the first invalid row. :func:`find_key_violations` reports violations instead of failing.
"""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyloom.errors import ConstraintError

_OPENING = "Constraint violated: <<"
_CLOSING = ">>"


def any_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def fail_on_violation(
    df: DataFrame, is_invalid: Column, description: str, report_columns: Sequence[str]
) -> DataFrame:
    """Pass rows through, raising an error with the ``report_columns`` values of an invalid row."""
    values = F.to_json(F.struct(*report_columns), {"ignoreNullFields": "false"})
    message = F.concat(F.lit(f"{_OPENING}{description} "), values, F.lit(_CLOSING))
    return df.filter(F.when(is_invalid, F.raise_error(message)).otherwise(True))


@contextmanager
def constraint_errors(subject: str) -> Iterator[None]:
    """Re-raise a task failure from :func:`fail_on_violation` as a :class:`ConstraintError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        violation = re.search(f"{_OPENING}(.*?){_CLOSING}", str(error))
        if violation is None:
            raise
        raise ConstraintError(f"{subject}: {violation[1]}") from error


def enforce_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail on null or duplicate keys.

    Input that was last grouped by the key columns, or a subset of them, is sorted without another
    shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    is_invalid = any_null(keys) | (F.col("_copy") > 1)
    return fail_on_violation(
        df.withColumn("_copy", row_number), is_invalid, "null or repeated key", keys
    ).drop("_copy")


def enforce_domain(
    df: DataFrame, column: str, allowed_values: Sequence[str]
) -> DataFrame:
    """Fail on non-null values of ``column`` that are not in ``allowed_values``."""
    description = f"value outside ({', '.join(allowed_values)})"
    return fail_on_violation(
        df, ~F.col(column).isin(*allowed_values), description, [column]
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key value that contains a null or is duplicated.

    ``n_rows`` counts its rows and ``n_variants`` its distinct rows, so 1 means exact duplicates.
    """
    variants_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    return (
        variants_df.groupBy(*keys)
        .agg(
            F.when(any_null(keys), "null_key").otherwise("repeated").alias("problem"),
            F.sum("_copies").alias("n_rows"),
            F.count("*").alias("n_variants"),
        )
        .filter(any_null(keys) | (F.col("n_rows") > 1))
    )
