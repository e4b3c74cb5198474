"""Select the top or latest rows per group without collecting the whole group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per group, with a 1-based row number in ``place``.

    Each task applies the limit before the shuffle, so skewed groups stay small. Spark applies this
    optimization for limits up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_columns``."""
    return top_n_per_group(
        df, keys, [F.desc(name) for name in version_columns], 1
    ).drop("place")


def filter_groups_by_first_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    condition: Column,
) -> DataFrame:
    """Keep groups whose first row satisfies ``condition``. Intended for groups of bounded size."""
    first_row_matches = F.first(condition).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("_passed", first_row_matches).filter("_passed").drop("_passed")
