"""Mix data sources to target weights by Poisson resampling, using only built-in functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    bind_once,
    prefix_sums,
    unique_column_name,
    text_or_empty,
)
from tallyloom.sources.scratch import materialize

# To avoid skew, documents that may exceed this many copies are repartitioned in blocks of this size.
COPIES_PER_BLOCK = 64
# Tail probability beyond this many standard deviations is below the resolution of a 53-bit draw.
_TAIL_STDDEVS = 9


def compute_source_sizes(
    docs: DataFrame, size: Column, source_column: str = "source"
) -> DataFrame:
    """Sum a ``size`` expression, such as character count, token count or 1, per ``source``."""
    doc_sizes = docs.select(
        F.col(source_column).alias("source"), size.cast("double").alias("size")
    )
    return materialize(doc_sizes.groupBy("source").agg(F.sum("size").alias("size")))


def fixed_weights(
    spark: SparkSession, weights: Mapping[str | None, float]
) -> DataFrame:
    """Create a DataFrame of ``source`` and ``weight`` from a mapping."""
    rows = [
        F.struct(
            F.lit(source).cast("string").alias("source"),
            F.lit(float(weight)).alias("weight"),
        )
        for source, weight in weights.items()
    ]
    rows_array = F.array(*rows).cast("array<struct<source:string,weight:double>>")
    return spark.range(1).select(F.inline(rows_array))


def compute_temperature_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Weight each source by ``size ** exponent``: 1 is proportional to size and 0 is uniform."""
    return sizes.select("source", F.pow("size", exponent).alias("weight"))


def compute_sampling_rates(
    sizes: DataFrame, weights: DataFrame, epochs: float = 1.0
) -> DataFrame:
    """Compute the sampling ``rate`` each ``source`` needs to reach its target weight.

    The target mixture is ``epochs`` times the size of the corpus. Weights are summed per source and
    normalized. Sources without a positive weight and size are omitted. Null is treated as a regular
    source.
    """
    source_weights = weights.groupBy(F.col("source").alias("weighted")).agg(
        F.sum("weight").alias("weight")
    )
    weighted_sizes = sizes.join(
        source_weights, F.col("source").eqNullSafe(F.col("weighted"))
    ).filter((F.col("weight") > 0) & (F.col("size") > 0))
    normalized_weight = F.col("weight") / weighted_sizes.agg(F.sum("weight")).scalar()
    target_size = normalized_weight * epochs * sizes.agg(F.sum("size")).scalar()
    return weighted_sizes.select("source", (target_size / F.col("size")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    rates: DataFrame,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times and globally shuffle the copies.

    The Poisson mean is the source's rate in ``rates``, as returned by :func:`compute_sampling_rates`.
    A document may get zero copies, and is always dropped if its source has no rate. Each copy has
    the input columns, a zero-based ``copy`` number and the ``shuffle_key`` that the output is sorted
    by. Existing columns with those two names are overwritten.

    Counts and order are derived from a hash of the seed, id and text, so they are deterministic
    across task retries and repartitioning. Rows with a null id or null or empty text are sampled
    normally, and duplicate rows each get the same count. Empty input returns no rows.
    """
    dist_col, count_col, block_col = (
        unique_column_name(docs, name) for name in ("law", "count", "block")
    )
    distributions = materialize(
        rates.select(_poisson_cdf(F.col("source"), F.col("rate")).alias(dist_col))
    )
    doc_hash = F.xxhash64(F.lit(seed), id_column, text_or_empty(text_column))
    uniform = F.shiftrightunsigned(doc_hash, 11) / 2.0**53
    is_high_rate = (
        F.col(dist_col)["least"] + F.size(F.col(dist_col)["cdf"]) > COPIES_PER_BLOCK
    )

    def sample_blocks(source_dists: DataFrame) -> DataFrame:
        joined = docs.join(
            source_dists, F.col(source_column).eqNullSafe(F.col(dist_col)["source"])
        )
        with_counts = joined.withColumn(
            count_col,
            bind_once(uniform, lambda draw: _inverse_cdf(F.col(dist_col), draw)),
        )
        block_starts = F.sequence(
            F.lit(0), F.col(count_col) - 1, F.lit(COPIES_PER_BLOCK)
        )
        return with_counts.drop(dist_col).withColumn(
            block_col, F.explode(F.when(F.col(count_col) > 0, block_starts))
        )

    blocks = sample_blocks(distributions.filter(~is_high_rate))
    high_rate_dists = distributions.filter(is_high_rate)
    if not high_rate_dists.isEmpty():
        blocks = blocks.union(
            sample_blocks(high_rate_dists).repartition(doc_hash, F.col(block_col))
        )
    last_copy = F.least(F.col(block_col) + COPIES_PER_BLOCK, F.col(count_col)) - 1
    return (
        blocks.withColumn("copy", F.explode(F.sequence(block_col, last_copy)))
        .withColumn("shuffle_key", F.xxhash64(doc_hash, "copy"))
        .drop(count_col, block_col)
        .orderBy("shuffle_key")
    )


def mix_with_temperature(
    docs: DataFrame, exponent: float = 0.5, epochs: float = 1.0, seed: int = 0
) -> DataFrame:
    """Run :func:`mix_sources` with temperature weights based on each source's total text length.

    Expects ``doc_id``, ``text`` and ``source`` columns.
    """
    sizes = compute_source_sizes(docs, F.length(text_or_empty("text")))
    return mix_sources(
        docs,
        compute_sampling_rates(
            sizes, compute_temperature_weights(sizes, exponent), epochs
        ),
        seed,
    )


def _poisson_cdf(source: Column, rate: Column) -> Column:
    """Build a struct with the source's Poisson ``cdf``, tabulated from the count ``least`` upward.

    Probabilities are computed relative to that of ``least`` to avoid underflow at any rate.
    """
    half_width = _TAIL_STDDEVS * F.sqrt(rate)
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))
    counts = F.sequence(min_count, F.ceil(rate + half_width) + 2 * _TAIL_STDDEVS)
    log_ratios = F.transform(
        counts, lambda k: F.when(k > min_count, F.log(rate / k)).otherwise(0.0)
    )
    masses = F.transform(
        prefix_sums(log_ratios),
        lambda log_mass: F.coalesce(F.exp(log_mass), F.lit(0.0)),
    )
    cdf = bind_once(
        prefix_sums(masses),
        lambda sums: F.transform(sums, lambda p: p / F.element_at(sums, -1)),
    )
    return F.struct(source.alias("source"), min_count.alias("least"), cdf.alias("cdf"))


def _inverse_cdf(distribution: Column, uniform: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds the uniform draw."""
    return distribution["least"] + F.size(
        F.filter(distribution["cdf"], lambda p: p <= uniform)
    )
