"""SimHash near-duplicate detection using deletion variants of fingerprint segments.

If two fingerprints differ in at most ``d`` bits, one of ``d // 2 + 1`` segments differs in at most
one bit. Each segment is indexed once per bit, with that bit as a wildcard, so candidate pairs can
be found with an equi-join. Segments are about twice as long as exact matching would allow, which
makes buckets far smaller. Fingerprints are deduplicated first, however many documents share them.
"""

from functools import reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import unique_column_name, document_key, text_or_empty
from tallyloom.operators.graph import connected_components_from_edges
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import Workspace, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Above roughly this size, re-indexing a bucket is cheaper than comparing its members pairwise.
MAX_BUCKET_SIZE = 1024

_FINGERPRINT_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def simhash_fingerprint(
    text: Column | str, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than one
    shingle is treated as a single shingle. Null text or text without words has fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_compute_simhash(text.as_py(), shingle_words) for text in texts),
            pa.int64(),
        )

    return simhash(text_or_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and
    ``component_id`` is the smallest id in the connected component. Null and empty texts are
    duplicates of each other. Rows with a null id still link other rows, but ``component_id`` is
    null only if every member's id is null. Duplicate rows each produce an output row, an empty
    input gives an empty result, and other columns are ignored.
    """
    fingerprints, representatives = _cluster_documents(
        docs, max_distance, shingle_words, id_column, text_column
    )
    return join_lookup(fingerprints, representatives, ["fingerprint"]).select(
        F.col("doc.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shingle_words: int = SHINGLE_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged. Null ids sort last, and ties are broken by the text hash. Among
    rows with the same id and text, an arbitrary one is kept.
    """
    _, representatives = _cluster_documents(
        docs, max_distance, shingle_words, id_column, text_column
    )
    key_column = unique_column_name(docs, "doc")
    # Match the exact type of the stored keys so the join needs no cast and thus no second shuffle.
    doc_key = document_key(id_column, text_column).cast(
        representatives.schema["leader"].dataType
    )
    return (
        docs.withColumn(key_column, doc_key)
        .dropDuplicates([key_column])
        .join(
            representatives.select(F.col("leader").alias(key_column)).distinct(),
            key_column,
            "left_semi",
        )
        .drop(key_column)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Find all pairs ``a < b`` of distinct ``fingerprint`` values within ``max_distance`` bits.

    Buckets larger than ``max_bucket_size`` are not compared pairwise. Their members already agree
    on one segment, so they are re-indexed on the remaining bits, which loses no pairs. Each level
    of re-indexing multiplies the row count, so the size threshold grows with each level.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"the distance must be between 0 and {_FINGERPRINT_BITS - 1} bits"
        )
    n_segments = max_distance // 2 + 1
    fingerprint = F.col("fingerprint")
    pending = fingerprints.select(fingerprint, fingerprint.alias("rest"))
    pending = pending.withColumns(dict.fromkeys(["bucket", "side", "flip"], F.lit(0)))
    bit_width, pairs_by_level = _FINGERPRINT_BITS, []
    has_both_sides = F.bit_or("side").bitwiseXOR(F.bit_and("side")) == F.max("flip")
    with Workspace() as workspace:
        while True:
            variants = _expand_wildcard_buckets(pending, bit_width, n_segments)
            bit_width -= bit_width // n_segments
            max_bucket_size *= bit_width if pairs_by_level else 1
            bucket_sizes = workspace.store(
                variants.groupBy("bucket")
                .agg(F.when(has_both_sides, F.count("*")).alias("count"))
                .filter(F.col("count") > 1)
            )
            # The planner cannot estimate the number of variants per row and might broadcast them.
            members = workspace.store(
                variants.join(bucket_sizes, "bucket", "left_semi")
            )
            members = join_lookup(members, bucket_sizes, ["bucket"])
            needs_reindex = (F.col("count") > max_bucket_size) & F.lit(
                bit_width >= n_segments
            )
            pairs_by_level.append(
                _verify_bucket_pairs(members.filter(~needs_reindex), max_distance)
            )
            if bucket_sizes.filter(needs_reindex).isEmpty():
                return materialize(reduce(DataFrame.union, pairs_by_level).distinct())
            pending = members.filter(needs_reindex)


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(shingle_size)), strict=False),
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while batch := list(islice(shingles, _SHINGLE_BATCH_SIZE)):
        digests = b"".join([xxhash.xxh64_digest(shingle, _SEED) for shingle in batch])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, _FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _cluster_documents(
    docs: DataFrame,
    max_distance: int,
    shingle_words: int,
    id_column: str,
    text_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Map each ``doc`` to its ``fingerprint``, and that to its representative doc (``leader``)."""
    fingerprints = materialize(
        docs.select(
            document_key(id_column, text_column).alias("doc"),
            simhash_fingerprint(text_column, shingle_words).alias("fingerprint"),
        )
    )
    min_doc = F.min(F.struct(F.col("doc.id").isNull(), "doc"))["doc"]
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(min_doc.alias("doc"))
    )
    components = connected_components_from_edges(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance), "a", "b"
    )
    component_docs = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint"
    )
    component_min_docs = component_docs.groupBy("component").agg(
        min_doc.alias("leader")
    )
    assignments = join_lookup(
        components.toDF("fingerprint", "component"), component_min_docs, ["component"]
    )
    representatives = distinct_fingerprints.join(assignments, "fingerprint", "left")
    return fingerprints, representatives.select(
        "fingerprint", F.coalesce("leader", "doc").alias("leader")
    )


def _expand_wildcard_buckets(
    fingerprints: DataFrame, bit_width: int, n_segments: int
) -> DataFrame:
    """Emit one row per bit of ``rest``, bucketed by its segment with that bit masked out.

    The bits outside the segment become the new ``rest``. Identical segments would collide under
    every wildcard, so for all but a segment's first wildcard, the masked bit is appended to
    ``side`` and flagged in ``flip``, and only rows on opposite sides are compared.
    """
    boundaries = [bit_width * i // n_segments for i in range(n_segments + 1)]
    wildcard_specs = [
        F.struct(
            F.lit(bit).alias("wildcard"),
            F.lit(int(bit > low)).alias("is_later"),
            _mask_literal(2**high - 2**low - 2**bit).alias("compared"),
            _mask_literal(2**low - 1).alias("below"),
            _mask_literal(2**bit_width - 2**high).alias("above"),
            F.lit(high - low).alias("length"),
        )
        for low, high in pairwise(boundaries)
        for bit in range(low, high)
    ]

    def apply_mask(mask_column: str) -> Column:
        return F.col("rest").bitwiseAND(F.col(mask_column))

    shifted_high_bits = F.call_function(
        "shiftrightunsigned", apply_mask("above"), F.col("length")
    )
    wildcard_bit = F.getbit("rest", "wildcard") * F.col("is_later")
    return fingerprints.select("*", F.inline(F.array(*wildcard_specs))).select(
        "fingerprint",
        F.xxhash64("bucket", "wildcard", apply_mask("compared")).alias("bucket"),
        apply_mask("below").bitwiseOR(shifted_high_bits).alias("rest"),
        (2 * F.col("side") + wildcard_bit).alias("side"),
        (2 * F.col("flip") + F.col("is_later")).alias("flip"),
    )


def _mask_literal(mask: int) -> Column:
    return F.lit(
        mask - 2**_FINGERPRINT_BITS if mask >= 2 ** (_FINGERPRINT_BITS - 1) else mask
    ).cast("bigint")


def _verify_bucket_pairs(members: DataFrame, max_distance: int) -> DataFrame:
    opposite_side = F.col("side").bitwiseXOR(F.col("flip")).alias("side")
    candidates = members.select(
        "bucket", opposite_side, F.col("fingerprint").alias("b")
    )
    a, b = F.col("a"), F.col("b")
    return (
        members.select("bucket", "side", F.col("fingerprint").alias("a"))
        .join(candidates, ["bucket", "side"])
        .filter((a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_distance))
        .select(a, b)
    )
