"""Benchmark decontamination by winnowing, with built-in functions only.

Of every ``w`` consecutive ``k``-word grams, the one of least hash is a fingerprint. Texts that
share ``w + k - 1`` words therefore share a fingerprint, at the same place within those words
(Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003).
Documents and benchmark items are joined on fingerprints, and each hit is extended both ways by
comparing the words themselves. No shared window is missed, and no hash collision is taken for one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    ascii_lower,
    between,
    index_range,
    bind_once,
    map_sliding_windows,
    unique_column_name,
    document_key,
    text_or_empty,
    split_words,
)
from tallyloom.llm.sieve import join_with_prefilter, add_prefilter_flag
from tallyloom.llm.spans import total_span_length, merge_spans, span
from tallyloom.sources.scratch import materialize

WINDOW = 13
MIN_PERCENT = 5
# The benchmark's fingerprints are broadcast up to this size, and only their sieve beyond it.
BROADCAST_BYTES = 64 * 2**20

# Any ASCII character but a letter or digit. A list of characters matches faster than ranges do.
_SEPARATOR = (
    "["
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: float = MIN_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How much of each document occurs in the ``text`` of a ``benchmark`` item with an ``item_id``.

    Words are runs of digits, letters (A to Z in either case) and non-ASCII characters. A word is
    *hit* if it lies within ``window`` consecutive words of an item, or within a whole shorter
    item. The result has the id, ``n_words``, ``n_hit``, the hit ``spans`` of words, the sorted
    ``items`` that occur, and ``contaminated``: some words are hit, and at least ``min_percent``.

    There is one row per distinct id and text, so repeated rows count once, and null is an id like
    any other. Null and empty texts have no words, on either side. An item without an id hits words
    but is not listed. An empty benchmark hits nothing. Other columns are ignored.
    """
    report = _build_contamination_report(
        docs, benchmark, window, min_percent, id_column, text_column
    )
    return report.select(F.col("doc.id").alias(id_column), *report.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    min_percent: float = MIN_PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows that :func:`find_contamination` finds clean, unchanged and with their repeats."""
    report = _build_contamination_report(
        docs, benchmark, window, min_percent, id_column, text_column
    )
    key = unique_column_name(docs, "doc")
    rejected = materialize(
        report.filter("contaminated").select(F.col("doc").alias(key))
    )
    keyed = docs.withColumn(key, document_key(id_column, text_column))
    return join_with_prefilter(keyed, rejected, key, "left_anti").drop(key)


def _build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_percent: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    index, guarantees = _build_benchmark_index(benchmark, window)
    is_small = _estimate_index_bytes(index, window) <= BROADCAST_BYTES
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"), _tokenize(text_column)
    )

    def hits(guarantee: int) -> DataFrame:
        # Generated code builds a fingerprint's context only after the join has found it a partner.
        # A document's first fingerprint stays in any case, so that the document is reported.
        prints = _winnow_fingerprints(texts, guarantee, window)
        if not is_small:
            prints = add_prefilter_flag(prints, index, "hash", "passes").filter(
                "passes or is_first"
            )
            prints = prints.withColumn(
                "context", F.when(F.col("passes"), F.col("context"))
            )
        return (
            prints.join(F.broadcast(index) if is_small else index, "hash", "left")
            .filter(F.col("needed").isNotNull() | F.col("is_first"))
            .select("doc", "n_words", "item_id", _extend_match().alias("span"))
        )

    shared = reduce(DataFrame.union, map(hits, guarantees))
    n_hit = total_span_length(F.col("spans"))
    return (
        shared.groupBy("doc", "n_words")
        .agg(
            merge_spans(F.collect_set("span")).alias("spans"),
            F.collect_set(F.when(F.col("span").isNotNull(), F.col("item_id"))).alias(
                "items"
            ),
        )
        .select(
            "doc",
            F.col("n_words").cast("bigint"),
            n_hit.alias("n_hit"),
            "spans",
            F.sort_array("items").alias("items"),
            (
                (n_hit > 0) & (100.0 * n_hit >= F.col("n_words") * float(min_percent))
            ).alias("contaminated"),
        )
    )


def _build_benchmark_index(
    benchmark: DataFrame, window: int
) -> tuple[DataFrame, Sequence[int]]:
    """The items' fingerprints in their contexts, and the span lengths that they guarantee.

    Short items need a shorter guarantee, for which documents are winnowed once more. Halving the
    window keeps the number of such passes small.
    """
    lengths = [window >> halvings for halvings in range(window.bit_length())]
    items = benchmark.select("item_id", _tokenize("text"))
    fitting = (F.when(F.size("words") >= length, length) for length in lengths)
    items = items.withColumn("guarantee", F.coalesce(*fitting))
    guarantees = sorted(items.agg(F.collect_set("guarantee")).first()[0]) or [window]
    prints = (
        _winnow_fingerprints(items.filter(F.col("guarantee") == length), length, window)
        for length in guarantees
    )
    needed = F.least("n_words", F.lit(window)).alias("needed")
    index = materialize(
        reduce(DataFrame.union, prints)
        .select("hash", "item_id", needed, F.col("context").alias("item"))
        .distinct()
    )
    return index, guarantees


def _estimate_index_bytes(index: DataFrame, window: int) -> int:
    """A generous estimate of what the index takes in memory."""
    context = F.concat_ws(
        "", "item.before", "item.onwards", F.col("item_id").cast("string")
    )
    row_bytes = F.octet_length(context) + 32 * window + 128
    return index.agg(F.sum(row_bytes)).first()[0] or 0


def _tokenize(text_column: str) -> Column:
    return split_words(ascii_lower(text_or_empty(text_column)), _SEPARATOR).alias(
        "words"
    )


def _winnow_fingerprints(texts: DataFrame, guarantee: int, window: int) -> DataFrame:
    """Winnow ``words`` to grams of which any ``guarantee`` consecutive words contain one.

    Each has a ``hash``, a ``position`` and a ``context``: the words ``before`` it, nearest first,
    and those from it ``onwards``. Every text has a row that ``is_first``, if only with a null hash.
    """
    gram = min(guarantee, guarantee // 2 + 2)
    choices = guarantee - gram + 1
    tokens = F.col("words")
    at = F.col("at")
    position = F.col("position")
    held = [F.get("grams", at + step) for step in range(choices)]
    least = F.least(*held, F.lit(None))
    leftmost = F.coalesce(
        *(F.when(one == F.col("hash"), step) for step, one in enumerate(held))
    )
    # The choice moves on only if the gram that left was it, or the gram that came is less.
    staying = F.least(*held[:-1], F.lit(None), F.lit(2**63 - 1))
    is_new = (at == 0) | (F.get("grams", at - 1) <= staying) | (held[-1] < staying)
    before = F.reverse(between(tokens, position - window + 1, position)).alias("before")
    onwards = between(tokens, position, position + window).alias("onwards")
    return (
        texts.withColumn("grams", map_sliding_windows(tokens, gram, F.xxhash64))
        .withColumn(
            "at",
            F.explode(index_range(F.greatest(F.size("grams") - choices + 1, F.lit(1)))),
        )
        .filter(is_new)
        .withColumns({"hash": least, "n_words": F.size(tokens), "is_first": at == 0})
        .withColumn("position", at + leftmost)
        .withColumn("context", F.struct(before, onwards))
        .drop("words", "grams", "at")
    )


def _extend_match() -> Column:
    """The span around a hit in which document and item agree, if that is long enough."""

    def agreeing(side: str) -> Column:
        equal = F.zip_with(
            f"context.{side}", f"item.{side}", lambda a, b: a.eqNullSafe(b)
        )
        return (F.array_position(F.array_append(equal, False), False) - 1).cast("int")

    extended = span(
        F.col("position") - agreeing("before"), F.col("position") + agreeing("onwards")
    )
    return bind_once(
        extended, lambda one: F.when(one["end"] - one["start"] >= F.col("needed"), one)
    )
