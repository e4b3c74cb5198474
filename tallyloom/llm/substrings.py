"""Substring deduplication: remove long passages that already appear in an earlier document.

Recompression assigns each window of words a high-level symbol that depends only on those words.
Adjacent windows usually share a symbol, so a document becomes a list of *segments*, about one per
twenty words. Candidates are then narrowed in three steps, none of which generates pairs:

1. A segment whose symbol occurs in no other document contains no duplicates.
2. A segment found verbatim in an earlier document is entirely duplicate. This handles exact copies.
3. The few remaining segments, at duplicate boundaries and near edits, are compared per window.

Word sequences are compared by 128-bit digest, and only when their symbols match.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyloom.llm.columns import (
    between,
    index_range,
    bind_once,
    phrase,
    document_key,
    text_or_empty,
    split_words,
)
from tallyloom.llm.recompression import select_window_symbols
from tallyloom.llm.spans import (
    total_span_length,
    merge_spans,
    slices_outside_spans,
    span,
)
from tallyloom.operators.joins import join_lookup
from tallyloom.sources.scratch import Workspace, materialize

WINDOW = 50
# More rounds produce longer, rarer symbols, but each symbol covers fewer windows.
ROUNDS = 6
# A symbol with more distinct segments than this is split across shards to limit skew.
STRETCHES_PER_SHARD = 500
# Approximate number of words compressed per batch, from several documents or part of one.
WORDS_AT_ONCE = 2**15

_STRETCH = "symbol bigint, digest binary, start int, end int"

# (document's row index in its batch, offset of the chunk's first word, words in the chunk)
_TextChunk = tuple[int, int, list[bytes]]


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    rounds: int = ROUNDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. All windows are evaluated against the
    original input. Each output row has the id, ``n_words``, ``n_removed``, the ``removed`` word
    spans and the remaining text, in which each word keeps its trailing whitespace. ``rounds``
    affects only performance.

    Duplicates within a document or between rows with the same id, such as duplicate rows, are
    kept. Rows with a null id cannot be ordered, so they are neither modified nor matched against.
    Null and empty texts are unchanged, an empty input gives an empty result, and other columns are
    ignored.
    """
    texts = docs.select(
        document_key(id_column, text_column).alias("doc"),
        F.col(text_column).alias("text"),
    )
    candidates = _find_candidate_segments(texts, window, rounds)
    duplicates = candidates.filter("is_copy").select("doc", "start", "end")
    duplicates = duplicates.union(
        _find_duplicate_windows(texts, candidates.filter(~F.col("is_copy")), window)
    )
    spans_by_doc = duplicates.groupBy("doc").agg(
        merge_spans(F.collect_set(span(F.col("start"), F.col("end")))).alias("removed")
    )
    removed_spans = F.coalesce("removed", F.array())
    # Both joins with the texts are in the same plan and use the same key, so the shuffle is reused.
    return texts.join(spans_by_doc, "doc", "left").select(
        F.col("doc.id").alias(id_column),
        F.size(split_words(text_or_empty("text"))).cast("bigint").alias("n_words"),
        total_span_length(removed_spans).alias("n_removed"),
        removed_spans.alias("removed"),
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(_remove_word_spans(F.col("text"), F.col("removed")))
        .alias(text_column),
    )


def _find_candidate_segments(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """Find segments that are exact copies (``is_copy``) or whose symbol has ``variants`` > 1."""
    earliest_id = F.min("doc.id").alias("earliest")
    with Workspace() as workspace:
        segments = workspace.store(_build_segments(texts, window, rounds))
        shared_symbols = (
            segments.groupBy("symbol")
            .agg(earliest_id, F.max("doc.id").alias("latest"))
            .filter(F.col("earliest") < F.col("latest"))
            .select("symbol")
        )
        shared_segments = workspace.replace(
            segments, join_lookup(segments, shared_symbols, ["symbol"])
        )
        first_occurrences = shared_segments.groupBy("symbol", "digest").agg(earliest_id)
        variant_counts = first_occurrences.groupBy("symbol").agg(
            F.count("earliest").alias("variants")
        )
        candidates = join_lookup(
            shared_segments, first_occurrences, ["symbol", "digest"]
        )
        candidates = candidates.withColumn(
            "is_copy", F.col("doc.id") > F.col("earliest")
        )
        return materialize(
            join_lookup(
                candidates.drop("digest", "earliest"), variant_counts, ["symbol"]
            ).filter(F.col("is_copy") | (F.col("variants") > 1))
        )


def _build_segments(texts: DataFrame, window: int, rounds: int) -> DataFrame:
    """Split each ``doc`` into word ranges whose windows share a ``symbol``, with a ``digest``."""
    words_per_batch = WORDS_AT_ONCE

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (text.as_py() for text in batch["text"])
            for chunks in _iter_chunk_batches(contents, window, words_per_batch):
                row_indices, symbols, digests, starts, ends = zip(
                    *_segment_chunks(chunks, window, rounds)
                )
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take(pa.array(row_indices)),
                        "symbol": pa.array(symbols, pa.int64()),
                        "digest": pa.array(digests, pa.binary()),
                        "start": pa.array(starts, pa.int32()),
                        "end": pa.array(ends, pa.int32()),
                    }
                )

    valid_texts = texts.filter(F.col("doc.id").isNotNull() & F.col("text").isNotNull())
    schema = StructType([texts.schema["doc"], *StructType.fromDDL(_STRETCH)])
    return valid_texts.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        segment_batches, schema
    )


def _iter_chunk_batches(
    texts: Iterable[bytes], window: int, batch_size: int
) -> Iterator[list[_TextChunk]]:
    """Yield chunks in batches of about ``batch_size`` words, each window in exactly one chunk."""
    chunks, n_words = [], 0
    for row_index, text in enumerate(texts):
        tokens = text.split()
        for start in range(0, len(tokens) - window + 1, batch_size):
            chunk = tokens[start : start + batch_size + window - 1]
            chunks.append((row_index, start, chunk))
            n_words += len(chunk)
            if n_words >= batch_size:
                yield chunks
                chunks, n_words = [], 0
    if chunks:
        yield chunks


def _segment_chunks(
    chunks: list[_TextChunk], window: int, rounds: int
) -> Iterator[tuple]:
    """Yield the segments of chunks, compressed together since symbols do not depend on context."""
    tokens = chain.from_iterable(chunk for _, _, chunk in chunks)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)
    symbols = select_window_symbols(hashes, window, rounds).view(np.int64)
    for row_index, offset, chunk in chunks:
        chunk_symbols = symbols[: len(chunk) - window + 1]
        symbols = symbols[len(chunk) :]
        boundaries = np.flatnonzero(chunk_symbols[1:] != chunk_symbols[:-1]) + 1
        for start, next_start in pairwise(
            [0, *boundaries.tolist(), len(chunk_symbols)]
        ):
            end = next_start + window - 1
            digest = xxhash.xxh3_128_digest(b" ".join(chunk[start:end]))
            yield row_index, chunk_symbols.item(
                start
            ), digest, offset + start, offset + end


def _find_duplicate_windows(
    texts: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Find windows that also occur in an earlier document's segment with the same symbol.

    Segments are repartitioned by symbol and exploded into windows only after the shuffle. Frequent
    symbols are salted across shards, and a second pass compares the earliest occurrences of each
    window across those shards.
    """
    n_shards = F.ceil(F.col("variants") / STRETCHES_PER_SHARD).alias("shards")
    segments_by_doc = segments.groupBy("doc").agg(
        F.collect_set(F.struct("symbol", n_shards, "start", "end")).alias("stretches")
    )

    def with_passages(tokens: Column) -> Column:
        def extract_passage(segment: Column) -> Column:
            return phrase(between(tokens, segment["start"], segment["end"]))

        return F.transform(
            "stretches",
            lambda segment: segment.withField("passage", extract_passage(segment)),
        )

    def has_earlier_doc(*partition_keys: Column | str) -> Column:
        return F.col("doc.id") > F.min("doc.id").over(
            Window.partitionBy(*partition_keys)
        )

    digest = F.unhex(F.md5(phrase(F.slice("passage", F.col("offset") + 1, window))))
    is_duplicate = F.col("repeats")
    start = F.col("start")
    return (
        texts.join(segments_by_doc, "doc")
        .select("doc", F.inline(bind_once(split_words(F.col("text")), with_passages)))
        .withColumn("shard", F.pmod(F.xxhash64("doc", "start"), F.col("shards")))
        .repartition("symbol", "shard")
        .withColumn("passage", F.split("passage", " "))
        .withColumn("offset", F.explode(index_range(F.size("passage") - window + 1)))
        .withColumns({"start": start + F.col("offset"), "digest": digest})
        .withColumn("repeats", has_earlier_doc("digest", "symbol", "shard"))
        .filter(is_duplicate | (F.col("shards") > 1))
        .select(
            "doc",
            start,
            is_duplicate,
            F.when(~is_duplicate, F.col("digest")).alias("open"),
        )
        .withColumn(
            "repeats",
            is_duplicate
            | has_earlier_doc("open", F.when(is_duplicate, F.col("doc.id"))),
        )
        .filter(is_duplicate)
        .select("doc", start, (start + window).alias("end"))
    )


def _remove_word_spans(text: Column, spans: Column) -> Column:
    words_with_whitespace = F.regexp_extract_all(text, F.lit(r"\S+\s*"), 0)
    return F.array_join(
        F.flatten(slices_outside_spans(words_with_whitespace, spans)), ""
    )
