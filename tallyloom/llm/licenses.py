"""License detection with MinHash LSH over overlapping windows, using only built-in functions.

Each document's word shingles are split into windows with 50% overlap. Each template's shingles are
split into *pieces* short enough to fit inside one window wherever they occur. A window becomes a
candidate for a template when it collides with one of its pieces in an LSH band. Candidates are then
verified by the exact containment of the template's shingles in the passage around the window. Only
candidate passages are shuffled, never the full texts.
"""

import math
import random
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.columns import (
    between,
    index_range,
    bind_once,
    phrase,
    map_sliding_windows,
    text_or_empty,
    split_words,
)
from tallyloom.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate

# Size limit for the broadcast LSH index. Split larger template sets across several calls.
MAX_INDEX_ROWS = 1_000_000

_LOW_31_BITS, _LOW_32_BITS = 2**31 - 1, 2**32 - 1


@dataclass(frozen=True)
class LshConfig:
    """Match threshold and recall settings for MinHash LSH.

    Attributes:
        shingle_words: Number of words per shingle. The shortest notices have three words.
        containment: Minimum fraction of a template's distinct shingles that a match must contain.
        max_miss: Maximum false negative probability, i.e. that no band collides for a true match.
        window: Number of shingles per window.
        bands: Number of bands computed per window.
        max_rows: Maximum number of MinHashes per band. More rows give fewer false positives.
    """

    shingle_words: int = 3
    containment: float = 0.8
    max_miss: float = 1e-3
    window: int = 8
    bands: int = 56
    max_rows: int = 2

    @property
    def stride(self) -> int:
        """Number of shingles between the starts of consecutive windows."""
        return self.window // 2

    def layout(self, num_shingles: int) -> dict[str, int]:
        """Compute a template's ``piece_size``, ``pieces``, ``rows`` and ``bands_per_piece``.

        The containment threshold limits how many shingles a match can lack, which gives a known
        mean Jaccard similarity J between its pieces and their windows. A band of r rows collides
        with probability J^r, so n bands all miss with probability below exp(-n J^r). This picks the
        largest r for which ``bands`` is sufficient and divides the n bands among the pieces.
        """
        if num_shingles < 1:
            raise ValueError(f"a template needs at least {self.shingle_words} words")
        piece_size = min(num_shingles, self.window - self.stride + 1)
        num_pieces = num_shingles // piece_size
        overlap = max(
            0,
            piece_size
            - math.floor(num_shingles * (1 - self.containment) + 1e-9) / num_pieces,
        )
        jaccard = overlap / (self.window + piece_size - overlap)
        for rows in range(self.max_rows, 0, -1):
            if math.exp(-self.bands * jaccard**rows) <= self.max_miss:
                bands_per_piece = math.ceil(
                    -math.log(self.max_miss) / jaccard**rows / num_pieces
                )
                return {
                    "piece_size": piece_size,
                    "pieces": num_pieces,
                    "rows": rows,
                    "bands_per_piece": bands_per_piece,
                }
        raise ValueError(
            f"{self.bands} bands are too few for a template of {num_shingles} shingles"
        )

    def min_hash(self, hashes: Sequence[Column], band: Column, row: int) -> Column:
        """Return the MinHash of 31-bit hashes under the permutation for the given band and row."""
        rng = random.Random(row)
        multipliers = F.lit([rng.getrandbits(32) | 1 for _ in range(self.bands)])
        multiplier = multipliers.cast("array<bigint>")[band]
        return F.least(
            *((value * multiplier).bitwiseAND(_LOW_32_BITS) for value in hashes)
        )

    def band_key(self, hashes: Sequence[Column], band: Column) -> Column:
        """Pack the band number and first row into a join key. Other rows are compared on a hit."""
        first_row = F.coalesce(self.min_hash(hashes, band, 0), F.lit(0))
        return F.shiftleft(band.cast("bigint"), 32).bitwiseOR(first_row)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_TEMPLATES,
    config: LshConfig = LshConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the sorted ``licenses`` and their supporting ``matches`` for each document id.

    Text is tokenized into case-insensitive runs of letters and digits, so formatting and comment
    markers are ignored. Each match has a ``license``, a ``containment`` score and a word range
    ``start:end``. Matching tolerates substituted, deleted and inserted words, up to twice the
    template's length. Only the best match per template is reported, with ties going to the earliest.
    A match is suppressed if a higher-scoring one covers most of its words, so that one version of a
    notice is not also reported as another.

    Rows with the same id, including null, are grouped together. Null or empty text has no matches,
    empty input returns no rows, and other columns are ignored.
    """
    catalog = _build_template_catalog(docs.sparkSession, templates, config)
    tokenized_docs = docs.select(
        F.col(id_column).alias("id"),
        _tokenize(text_or_empty(text_column)).alias("words"),
    )
    candidates = _retrieve_candidates(
        tokenized_docs, _build_lsh_index(catalog, config), config
    )
    matches = _verify_candidates(candidates, catalog, config)
    return (
        matches.unionByName(tokenized_docs.select("id"), allowMissingColumns=True)
        .groupBy("id")
        .agg(
            bind_once(F.collect_list("match"), _suppress_overlapping_matches).alias(
                "matches"
            )
        )
        .select(
            F.col("id").alias(id_column),
            F.sort_array(F.array_distinct("matches.license")).alias("licenses"),
            "matches",
        )
    )


def _tokenize(text: Column) -> Column:
    return split_words(F.lower(text), r"\P{javaLetterOrDigit}")


def _build_shingles(tokens: Column, config: LshConfig) -> Column:
    return map_sliding_windows(tokens, config.shingle_words, phrase)


def _hash_shingles(tokens: Column, config: LshConfig) -> Column:
    return map_sliding_windows(tokens, config.shingle_words, F.hash)


def _hash_at(hashes_column: str, index: Column) -> Column:
    """Return the 31-bit hash at ``index``, or a sentinel value if it is out of bounds."""
    return (
        F.coalesce(F.get(hashes_column, index), F.lit(-1))
        .cast("bigint")
        .bitwiseAND(_LOW_31_BITS)
    )


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate], config: LshConfig
) -> DataFrame:
    """Build one row per ``template`` id with its ``license``, ``words`` and band layout."""
    if not templates:
        raise ValueError("a license scan needs at least one template")
    texts = F.lit([template.text for template in templates])
    template_id = F.col("template")
    catalog = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(texts))
        .toDF("template", "text")
    )
    catalog = catalog.select(
        template_id,
        F.lit([template.license for template in templates])[template_id].alias(
            "license"
        ),
        _tokenize(F.col("text")).alias("words"),
    )
    word_counts = sorted(catalog.select(template_id, F.size("words")).collect())
    layouts = [
        config.layout(num_words - config.shingle_words + 1)
        for _, num_words in word_counts
    ]
    if (
        sum(layout["pieces"] * layout["bands_per_piece"] for layout in layouts)
        > MAX_INDEX_ROWS
    ):
        raise ValueError(
            "too many templates to broadcast; scan for them in several calls"
        )
    return catalog.withColumns(
        {
            name: F.lit([layout[name] for layout in layouts])[template_id]
            for name in layouts[0]
        }
    )


def _build_lsh_index(catalog: DataFrame, config: LshConfig) -> DataFrame:
    """Build one row per piece and band, with its join ``key`` and the ``further_rows`` to match."""
    trial = F.col("trial")
    piece_size = F.col("piece_size")
    piece_start = (trial / F.col("bands_per_piece")).cast("int") * piece_size
    piece_hashes = [
        _hash_at("hashes", piece_start + F.lit(i) % piece_size)
        for i in range(config.window)
    ]
    band = trial % config.bands
    further_rows = [
        config.min_hash(piece_hashes, band, row) for row in range(1, config.max_rows)
    ]
    further_rows = F.slice(
        F.array(*further_rows).cast("array<bigint>"), 1, F.col("rows") - 1
    )
    return (
        catalog.withColumn("hashes", _hash_shingles(F.col("words"), config))
        .withColumn(
            "trial", F.explode(index_range(F.col("pieces") * F.col("bands_per_piece")))
        )
        .select(
            "template",
            F.size("words").alias("length"),
            config.band_key(piece_hashes, band).alias("key"),
            further_rows.alias("further_rows"),
        )
    )


def _retrieve_candidates(
    tokenized_docs: DataFrame, lsh_index: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the ``passage`` and word ``offset`` around each window that collides with a template.

    The steps from windows to passages compile into a single whole-stage codegen loop, which copies
    no data until a band collides.
    """
    window_start = F.col("at")
    band = F.col("band")
    length = F.col("length")
    window_starts = F.sequence(F.lit(0), F.size("hashes"), F.lit(config.stride))
    hash_columns = {
        f"member_{i}": _hash_at("hashes", window_start + i)
        for i in range(config.window)
    }
    window_hashes = [F.col(name) for name in hash_columns]
    join_condition = config.band_key(window_hashes, band) == F.col("key")
    for row in range(1, config.max_rows):
        expected_hash = F.get("further_rows", row - 1)
        join_condition &= expected_hash.isNull() | (
            expected_hash == config.min_hash(window_hashes, band, row)
        )
    # Round down so that windows from the same occurrence share a passage and can be deduplicated.
    block_start = window_start - window_start % length
    margin = 2 * length + config.window
    return (
        tokenized_docs.withColumn("hashes", _hash_shingles(F.col("words"), config))
        .withColumn("at", F.explode(window_starts))
        .withColumns(hash_columns)
        .withColumn("band", F.explode(F.lit(list(range(config.bands)))))
        .join(F.broadcast(lsh_index), join_condition)
        .select(
            "id",
            "template",
            F.greatest(block_start - margin, F.lit(0)).alias("offset"),
            between(
                F.col("words"), block_start - margin, block_start + length + margin
            ).alias("passage"),
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, catalog: DataFrame, config: LshConfig
) -> DataFrame:
    """Return the best ``match`` per id and template whose exact containment meets the threshold."""

    def build_match(shingles: Column) -> Column:
        common_shingles = F.array_intersect(shingles, "wanted")

        def get_word_offset(ordinal: int) -> Column:
            position = F.array_position(
                shingles, F.try_element_at(common_shingles, F.lit(ordinal))
            )
            return (F.col("offset") + position - 1).cast("int")

        return F.struct(
            get_word_offset(1).alias("start"),
            (get_word_offset(-1) + config.shingle_words).alias("end"),
            F.col("license"),
            (F.size(common_shingles) / F.size("wanted")).alias("containment"),
        )

    template_shingles = F.array_distinct(_build_shingles(F.col("words"), config)).alias(
        "wanted"
    )
    rank_key = F.struct("match.containment", -F.col("match.start"), "match.end")
    return (
        candidates.join(
            F.broadcast(catalog.select("template", "license", template_shingles)),
            "template",
        )
        .withColumn(
            "match", bind_once(_build_shingles(F.col("passage"), config), build_match)
        )
        .groupBy("id", "template")
        .agg(F.max_by("match", rank_key).alias("match"))
        .filter(F.col("match.containment") >= config.containment)
        .drop("template")
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Sort the matches and drop any that a higher-scoring match covers by more than half."""

    def is_suppressed_by(match: Column, other: Column) -> Column:
        overlap = F.least(match["end"], other["end"]) - F.greatest(
            match["start"], other["start"]
        )
        is_better = other["containment"] > match["containment"]
        return is_better & (2 * overlap > match["end"] - match["start"])

    return F.filter(
        F.sort_array(matches),
        lambda match: ~F.exists(matches, lambda other: is_suppressed_by(match, other)),
    )
