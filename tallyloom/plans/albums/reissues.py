"""Match deluxe, remastered and renamed reissues to their original album.

Albums with identical track lengths are grouped into one track list. Each pair of an artist's lists
is generated once, and a bitmask prefilter prunes most pairs with too little overlap, with no false
negatives. The remaining candidates are compared exactly. The cost is quadratic in the number of
lists per artist, so the self-join is partitioned into blocks.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.arrays import array_total
from tallyloom.functions.parsing import evaluate_once, trim_to_null
from tallyloom.operators.graph import connected_components_from_edges
from tallyloom.operators.joins import join_lookup
from tallyloom.plans.albums.editions import earliest_album_value
from tallyloom.plans.albums.model import (
    track_durations,
    first_artist,
    deduplicate_albums,
    release_year,
)
from tallyloom.sources.scratch import Workspace, materialize

# Keywords that identify part of a title as an edition note.
_EDITION_WORDS = "anniversary|bonus|deluxe|edition|expanded|mono|reissue|remaster|remastered|stereo|version"
# Matches a note containing a keyword: in brackets anywhere, or as a suffix after a dash or colon.
_EDITION_NOTE_PATTERN = (
    rf"(?i)[(\[][^()\[\]]*\b({_EDITION_WORDS})\b[^()\[\]]*[)\]]"
    rf"|(\s[-–—]|:)\s[^-–—:]*\b({_EDITION_WORDS})\b[^-–—:]*\z"
)

# Each artist's track lists are hashed into blocks of about this size, which are joined pairwise.
_TRACK_LISTS_PER_BLOCK = 2000
# Track length bucket width (one bit per bucket), and the 64-bit words per mask before it wraps.
_STEP_MS, _MASK_WORDS = 500, 8
# Maximum length difference for the same recording, and approximate spread of unrelated tracks.
_TOLERANCE_MS = 2000
_SPREAD_MS = 150_000

# Minimum overlap as a fraction of the longer track list. Box sets and singles fall below it.
_MIN_OVERLAP = 0.6
# Scores in log odds: the weight of an identical title, the penalty per unmatched track, and the
# base match threshold, to which the log of the artist's album count is added.
_TITLE_EVIDENCE = 8.0
_MISSING_TRACK = 2.0
_NEEDED = 6.0


def normalize_title(name: Column | str) -> Column:
    """Lowercase a title and strip edition notes, punctuation and whitespace; null if empty."""
    return trim_to_null(F.concat_ws("", _tokenize_title(name)))


def match_reissues(albums: DataFrame) -> DataFrame:
    """Map each album to its original. Albums that are not reissues map to themselves.

    Two albums with the same primary artist match if most tracks on each have a similar-length track
    on the other, and the combined track and title similarity is unlikely to occur by chance.
    An album with no such match to an earlier one falls back to the earliest album with the same
    :func:`normalize_title` value, provided it has an edition note or either album has no tracks.

    The original is the earliest edition, preferring one without an edition note within a year.
    ``matched_by`` is ``title`` if a reissue has its original's normalized title, else ``tracks``.
    """

    def is_valid_length(length: Column) -> Column:
        """Reject non-positive lengths and placeholders (shared by 3+ tracks of the album)."""
        occurrences = F.size(track_durations()) - F.size(
            F.array_remove(track_durations(), length)
        )
        return (length > 0) & (occurrences < 3)

    valid_lengths = F.filter(F.array_distinct(track_durations()), is_valid_length)
    album_features = materialize(
        deduplicate_albums(
            albums,
            F.col("name").alias("album_name"),
            normalize_title("name").alias("title"),
            F.col("name").rlike(_EDITION_NOTE_PATTERN).alias("noted"),
            first_artist()["uri"].alias("artist_uri"),
            release_year().alias("year"),
            array_total(track_durations()).alias("album_length"),
            F.sort_array(F.coalesce(valid_lengths, F.array())).alias("lengths"),
        )
    )
    albums_with_artist = album_features.filter(F.col("artist_uri").isNotNull())
    with Workspace() as workspace:
        track_edges = workspace.store(_link_by_tracks(albums_with_artist, workspace))
        edges = track_edges.union(
            _link_by_title(albums_with_artist).join(
                track_edges, "album_uri", "left_anti"
            )
        )
        components = connected_components_from_edges(
            edges, "album_uri", "predecessor"
        ).toDF("album_uri", "component")

    edition = F.struct("album_uri", "title", "year", "album_length")
    originals = (
        album_features.join(components, "album_uri")
        .groupBy("component")
        .agg(
            earliest_album_value(edition, "noted").alias("original"),
            F.count("*").alias("n_editions"),
        )
    )
    matches = join_lookup(components, originals, ["component"])
    is_reissue = F.coalesce(
        F.col("original.album_uri") != F.col("album_uri"), F.lit(False)
    )
    same_title = F.col("title") == F.col("original.title")
    return album_features.join(matches, "album_uri", "left").select(
        "album_uri",
        "album_name",
        "year",
        "album_length",
        F.coalesce("original.album_uri", "album_uri").alias("original_uri"),
        F.coalesce("original.year", "year").alias("original_year"),
        F.coalesce("original.album_length", "album_length").alias("original_length"),
        is_reissue.alias("is_reissue"),
        F.when(is_reissue, F.when(same_title, "title").otherwise("tracks")).alias(
            "matched_by"
        ),
        F.coalesce("n_editions", F.lit(1)).alias("n_editions"),
    )


def _tokenize_title(name: Column | str) -> Column:
    cleaned_title = F.lower(F.regexp_replace(name, _EDITION_NOTE_PATTERN, " "))
    return F.array_remove(F.split(cleaned_title, r"[\p{P}\p{Z}\s]+"), "")


def _link_by_title(albums: DataFrame) -> DataFrame:
    """Link each ``album_uri`` to its artist's earliest album of that title as ``predecessor``.

    A link requires that the album has an edition note or that either album has no valid tracks.
    """
    albums_with_title = albums.filter(F.col("title").isNotNull()).withColumn(
        "bare", F.size("lengths") == 0
    )
    earliest_by_title = albums_with_title.groupBy("artist_uri", "title").agg(
        earliest_album_value(F.struct("album_uri", "bare"), "noted").alias("first")
    )
    return (
        join_lookup(albums_with_title, earliest_by_title, ["artist_uri", "title"])
        .filter(F.col("noted") | F.col("bare") | F.col("first.bare"))
        .select("album_uri", F.col("first.album_uri").alias("predecessor"))
        .filter(F.col("album_uri") != F.col("predecessor"))
    )


def _link_by_tracks(albums: DataFrame, workspace: Workspace) -> DataFrame:
    """Return edges from ``album_uri`` to an earlier ``predecessor`` connecting all track matches.

    A match with one album implies a match with every album that has the same track list and title,
    or any title if the track score alone is sufficient. One edge to the earliest album of that
    group is therefore enough to preserve connectivity.
    """
    pairs = workspace.store(
        _verify_candidate_pairs(
            _generate_candidate_pairs(_build_track_lists(albums, workspace))
        )
    )
    reversed_pairs = pairs.filter(F.col("lengths") != F.col("others")).withColumns(
        {"lengths": F.col("others"), "others": F.col("lengths")}
    )
    pairs = pairs.union(reversed_pairs).withColumn("needs_title", F.col("lacking") > 0)

    sort_key = F.struct(
        F.col("year").isNull().alias("undated"), "year", "noted", "album_uri"
    )
    editions = albums.select("artist_uri", "lengths", "title", sort_key.alias("own"))
    earliest_editions = (
        editions.withColumn("needs_title", F.explode(F.lit([False, True])))
        .withColumn("other_title", F.when(F.col("needs_title"), F.col("title")))
        .groupBy(
            "artist_uri", F.col("lengths").alias("others"), "needs_title", "other_title"
        )
        .agg(F.min("own").alias("other"))
    )
    pairs = join_lookup(pairs, editions, ["artist_uri", "lengths"])
    pairs = join_lookup(
        pairs, earliest_editions, ["artist_uri", "others", "needs_title"]
    )

    max_title_length = F.greatest(F.length("title"), F.length("other_title"))
    title_similarity = F.greatest(
        1 - 2 * F.levenshtein("title", "other_title") / max_title_length, F.lit(0)
    )
    return (
        pairs.filter(F.col("own.album_uri") != F.col("other.album_uri"))
        .filter(_TITLE_EVIDENCE * title_similarity >= F.col("lacking"))
        .select(
            F.greatest("own", "other")["album_uri"].alias("album_uri"),
            F.least("own", "other")["album_uri"].alias("predecessor"),
        )
    )


def _build_track_lists(albums: DataFrame, workspace: Workspace) -> DataFrame:
    """Return each artist's distinct ``lengths`` arrays with two bitmasks of length buckets.

    ``held`` marks the buckets that contain a track; ``reached`` widens them by the tolerance.
    """
    track_lists = albums.groupBy("artist_uri", "lengths").agg(
        F.count("*").alias("copies")
    )
    artist_stats = track_lists.groupBy("artist_uri").agg(
        F.sum("copies").alias("n_albums"),
        F.ceil(F.count("*") / _TRACK_LISTS_PER_BLOCK).alias("n_blocks"),
    )
    radius = math.ceil(_TOLERANCE_MS / _STEP_MS)
    buckets = F.transform("lengths", lambda length: F.floor(length / _STEP_MS))
    expanded_buckets = F.flatten(
        F.transform("held", lambda bucket: F.sequence(bucket - radius, bucket + radius))
    )
    return workspace.store(
        join_lookup(
            track_lists.filter(F.size("lengths") > 0), artist_stats, ["artist_uri"]
        )
        .withColumns({"tracks": F.size("lengths"), "held": buckets})
        .withColumn("reached", expanded_buckets)
        .withColumns(_build_bitmask_columns("held") | _build_bitmask_columns("reached"))
        .drop("held", "reached")
    )


def _build_bitmask_columns(bucket_column: str) -> dict[str, Column]:
    """Encode a bucket array as 64-bit mask words, named ``<bucket_column><word index>``."""

    def build_word(word_index: int) -> Column:
        def set_bit(acc: Column, bucket: Column) -> Column:
            bit_index = F.pmod(bucket, 64 * _MASK_WORDS).cast("int") - 64 * word_index
            bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
            return F.when(bit_index.between(0, 63), acc.bitwiseOR(bit)).otherwise(acc)

        return F.aggregate(bucket_column, F.lit(0).cast("bigint"), set_bit)

    return {
        f"{bucket_column}{word_index}": build_word(word_index)
        for word_index in range(_MASK_WORDS)
    }


def _generate_candidate_pairs(track_lists: DataFrame) -> DataFrame:
    """Return same-artist track list pairs (``lengths``, ``others``) that may overlap enough.

    Each pair appears once. A track list shared by several albums is also paired with itself.
    """
    block = F.pmod(F.xxhash64("lengths"), F.col("n_blocks"))
    last_block = F.col("n_blocks") - 1
    left = track_lists.withColumn("low", block).withColumn(
        "high", F.explode(F.sequence(block, last_block))
    )
    right = track_lists.withColumn("high", block).withColumn(
        "low", F.explode(F.sequence(F.lit(0), block))
    )
    min_matches = _MIN_OVERLAP * F.greatest("own.tracks", "other.tracks")

    def estimate_max_matches(source_alias: str, target_alias: str) -> Column:
        """Return an upper bound on the number of source tracks with a match in the target.

        Each source bucket outside the target's widened mask has at least one unmatched track.
        """
        unmatched_masks = (
            F.col(f"{source_alias}.held{word_index}").bitwiseAND(
                F.bitwise_not(f"{target_alias}.reached{word_index}")
            )
            for word_index in range(_MASK_WORDS)
        )
        return F.col(f"{source_alias}.tracks") - sum(map(F.bit_count, unmatched_masks))

    left_lengths = F.col("own.lengths")
    right_lengths = F.col("other.lengths")
    is_shared_list = (left_lengths == right_lengths) & (F.col("own.copies") > 1)
    return (
        # Use a sort-merge join: a broadcast join would run all blocks in the few input tasks.
        left.alias("own")
        .join(right.alias("other").hint("merge"), ["artist_uri", "low", "high"])
        .filter(F.least("own.tracks", "other.tracks") >= min_matches)
        .filter(estimate_max_matches("own", "other") >= min_matches)
        .filter(estimate_max_matches("other", "own") >= min_matches)
        .filter(
            (F.col("low") < F.col("high"))
            | (left_lengths < right_lengths)
            | is_shared_list
        )
        .select(
            "artist_uri", "own.n_albums", left_lengths, right_lengths.alias("others")
        )
    )


def _verify_candidate_pairs(candidates: DataFrame) -> DataFrame:
    """Keep pairs that overlap enough; ``lacking`` is the score title similarity must still add."""
    sizes = F.size("lengths"), F.size("others")
    min_size = F.least(*sizes)
    max_size = F.greatest(*sizes)
    match_scores = F.struct(
        _track_match_scores(F.col("lengths"), F.col("others")).alias("own"),
        _track_match_scores(F.col("others"), F.col("lengths")).alias("other"),
    )
    n_matched = F.least(F.size("partners.own"), F.size("partners.other"))
    total_scores = array_total("partners.own", "double"), array_total(
        "partners.other", "double"
    )
    pair_score = F.least(*total_scores) - _MISSING_TRACK * (min_size - n_matched)
    return (
        candidates.withColumn("partners", evaluate_once(match_scores))
        .withColumn("lacking", _NEEDED + F.log("n_albums") - pair_score)
        .filter(
            (n_matched >= _MIN_OVERLAP * max_size)
            & (F.col("lacking") <= _TITLE_EVIDENCE)
        )
        .select("artist_uri", "lengths", "others", "lacking")
    )


def _track_match_scores(lengths: Column, other_lengths: Column) -> Column:
    """Score each length matched in ``other_lengths`` by how unlikely the match is by chance."""

    def score_track(length: Column) -> Column:
        min_distance = F.array_min(
            F.transform(other_lengths, lambda other: F.abs(other - length))
        )
        precision_ms = F.when(length % 1000 == 0, 1000).otherwise(20)
        p_random_match = -F.expm1(
            -F.size(other_lengths) * (2.0 * min_distance + precision_ms) / _SPREAD_MS
        )
        # Subtract 1, the expected score of the nearest unrelated track.
        return F.when(min_distance <= _TOLERANCE_MS, -F.log(p_random_match) - 1)

    return F.array_compact(F.transform(lengths, score_track))
