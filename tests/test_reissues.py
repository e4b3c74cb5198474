"""Test that reissues are matched to their originals and that similar, unrelated albums are not."""

import math
from random import Random

import duckdb
import numpy as np
import pytest

from tallyloom.plans.albums.reissues import normalize_title, match_reissues
from tests.support import make_df, collect_sorted_rows
from tests.test_albums import RAE, SOL, make_album


def generate_track_lengths(rng, count):
    return [rng.randrange(120_000, 420_000) for _ in range(count)]


def match_originals(spark, rows):
    matches_df = match_reissues(make_df(spark, "albums", rows))
    return dict(collect_sorted_rows(matches_df.select("album_uri", "original_uri")))


@pytest.mark.parametrize(
    ("names", "base"),
    [
        (
            [
                "Blue Sky",
                " BLUE  sky! ",
                "Blue Sky (Deluxe)",
                "Blue Sky - 2011 Remaster",
            ],
            "bluesky",
        ),
        (["Blue [Expanded Edition]: Sky", "Blue: Sky: Anniversary Edition"], "bluesky"),
        (["Blue Sky (Part 2)", "Blue Sky - Part 2 - Remastered"], "blueskypart2"),
        ([None, "", "(Deluxe)", "..."], None),
    ],
)
def test_normalize_title_strips_only_edition_qualifiers(spark, names, base):
    titles_df = make_df(spark, "name string", [(name,) for name in names])
    assert collect_sorted_rows(titles_df.select(normalize_title("name"))) == [
        (base,)
    ] * len(names)


def test_reissues_match_by_title_or_tracks_without_false_positives(spark):
    rng = Random(5)
    rows = [make_album("bare", None, None, [], [])]
    expected = {"bare": ("bare", None)}
    for i in range(40):
        uri, tracks, other_tracks = (
            f"original{i}",
            generate_track_lengths(rng, 12),
            generate_track_lengths(rng, 9),
        )
        remastered = [
            other_tracks[0],
            *(ms + rng.randint(-150, 150) for ms in tracks),
            None,
            0,
        ]
        variants = {
            uri: (f"Title {i}", "1990", RAE, tracks, (uri, None)),
            f"deluxe{i}": (
                f"TITLE{i} (Deluxe)",
                "1990",
                RAE,
                other_tracks,
                (uri, "title"),
            ),
            f"renamed{i}": (f"Renamed {i}", "2005", RAE, remastered, (uri, "tracks")),
            f"namesake{i}": (f"Title {i}", "1980", SOL, [180_000] * 12, None),
        }
        for variant_uri, (title, year, artist, durations, match) in variants.items():
            rows.append(make_album(variant_uri, title, year, [artist], durations))
            expected[variant_uri] = match or (variant_uri, None)
    matches = match_reissues(make_df(spark, "albums", rows * 2)).collect()
    assert len(matches) == len(expected)
    assert {
        row.album_uri: (row.original_uri, row.matched_by) for row in matches
    } == expected


def test_short_and_bonus_track_albums_match_but_title_collisions_and_box_sets_do_not(
    spark,
):
    rng = Random(1)
    debut_tracks = generate_track_lengths(rng, 5)
    second_tracks = generate_track_lengths(rng, 10)
    third_tracks = generate_track_lengths(rng, 8)
    rows = [
        make_album("debut", "Debut", "1990", [RAE], debut_tracks),
        make_album("second", "Second", "1992", [RAE], second_tracks),
        make_album("third", "Third", "1993", [RAE], third_tracks),
        make_album("renamed", "Early Days", "2000", [RAE], debut_tracks),
        make_album(
            "bonus",
            "Revisited",
            "2001",
            [RAE],
            [*second_tracks[:5], 60_000, *second_tracks[5:]],
        ),
        make_album("namesake", "Debut", "2002", [RAE], generate_track_lengths(rng, 5)),
        make_album("single", "Second", "1991", [RAE], second_tracks[:1]),
        make_album(
            "box",
            "Second",
            "2010",
            [RAE],
            [*debut_tracks, *second_tracks, *third_tracks],
        ),
        make_album("works", "Works", "2011", [RAE], generate_track_lengths(rng, 30)),
        make_album("works again", "Works (Remastered)", None, [RAE], []),
    ]
    reissues = {
        uri: original
        for uri, original in match_originals(spark, rows).items()
        if uri != original
    }
    assert reissues == {"renamed": "debut", "bonus": "second", "works again": "works"}


def test_precision_and_recall_on_synthetic_reissues_of_2_to_20_tracks(spark):
    rng, rows, true_pairs = Random(2), [], set()

    def generate_title():
        return " ".join("".join(rng.choices("aeioubdgklmnprst", k=5)) for _ in range(2))

    for i in range(900):
        # Skew the data: one artist has a third of all albums.
        artist = (f"artist{i // 6}", "Name") if i % 3 else RAE
        uri, title, tracks = (
            f"album{i}",
            generate_title(),
            generate_track_lengths(rng, 2 + i % 19),
        )
        rows.append(
            make_album(uri, title, str(rng.randint(1960, 1999)), [artist], tracks)
        )
        if rng.random() < 0.5:
            rows.append(
                make_album(
                    f"namesake{i}",
                    title,
                    "2005",
                    [artist],
                    generate_track_lengths(rng, 9),
                )
            )
            continue
        noise_ms = rng.choice([0, 300, 900])
        reissue_tracks = [ms + rng.randint(-noise_ms, noise_ms) for ms in tracks]
        for bonus_track in generate_track_lengths(
            rng, rng.randint(0, len(tracks) // 3)
        ):
            reissue_tracks.insert(rng.randrange(len(reissue_tracks)), bonus_track)
        if rng.random() < 0.2:
            rng.shuffle(reissue_tracks)
        reissue_title = rng.choice(
            [title.upper(), f"{title}s", f"{title[:6]}again", generate_title()]
        )
        rows.append(
            make_album(f"reissue{i}", reissue_title, "2010", [artist], reissue_tracks)
        )
        true_pairs.add((f"reissue{i}", uri))
    predicted_pairs = {
        (uri, original)
        for uri, original in match_originals(spark, rows).items()
        if uri != original
    }
    assert len(predicted_pairs & true_pairs) >= 0.98 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(true_pairs)


def generate_albums_with_reissues(count):
    """Return (title, track lengths) for ``count`` albums plus some reissues, in release order."""
    rng = Random(3)

    def generate_title():
        return "".join(rng.choices("aeioubdgklmnprst", k=10))

    albums = [
        (generate_title(), generate_track_lengths(rng, rng.randint(1, 12)))
        for _ in range(count)
    ]
    for _ in range(count // 4):
        title, tracks = rng.choice(albums[-count // 4 :])
        noise_ms, precision_ms = rng.choice([0, 0, 50, 900, 2000]), rng.choice(
            [1, 1, 1000]
        )
        reissue_tracks = [
            (ms + rng.randint(-noise_ms, noise_ms)) // precision_ms * precision_ms
            for ms in tracks
        ]
        reissue_tracks += generate_track_lengths(rng, rng.choice([0, 0, 1, 4]))
        rng.shuffle(reissue_tracks)
        albums.append(
            (
                rng.choice([title, f"{title}s", generate_title()]),
                list(dict.fromkeys(reissue_tracks)),
            )
        )
    return albums


def brute_force_originals(albums):
    """Return the index of each album's original by comparing it with every earlier album."""

    def score_track_matches(tracks, other_tracks):
        gaps = [
            (ms, min(abs(ms - other_ms) for other_ms in other_tracks)) for ms in tracks
        ]
        widths = [
            2 * gap + (20 if ms % 1000 else 1000) for ms, gap in gaps if gap <= 2000
        ]
        return [
            -math.log(-math.expm1(-len(other_tracks) * width / 150_000)) - 1
            for width in widths
        ]

    track_counts = np.array([len(tracks) for _, tracks in albums])
    all_tracks = np.concatenate([tracks for _, tracks in albums])
    original_index = np.arange(len(albums))
    track_album_index = np.repeat(original_index, track_counts)
    for later, (title, tracks) in enumerate(albums):
        within_tolerance = (abs(all_tracks - np.array(tracks)[:, None]) <= 2000).any(
            axis=0
        )
        min_shared = 0.6 * np.maximum(track_counts, len(tracks))
        for earlier in np.flatnonzero(
            (np.bincount(track_album_index, within_tolerance) >= min_shared)[:later]
        ):
            other_title, other_tracks = albums[earlier]
            scores = score_track_matches(tracks, other_tracks)
            other_scores = score_track_matches(other_tracks, tracks)
            n_shared = min(len(scores), len(other_scores))
            match_score = min(sum(scores), sum(other_scores)) - 2 * (
                min(len(tracks), len(other_tracks)) - n_shared
            )
            (edit_distance,) = duckdb.execute(
                "select levenshtein(?, ?)", [title, other_title]
            ).fetchone()
            match_score += 8 * max(
                1 - 2 * edit_distance / max(len(title), len(other_title)), 0
            )
            if n_shared >= min_shared[earlier] and match_score >= 6 + math.log(
                len(albums)
            ):
                low, high = sorted(original_index[[earlier, later]])
                original_index[original_index == high] = low
    return original_index.tolist()


def test_matches_equal_brute_force_for_artist_with_thousands_of_albums(spark):
    albums = generate_albums_with_reissues(2400)
    rows = [
        make_album(f"{i:04}", title, str(1960 + i // 50), [RAE], tracks)
        for i, (title, tracks) in enumerate(albums)
    ]
    actual = {
        int(uri): int(original)
        for uri, original in match_originals(spark, rows).items()
    }
    assert actual == dict(enumerate(brute_force_originals(albums)))


def test_original_is_matched_despite_older_album_with_same_rounded_lengths(spark):
    rows = [
        make_album("older", "Unrelated", "1970", [RAE], [200_010, 240_010, 300_010]),
        make_album("original", "Debut", "1990", [RAE], [201_900, 241_900, 301_900]),
        make_album("renamed", "Early Days", "2000", [RAE], [301_910, 201_910, 241_910]),
    ]
    expected = {"older": "older", "original": "original", "renamed": "original"}
    assert match_originals(spark, rows) == expected
