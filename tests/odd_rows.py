"""Generate small raw tables of edge-case rows. All data, including malformed text, is synthetic.

Values are sampled from short lists, so key collisions, ties and combined edge cases are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

TEXTS = [
    *(
        None,
        "",
        " ",
        "Plain",
        "plain",
        " Plain ",
        "Plain (Deluxe)",
        "Éclair",
        "éclair",
        "\uffff",
    ),
    *(
        'Live, "Loud"',
        "back\\slash\\",
        '\\"',
        "two\nlines",
        "dos\r\nlines",
        "\ttab",
        "#1",
        "😀",
    ),
]
RELEASE_DATES = [
    *(None, "", "0000", "19??", "n/a", "١٩٩٩", "199"),
    *("0007", "1999", "2001-03", "2010-01-02"),
]
MARKETS = [
    None,
    [],
    ["US"],
    ["US"],
    ["us"],
    ["GB", None],
    ["US", "US", "GB"],
    [None, "US"],
    [""],
]
ID_TEXTS = [
    *(
        None,
        "",
        "  ",
        "7",
        " -007 ",
        "-0",
        "+7",
        "-",
        "7.0",
        "1e3",
        "seven",
        "٧",
        "7\n",
        "\t7",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "-9223372036854775808",
        "0" * 30 + "5",
    ),
]
TIME_TEXTS = [
    *(
        None,
        "",
        "2023-01-05",
        "2023-01-05 08:30",
        "05/01/2023 08:30:00",
        "2023-1-5 08:30:00",
    ),
    *("2023-01-05 08:30:00", " 2023-01-05T08:30:00.5 ", "2024-02-29 23:59:59.999999"),
    *(
        "2023-03-12 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 12:00:00",
        "9999-12-31 23:59:59",
    ),
    *(
        "2023-02-29 00:00:00",
        "2023-01-05 24:00:00",
        "2023-01-05 08:30:60",
        "0000-01-01 00:00:00",
    ),
    *("2023-01-05 08:30:00.", "2023-01-05 08:30:00.1234567", "2023-01-05 08:30:00Z"),
    "2023-01-05 08:30:00\n",
]
ARTIST_URIS = [None, "", *(f"artist:{number}" for number in range(12))]
ALBUM_URIS = [f"album:{number}" for number in range(60)]
PLAYLISTS = [
    ("jazz", "list:0"),
    ("Jazz", "list:0"),
    ("", "list:1"),
    ("007", "list:2"),
    ("../a b/ç=%2F*[x]", "list:3"),
    ("long " * 80, "list:4"),
    ("never fetched", "list:99"),
]


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every raw table, keyed by table name."""
    rng = Random(seed)
    return {
        "actor_films": _add_duplicates(rng, _generate_credits(rng)),
        "web_events": _add_duplicates(rng, _generate_events(rng)),
        "devices": _add_duplicates(rng, _generate_devices(rng)),
        "staged_events": _generate_staged_lines(rng),
        "playlists": PLAYLISTS,
        "playlist_items": _add_duplicates(rng, _generate_playlist_items(rng)),
        "artist_albums": _add_duplicates(rng, _generate_listings(rng)),
        "albums": _add_duplicates(
            rng, [(uri, *_generate_album(rng).values()) for uri in ALBUM_URIS[5:]]
        ),
        "catalog_responses": _generate_responses(rng),
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 4)
    rng.shuffle(rows)
    return rows


def _generate_credits(rng):
    years = [None, 1900, 1969, 1970, 1971, 1975, 1977, 1978, 1980, 1983]
    ratings = [None, None, 1.0, 5.9, 6.0, 6.1, 7.0, 7.9, 8.0, 8.1, 10.0]
    return [
        (
            rng.choice([None, "", "Ann", "ann", "Ann ", "Zoë", "Zoë", "😀", "\uffff"]),
            rng.choice([None, "", "a1", "a2", "a3", "A1"]),
            rng.choice(TEXTS),
            rng.choice(years),
            rng.choice([None, -5, 0, 10, 10, 2**40]),
            rng.choice(ratings),
            rng.choice([None, "", *(f"f{number}" for number in range(9))]),
            rng.choice([1970, 1978, 1979, 1980, 1980, 1981, 1984]),
        )
        for _ in range(320)
    ]


def _generate_events(rng):
    days = [
        datetime(2022, 10, 31),
        datetime(2022, 12, 31),
        datetime(2023, 3, 12, 1, 45),
    ]
    days += [
        datetime(2023, 1, 1) + timedelta(n)
        for n in (0, 1, 2, 17, 23, 24, 29, 30, 32, 36)
    ]
    time_offsets = [
        timedelta(minutes=m, microseconds=u)
        for m in (0, 30, 60, 90)
        for u in (-1, 0, 0, 1)
    ]
    delays = [timedelta(hours=hours) for hours in (-30, 0, 0, 0, 0, 24, 48, 72, 2000)]
    user_ids = [None, None, -(2**63), 2**63 - 1, *range(20)]
    rows = []
    for _ in range(420):
        event_time = rng.choice(days) + rng.choice(time_offsets)
        rows.append(
            (
                rng.choice(user_ids),
                rng.choice([None, *range(12)]),
                rng.choice(
                    [None, "", "a.test", "a.test", "A.TEST", "a.test ", "ü.test"]
                ),
                event_time if rng.random() > 0.05 else None,
                rng.choice([None, "", "/"]),
                event_time + rng.choice(delays),
            )
        )
    burst_start = datetime(2023, 1, 10)
    last_event_time = datetime(2023, 3, 14)
    crawler_events = [
        (1, 1, "a.test", burst_start + timedelta(minutes=n), "/", burst_start)
        for n in range(200)
    ]
    return [
        *rows,
        *crawler_events,
        (
            99,
            None,
            "late.test",
            last_event_time,
            "/",
            last_event_time + timedelta(days=5),
        ),
    ]


def _generate_devices(rng):
    browsers = [None, "", "Fox", "fox", "Fox ", "Öwl"]
    rows = [(rng.choice([None, *range(9)]), rng.choice(browsers)) for _ in range(14)]
    return [*rows, (1, "Fox"), (9, None)]


def _generate_staged_lines(rng):
    def generate_id():
        return rng.choice([*ID_TEXTS, *["1"] * 10])

    return [
        (line_id, generate_id(), generate_id(), rng.choice(TEXTS), event_time)
        for line_id, event_time in enumerate(TIME_TEXTS * 6)
    ]


def _generate_artists(rng):
    def generate_artist():
        artist = {"uri": rng.choice(ARTIST_URIS[:10]), "name": rng.choice(TEXTS)}
        return artist if rng.random() > 0.1 else None

    return rng.choice(
        [
            None,
            [],
            [generate_artist()],
            [generate_artist()],
            [generate_artist(), generate_artist()],
        ]
    )


def _generate_track(rng):
    return {"artists": _generate_artists(rng)} if rng.random() > 0.1 else None


def _generate_album(rng):
    durations = [None, {"duration_ms": None}, {"duration_ms": 0}]
    durations += [{"duration_ms": rng.randrange(10**6)} for _ in range(6)]
    items = rng.choices(durations, k=rng.randrange(6))
    return {
        "name": rng.choice(TEXTS),
        "release_date": rng.choice(RELEASE_DATES + RELEASE_DATES[-4:] * 3),
        "artists": _generate_artists(rng),
        "tracks": rng.choice([None, {"items": None}, *[{"items": items}] * 6]),
    }


def _generate_listing(rng):
    return {
        "uri": rng.choice(ALBUM_URIS),
        "album_type": rng.choice([None, "ALBUM", "single", *["album"] * 7]),
        "available_markets": rng.choice(MARKETS),
    }


def _generate_playlist_items(rng):
    return [
        (f"list:{n}", position, _generate_track(rng))
        for n in range(6)
        for position in range(14)
    ]


def _generate_listings(rng):
    return [
        (uri, position, *_generate_listing(rng).values())
        for uri in ARTIST_URIS[1:]
        for position in rng.sample(range(200), rng.choice([0, 1, 4, 9, 90]))
    ]


def _generate_responses(rng):
    def generate_page(items):
        limit = rng.choice([None, 0, 40, 40, 40])
        total = rng.choice([None, 0, 3, 80, 500])
        return {
            "items": rng.choice([None, *[items] * 6]),
            "limit": limit,
            "total": total,
        }

    def generate_playlist_page():
        return generate_page(
            [
                rng.choice([None, {}, *[{"track": _generate_track(rng)}] * 6])
                for _ in range(8)
            ]
        )

    def generate_listing_page():
        invalid_entries = [None, {"album_type": "album", "available_markets": ["US"]}]
        size = rng.choice([0, 3, 40])
        return generate_page(
            [
                rng.choice([*invalid_entries, *[_generate_listing(rng)] * 12])
                for _ in range(size)
            ]
        )

    def generate_body(document):
        fields = {
            name: value for name, value in document.items() if rng.random() > 0.05
        }
        text = json.dumps(
            {"extra": {"error": "not at the top"}, **fields},
            ensure_ascii=rng.random() > 0.5,
            indent=rng.choice([None, 1]),
        )
        invalid_bodies = [
            None,
            "",
            "null",
            "<html>",
            text[:-1],
            text[: len(text) // 2],
            f"[{text}]",
        ]
        invalid_bodies += [
            text + "}",
            text + text,
            f"{text},{text}",
            "{'name': 'single quotes'}",
        ]
        invalid_bodies += [
            json.dumps({**fields, "error": {"status": 429, "message": "slow down"}})
        ]
        invalid_bodies += [
            text + ',null],"closed":true}<html>',
            text + ',null],"seal":""}',
        ]
        return rng.choice(invalid_bodies) if rng.random() < 0.3 else f" {text}\n"

    page_offsets = (0, 40)
    playlist_uris = [f"list:{n}" for n in range(6)]
    artist_uris = ARTIST_URIS[1:]
    requests = [
        ("playlist_tracks", uri, offset, generate_playlist_page)
        for uri in playlist_uris
        for offset in page_offsets
    ]
    requests += [
        ("artist_albums", uri, offset, generate_listing_page)
        for uri in artist_uris
        for offset in page_offsets
    ]
    requests += [
        ("album", uri, 0, lambda: _generate_album(rng)) for uri in ALBUM_URIS[:45]
    ]
    attempts = [
        (
            endpoint,
            uri,
            offset,
            datetime(2023, 1, rng.randint(1, 2)),
            generate_body(generate_document()),
        )
        for endpoint, uri, offset, generate_document in requests
        for _ in range(rng.choice([0, 1, 2, 3]))
    ]
    rng.shuffle(attempts)
    return [(response_id, *response) for response_id, response in enumerate(attempts)]
