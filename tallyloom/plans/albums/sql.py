"""DuckDB SQL equivalents of the album queries, used as reference implementations in tests."""

_RAW = """
WITH items AS (SELECT * FROM playlist_items),
     listings AS (SELECT DISTINCT * FROM artist_albums),
     documents AS (SELECT DISTINCT * FROM albums)
"""

_LANDED = """
WITH judged AS (
    SELECT *, CASE WHEN json_valid(body)
                   THEN json_type(body) = 'OBJECT' AND NOT json_exists(body, '$.error')
                   ELSE false END AS good
    FROM catalog_responses
), counted AS MATERIALIZED (
    SELECT * FROM judged WHERE good
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, request_uri, if(endpoint = 'album', 0, page_offset)
        ORDER BY fetched_at DESC, response_id DESC) = 1
), entries AS (
    SELECT endpoint, request_uri, page_offset + generate_subscripts(list, 1) - 1 AS position,
           unnest(list) AS entry
    FROM (SELECT *, json_extract(body, '$.items[*]') AS list FROM counted)
), items AS (
    SELECT request_uri AS playlist_uri, position,
           from_json(entry -> 'track', '{"artists": [{"uri": "TEXT", "name": "TEXT"}]}') AS track
    FROM entries WHERE endpoint = 'playlist_tracks'
), listings AS (
    SELECT request_uri AS artist_uri, position, entry ->> 'uri' AS album_uri,
           entry ->> 'album_type' AS album_type,
           from_json(entry -> 'available_markets', '["TEXT"]') AS available_markets
    FROM entries WHERE endpoint = 'artist_albums'
), documents AS (
    SELECT request_uri AS uri, response_id, body ->> 'name' AS name,
           body ->> 'release_date' AS release_date,
           from_json(body -> 'artists', '[{"uri": "TEXT", "name": "TEXT"}]') AS artists,
           from_json(body -> 'tracks', '{"items": [{"duration_ms": "BIGINT"}]}') AS tracks
    FROM counted WHERE endpoint = 'album'
)
"""

_EXTRACT = """, credited AS (
    SELECT playlists.name AS playlist_name, playlist_uri, position,
           track.artists[1].uri AS artist_uri, track.artists[1].name AS artist_name
    FROM items JOIN playlists USING (playlist_uri) WHERE artist_uri IS NOT NULL
), taken AS (
    SELECT *, coalesce(list_contains(available_markets, 'US'), false) AS in_us,
           artist_uri IN (SELECT artist_uri FROM credited) AS on_playlist
    FROM listings WHERE album_type = 'album'
    QUALIFY row_number() OVER (PARTITION BY artist_uri ORDER BY position) <= 50
), facts AS (
    SELECT uri AS album_uri, left(release_date, 4) AS year_released,
           coalesce(list_sum([t.duration_ms FOR t IN tracks.items]), 0)::BIGINT AS album_length,
           name AS album_name, artists[1].name AS artist
    FROM documents
), dated AS (
    SELECT album_uri, try_cast(year_released AS INT) AS year, album_length,
           coalesce(list_count([t.duration_ms FOR t IN tracks.items]), 0) AS n_tracks
    FROM facts JOIN documents ON uri = album_uri
    WHERE year_released ~ '^[0-9]{4}$' AND year_released <> '0000'
), wanted AS (
    SELECT DISTINCT album_uri FROM taken WHERE in_us AND on_playlist
)
"""

_TREND = """count(*) AS n_albums, avg(album_length) AS avg_length_ms,
       if(count(DISTINCT year) > 1, regr_slope(album_length, year), NULL) AS slope_ms_per_year"""

FROM_RAW_TABLES = _RAW + _EXTRACT

FROM_RESPONSES = _LANDED + _EXTRACT

PLAYLIST_PRIMARY_ARTISTS = f"""{FROM_RAW_TABLES}
SELECT playlist_uri, artist_uri, last(artist_name ORDER BY position) AS artist_name,
       min(position) AS first_position
FROM credited GROUP BY playlist_uri, artist_uri
"""

ALBUM_LENGTHS_EXTRACT = (
    FROM_RAW_TABLES + "SELECT * FROM facts JOIN wanted USING (album_uri)"
)

ALBUM_LENGTHS_FROM_JSON = (
    FROM_RESPONSES + "SELECT * FROM facts JOIN wanted USING (album_uri)"
)

ALBUM_LENGTHS_FIRST_LISTING_RULE = f"""{FROM_RAW_TABLES}
SELECT artist_uri, position, facts.*
FROM taken JOIN facts USING (album_uri)
WHERE on_playlist AND artist_uri IN (
    SELECT artist_uri FROM taken GROUP BY artist_uri HAVING arg_min(in_us, position)
)
"""

_PLAYLIST_ALBUMS = """(
    SELECT DISTINCT playlist_name, album_uri FROM credited JOIN taken USING (artist_uri) WHERE in_us
)"""

PLAYLIST_CSV_PUBLISH = f"""{FROM_RAW_TABLES}
SELECT playlist_name, nullif(year_released, '') AS year_released, album_length,
       nullif(album_name, '') AS album_name, nullif(artist, '') AS artist
FROM {_PLAYLIST_ALBUMS} JOIN facts USING (album_uri)
"""

ALBUM_LENGTH_TREND = f"""{FROM_RAW_TABLES}, exported AS (FROM dated JOIN wanted USING (album_uri))
SELECT year, count(*) AS n_albums, avg(album_length) AS avg_length_ms,
       (SELECT slope_ms_per_year FROM (SELECT {_TREND} FROM exported)) AS slope_ms_per_year
FROM exported GROUP BY year
"""

PLAYLIST_PAGES_INGEST = _LANDED + "SELECT * FROM items"

LISTING_PAGES_INGEST = f"""{_LANDED}
SELECT *, count(*) OVER (PARTITION BY artist_uri) IS NOT DISTINCT FROM (
    SELECT max((body ->> 'total')::BIGINT) FROM counted
    WHERE endpoint = 'artist_albums' AND request_uri = artist_uri
) AS is_complete
FROM listings
"""

ALBUM_DOCUMENTS_UPSERT = f"""{_LANDED}
SELECT uri, name, release_date, artists[1].name AS artist,
       coalesce(len(tracks.items), 0)::INT AS n_tracks,
       coalesce(list_sum([t.duration_ms FOR t IN tracks.items]), 0)::BIGINT AS album_length, action
FROM (
    SELECT * EXCLUDE (response_id),
           if(uri IN (SELECT uri FROM albums), 'updated', 'inserted') AS action
    FROM documents
    UNION ALL
    SELECT DISTINCT *, 'kept' FROM albums WHERE uri NOT IN (SELECT uri FROM documents)
)
"""

CATALOG_FETCH_BACKLOG = f"""{FROM_RESPONSES}, uris AS (
    SELECT 'playlist_tracks' AS endpoint, playlist_uri AS request_uri FROM playlists
    UNION SELECT 'artist_albums', artist_uri FROM credited
    UNION SELECT 'album', album_uri FROM wanted WHERE album_uri IS NOT NULL
), requests AS (
    SELECT *, 0::BIGINT AS page_offset FROM uris
    UNION
    SELECT endpoint, request_uri, page_offset + (body ->> 'limit')::BIGINT AS next_offset
    FROM uris JOIN counted USING (endpoint, request_uri)
    WHERE endpoint <> 'album' AND next_offset < (body ->> 'total')::BIGINT
)
SELECT endpoint, request_uri, page_offset, count(good) AS n_failed
FROM requests LEFT JOIN judged USING (endpoint, request_uri, page_offset)
GROUP BY ALL HAVING bool_or(good) IS NOT TRUE
"""

ALBUM_EXTRACT_FUNNEL = f"""{FROM_RAW_TABLES}, fates AS (
    SELECT artist_uri,
           CASE WHEN listings.album_type IS DISTINCT FROM 'album' THEN 1 WHEN in_us IS NULL THEN 2
                WHEN NOT in_us THEN 3 WHEN taken.album_uri NOT IN (SELECT uri FROM albums) THEN 4
                ELSE 5 END AS fate
    FROM listings LEFT JOIN taken USING (artist_uri, position)
)
SELECT artist_uri, count(fate) AS n_listings, count(*) FILTER (fate = 1) AS other_type,
       count(*) FILTER (fate = 2) AS over_limit, count(*) FILTER (fate = 3) AS other_market,
       count(*) FILTER (fate = 4) AS no_document, count(*) FILTER (fate = 5) AS exported
FROM (SELECT DISTINCT artist_uri FROM credited) LEFT JOIN fates USING (artist_uri)
GROUP BY artist_uri
"""

PLAYLIST_ALBUM_LENGTH_TREND = f"""{FROM_RAW_TABLES}
SELECT playlist_name, {_TREND}
FROM {_PLAYLIST_ALBUMS} JOIN dated USING (album_uri) GROUP BY playlist_name
"""

ALBUM_TREND_BY_MARKET = f"""{FROM_RAW_TABLES}
SELECT market, {_TREND}
FROM (SELECT DISTINCT album_uri, unnest(available_markets) AS market FROM taken WHERE on_playlist)
JOIN dated USING (album_uri)
WHERE market IS NOT NULL GROUP BY market
"""

ARTIST_ALBUM_LENGTH_TREND = f"""{FROM_RAW_TABLES}
SELECT artist_uri, min(year) AS first_year, max(year) AS last_year, {_TREND}
FROM (SELECT DISTINCT artist_uri, album_uri FROM taken WHERE in_us) JOIN dated USING (album_uri)
GROUP BY artist_uri
"""

REGULAR_ALBUMS = f"""{FROM_RAW_TABLES}
SELECT * FROM dated WHERE album_uri IN (SELECT album_uri FROM listings WHERE album_type = 'album')
"""

ALBUM_SHAPE_BY_DECADE = f"""
SELECT year // 10 * 10 AS decade, count(*) AS n_albums, avg(n_tracks) AS avg_tracks,
       sum(album_length) / nullif(sum(n_tracks), 0) AS avg_track_ms,
       median(album_length::DOUBLE) AS median_length_ms
FROM ({REGULAR_ALBUMS}) GROUP BY decade
"""

ARTIST_CRAWL_EXPANSION = """
WITH RECURSIVE reached(artist_uri, hops, seed_uri) USING KEY (artist_uri) AS (
    SELECT DISTINCT track.artists[1].uri AS uri, 0, uri FROM playlist_items
    WHERE playlist_uri IN (SELECT playlist_uri FROM playlists) AND uri IS NOT NULL
    UNION ALL
    SELECT other.artist_uri, min(hops) + 1, min(seed_uri)
    FROM reached JOIN artist_albums own USING (artist_uri)
    JOIN artist_albums other ON other.album_uri = own.album_uri
    WHERE other.artist_uri NOT IN (SELECT artist_uri FROM recurring.reached)
    GROUP BY other.artist_uri
)
SELECT * FROM reached
"""

ALBUM_DUPLICATE_EDITIONS = f"""{FROM_RAW_TABLES}, named AS (
    SELECT uri, year, artists[1].uri AS artist_uri, nullif(lower(trim(name, ' ')), '') AS title
    FROM documents LEFT JOIN dated ON uri = album_uri
)
SELECT uri, first(uri) OVER (editions ORDER BY year NULLS LAST, uri) AS kept_uri,
       count(*) OVER editions AS n_editions
FROM named
WINDOW editions AS (PARTITION BY artist_uri, title, if(artist_uri || title IS NULL, uri, NULL))
"""

ALBUM_SUMMARIES = FROM_RAW_TABLES + "SELECT * FROM facts"

ARTIST_SELECTED_LISTINGS = f"""{FROM_RAW_TABLES}
SELECT artist_uri, position, album_uri FROM taken WHERE in_us
"""

PLAYLIST_ALBUM_LINKS = f"{FROM_RAW_TABLES} SELECT * FROM {_PLAYLIST_ALBUMS}"

_RECORD = """[coalesce(year_released, ''), album_length::VARCHAR, coalesce(album_name, ''),
    coalesce(artist, '')]"""

PLAYLIST_EXPORTS_REFRESH = f"""
WITH old AS ({FROM_RAW_TABLES} SELECT album_uri, album_length, {_RECORD} AS record FROM facts),
     fresh AS ({FROM_RESPONSES} SELECT album_uri, album_length, {_RECORD} AS record FROM facts),
     listed AS ({FROM_RAW_TABLES} FROM {_PLAYLIST_ALBUMS})
SELECT name AS playlist_name, count(fresh.record) FILTER (old.record IS NULL) AS n_added,
       count(*) FILTER (fresh.record <> old.record) AS n_changed,
       n_added + n_changed > 0 AS republished,
       count(coalesce(fresh.record, old.record)) AS n_records,
       sum(coalesce(fresh.album_length, old.album_length, 0))::BIGINT AS total_length_ms
FROM playlists LEFT JOIN listed ON name = listed.playlist_name
    LEFT JOIN old USING (album_uri) LEFT JOIN fresh USING (album_uri)
GROUP BY name
"""
