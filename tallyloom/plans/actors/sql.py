"""The actor queries in DuckDB's SQL, which the tests compare them with.

The statements follow the definitions as literally as they can, with a row for every actor and year,
rather than the way the jobs get there.
"""

_STATES = """
WITH credits AS (
    SELECT * FROM actor_films
    WHERE actor IS NOT NULL AND actorid IS NOT NULL AND year IS NOT NULL AND {condition}
), worked AS (
    SELECT actor, actorid, year, count(*) AS n_films, avg(rating) AS mean,
           coalesce(sum(votes), 0)::BIGINT AS total_votes,
           CASE WHEN round(mean, 6) > 8 THEN 'star' WHEN round(mean, 6) > 7 THEN 'good'
                WHEN round(mean, 6) > 6 THEN 'average' WHEN mean IS NOT NULL THEN 'bad'
           END AS earned
    FROM credits GROUP BY actor, actorid, year
), known AS (
    SELECT actor, actorid, unnest(generate_series(min(year), {last_year}))::INT AS year
    FROM worked GROUP BY actor, actorid
), states AS (
    SELECT actor, actorid, year, n_films IS NOT NULL AS is_active,
           coalesce(n_films, 0) AS films_added,
           last_value(earned IGNORE NULLS) OVER career AS quality_class
    FROM known LEFT JOIN worked USING (actor, actorid, year)
    WINDOW career AS (PARTITION BY actor, actorid ORDER BY year)
), moves AS (
    SELECT *, lag(quality_class) OVER career AS old_class, lag(is_active) OVER career AS old_active,
           year - row_number() OVER (
               PARTITION BY actor, actorid, quality_class, is_active ORDER BY year) AS island
    FROM states WINDOW career AS (PARTITION BY actor, actorid ORDER BY year)
), versions AS (
    SELECT actor, actorid, quality_class, is_active,
           min(year) AS start_film_year, max(year) AS end_film_year, {last_year} AS current_year
    FROM moves GROUP BY actor, actorid, quality_class, is_active, island
)
"""


def _build_states_sql(year: int | None = None, condition: str = "true") -> str:
    return _STATES.format(
        last_year=year or "(SELECT max(year) FROM credits)", condition=condition
    )


_FILM_LIST = """
list({'film_name': film, 'votes': votes, 'rating': rating, 'filmid': filmid}
     ORDER BY credits.year, filmid NULLS LAST, film NULLS LAST, votes NULLS LAST, rating NULLS LAST)
"""

_SNAPSHOTS = f"""
SELECT actor, actorid, states.year AS current_year, {_FILM_LIST} AS films, quality_class, is_active
FROM states JOIN credits USING (actor, actorid)
WHERE credits.year <= states.year
GROUP BY ALL
"""

ACTORS_SNAPSHOT_BACKFILL = _build_states_sql() + _SNAPSHOTS

ACTORS_YEARLY_LOAD = _build_states_sql(1978) + _SNAPSHOTS + "HAVING current_year = 1978"

ACTOR_HISTORY_BACKFILL = f"""{_build_states_sql()}
SELECT *, row_number() OVER (PARTITION BY actor, actorid ORDER BY start_film_year)
          AS streak_identifier
FROM versions
ORDER BY actor, actorid, start_film_year
"""

ACTOR_HISTORY_INCREMENTAL = _build_states_sql(1971) + "SELECT * FROM versions"

ACTOR_TABLES_RESUMABLE_RUN = f"""{_build_states_sql(1980)}
SELECT actor, actorid, year AS current_year, quality_class, is_active,
       (SELECT count(*) FROM credits c
        WHERE c.actor = s.actor AND c.actorid = s.actorid AND c.year <= s.year) AS n_films,
       n_versions, version_start_year
FROM states s, LATERAL (
    SELECT count(*) AS n_versions, max(start_film_year) AS version_start_year FROM versions v
    WHERE v.actor = s.actor AND v.actorid = s.actorid AND v.start_film_year <= s.year
)
WHERE year >= 1978
"""

ACTOR_HISTORY_RESTATEMENT = f"""
WITH on_time AS ({_build_states_sql(1980, "delivery_year <= 1980")} SELECT * FROM versions),
     restated AS ({_build_states_sql(1980)} SELECT * FROM versions)
SELECT actor, actorid, change, quality_class, is_active, start_film_year, end_film_year
FROM (
    SELECT *, 'removed' AS change FROM (SELECT * FROM on_time EXCEPT SELECT * FROM restated)
    UNION ALL
    SELECT *, 'added' FROM (SELECT * FROM restated EXCEPT SELECT * FROM on_time)
)
"""

FILM_CREDITS_UPSERT = """
WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM actor_films)
    WHERE actorid IS NOT NULL AND filmid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY actorid, filmid, delivery_year) = 1
)
SELECT actorid, filmid,
       first(actor ORDER BY delivery_year) AS actor, first(film ORDER BY delivery_year) AS film,
       first(year ORDER BY delivery_year) AS year, last(votes ORDER BY delivery_year) AS votes,
       last(rating ORDER BY delivery_year) AS rating,
       min(delivery_year) AS first_delivery, max(delivery_year) AS last_delivery
FROM accepted GROUP BY actorid, filmid
"""

ACTOR_SNAPSHOT_CHANGES = f"""{_build_states_sql(1978)}
SELECT actor, actorid, if(old_active IS NULL, 'new', 'changed') AS change,
       old_class, quality_class AS new_class, old_active, is_active AS new_active, films_added
FROM moves
WHERE year = 1978
  AND (old_class IS DISTINCT FROM quality_class OR old_active IS DISTINCT FROM is_active)
"""

ACTOR_CLASS_CENSUS = f"""{_build_states_sql()}
SELECT year, coalesce(quality_class, 'unrated') AS quality_class, count(*) AS n_actors,
       count(*) FILTER (is_active) AS n_active,
       n_actors / sum(n_actors) OVER (PARTITION BY year) AS share
FROM states GROUP BY 1, 2
"""

ACTOR_CLASS_TRANSITIONS = f"""{_build_states_sql()}
SELECT year, coalesce(old_class, 'unrated') AS from_class,
       coalesce(quality_class, 'unrated') AS to_class, count(*) AS n_actors,
       n_actors / sum(n_actors) OVER (PARTITION BY year, from_class) AS share
FROM moves WHERE is_active AND old_active IS NOT NULL GROUP BY 1, 2, 3
"""

FILM_CAST_PRIOR_CLASS = f"""{_build_states_sql()}
SELECT filmid, year, count(*) AS cast_size,
       count(*) FILTER (old_class = 'star') AS n_star,
       count(*) FILTER (old_class = 'good') AS n_good,
       count(*) FILTER (old_class = 'average') AS n_average,
       count(*) FILTER (old_class = 'bad') AS n_bad,
       count(*) FILTER (old_class IS NULL AND old_active IS NOT NULL) AS n_unrated,
       count(*) FILTER (old_active IS NULL) AS n_debut
FROM (SELECT DISTINCT filmid, year, actor, actorid FROM credits WHERE filmid IS NOT NULL)
JOIN moves USING (actor, actorid, year)
GROUP BY filmid, year
"""

ACTOR_CAREER_SPELLS = f"""{_build_states_sql()}, numbered AS (
    SELECT actor, actorid, year, year - row_number() OVER career AS spell,
           year - lag(year) OVER career - 1 AS idle
    FROM worked WINDOW career AS (PARTITION BY actor, actorid ORDER BY year)
), spells AS (
    SELECT actor, actorid, min(year) AS began, max(year) AS ended, count(*) AS n, max(idle) AS idle
    FROM numbered GROUP BY actor, actorid, spell
)
SELECT actor, actorid, min(began) AS first_year, max(ended) AS last_year,
       sum(n)::INT AS active_years, count(*)::INT AS n_spells, max(n)::INT AS longest_spell,
       first(began ORDER BY n DESC, began) AS longest_spell_start,
       coalesce(max(idle), 0) AS longest_break, if(count(*) > 1, max(began), NULL) AS last_comeback
FROM spells GROUP BY actor, actorid
"""

ACTOR_FILMOGRAPHY_SUMMARY = f"""{_build_states_sql()}
SELECT actor, actorid, count(*) AS n_credits, count(DISTINCT filmid) AS n_films,
       coalesce(sum(votes), 0)::BIGINT AS total_votes, avg(rating) AS mean_rating,
       sum(rating * votes) FILTER (votes > 0) / sum(votes) FILTER (votes > 0 AND rating IS NOT NULL)
           AS weighted_rating,
       first(filmid ORDER BY rating DESC, votes DESC NULLS LAST, filmid)
           FILTER (rating IS NOT NULL AND filmid IS NOT NULL) AS best_filmid
FROM credits GROUP BY actor, actorid
"""

TOP_ACTORS_PER_YEAR = f"""{_build_states_sql()}
SELECT year,
       row_number() OVER (
           PARTITION BY year ORDER BY round(mean, 6) DESC, total_votes DESC, actorid, actor
       )::INT AS place,
       actor, actorid, mean AS avg_rating, n_films, total_votes
FROM worked WHERE mean IS NOT NULL QUALIFY place <= 10
"""

ACTOR_IDENTITY_CONFLICTS = """
SELECT actor, actorid,
       count(*) OVER (PARTITION BY actor) AS ids_for_name,
       count(*) OVER (PARTITION BY actorid) AS names_for_id,
       n_rows, first(actor) OVER (PARTITION BY actorid ORDER BY n_rows DESC, actor) AS main_name
FROM (
    SELECT actor, actorid, count(*) AS n_rows FROM actor_films
    WHERE actor IS NOT NULL AND actorid IS NOT NULL GROUP BY ALL
)
QUALIFY ids_for_name > 1 OR names_for_id > 1
"""

ACTOR_WORKING_YEARS = f"""{_build_states_sql()}
SELECT actor, actorid, year, n_films, total_votes, mean AS avg_rating, quality_class,
       old_active IS NULL AS is_debut
FROM worked JOIN moves USING (actor, actorid, year)
"""

ACTOR_YEARLY_FILMS = f"""{_build_states_sql()}
SELECT actor, actorid, year, {_FILM_LIST} AS films, earned AS quality_class
FROM credits JOIN worked USING (actor, actorid, year) GROUP BY ALL
"""

ACTOR_STATE_SPANS = f"""
SELECT actor, actorid, quality_class, is_active, began AS start_film_year,
       if(is_active, began, end_film_year) AS end_film_year, streak_identifier
FROM (
    SELECT *, unnest(generate_series(
        start_film_year, if(is_active, end_film_year, start_film_year)))::INT AS began
    FROM ({ACTOR_HISTORY_BACKFILL})
)
"""

ACTOR_WAREHOUSE_TENURE_REPORT = f"""{_build_states_sql()}, tenures AS (
    SELECT coalesce(quality_class, 'unrated') AS class, count(*)::INT AS years,
           max(year) = (SELECT max(year) FROM credits) AS is_open,
           count(*) FILTER (is_active) AS worked_in
    FROM (SELECT *, year - row_number() OVER (
                     PARTITION BY actor, actorid, quality_class ORDER BY year) AS run FROM states)
    GROUP BY actor, actorid, quality_class, run
), lengths AS (
    SELECT class AS quality_class, years, count(*) FILTER (NOT is_open) AS n_ended,
           count(*) FILTER (is_open) AS n_open, sum(worked_in)::BIGINT AS active_years,
           (SELECT count(*) FROM tenures AS other
            WHERE other.class = own.class AND other.years >= own.years) AS n_reached
    FROM tenures AS own GROUP BY class, years
)
SELECT *, product(1 - n_ended / n_reached) OVER (PARTITION BY quality_class ORDER BY years)
          AS survival
FROM lengths
"""
