"""Warehouse table definitions for the actor pipeline."""

from tallyloom.plans.actors.model import ACTOR_KEYS, QUALITY_CLASSES
from tallyloom.sources.raw import SCHEMAS
from tallyloom.sources.warehouse import Table

ACTORS = Table(
    "actors",
    "actor string, actorid string, current_year int,"
    " films array<struct<film_name:string,votes:bigint,rating:double,filmid:string>>,"
    " quality_class string, is_active boolean",
    key=(*ACTOR_KEYS, "current_year"),
    domains={"quality_class": QUALITY_CLASSES.labels},
    partition_by="current_year",
)

ACTOR_HISTORY = Table(
    "actors_history_scd",
    "actor string, actorid string, quality_class string, is_active boolean,"
    " start_film_year int, end_film_year int, current_year int, streak_identifier bigint,"
    " is_latest boolean",
    key=(*ACTOR_KEYS, "current_year", "start_film_year"),
    domains={"quality_class": QUALITY_CLASSES.labels},
    partition_by="current_year",
)

FILM_CREDITS = Table(
    "film_credits",
    "actorid string, filmid string, actor string, film string, year int, votes bigint,"
    " rating double, first_delivery int, last_delivery int",
    key=("actorid", "filmid"),
)

REJECTED_CREDITS = Table("rejected_credits", f"{SCHEMAS['actor_films']}, reason string")
