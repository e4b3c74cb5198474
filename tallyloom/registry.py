"""Registry of end-to-end queries and warehouse tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyloom.plans import quality
from tallyloom.plans.actors import queries as actors
from tallyloom.plans.actors import tables as actor_tables
from tallyloom.plans.albums import queries as albums
from tallyloom.plans.albums import tables as album_tables
from tallyloom.plans.events import queries as events
from tallyloom.plans.events import tables as event_tables
from tallyloom.plans.hosts import queries as hosts
from tallyloom.plans.hosts import tables as host_tables
from tallyloom.plans.users import queries as users
from tallyloom.plans.users import tables as user_tables
from tallyloom.sources.warehouse import Table
from tallyloom.streaming import queries as streaming
from tallyloom.streaming import tables as live_tables

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (actors, users, hosts, events, albums, quality, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}

TABLES: dict[str, Table] = {
    table.name: table
    for module in (
        actor_tables,
        user_tables,
        host_tables,
        event_tables,
        album_tables,
        live_tables,
    )
    for table in vars(module).values()
    if isinstance(table, Table)
}
