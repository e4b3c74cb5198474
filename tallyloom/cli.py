"""Command-line interface: one subcommand per batch job, plus ``stream``, ``query`` and ``table``.

Each job's options are derived from its function signature, so the two stay in sync.
"""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyloom.errors import TallyloomError
from tallyloom.plans.actors import deliveries
from tallyloom.plans.actors import loads as actors
from tallyloom.plans.albums import extract, ingest, publishing
from tallyloom.plans.albums.model import (
    MARKET_RULES,
    Catalog,
    ListingFilter,
    playlist_artists,
)
from tallyloom.plans.events import daily_run, repair, staging
from tallyloom.plans.hosts import loads as hosts
from tallyloom.plans.hosts import visitors
from tallyloom.plans.stored_reports import STORED_REPORTS, stored_report
from tallyloom.plans.users import loads as users
from tallyloom.registry import QUERIES, TABLES
from tallyloom.session import build_session
from tallyloom.sources.files import Folder
from tallyloom.sources.raw import read_raw
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.actors import ACTOR_HISTORY_JOB
from tallyloom.streaming.albums import ALBUM_LENGTHS_JOB
from tallyloom.streaming.events import EVENT_LANDING_JOB
from tallyloom.streaming.hosts import HOST_DAYS_JOB, HOST_MONTHS_JOB
from tallyloom.streaming.tables import LANDED_EVENTS
from tallyloom.streaming.users import DATE_LIST_JOB_NAME, build_date_list_job

JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "actors-run": actors.run_yearly,
    "actors-backfill": actors.backfill_snapshots,
    "actors-load": actors.load_snapshot,
    "history-backfill": actors.backfill_history,
    "history-rebuild": actors.rebuild_history,
    "history-advance": actors.advance_history,
    "history-restate": actors.restate_history,
    "credits-merge": deliveries.merge_deliveries,
    "traffic-run": daily_run.run_daily,
    "traffic-backfill": daily_run.backfill_traffic,
    "traffic-repair": repair.repair_traffic,
    "staged-load": staging.load_staged_events,
    "datelists-backfill": users.backfill_date_lists,
    "datelists-load": users.load_date_lists,
    "datelists-append": users.append_events,
    "masks-show": users.stored_day_masks,
    "masks-backfill": users.backfill_masks,
    "masks-roll": users.roll_masks,
    "browsers-backfill": users.backfill_browser_history,
    "browsers-advance": users.advance_browser_history,
    "hits-backfill": hosts.backfill_hits,
    "hits-load": hosts.load_hits,
    "metrics-backfill": hosts.backfill_aligned_metrics,
    "months-backfill": hosts.backfill_months,
    "months-load": hosts.load_month_day,
    "months-repair": hosts.repair_months,
    "sketches-store": visitors.store_sketches,
    "playlist-artists": playlist_artists,
    "playlists-publish": publishing.publish_playlists,
    "playlists-refresh": ingest.refresh_from_responses,
    "playlists-ingest": ingest.ingest_playlist_pages,
    "listings-ingest": ingest.ingest_listing_pages,
    "albums-extract": extract.extract_album_lengths,
    "albums-export": extract.export_album_lengths,
    "albums-publish": publishing.publish_album_lengths,
    "albums-trend": extract.load_yearly_trend,
    "albums-store": ingest.store_albums,
    "albums-merge": ingest.merge_album_documents,
    "responses-extract": ingest.extract_from_responses,
    "responses-backlog": ingest.store_fetch_backlog,
    "report": stored_report,
}

STREAMS = {
    job.name: job
    for job in (
        EVENT_LANDING_JOB,
        HOST_DAYS_JOB,
        HOST_MONTHS_JOB,
        ACTOR_HISTORY_JOB,
        ALBUM_LENGTHS_JOB,
    )
}

# Maps job parameter names to the raw tables they are read from.
_RAW_TABLES = {
    "credits": "actor_films",
    "events": "web_events",
    "devices": "devices",
    "lines": "staged_events",
    "playlists": "playlists",
    "albums": "albums",
    "landed": "catalog_responses",
}

# Job parameters exposed as CLI options of the same name.
_YEAR = {"type": int, "metavar": "YYYY"}
_DAY = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    **dict.fromkeys(
        ("year", "first_year", "last_year", "last_delivery", "delivered_after"), _YEAR
    ),
    **dict.fromkeys(("day", "first_day", "last_day", "received_since"), _DAY),
    "days": {**_DAY, "nargs": "+"},
    "report": {"choices": STORED_REPORTS},
    "max_loads": {"type": int, "metavar": "N"},
    "names": {"nargs": "+", "metavar": "PLAYLIST"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {_get_help_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallyloom").setLevel(logging.INFO)
    try:
        result = options.run(build_session(f"tallyloom {options.command}"), options)
    except TallyloomError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(truncate=60)
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="List the queries.")

    query_parser = subparsers.add_parser(
        "query", help="Run a query end to end on a folder of raw tables."
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    _add_input_argument(query_parser)
    _add_output_argument(query_parser)
    query_parser.set_defaults(
        run=lambda spark, options: QUERIES[options.name](spark, options.input)
    )

    stream_parser = subparsers.add_parser(
        "stream", help="Keep a table current from files as they land."
    )
    stream_parser.add_argument("name", choices=[*STREAMS, DATE_LIST_JOB_NAME])
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every e.g. '10 minutes'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--input", help=f"folder with the devices, for {DATE_LIST_JOB_NAME}"
    )
    _add_warehouse_argument(stream_parser)
    stream_parser.set_defaults(run=_run_stream)

    table_parser = subparsers.add_parser(
        "table", help="Describe, read or compact a stored table."
    )
    table_parser.add_argument("action", choices=("status", "read", "compact"))
    table_parser.add_argument("name", choices=TABLES, metavar="NAME")
    _add_warehouse_argument(table_parser)
    _add_output_argument(table_parser)
    table_parser.set_defaults(run=_run_table_command)

    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=_get_help_summary(job), description=inspect.getdoc(job)
        )
        _add_job_options(job_parser, inspect.signature(job))
        job_parser.set_defaults(run=partial(_run_job, job))
    return parser


def _get_help_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _add_input_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--input", required=True, help="folder of raw tables")


def _add_output_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; by default it is previewed"
    )


def _add_warehouse_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, help="folder of stored tables")


def _add_job_options(parser: ArgumentParser, signature: inspect.Signature) -> None:
    if signature.parameters.keys() & {"catalog", *_RAW_TABLES}:
        _add_input_argument(parser)
        parser.add_argument(
            "--format", choices=("parquet", "orc", "json"), default="parquet"
        )
    for name, parameter in signature.parameters.items():
        if parameter.annotation is Warehouse:
            _add_warehouse_argument(parser)
        elif parameter.annotation is Folder:
            parser.add_argument(
                f"--{name}", required=True, help="folder of published exports"
            )
        elif name in _OPTIONS:
            required = parameter.default is parameter.empty
            parser.add_argument(
                f"--{name.replace('_', '-')}", required=required, **_OPTIONS[name]
            )
        elif name == "events":
            parser.add_argument(
                "--landed-events",
                action="store_true",
                help="read the warehouse's landed events",
            )
        elif name == "selection":
            parser.add_argument("--market", default=ListingFilter.market)
            parser.add_argument("--limit", type=int, default=ListingFilter.limit)
            parser.add_argument(
                "--market-rule", choices=MARKET_RULES, default=ListingFilter.market_rule
            )
    if signature.return_annotation is DataFrame:
        _add_output_argument(parser)


def _run_job(
    job: Callable, spark: SparkSession, options: Namespace
) -> DataFrame | None:
    kwargs = {}
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in (Warehouse, Folder):
            kwargs[name] = parameter.annotation(spark, getattr(options, name))
        elif name == "events" and options.landed_events:
            kwargs[name] = kwargs["warehouse"].open(LANDED_EVENTS).read()
        elif name in _RAW_TABLES:
            kwargs[name] = read_raw(
                spark, options.input, _RAW_TABLES[name], options.format
            )
        elif name == "catalog":
            kwargs[name] = Catalog.read(spark, options.input, options.format)
        elif name == "selection":
            kwargs[name] = ListingFilter(
                options.market, options.limit, options.market_rule
            )
        elif name in _OPTIONS:
            kwargs[name] = getattr(options, name)
    return job(**kwargs)


def _run_table_command(spark: SparkSession, options: Namespace) -> DataFrame | None:
    table = Warehouse(spark, options.warehouse).open(TABLES[options.name])
    if options.action == "read":
        return table.read()
    if options.action == "compact":
        table.compact()
    status = {
        "progress": table.progress,
        "partitions": table.partitions(),
        "current": table.paths(),
        "superseded": table.superseded_paths(),
    }
    print(json.dumps(status, indent=2, default=str))
    return None


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    if options.name in STREAMS:
        job = STREAMS[options.name]
    elif options.input:
        job = build_date_list_job(read_raw(spark, options.input, "devices"))
    else:
        raise TallyloomError(f"{options.name} needs --input to find the devices")
    warehouse = Warehouse(spark, options.warehouse)
    job.start(
        warehouse, options.inbox, options.every, options.files_per_batch
    ).awaitTermination()
