"""Load staged text events into a typed table and quarantine the invalid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.errors import ConstraintError
from tallyloom.functions.parsing import (
    evaluate_once,
    parse_bigint,
    parse_timestamp,
    trim_to_null,
)
from tallyloom.plans.events.model import EVENT_DATE, event_date
from tallyloom.plans.events.tables import REJECTED_LINES, TYPED_EVENTS
from tallyloom.sources.scratch import Workspace
from tallyloom.sources.warehouse import Warehouse

STATUS_LOADED = "loaded"


def parse_staged_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` column and a ``typed`` struct whose fields are null where parsing fails.

    Ids are optional, but ``event_time`` is required. The status names the first invalid column.
    """
    typed_struct = F.struct(
        "line_id",
        parse_bigint(trim_to_null("user_id")).alias("user_id"),
        parse_bigint(trim_to_null("device_id")).alias("device_id"),
        "host",
        parse_timestamp(trim_to_null("event_time")).alias("event_time"),
    )
    status = F.when(F.col("typed.event_time").isNull(), "bad_event_time")
    for col_name in ("user_id", "device_id"):
        is_malformed = (
            trim_to_null(col_name).isNotNull() & F.col("typed")[col_name].isNull()
        )
        status = status.when(is_malformed, f"bad_{col_name}")
    return lines.withColumn("typed", evaluate_once(typed_struct)).withColumn(
        "status", status.otherwise(STATUS_LOADED)
    )


def load_staged_events(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite the typed and quarantine tables, committing only if the row counts reconcile."""
    is_valid = F.col("status") == STATUS_LOADED
    with Workspace() as workspace:
        parsed_lines = workspace.store(parse_staged_lines(lines))
        events = (
            parsed_lines.filter(is_valid)
            .select("typed.*")
            .withColumn(EVENT_DATE, event_date())
        )
        drafts = [
            warehouse.open(TYPED_EVENTS).draft(events),
            warehouse.open(REJECTED_LINES).draft(parsed_lines.filter(~is_valid)),
        ]
    n_lines = lines.count()
    n_stored = sum(draft.read().count() for draft in drafts)
    if n_stored != n_lines:
        raise ConstraintError(
            f"{n_lines} lines were staged but {n_stored} loaded or quarantined"
        )
    for draft in drafts:
        draft.commit()


def get_staged_line_statuses(warehouse: Warehouse) -> DataFrame:
    """Return every loaded or quarantined line with its status and successfully parsed values."""
    loaded = warehouse.open(TYPED_EVENTS).read().drop("event_date")
    rejected = parse_staged_lines(warehouse.open(REJECTED_LINES).read()).select(
        "typed.*", "status"
    )
    return loaded.withColumn("status", F.lit(STATUS_LOADED)).unionByName(rejected)
