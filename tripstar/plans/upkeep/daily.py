"""Daily load and maintenance pipeline for a warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tripstar.operators.lookup import lookup
from tripstar.plans.ingest.files import load_file_texts
from tripstar.plans.ingest.uploads import LABELS, load_uploads, traced_facts
from tripstar.plans.upkeep.calendar import add_missing_years
from tripstar.plans.upkeep.deletes import PROCESSED_DELETE_REQUESTS, delete_members
from tripstar.plans.upkeep.undo import withdraw_uploads
from tripstar.schema import (
    CALENDAR,
    DELETE_REQUESTS,
    FACTS,
    RAW_TRIPS,
    TRIP_FILES,
    UPLOAD_LOG,
    WITHDRAW_REQUESTS,
)
from tripstar.sources.tables import read_tables, writable_warehouse
from tripstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_daily_pipeline(
    warehouse: Warehouse,
    delete_requests: DataFrame,
    trip_files: DataFrame,
    raw_trips: DataFrame,
    withdraw_requests: DataFrame,
) -> None:
    """Delete dimension members, load files and uploads, withdraw uploads, and extend the calendar.

    Each step is a single idempotent commit, so an interrupted run can be resumed by rerunning it.
    The upload log records every file and upload as loaded, rejected or withdrawn.
    """

    def get_total_added() -> int:
        return warehouse.read(UPLOAD_LOG).agg(F.sum("facts_added")).first()[0] or 0

    count_before = warehouse.read(FACTS).count()
    added_before = get_total_added()
    # Skip processed requests: one that matched nothing must not delete a member that has since
    # been assigned that id.
    processed_requests = warehouse.read(PROCESSED_DELETE_REQUESTS)
    pending_requests = delete_requests.select(*processed_requests.columns).subtract(
        processed_requests
    )
    deleted = (
        0 if pending_requests.isEmpty() else delete_members(warehouse, pending_requests)
    )
    load_file_texts(warehouse, trip_files)
    load_uploads(warehouse, raw_trips)
    withdrawn = withdraw_uploads(warehouse, withdraw_requests)
    add_missing_years(warehouse)

    added = get_total_added() - added_before
    count_after = warehouse.read(FACTS).count()
    reconciliation = f"{count_before} facts - {deleted} deleted + {added} added - {withdrawn} withdrawn"
    if count_before - deleted + added - withdrawn != count_after:
        raise RuntimeError(
            f"The warehouse holds {count_after} facts, which isn't {reconciliation}."
        )
    log.info("%s = %d.", reconciliation, count_after)


def maintain_warehouse(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Run the daily deletes, loads and withdrawals, then return all stored facts.

    ``loaded_from`` is ``file`` or ``upload``, with its id in ``load_id``, or ``stored`` for
    pre-existing facts. Each fact includes its dimension labels and the ``time_id`` of its date.
    """
    warehouse = writable_warehouse(spark, folder, root)
    inputs = read_tables(
        spark, folder, DELETE_REQUESTS, TRIP_FILES, RAW_TRIPS, WITHDRAW_REQUESTS
    )
    run_daily_pipeline(warehouse, *inputs)
    facts_with_date = traced_facts(warehouse).withColumn(
        "full_date", col("datetime").cast("date")
    )
    date_keys = warehouse.read(CALENDAR).select("full_date", "time_id")
    return lookup(facts_with_date, date_keys, "full_date", spread_by="id").select(
        *FACTS.columns,
        coalesce("loaded_from", lit("stored")).alias("loaded_from"),
        col("upload_id").alias("load_id"),
        *LABELS,
        "time_id",
    )
