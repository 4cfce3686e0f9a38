"""Loads with row-level validation: a backfill with quarantine and a deduplicating merge."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, isnull, lit, struct, when

from tripstar.frames import select_constants
from tripstar.operators import loading, staging
from tripstar.operators.dimensions import get_first_occurrences, point_hash
from tripstar.operators.lookup import lookup
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.star_joins import with_endpoint_details, with_source_name
from tripstar.plans.ingest.uploads import facts_after, waiting_verdicts
from tripstar.schema import (
    FACTS,
    FOREIGN_KEYS,
    FROM_UPLOAD,
    POINT,
    RAW_TRIPS,
    UPLOAD_LOG,
    Table,
)
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables
from tripstar.sources.tables import Star, read_table, writable_warehouse
from tripstar.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QUARANTINE = Table("quarantined_trips", {**RAW_TRIPS.columns, "reasons": "string"})

# One row per merge. Duplicates within the batch count towards known_rows.
MERGE_LOG = Table(
    "merge_log",
    {"added_rows": "bigint", "known_rows": "bigint", "unloadable_rows": "bigint"},
)

# Deduplication key for trips. Region is excluded because the fact table doesn't store it.
TRIP_NATURAL_KEY = (*staging.COORDINATES, "datasource", "datetime")


def backfill(warehouse: Warehouse, raw: DataFrame) -> None:
    """Load all valid rows as one batch and write invalid rows unchanged to a quarantine table.

    An upload with quarantined rows is logged as ``partial``. Uploads already loaded with the same
    content are skipped, and reusing their id for different content is an error. Uploads that a
    regular load rejected are reprocessed.
    """
    processed = warehouse.read(UPLOAD_LOG).filter(col("status") != "rejected")
    status = when(col("bad_rows") > 0, "partial").otherwise("loaded")
    with temporary_tables(warehouse.spark):
        staged = materialize(staging.stage_with_originals(raw))
        validated = loading.validate_uploads(
            loading.aggregate_validation_counts(staged)
        )
        upload_results, pending = waiting_verdicts(
            validated.withColumn("status", status), processed, FROM_UPLOAD
        )
        if not pending:
            return
        rows = loading.filter_accepted_rows(staged, upload_results)
        order = loading.SINGLE_BATCH_ORDER
        valid_rows = rows.filter(isnull("reasons")).drop("reasons", "original")
        trips = add_row_numbers(
            valid_rows, order.rows, after=warehouse.highest_id(FACTS)
        )
        invalid_rows = rows.filter(isnotnull("reasons")).select("original.*", "reasons")
        rows_read = upload_results.agg(F.sum("rows_read")).first()[0]
        loaded_count = trips.count()
        quarantined_count = invalid_rows.count()
        if loaded_count + quarantined_count != rows_read:
            raise RuntimeError(
                f"Of {rows_read} rows, {loaded_count} would be loaded and {quarantined_count} quarantined. "
                "Nothing was written."
            )
        inserts = loading.plan_inserts(warehouse, trips, order)
        log_entries = loading.add_insert_counts(
            upload_results, inserts.datasources, inserts.locations
        )
        warehouse.commit(
            append={
                **inserts.by_table(),
                QUARANTINE: invalid_rows,
                UPLOAD_LOG: log_entries,
            }
        )
    log.info("Loaded %d rows and quarantined %d.", loaded_count, quarantined_count)


def merge_trips(warehouse: Warehouse, raw: DataFrame) -> None:
    """Deduplicate valid trips and insert those that are not already in the warehouse.

    Trips are matched on their natural key, so merging the same rows again inserts no trips.
    """
    spark = warehouse.spark
    order = loading.SINGLE_BATCH_ORDER
    with temporary_tables(spark):
        staged, (rows_read, invalid_count) = materialize_and_measure(
            staging.stage(raw).withColumn(
                "reasons", staging.rejection_reasons(staging.validation_rules())
            ),
            array(F.count("*"), F.count("reasons")),
        )
        valid_rows = staged.filter(isnull("reasons")).drop("reasons")
        new_trips = _find_new_trips(valid_rows, Star.of(warehouse))
        trips = materialize(new_trips)
        added_count = trips.count()
        counts = dict(
            zip(
                MERGE_LOG.columns,
                (added_count, rows_read - invalid_count - added_count, invalid_count),
            )
        )
        log_entry = select_constants(
            spark, *(lit(count).alias(name) for name, count in counts.items())
        )
        inserts = loading.plan_inserts(warehouse, trips, order).by_table()
        warehouse.commit(append={**inserts, MERGE_LOG: log_entry})
    log.info("Merged trips: %s", counts)


def ingest_with_quarantine(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Backfill pending rows and return each row's inserted fact or validation failures.

    Each raw row's ``outcome`` is either ``loaded``, with its fact columns, or ``quarantined``,
    with its rejection ``reasons``.
    """
    warehouse = writable_warehouse(spark, folder, root)
    previous_max_id = warehouse.highest_id(FACTS)
    previous_upload_ids = warehouse.read(QUARANTINE).select("upload_id").distinct()
    backfill(warehouse, read_table(spark, folder, RAW_TRIPS))

    loaded = facts_after(warehouse, previous_max_id).select(
        "row_seq",
        lit("loaded").alias("outcome"),
        col("id").alias("fact_id"),
        *FOREIGN_KEYS,
        "datetime",
    )
    quarantined = lookup(
        warehouse.read(QUARANTINE),
        previous_upload_ids,
        "upload_id",
        "left_anti",
        spread_by="row_seq",
    ).select("row_seq", lit("quarantined").alias("outcome"), "reasons")
    return loaded.unionByName(quarantined, allowMissingColumns=True)


def merge_new_trips(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge pending rows, deduplicating resent trips, and return the inserted facts.

    Rows are duplicates if their coordinates, datasource and parsed timestamp match. Counts of
    inserted, duplicate and invalid rows are appended to the warehouse's ``merge_log``.
    """
    warehouse = writable_warehouse(spark, folder, root)
    previous_max_id = warehouse.highest_id(FACTS)
    merge_trips(warehouse, read_table(spark, folder, RAW_TRIPS))
    return facts_after(warehouse, previous_max_id).drop("upload_id")


def _find_new_trips(staged: DataFrame, star: Star) -> DataFrame:
    """Return the first occurrence of each trip that has no match in the fact table.

    A fact can only match if the batch references both of its endpoints, so other facts are pruned
    before their string columns are joined. Pruning by hash is safe because the full natural key
    is compared afterwards.
    """
    hash_col = point_hash(POINT).alias("point")
    batch_hashes = staging.extract_point_references(staged).select(hash_col).distinct()
    hashed_locations = star.locations.select("id", *POINT, hash_col)
    points = lookup(
        hashed_locations, batch_hashes, "point", "left_semi", spread_by="id"
    )
    candidate_facts = with_endpoint_details(
        star.facts, materialize(points.select("id", *POINT)), "inner"
    )
    natural_key = struct(
        *staging.ORIGIN_POINT,
        col("destination_longitude").alias("destin_longitude"),
        col("destination_latitude").alias("destin_latitude"),
        col("source_name").alias("datasource"),
        "datetime",
    )
    enriched = with_source_name(
        candidate_facts, star.datasources, spread_by="id", how="inner"
    )
    existing_keys = enriched.select(natural_key.alias("identity")).distinct()

    # Struct fields are compared null-safely, so two null timestamps match.
    incoming = staged.withColumn("identity", struct(*TRIP_NATURAL_KEY)).drop(
        *TRIP_NATURAL_KEY
    )
    new_trips = get_first_occurrences(incoming, ["identity"], ["row_seq"]).join(
        existing_keys, "identity", "left_anti"
    )
    return new_trips.select("identity.*", "row_seq", "upload_id", "region")
