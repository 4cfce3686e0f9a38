"""Roll back uploads that were loaded into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from tripstar.id_sets import IdBitmap
from tripstar.operators.loading import is_accepted
from tripstar.operators.lookup import lookup
from tripstar.plans.ingest.uploads import facts_after, load_uploads, traced_facts
from tripstar.plans.quality.resends import find_duplicate_uploads
from tripstar.schema import (
    FACT_LINEAGE,
    FACTS,
    FROM_UPLOAD,
    RAW_TRIPS,
    UPLOAD_LOG,
    WITHDRAW_REQUESTS,
    Table,
)
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables
from tripstar.sources.tables import read_table, writable_warehouse
from tripstar.sources.warehouse import Warehouse

# Audit log with one row for each time an upload was submitted for withdrawal.
WITHDRAWALS = Table(
    "withdrawals",
    {"loaded_from": "string", "upload_id": "bigint", "facts_removed": "bigint"},
)


def withdraw_uploads(
    warehouse: Warehouse, uploads: DataFrame, loaded_from: str = FROM_UPLOAD
) -> int:
    """Delete only the facts added by the given uploads and return the number deleted.

    Uploads are matched by ``upload_id`` within the ``loaded_from`` channel. Dimension members are
    kept, since later trips may reference them. The uploads are logged as ``withdrawn`` so that the
    next load skips them, and ``withdrawals`` records the number of facts deleted for each.
    """
    with temporary_tables(warehouse.spark):
        upload_ids = materialize(uploads.select("upload_id").dropna().distinct())
        is_same_channel = col("loaded_from") == loaded_from
        lineage = warehouse.read(FACT_LINEAGE).filter(is_same_channel)
        matched = materialize(
            lookup(lineage, upload_ids, "upload_id", "left_semi", spread_by="id")
        )
        to_delete, num_deleted = materialize_and_measure(
            warehouse.read(FACTS).select("id").join(matched, "id"), count("*")
        )
        counts = to_delete.groupBy("upload_id").agg(count("*").alias("facts_removed"))
        report = upload_ids.join(counts, "upload_id", "left").fillna(0)

        flagged_ids = upload_ids.withColumn("named", lit(True))
        upload_log = warehouse.read(UPLOAD_LOG).join(flagged_ids, "upload_id", "left")
        is_withdrawn = col("named") & is_same_channel & is_accepted()
        status = when(is_withdrawn, "withdrawn").otherwise(col("status"))
        warehouse.commit(
            remove=(
                dict.fromkeys((FACTS, FACT_LINEAGE), IdBitmap(to_delete))
                if num_deleted
                else None
            ),
            replace={UPLOAD_LOG: upload_log.withColumn("status", status)},
            append={WITHDRAWALS: report.withColumn("loaded_from", lit(loaded_from))},
        )
    return num_deleted


def undo_uploads(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load pending uploads, apply withdrawal requests, and return all remaining facts.

    Identical trips from other uploads are kept. Each fact includes its dimension attributes and
    the ``upload_id`` and ``row_seq`` of its raw trip, which are null for other channels.
    """
    warehouse = writable_warehouse(spark, folder, root)
    load_uploads(warehouse, read_table(spark, folder, RAW_TRIPS))
    withdraw_uploads(warehouse, read_table(spark, folder, WITHDRAW_REQUESTS))
    is_raw_trip = col("loaded_from") == FROM_UPLOAD
    lineage_columns = {
        name: when(is_raw_trip, col(name)) for name in ("upload_id", "row_seq")
    }
    return traced_facts(warehouse).withColumns(lineage_columns).drop("loaded_from")


def undo_resent_uploads(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Load pending uploads, skipping duplicates of earlier uploads, and return the new facts.

    Duplicate uploads that were already loaded are withdrawn. Unlike row-level deduplication, this
    preserves trips that legitimately appear twice in one file.
    """
    warehouse = writable_warehouse(spark, folder, root)
    previous_max_id = warehouse.highest_id(FACTS)
    raw = read_table(spark, folder, RAW_TRIPS)
    with temporary_tables(spark):
        resent = find_duplicate_uploads(raw).select(
            "upload_id", lit(True).alias("held_back")
        )
        load_uploads(warehouse, raw, resent)
        is_loaded = (col("loaded_from") == FROM_UPLOAD) & is_accepted()
        to_withdraw = (
            warehouse.read(UPLOAD_LOG)
            .filter(is_loaded)
            .join(resent, "upload_id", "left_semi")
        )
        if not to_withdraw.isEmpty():
            withdraw_uploads(warehouse, to_withdraw)
    return facts_after(warehouse, previous_max_id)
