"""Daily trip counts per datasource, maintained incrementally without rescanning the facts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tripstar.operators import loading
from tripstar.operators.staging import stage
from tripstar.operators.star_joins import with_source_name
from tripstar.schema import DATASOURCES, FACTS, RAW_TRIPS, Table
from tripstar.scratch import materialize_and_measure, temporary_tables
from tripstar.sources.tables import output_warehouse, read_table
from tripstar.sources.warehouse import Warehouse

# ``added_trips`` and ``change`` describe the last refresh that processed at least one upload.
DAILY_SUMMARY = Table(
    "daily_summary",
    {
        "source_name": "string",
        "trip_date": "date",
        "trips": "bigint",
        "added_trips": "bigint",
        "change": "string",
    },
)
SUMMARIZED_UPLOADS = Table(
    "summarized_uploads", {"upload_id": "bigint", "status": "string"}
)


def create_summary(
    warehouse: Warehouse, facts: DataFrame, datasources: DataFrame
) -> None:
    """Create the summary table from the stored facts if it does not already exist."""
    if DAILY_SUMMARY.name in warehouse.tables():
        return
    counts_by_source_id = facts.groupBy("datasource_id", _trip_date()).count()
    summary = (
        with_source_name(counts_by_source_id, datasources, spread_by="trip_date")
        .groupBy("source_name", "trip_date")
        .agg(F.sum("count").alias("trips"))
        .withColumns({"added_trips": lit(0), "change": lit("unchanged")})
    )
    warehouse.commit(replace={DAILY_SUMMARY: summary})


def merge_into_summary(warehouse: Warehouse, raw_trips: DataFrame) -> None:
    """Upsert trip counts from uploads that pass load validation, including late-arriving trips.

    Processed uploads are recorded in the same commit as the new totals to prevent double counting.
    """
    processed = warehouse.read(SUMMARIZED_UPLOADS)
    upload_statuses = loading.validate_uploads(
        loading.aggregate_validation_counts(stage(raw_trips))
    ).select(*processed.columns)
    with temporary_tables(warehouse.spark):
        pending_uploads, pending_count = materialize_and_measure(
            upload_statuses.join(processed, "upload_id", "left_anti"), count("*")
        )
        if not pending_count:
            return
        new_trips = stage(
            loading.filter_accepted_rows(raw_trips, pending_uploads)
        ).select(
            col("datasource").alias("source_name"), _trip_date(), lit(1).alias("added")
        )
        stored_count = F.sum("trips")
        added_count = count("added")
        change_type = (
            when(stored_count.isNull(), "inserted")
            .when(added_count == 0, "unchanged")
            .otherwise("updated")
        )
        summary = (
            warehouse.read(DAILY_SUMMARY)
            .unionByName(new_trips, allowMissingColumns=True)
            .groupBy("source_name", "trip_date")
            .agg(
                (coalesce(stored_count, lit(0)) + added_count).alias("trips"),
                added_count.alias("added_trips"),
                change_type.alias("change"),
            )
        )
        warehouse.commit(
            replace={DAILY_SUMMARY: summary},
            append={SUMMARIZED_UPLOADS: pending_uploads},
        )


def refresh_daily_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge pending uploads into the stored trip counts per datasource and day.

    Returns the summary, in which ``change`` marks each row as ``inserted``, ``updated`` or
    ``unchanged``.
    """
    warehouse = output_warehouse(spark, root)
    facts = read_table(spark, folder, FACTS)
    datasources = read_table(spark, folder, DATASOURCES)
    create_summary(warehouse, facts, datasources)
    merge_into_summary(warehouse, read_table(spark, folder, RAW_TRIPS))
    return warehouse.read(DAILY_SUMMARY)


def _trip_date() -> Column:
    return col("datetime").cast("date").alias("trip_date")
