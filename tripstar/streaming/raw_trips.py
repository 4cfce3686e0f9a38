"""Streaming jobs over raw uploaded trips, before they are loaded into the star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    current_timestamp,
    min_by,
    struct,
)

from tripstar.functions.text import empty_to_null
from tripstar.functions.times import floor_to_minutes, year_month_key
from tripstar.operators import staging
from tripstar.schema import RAW_TRIPS, TRIP_FIELDS, Table
from tripstar.scratch import materialize_and_measure
from tripstar.sources.tables import output_warehouse
from tripstar.sources.warehouse import Warehouse
from tripstar.streaming.batches import FILES_PER_BATCH, commit_batches, table_stream

HOURLY_COUNTS = Table(
    "hourly_region_counts",
    {
        "region": "string",
        "hour_start": "timestamp_ntz",
        "trips": "bigint",
        "bad_rows": "bigint",
        "last_trip": "timestamp_ntz",
    },
    month_of="hour_start",
)

DISTINCT_TRIPS = Table(
    "distinct_trips",
    {
        **dict.fromkeys(TRIP_FIELDS, "string"),
        "row_seq": "bigint",
        "upload_id": "bigint",
    },
)


def count_by_hour(raw_trips: DataFrame) -> DataFrame:
    """Return total rows, invalid rows and the latest trip time per region and wall-clock hour."""
    hour_start = floor_to_minutes(col("datetime"), 60).alias("hour_start")
    return (
        staging.stage(raw_trips)
        .groupBy("region", hour_start)
        .agg(
            count("*").alias("trips"),
            count(staging.rejection_reasons(staging.validation_rules())).alias(
                "bad_rows"
            ),
            F.max("datetime").alias("last_trip"),
        )
        # Filter after aggregating; otherwise predicate pushdown would parse every timestamp again.
        .dropna(subset="last_trip")
    )


def deduplicate_trip_stream(raw_trips: DataFrame) -> DataFrame:
    """Emit each distinct trip once, in the micro-batch where it first appears (update mode).

    ``dropDuplicates`` would shuffle all duplicates of a trip to one task, whereas an aggregation
    combines them map-side. The aggregation emits a trip again whenever a duplicate arrives, so a
    trip only counts as new if all its occurrences so far have the same micro-batch timestamp.
    """
    timestamped_trips = raw_trips.withColumns(
        {name: empty_to_null(name) for name in TRIP_FIELDS}
        | {"arrived": current_timestamp()}
    )
    trips = timestamped_trips.groupBy(*TRIP_FIELDS).agg(
        F.min("row_seq").alias("row_seq"),
        min_by("upload_id", "row_seq").alias("upload_id"),
        (F.min("arrived") == F.max("arrived")).alias("is_new"),
    )
    return trips.filter("is_new").drop("is_new")


def stream_hourly_region_counts(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Maintain trip counts per region and hour at ``root``. Late data updates earlier hours."""
    output = output_warehouse(spark, root)
    counts = count_by_hour(table_stream(spark, folder, RAW_TRIPS, max_files))
    commit_batches(counts, output, HOURLY_COUNTS.name, _upsert_hourly_counts, "update")
    return output.read(HOURLY_COUNTS)


def stream_deduplicate_trips(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate trips across all uploads and append them to a table at ``root``.

    Rows are compared as unparsed strings. Return the table, including the ``row_seq`` and
    ``upload_id`` of each retained row.
    """
    output = output_warehouse(spark, root)
    trips = deduplicate_trip_stream(table_stream(spark, folder, RAW_TRIPS, max_files))
    commit_batches(trips, output, DISTINCT_TRIPS.name, _append_trips, "update")
    return output.read(DISTINCT_TRIPS)


def _upsert_hourly_counts(
    output: Warehouse, changed: DataFrame, batch: tuple[str, int]
) -> None:
    changed, months = materialize_and_measure(
        changed, collect_set(year_month_key(col("hour_start")))
    )
    merge_key = struct("region", "hour_start")
    changed_keys = changed.select(merge_key.alias("changed_hour"))
    existing = output.read(HOURLY_COUNTS, months)
    unchanged = existing.join(
        changed_keys, merge_key == col("changed_hour"), "left_anti"
    )
    output.commit(
        replace={HOURLY_COUNTS: unchanged.union(changed)}, months=months, batch=batch
    )


def _append_trips(output: Warehouse, trips: DataFrame, batch: tuple[str, int]) -> None:
    output.commit(append={DISTINCT_TRIPS: trips}, batch=batch)
