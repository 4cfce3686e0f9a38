"""Extract dimension members from uploads and upsert a single dimension without loading facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tripstar.operators.dimensions import within_length_limits, find_new_members
from tripstar.operators.loading import SINGLE_BATCH_ORDER
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.staging import (
    DESTINATION,
    ORIGIN,
    extract_datasource_references,
    extract_point_references,
    stage,
)
from tripstar.schema import DATASOURCES, LOCATIONS, POINT, RAW_TRIPS, Table
from tripstar.scratch import temporary_tables
from tripstar.sources.tables import Store, read_table, writable_warehouse


def insert_new_members(
    store: Store, table: Table, references: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append referenced members that are new to the dimension and within its length limits.

    Returns the full updated dimension, with ``is_new`` flagging the inserted rows.
    """
    max_id = store.highest_id(table)
    with temporary_tables(store.spark):
        new_members = find_new_members(
            references.filter(within_length_limits(table)),
            store.read(table),
            table,
            order_by,
        )
        store.commit(
            append={table: add_row_numbers(new_members, order_by, after=max_id)}
        )
    return store.read(table).withColumn("is_new", col("id") > max_id)


def distinct_datasources(spark: SparkSession, folder: str) -> DataFrame:
    """List the distinct uploaded datasource names in order of first occurrence."""
    grouped = extract_datasource_references(_read_staged_trips(spark, folder)).groupBy(
        "source_name"
    )
    counts = grouped.agg(
        F.min("row_seq").alias("first_row_seq"), count("*").alias("mentions")
    )
    return add_row_numbers(counts, ["first_row_seq"], "position")


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    """List distinct uploaded points per role and region, origins first, by first occurrence."""
    grouped = extract_point_references(_read_staged_trips(spark, folder)).groupBy(
        "role", *POINT, "region"
    )
    counts = grouped.agg(
        F.min("row_seq").alias("first_row_seq"), count("*").alias("mentions")
    )
    role = when(col("role") == ORIGIN, "origin").otherwise("destination")
    return add_row_numbers(counts, ["role", "first_row_seq"], "position").withColumn(
        "role", role
    )


def upsert_datasources(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert new datasource names from the uploads in order of first occurrence.

    Names that are missing or too long are skipped. Returns the full dimension with ``is_new``.
    """
    references = extract_datasource_references(_read_staged_trips(spark, folder))
    warehouse = writable_warehouse(spark, folder, root)
    return insert_new_members(
        warehouse, DATASOURCES, references, SINGLE_BATCH_ORDER.rows
    )


def upsert_locations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert new origins, then new destinations, each with the region of its first occurrence.

    An endpoint is skipped if its coordinates or its row's region exceed the length limits; other
    columns are not validated. Returns the full dimension with ``is_new``.
    """
    return _upsert_points(spark, folder, root, [ORIGIN, DESTINATION])


def upsert_origins(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert only new origin points into the location dimension."""
    return _upsert_points(spark, folder, root, [ORIGIN])


def upsert_destinations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Insert only new destination points into the location dimension.

    Running this after :func:`upsert_origins` produces the same table as :func:`upsert_locations`.
    """
    return _upsert_points(spark, folder, root, [DESTINATION])


def _upsert_points(
    spark: SparkSession, folder: str, root: str | None, roles: Sequence[int]
) -> DataFrame:
    references = extract_point_references(_read_staged_trips(spark, folder)).filter(
        col("role").isin(roles)
    )
    warehouse = writable_warehouse(spark, folder, root)
    return insert_new_members(
        warehouse, LOCATIONS, references, SINGLE_BATCH_ORDER.points
    )


def _read_staged_trips(spark: SparkSession, folder: str) -> DataFrame:
    return stage(read_table(spark, folder, RAW_TRIPS))
