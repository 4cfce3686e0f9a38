"""Deduplicate stored locations and facts. Deleted ids are never reused."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, when

from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import with_endpoint_details
from tripstar.schema import FACTS, FOREIGN_KEYS, LOCATIONS, POINT, Table
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import writable_warehouse
from tripstar.sources.warehouse import Warehouse

# Lets downstream systems resolve a merged location id to its surviving id.
MERGED_LOCATIONS = Table("merged_locations", {"id": "bigint", "survivor_id": "bigint"})


def find_duplicate_locations(locations: DataFrame) -> DataFrame:
    """Map each duplicate location's ``id`` to ``survivor_id``, the lowest id at its coordinates."""
    points = locations.select("id", *POINT).dropna()
    survivors = (
        points.groupBy(*POINT)
        .agg(F.min("id").alias("survivor_id"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    matched = lookup(points, materialize(survivors), POINT, "inner", spread_by="id")
    return matched.filter(col("id") != col("survivor_id")).select("id", "survivor_id")


def remap_location_keys(facts: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Replace duplicate location ids with surviving ids and flag changed facts as ``repointed``."""
    origin_col = "origin_survivor_id"
    destination_col = "destination_survivor_id"
    remapped = with_endpoint_details(facts, duplicates).withColumns(
        {
            "location_orig_id": coalesce(origin_col, "location_orig_id"),
            "location_dest_id": coalesce(destination_col, "location_dest_id"),
            "repointed": coalesce(origin_col, destination_col).isNotNull(),
        }
    )
    return remapped.drop(origin_col, destination_col)


def merge_locations(warehouse: Warehouse) -> DataFrame:
    """Deduplicate locations by coordinates and remap fact keys in one commit; return the facts."""
    locations = warehouse.read(LOCATIONS)
    duplicates = materialize(find_duplicate_locations(locations))
    facts = remap_location_keys(warehouse.read(FACTS), duplicates)
    warehouse.commit(
        replace={
            FACTS: facts,
            LOCATIONS: locations.join(duplicates, "id", "left_anti"),
        },
        append={MERGED_LOCATIONS: duplicates},
    )
    return facts


def first_copies(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, keeping the lowest id per group and adding the group size as ``copies``.

    Facts with a null timestamp are all kept, since they could be distinct trips.
    """
    null_datetime_id = when(isnull("datetime"), col("id"))
    deduplicated = facts.groupBy(*FOREIGN_KEYS, "datetime", null_datetime_id).agg(
        F.min("id").alias("id"), count("*").alias("copies")
    )
    return deduplicated.select(*FACTS.columns, "copies")


def remove_duplicate_facts(warehouse: Warehouse) -> DataFrame:
    """Overwrite the fact table with the result of :func:`first_copies` and return those rows."""
    with temporary_tables(warehouse.spark) as persist_result:
        deduplicated = materialize(first_copies(warehouse.read(FACTS)))
        copy_counts = persist_result(
            deduplicated.filter(col("copies") > 1).select("id", "copies")
        )
        warehouse.commit(replace={FACTS: deduplicated})
    return warehouse.read(FACTS).join(copy_counts, "id", "left").fillna(1, "copies")


def merge_duplicate_locations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge locations with identical coordinates and remap the facts' foreign keys.

    The lowest id is kept, and ``merged_locations`` records the id mapping. Returns all facts, with
    ``repointed`` flagging those that changed.
    """
    return merge_locations(writable_warehouse(spark, folder, root))


def deduplicate_facts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Remove duplicate trips, such as those caused by loading a file twice.

    Returns the remaining facts, each with its number of ``copies`` before deduplication.
    """
    return remove_duplicate_facts(writable_warehouse(spark, folder, root))
