"""Checks for values that the load splits or merges because it uses exact string matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    min_by,
    struct,
    trim,
)

from tripstar.functions.aggregates import most_frequent
from tripstar.functions.points import canonical_decimal, is_valid_point
from tripstar.functions.text import fold_name
from tripstar.operators.lookup import lookup
from tripstar.operators.staging import extract_point_references, stage
from tripstar.schema import LOCATIONS, POINT, RAW_TRIPS
from tripstar.scratch import materialize
from tripstar.sources.tables import read_table


def find_region_conflicts(raw: DataFrame) -> DataFrame:
    """Find points with multiple regions, returning the one a load would store and the most frequent."""
    region_counts = (
        extract_point_references(stage(raw))
        .groupBy(*POINT, "region")
        .agg(count("*").alias("count"), F.min(struct("role", "row_seq")).alias("first"))
    )
    majority = most_frequent("region", "count")
    point_stats = region_counts.groupBy(*POINT).agg(
        count("region").alias("region_count"),
        F.sum("count").alias("mentions"),
        min_by("region", "first").alias("first_region"),
        majority["region"].alias("majority_region"),
        majority["count"].alias("majority_mentions"),
    )
    return point_stats.filter(col("region_count") > 1)


def find_spelling_variants(locations: DataFrame) -> DataFrame:
    """Find locations whose coordinates are equal as decimals but formatted differently."""
    canonical_point = concat_ws(" ", *map(canonical_decimal, POINT))
    valid_locations = locations.filter(is_valid_point()).select(
        "id", *POINT, canonical_point.alias("place")
    )
    point_stats = valid_locations.groupBy("place").agg(
        F.min("id").alias("canonical_id"), count_distinct(*POINT).alias("spellings")
    )
    variant_groups = materialize(point_stats.filter(col("spellings") > 1))
    return lookup(
        valid_locations, variant_groups, "place", "inner", spread_by="id"
    ).drop("place")


def find_name_variants(raw: DataFrame) -> DataFrame:
    """Find region and datasource spellings that normalize to one name; suggest the most frequent."""
    spellings = materialize(
        raw.unpivot([], ["region", "datasource"], "column_name", "spelling")
        .filter(trim("spelling") != "")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("row_count"))
        .select(
            "column_name",
            "spelling",
            fold_name("spelling").alias("folded"),
            "row_count",
        )
    )
    group_keys = ["column_name", "folded"]
    suggested = most_frequent("spelling", "row_count")["spelling"].alias("suggested")
    name_stats = spellings.groupBy(*group_keys).agg(
        suggested, count("*").alias("spellings")
    )
    variant_groups = name_stats.filter(col("spellings") > 1).drop("spellings")
    return lookup(spellings, variant_groups, group_keys, "inner", spread_by="spelling")


def region_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find points for which keep-first deduplication may store the wrong region.

    Returns each such point's ``first_region``, which a load would keep, alongside its
    ``majority_region``.
    """
    return find_region_conflicts(read_table(spark, folder, RAW_TRIPS))


def coordinate_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored locations with numerically equal coordinates, such as ``1.5`` and ``1.50``.

    Returns every location in such a group, with the group's lowest id as ``canonical_id`` and its
    number of ``spellings``.
    """
    return find_spelling_variants(read_table(spark, folder, LOCATIONS))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find uploaded names that differ only in case, leading or trailing spaces, or Unicode form.

    Returns one row per variant ``spelling``, with the shared normalized form as ``folded`` and the
    ``suggested`` spelling.
    """
    return find_name_variants(read_table(spark, folder, RAW_TRIPS))
