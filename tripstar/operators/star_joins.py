"""Joins between the fact table and its dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, struct, when

from tripstar.functions.points import great_circle_km, is_valid_point
from tripstar.operators.lookup import HotKeys, is_broadcastable, lookup


def explode_trip_endpoints(facts: DataFrame) -> DataFrame:
    """Explode each fact into one row per endpoint ``location_id``, or one row if both are equal.

    An equi-join on this column replaces an "origin *or* destination" join condition, which
    Spark could only execute as a nested loop join.
    """
    origin = col("location_orig_id")
    destination = col("location_dest_id")
    endpoints = when(origin == destination, array(origin)).otherwise(
        array(origin, destination)
    )
    return facts.withColumn("location_id", explode(endpoints))


def location_regions(locations: DataFrame, key: str = "location_id") -> DataFrame:
    """Select each location's id, aliased as ``key``, and its ``region``."""
    return locations.select(col("id").alias(key), "region")


def endpoints_with_regions(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join the output of :func:`explode_trip_endpoints` to locations to add ``region``."""
    regions = location_regions(locations)
    return lookup(
        explode_trip_endpoints(facts), regions, "location_id", "inner", spread_by="id"
    )


def with_origin_region(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the origin's ``region`` to each fact, dropping facts with an unmatched origin."""
    regions = location_regions(locations, "location_orig_id")
    return lookup(facts, regions, "location_orig_id", "inner", spread_by="id")


def with_endpoint_details(
    facts: DataFrame, details: DataFrame, how: str = "left"
) -> DataFrame:
    """Join location attributes to both endpoints, prefixed ``origin_`` and ``destination_``.

    ``details`` must have one row per location ``id``. All its other columns are added.
    """
    detail_cols = [name for name in details.columns if name != "id"]
    # Use the same hot keys for both endpoints so the two joins reuse one shuffle of the details.
    endpoints = facts.select(
        explode(array("location_orig_id", "location_dest_id")).alias("id")
    )
    hot_keys = None if is_broadcastable(details) else HotKeys.find(endpoints, ["id"])
    joined = facts
    for role, key in (
        ("origin", "location_orig_id"),
        ("destination", "location_dest_id"),
    ):
        prefixed = details.select("id", *detail_cols).toDF(
            key, *(f"{role}_{name}" for name in detail_cols)
        )
        joined = lookup(
            joined, prefixed, key, how, spread_by="id", keys_from=facts, hot=hot_keys
        )
    return joined


def with_source_name(
    df: DataFrame,
    datasources: DataFrame,
    spread_by: str | Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Add ``source_name`` by joining to the datasource dimension on ``datasource_id``."""
    source_names = datasources.select(col("id").alias("datasource_id"), "source_name")
    return lookup(df, source_names, "datasource_id", how, spread_by=spread_by)


def numeric_locations(points: DataFrame) -> DataFrame:
    """Keep rows with numeric coordinates and add a ``position`` (``x`` and ``y`` in degrees)."""
    return points.filter(is_valid_point()).withColumn("position", _position())


def with_distance(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the origin's ``region``, both endpoint positions and the trip distance in ``km``.

    As in :func:`with_origin_region`, facts with an unmatched origin are dropped. Any other
    unmatched or non-numeric endpoint gets a null position, which makes the distance null.
    """
    details = locations.select(
        "id",
        "region",
        lit(True).alias("found"),
        when(is_valid_point(), _position()).alias("position"),
    )
    origin = col("origin_position")
    destination = col("destination_position")
    km = great_circle_km(origin["x"], origin["y"], destination["x"], destination["y"])
    enriched = with_endpoint_details(facts, details).filter("origin_found")
    region = col("origin_region").alias("region")
    return enriched.select(*facts.columns, region, origin, destination, km.alias("km"))


def _position() -> Column:
    return struct(
        col("longitude").try_cast("double").alias("x"),
        col("latitude").try_cast("double").alias("y"),
    )
