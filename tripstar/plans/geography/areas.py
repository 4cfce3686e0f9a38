"""Aggregations over trips that start or end inside bounding boxes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
    try_divide,
    when,
)

from tripstar.functions.calendar import weeks_spanned, in_date_range
from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import numeric_locations, with_endpoint_details
from tripstar.parallel import run_in_parallel
from tripstar.schema import REPORT_AREAS
from tripstar.scratch import materialize
from tripstar.sources.tables import read_facts_and_locations, read_table

# Tile size in degrees. A global bounding box covers 2,701 tiles at this size.
_TILE_DEGREES = 5

_BOUNDS = ("min_longitude", "min_latitude", "max_longitude", "max_latitude")


def match_locations_to_areas(locations: DataFrame, areas: DataFrame) -> DataFrame:
    """Map each location ``id`` to the ids of the ``areas`` that contain it, bounds inclusive.

    Bounding boxes are indexed by the tiles they overlap. Each location is tested only against
    the boxes in its own tile, which turns the range join into an equi-join.
    """
    x, y = col("position.x"), col("position.y")
    tiled = numeric_locations(locations).withColumns(
        {"tile_x": _tile(x), "tile_y": _tile(y)}
    )
    candidates = lookup(
        tiled, _boxes_by_tile(areas), ["tile_x", "tile_y"], "inner", spread_by="id"
    )
    containing_boxes = F.filter(
        "boxes",
        lambda box: x.between(box["min_longitude"], box["max_longitude"])
        & y.between(box["min_latitude"], box["max_latitude"]),
    )
    return candidates.select("id", containing_boxes["area_id"].alias("areas"))


def average_weekly_trips_by_area(
    facts: DataFrame, locations: DataFrame, areas: DataFrame
) -> DataFrame:
    """Compute the weekly average of trips that start or end in each area.

    A trip counts once per area. The denominator is the number of weeks spanned by all trips
    in the calendar's date range.
    """
    facts_in_range = facts.filter(in_date_range(col("datetime")))
    trip_date = col("datetime").cast("date")
    location_areas, num_weeks = run_in_parallel(
        facts.sparkSession,
        lambda: materialize(match_locations_to_areas(locations, areas)),
        lambda: facts_in_range.agg(
            weeks_spanned(F.min(trip_date), F.max(trip_date))
        ).first()[0]
        or 0,
    )
    area_ids = array_union(
        coalesce("origin_areas", "destination_areas"),
        coalesce("destination_areas", "origin_areas"),
    )
    trip_counts = (
        with_endpoint_details(facts_in_range, location_areas)
        .select(explode(area_ids).alias("area_id"))
        .groupBy("area_id")
        .agg(count("*").alias("trips"))
    )
    return (
        areas.select("area_id", "area_name")
        .join(trip_counts, "area_id", "left")
        .fillna(0, "trips")
        .withColumn("weeks", lit(num_weeks).cast("bigint"))
        .withColumn("weekly_average", try_divide("trips", "weeks"))
    )


def weekly_average_by_area(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average number of trips per week that start or end inside each bounding box.

    Returns one row per box in ``report_areas``. Trips outside the calendar's date range are
    excluded.
    """
    areas = read_table(spark, folder, REPORT_AREAS)
    return average_weekly_trips_by_area(*read_facts_and_locations(spark, folder), areas)


def _boxes_by_tile(areas: DataFrame) -> DataFrame:
    """Collect the ``boxes`` that overlap each tile, dropping those with null or inverted bounds."""
    boxes = areas.dropna(subset=_BOUNDS)
    for tile_col, axis, limit in (
        ("tile_x", "longitude", 180.0),
        ("tile_y", "latitude", 90.0),
    ):
        low = greatest(f"min_{axis}", lit(-limit))
        high = least(f"max_{axis}", lit(limit))
        tiles = when(low <= high, sequence(_tile(low), _tile(high)))
        boxes = boxes.withColumn(tile_col, explode(tiles))
    boxes_agg = collect_list(struct("area_id", *_BOUNDS)).alias("boxes")
    return materialize(boxes.groupBy("tile_x", "tile_y").agg(boxes_agg))


def _tile(degrees: Column) -> Column:
    return floor(degrees / _TILE_DEGREES)
