"""Trip aggregations on a spatial grid of 0.01-degree cells (about 1 km)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_distinct, explode, min_by

from tripstar.functions.points import is_valid_point, grid_cell
from tripstar.operators.components import connected_components
from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import with_endpoint_details
from tripstar.scratch import materialize, materialize_and_measure
from tripstar.sources.tables import read_facts_and_locations

# Offsets to the cell itself and four of its eight neighbours; incoming edges cover the other four.
_NEIGHBOUR_STEPS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))

# Must exceed the number of cells from pole to pole so that encoded cell ids are unique.
_COLUMN_STRIDE = 100_000


def location_cells(locations: DataFrame) -> DataFrame:
    """Return the ``id`` and grid cell (``x``, ``y``) of each location with numeric coordinates."""
    return locations.filter(is_valid_point()).select(
        "id", grid_cell("longitude").alias("x"), grid_cell("latitude").alias("y")
    )


def group_similar_trips(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate trips by origin cell, destination cell and hour of day."""
    enriched = with_endpoint_details(
        facts.dropna(subset="datetime"), location_cells(locations), "inner"
    )
    hour = F.hour("datetime").alias("hour")
    return enriched.groupBy(
        "origin_x", "origin_y", "destination_x", "destination_y", hour
    ).agg(
        count("*").alias("trips"),
        count_distinct("datasource_id").alias("datasources"),
        F.min("id").alias("first_trip_id"),
    )


def find_dense_cells(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return cells whose departure count is at least twice the mean over non-empty cells."""
    departures = facts.groupBy(col("location_orig_id").alias("id")).count()
    cells, (cell_count, total_trips) = materialize_and_measure(
        departures.join(location_cells(locations), "id")
        .groupBy(col("x").alias("cell_x"), col("y").alias("cell_y"))
        .agg(F.sum("count").alias("trips")),
        array(count("*"), F.sum("trips")),
    )
    if not cell_count:
        return cells
    return cells.filter(
        col("trips") >= (2 * total_trips + cell_count - 1) // cell_count
    )


def merge_cells_into_zones(cells: DataFrame) -> DataFrame:
    """Merge cells that share a side or corner into zones, labelled by their minimum (x, y) cell."""
    cells = cells.withColumn("node", _cell_number(0, 0))
    neighbours = explode(array(*(_cell_number(*offset) for offset in _NEIGHBOUR_STEPS)))
    edges = cells.select(col("node").alias("source"), neighbours.alias("target")).join(
        cells.select(col("node").alias("target")), "target", "left_semi"
    )
    labelled = materialize(cells.join(connected_components(materialize(edges)), "node"))
    zones = labelled.groupBy("component").agg(
        min_by("cell_x", "node").alias("zone_x"),
        min_by("cell_y", "node").alias("zone_y"),
        F.sum("trips").alias("zone_trips"),
    )
    return lookup(labelled, zones, "component", spread_by="node").drop(
        "node", "component"
    )


def similar_trip_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group trips that share an origin cell, a destination cell and an hour of day.

    Returns one row per group with its trip count, distinct datasource count and minimum trip id.
    """
    return group_similar_trips(*read_facts_and_locations(spark, folder))


def hotspot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Identify high-demand zones by merging adjacent cells with high departure counts.

    Returns one row per dense cell with its trip count, zone label and zone trip count.
    """
    return merge_cells_into_zones(
        find_dense_cells(*read_facts_and_locations(spark, folder))
    )


def _cell_number(dx: int, dy: int) -> Column:
    """Encode the cell at offset (dx, dy) as a single integer that preserves (x, y) sort order."""
    return (col("cell_x").cast("bigint") + dx) * _COLUMN_STRIDE + col("cell_y") + dy
