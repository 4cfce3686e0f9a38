"""Pick-up zone clustering with one k-means model per region, all fitted in the same passes.

Centroids are initialized from the four quadrants around each region's mean. While a region is
below the zone limit, its highest-error points are added as centroids. Neither this nor a k-means
step can increase the error. Only per-zone aggregates are shuffled, not the points.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    expr,
    row_number,
    sort_array,
    struct,
)

from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import numeric_locations
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import read_facts_and_locations

_QUADRANTS = 4


def weighted_origins(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each numeric origin's ``id``, ``region``, ``x``, ``y`` and number of ``trips``."""
    departures = facts.groupBy(col("location_orig_id").alias("id")).agg(
        count("*").alias("trips")
    )
    origins = departures.join(numeric_locations(locations), "id")
    return origins.select("id", "region", "position.x", "position.y", "trips")


def fit_zone_centroids(
    points: DataFrame, max_zones: int = 8, iterations: int = 6
) -> DataFrame:
    """Fit up to ``max_zones`` centroids per region, each with its trip count and squared error."""
    if max_zones < _QUADRANTS:
        raise ValueError(f"A region needs room for at least {_QUADRANTS} zones.")
    # Decimal sums are order-independent, which keeps reruns deterministic.
    moments = {
        f"{axis}_moment": col(axis).cast("decimal(17,14)") * col("trips")
        for axis in "xy"
    }
    squared_error = F.sum(col("error").cast("decimal(38,20)")).cast("double")
    with temporary_tables(points.sparkSession) as retain:
        points = materialize(points.withColumns(moments))
        centroids = _init_quadrant_centroids(points)
        for _ in range(iterations):
            centroids = _update_centroids(
                _assign_to_centroids(points, centroids, max_zones), max_zones
            )
        clusters = retain(
            _assign_to_centroids(points, centroids, max_zones)
            .groupBy("region", "centre")
            .agg(F.sum("trips").alias("trips"), squared_error.alias("squared_error"))
        )

    region_window = Window.partitionBy("region")
    return clusters.select(
        "region",
        row_number().over(region_window.orderBy("centre")).alias("zone"),
        col("centre.x").alias("centre_longitude"),
        col("centre.y").alias("centre_latitude"),
        "trips",
        "squared_error",
        F.sum("trips").over(region_window).alias("region_trips"),
    )


def cluster_origin_zones(
    spark: SparkSession, folder: str, max_zones: int = 8, iterations: int = 6
) -> DataFrame:
    """Cluster each region's trip origins into pick-up zones.

    Returns one row per zone, numbered from west to east, with its centroid, trip count and sum of
    squared distances to the centroid. Distances are in degrees.
    """
    return fit_zone_centroids(
        weighted_origins(*read_facts_and_locations(spark, folder)),
        max_zones,
        iterations,
    )


def _init_quadrant_centroids(points: DataFrame) -> DataFrame:
    region_means = materialize(points.groupBy("region").agg(_centroid().alias("mean")))
    quadrants = (
        _join_on_region(points, region_means)
        .groupBy("region", col("x") >= col("mean.x"), col("y") >= col("mean.y"))
        .agg(_centroid().alias("centre"))
    )
    centroids = sort_array(collect_set("centre")).alias("centres")
    return materialize(quadrants.groupBy("region").agg(centroids))


def _assign_to_centroids(
    points: DataFrame, centroids: DataFrame, max_zones: int
) -> DataFrame:
    """Add each point's nearest ``centre`` and weighted ``error``. Ties go to the first centroid."""
    distances_sql = ", ".join(
        f"pow(x - get(centres, {n}).x, 2) + pow(y - get(centres, {n}).y, 2)"
        for n in range(max_zones)
    )
    with_distances = _join_on_region(points, centroids).withColumn(
        "to", expr(f"array({distances_sql})")
    )
    min_sq_distance = array_min("to")
    return with_distances.withColumns(
        {
            "centre": element_at(
                "centres", array_position("to", min_sq_distance).cast("int")
            ),
            "error": col("trips") * min_sq_distance,
        }
    )


def _update_centroids(assignments: DataFrame, max_zones: int) -> DataFrame:
    """Recompute centroids as cluster means, and seed unused zones with the highest-error points."""
    max_error_point = F.max(struct("error", struct("x", "y").alias("point")))
    clusters = assignments.groupBy("region", "centre").agg(
        _centroid().alias("mean"), max_error_point.alias("worst")
    )
    candidates = sort_array(collect_list("worst"), asc=False)["point"]
    centroids = F.slice(array_union(collect_list("mean"), candidates), 1, max_zones)
    return materialize(
        clusters.groupBy("region").agg(sort_array(centroids).alias("centres"))
    )


def _join_on_region(points: DataFrame, per_region: DataFrame) -> DataFrame:
    return lookup(points, per_region, "region", "inner", spread_by="id", null_safe=True)


def _centroid() -> Column:
    x, y = (F.sum(f"{axis}_moment").cast("double") / F.sum("trips") for axis in "xy")
    return struct(x.alias("x"), y.alias("y"))
