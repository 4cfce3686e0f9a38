"""Great-circle trip distances and nearest-location matching for new points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, get, percentile_approx

from tripstar.operators.nearest import find_nearest_sites
from tripstar.operators.staging import extract_point_references, stage
from tripstar.operators.star_joins import numeric_locations, with_distance
from tripstar.schema import LOCATIONS, POINT, RAW_TRIPS
from tripstar.sources.tables import read_facts_and_locations, read_table

QUANTILES = {"p50_km": 0.5, "p90_km": 0.9, "p99_km": 0.99}

# The relative rank error within each region is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def summarize_distances(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count trips and aggregate their non-null distances by origin region and datasource."""
    return (
        with_distance(facts, locations)
        .groupBy("region", "datasource_id")
        .agg(
            count("*").alias("trips"),
            count("km").alias("measured_trips"),
            F.sum("km").alias("total_km"),
            avg("km").alias("mean_km"),
            F.max("km").alias("max_km"),
        )
    )


def estimate_distance_quantiles(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Estimate distance quantiles per origin region from small, per-task sketches."""
    estimates = percentile_approx("km", list(QUANTILES.values()), _QUANTILE_ACCURACY)
    region_stats = (
        with_distance(facts, locations)
        .groupBy("region")
        .agg(count("km").alias("trips"), estimates.alias("km"))
        .filter(col("trips") > 0)
    )
    quantile_cols = [
        get("km", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return region_stats.select("region", "trips", *quantile_cols)


def snap_points(
    raw: DataFrame, locations: DataFrame, radius_m: float = 10.0
) -> DataFrame:
    """Match each new numeric point to the nearest existing location within ``radius_m``, if any."""
    uploaded = extract_point_references(stage(raw)).select(*POINT).distinct()
    new_points = uploaded.join(
        locations.select(*POINT).distinct(), list(POINT), "left_anti"
    )
    points = numeric_locations(new_points)
    sites = numeric_locations(locations)
    return find_nearest_sites(points, POINT, sites, radius_m).withColumnRenamed(
        "id", "location_id"
    )


def trip_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute great-circle trip distance statistics per region and datasource.

    Distances are in kilometres. ``measured_trips`` counts trips with two numeric endpoints.
    """
    return summarize_distances(*read_facts_and_locations(spark, folder))


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 trip distance in each region.

    Each estimate is an observed trip distance, with a rank error of at most 0.05%.
    """
    return estimate_distance_quantiles(*read_facts_and_locations(spark, folder))


def snap_points_to_locations(
    spark: SparkSession, folder: str, radius_m: float = 10.0
) -> DataFrame:
    """Snap new points to nearby existing locations so coordinate noise needn't add dimension rows.

    Returns one row per new point. ``location_id`` and ``distance_m`` are null if no location is
    within ``radius_m``.
    """
    raw = read_table(spark, folder, RAW_TRIPS)
    locations = read_table(spark, folder, LOCATIONS)
    return snap_points(raw, locations, radius_m)
