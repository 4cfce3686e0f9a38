"""Reports on trip origin and destination regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    desc_nulls_first,
    explode,
)

from tripstar.operators.lookup import lookup
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.star_joins import (
    endpoints_with_regions,
    location_regions,
    explode_trip_endpoints,
    with_endpoint_details,
    with_source_name,
)
from tripstar.plans.reports.questions import trip_count_ordering, compute_region_stats
from tripstar.scratch import materialize
from tripstar.sources.tables import Star, read_facts_and_locations, read_star

_ENDPOINT_COLUMNS = ("trip_id", "location_id", "region", "datetime", "datasource_id")


def count_endpoints_by_region(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count trip endpoints (``trip_count``) and their distinct ``locations`` per region."""
    endpoint_counts = explode_trip_endpoints(facts).groupBy("location_id").count()
    return (
        endpoint_counts.join(location_regions(locations), "location_id")
        .groupBy("region")
        .agg(F.sum("count").alias("trip_count"), count("*").alias("locations"))
    )


def explode_trip_regions(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Explode each fact into one row per distinct endpoint ``region``."""
    # Wrap the region in an array to distinguish a null region from an unmatched location.
    with_regions = with_endpoint_details(
        facts, locations.select("id", array("region").alias("regions"))
    )
    regions = array_union(
        coalesce("origin_regions", "destination_regions"),
        coalesce("destination_regions", "origin_regions"),
    )
    return with_regions.select(*facts.columns, explode(regions).alias("region"))


def rank_regions(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Rank all regions by endpoint count, with their distinct trip and location counts."""
    distinct_trip_counts = (
        explode_trip_regions(facts, locations).groupBy("region").count()
    )
    # Union and re-aggregate to preserve the null region, which an equi-join would drop.
    counts = (
        count_endpoints_by_region(facts, locations)
        .unionByName(distinct_trip_counts, allowMissingColumns=True)
        .groupBy("region")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            F.sum("count").alias("distinct_trips"),
            F.sum("locations").alias("locations"),
        )
    )
    return add_row_numbers(counts, trip_count_ordering(), "region_rank")


def list_top_region_trips(star: Star, top_n: int = 2) -> DataFrame:
    """List trip endpoints in the top regions, numbered by descending timestamp, nulls first."""
    top_regions = (
        count_endpoints_by_region(star.facts, star.locations)
        .orderBy(*trip_count_ordering())
        .take(top_n)
    )
    locations = star.locations.filter(
        col("region").isin([row["region"] for row in top_regions])
    )
    endpoints = endpoints_with_regions(star.facts, locations).withColumnRenamed(
        "id", "trip_id"
    )
    sort_keys = [
        desc_nulls_first("datetime"),
        "region",
        "datasource_id",
        "trip_id",
        "location_id",
    ]
    numbered = add_row_numbers(
        endpoints.select(*_ENDPOINT_COLUMNS), sort_keys, "row_no"
    )
    numbered = numbered.select("row_no", *_ENDPOINT_COLUMNS)
    return with_source_name(numbered, star.datasources, spread_by="row_no")


def latest_trip_per_region(star: Star) -> DataFrame:
    """Return each region's latest trip, breaking ties by lowest datasource id, then trip id."""
    region_stats = compute_region_stats(star.facts, star.locations).dropna(
        subset="datetime"
    )
    join_keys = ["datasource_id", "datetime"]
    region_latest = materialize(region_stats.select(*join_keys, "region"))
    latest_keys = region_latest.select(*join_keys).distinct()
    candidates = explode_trip_endpoints(
        lookup(star.facts, latest_keys, join_keys, "left_semi", spread_by="id")
    )
    min_trip_id = F.min("id").alias("id")
    location_candidates = candidates.groupBy("location_id", *join_keys).agg(min_trip_id)
    with_region = location_candidates.join(
        location_regions(star.locations), "location_id"
    )
    region_candidates = with_region.groupBy(*region_latest.columns).agg(min_trip_id)
    latest_trips = lookup(
        region_candidates,
        region_latest,
        region_latest.columns,
        "left_semi",
        spread_by="id",
        null_safe=True,
    )
    return with_source_name(latest_trips, star.datasources, spread_by="region").select(
        "region",
        col("source_name").alias("latest_datasource"),
        "datasource_id",
        col("id").alias("trip_id"),
        col("datetime").alias("latest_datetime"),
    )


def measure_coverage(star: Star) -> DataFrame:
    """Compute trip count, first and last timestamp, and active days per datasource and region."""
    daily_stats = (
        explode_trip_regions(star.facts, star.locations)
        .groupBy("datasource_id", "region", col("datetime").cast("date").alias("day"))
        .agg(
            count("*").alias("trips"),
            F.min("datetime").alias("first_seen"),
            F.max("datetime").alias("last_seen"),
        )
    )
    coverage = daily_stats.groupBy("datasource_id", "region").agg(
        F.sum("trips").alias("trips"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count("day").alias("active_days"),
    )
    enriched = with_source_name(coverage, star.datasources, spread_by="region")
    return enriched.select(
        "datasource_id",
        "source_name",
        "region",
        "trips",
        "first_seen",
        "last_seen",
        "active_days",
    )


def endpoint_join(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per trip and distinct endpoint, with its region and datasource."""
    star = read_star(spark, folder)
    endpoints = endpoints_with_regions(star.facts, star.locations).withColumnRenamed(
        "id", "trip_id"
    )
    return with_source_name(
        endpoints.select(*_ENDPOINT_COLUMNS), star.datasources, spread_by="trip_id"
    )


def region_endpoint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all regions by how often they appear as a trip's origin or destination.

    ``trip_count`` counts endpoints, so a trip between two locations in the same region counts
    twice in ``trip_count`` and once in ``distinct_trips``.
    """
    return rank_regions(*read_facts_and_locations(spark, folder))


def top_region_trips_latest_first(
    spark: SparkSession, folder: str, regions: int = 2
) -> DataFrame:
    """List the trip endpoints in the busiest regions, latest first, with their datasources.

    ``row_no`` defines the order. The null region can rank in the top N, but produces no rows.
    """
    return list_top_region_trips(read_star(spark, folder), regions)


def latest_datasource_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return the datasource of each region's latest trip."""
    return latest_trip_per_region(read_star(spark, folder))


def datasource_region_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each datasource's trip count and time range per region.

    A trip counts once per distinct endpoint region. Datasources are grouped by id.
    """
    return measure_coverage(read_star(spark, folder))
