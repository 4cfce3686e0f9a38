"""Trip flow reports by region pair, route and location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    row_number,
    sort_array,
    when,
)

from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import (
    location_regions,
    explode_trip_endpoints,
    with_endpoint_details,
)
from tripstar.sources.tables import read_facts_and_locations

ROUTE = ("location_orig_id", "location_dest_id")


def count_region_flows(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count trips per region pair, with the reverse count and the share of the origin's trips."""
    origin = col("origin_region")
    destination = col("destination_region")
    trips = col("trips")
    flows = (
        with_endpoint_details(facts, locations.select("id", "region"), "inner")
        .groupBy(origin, destination)
        .agg(count("*").alias("trips"))
    )
    pair_total = F.sum(trips).over(
        Window.partitionBy(sort_array(array(origin, destination)))
    )
    return flows.withColumns(
        {
            "return_trips": when(origin.eqNullSafe(destination), trips).otherwise(
                pair_total - trips
            ),
            "share": trips / F.sum(trips).over(Window.partitionBy(origin)),
        }
    )


def rank_routes(facts: DataFrame, locations: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top routes by trip count for each origin region, excluding round trips.

    Spark applies the rank limit in every task before the shuffle, so even a large region
    shuffles only a few routes per task to its window partition.
    """
    route_stats = (
        facts.filter(col("location_orig_id") != col("location_dest_id"))
        .groupBy(*ROUTE)
        .agg(
            count("*").alias("trips"),
            count_distinct("datasource_id").alias("datasources"),
            F.max("datetime").alias("last_seen"),
        )
    )
    routes_with_region = lookup(
        route_stats,
        location_regions(locations, "location_orig_id"),
        "location_orig_id",
        "inner",
        spread_by="location_dest_id",
        keys_from=facts,
    )
    rank = row_number().over(
        Window.partitionBy("region").orderBy(desc("trips"), *ROUTE)
    )
    ranked = routes_with_region.select(
        "region", rank.alias("route_rank"), *route_stats.columns
    )
    return ranked.filter(col("route_rank") <= top_n)


def count_departures_and_arrivals(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count departures and arrivals per location, including locations with no trips."""
    is_departure = col("location_id") == col("location_orig_id")
    is_arrival = col("location_id") == col("location_dest_id")
    count_exprs = {
        "departures": count_if(is_departure),
        "arrivals": count_if(is_arrival),
        "round_trips": count_if(is_departure & is_arrival),
        "net_arrivals": count_if(is_arrival) - count_if(is_departure),
    }
    location_stats = (
        explode_trip_endpoints(facts)
        .groupBy("location_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("datetime").alias("last_used"),
        )
    )
    return (
        location_regions(locations)
        .join(location_stats, "location_id", "left")
        .fillna(0, list(count_exprs))
    )


def region_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per origin and destination region, alongside the reverse flow.

    ``share`` is the fraction of the origin region's trips. Trips with an unknown endpoint are
    excluded.
    """
    return count_region_flows(*read_facts_and_locations(spark, folder))


def top_routes_per_region(
    spark: SparkSession, folder: str, routes: int = 10
) -> DataFrame:
    """List the top routes by trip count for each origin region.

    A route is a directed pair of location ids; ``route_rank`` breaks ties by those ids.
    """
    return rank_routes(*read_facts_and_locations(spark, folder), routes)


def location_flow_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Report each location's vehicle surplus or deficit as arrivals minus departures.

    A round trip counts as both a departure and an arrival. Unused locations have zero counts.
    """
    return count_departures_and_arrivals(*read_facts_and_locations(spark, folder))
