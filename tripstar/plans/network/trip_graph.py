"""Connected components, PageRank and shortest paths, using only the fact table's location ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from tripstar.operators.components import connected_components
from tripstar.operators.lookup import lookup
from tripstar.operators.page_rank import page_rank
from tripstar.operators.paths import shortest_paths
from tripstar.schema import FACTS
from tripstar.scratch import materialize
from tripstar.sources.tables import read_table


def trip_edges(facts: DataFrame) -> DataFrame:
    """Return one directed edge per trip, from its origin to its destination."""
    return facts.select("location_orig_id", "location_dest_id").toDF("source", "target")


def find_connected_networks(facts: DataFrame) -> DataFrame:
    """Return each location with its connected component's lowest id, size and trip count."""
    edges = trip_edges(facts)
    node_components = connected_components(edges)
    out_degrees = edges.groupBy(col("source").alias("node")).count()
    component_stats = (
        node_components.join(out_degrees, "node", "left")
        .groupBy("component")
        .agg(
            F.min("node").alias("component_id"),
            count("*").alias("component_size"),
            F.sum("count").alias("component_trips"),
        )
    )
    enriched = lookup(
        node_components, materialize(component_stats), "component", spread_by="node"
    )
    return enriched.drop("component").withColumnRenamed("node", "location_id")


def rank_locations(facts: DataFrame, iterations: int = 20) -> DataFrame:
    """Return each location's PageRank ``score``. The scores sum to 1."""
    return page_rank(trip_edges(facts), iterations).toDF("location_id", "score")


def find_paths_from_busiest_origin(facts: DataFrame) -> DataFrame:
    """Return the minimum hops from the origin with the most trips to each reachable location."""
    edges = trip_edges(facts)
    out_degrees = edges.groupBy(col("source").alias("node")).count()
    busiest_origin = out_degrees.orderBy(desc("count"), "node").limit(1)
    return shortest_paths(edges, busiest_origin).toDF(
        "location_id", "hops", "previous_id"
    )


def location_components(spark: SparkSession, folder: str) -> DataFrame:
    """Group locations into the connected components of the trip graph.

    Edge direction is ignored. Each location gets its component's lowest id, size and trip count.
    """
    return find_connected_networks(read_table(spark, folder, FACTS))


def location_rank(spark: SparkSession, folder: str, iterations: int = 20) -> DataFrame:
    """Score location centrality with PageRank; arrivals from central locations weigh more."""
    return rank_locations(read_table(spark, folder, FACTS), iterations)


def hops_from_busiest_location(spark: SparkSession, folder: str) -> DataFrame:
    """Find the shortest path, in hops, from the busiest origin to each reachable location.

    ``previous_id`` is the predecessor on a shortest path; it is null for the start node.
    """
    return find_paths_from_busiest_origin(read_table(spark, folder, FACTS))
