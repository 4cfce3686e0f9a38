"""Queries for the warehouse's two core business questions.

A region is counted once per trip endpoint in it, or only once for a round trip. Region names are
matched exactly, and the null region is treated as its own group.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lit

from tripstar.functions.aggregates import latest
from tripstar.operators.star_joins import (
    location_regions,
    explode_trip_endpoints,
    with_source_name,
)
from tripstar.sources.tables import Star, read_star

DEFAULT_DATASOURCE = "cheap_mobile"


class AmbiguousDatasourceError(ValueError):
    """Raised when a name matches more than one datasource."""


def trip_count_ordering() -> list[Column]:
    """Return sort keys for ``trip_count`` descending, breaking ties by region name ascending."""
    return [desc("trip_count"), asc_nulls_last("region")]


def merge_trip_stats(trip_stats: DataFrame, key: str) -> DataFrame:
    """Return the total ``trip_count`` and the latest ``datetime`` with its datasource per key."""
    aggregated = trip_stats.groupBy(key).agg(
        F.sum("trip_count").alias("trip_count"),
        latest("datetime", "datasource_id").alias("last"),
    )
    return aggregated.select(key, "trip_count", "last.*")


def compute_region_stats(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute each region's endpoint count and latest trip in one pass over the facts.

    Facts are pre-aggregated by location and datasource before the dimension join, which limits
    skew from busy locations. Counts and simple maxima use hash aggregation; tie-breaking runs
    only on the few aggregated rows.
    """
    max_datetime = F.max("datetime").alias("datetime")
    grouped_endpoints = explode_trip_endpoints(facts).groupBy(
        "location_id", "datasource_id"
    )
    stats_by_source = (
        grouped_endpoints.agg(count("*").alias("trip_count"), max_datetime)
        .join(location_regions(locations), "location_id")
        .groupBy("region", "datasource_id")
        .agg(F.sum("trip_count").alias("trip_count"), max_datetime)
    )
    return merge_trip_stats(stats_by_source, "region")


def get_latest_datasource_in_top_regions(star: Star, top_n: int = 2) -> DataFrame:
    """Return the datasource of the single latest trip with an endpoint in the top regions.

    The null region can rank in the top N, but its trips are excluded from the result.
    """
    top_regions = (
        compute_region_stats(star.facts, star.locations)
        .orderBy(*trip_count_ordering())
        .limit(top_n)
    )
    candidates = top_regions.dropna(subset=["region", "datetime"])
    latest_trip = candidates.orderBy(desc("datetime"), "region").limit(1)
    return with_source_name(
        latest_trip, star.datasources, spread_by="region", how="inner"
    ).select(
        col("source_name").alias("latest_datasource"),
        "datasource_id",
        "region",
        col("datetime").cast("date").alias("latest_datetime"),
    )


def find_datasource_id(datasources: DataFrame, name: str) -> int | None:
    """Return the id of the datasource with exactly this name, or ``None`` if there is no match."""
    matches = datasources.filter(col("source_name") == name).select("id").take(2)
    if len(matches) > 1:
        raise AmbiguousDatasourceError(f"More than one datasource is named {name!r}.")
    return matches[0]["id"] if matches else None


def get_datasource_regions(star: Star, datasource_id: int | None) -> DataFrame:
    """Return the distinct origin and destination regions of one datasource's trips.

    The id is a literal, so the filter is pushed down to the scan and skips other datasources'
    row groups in a clustered fact table.
    """
    datasource_facts = star.facts.filter(col("datasource_id") == lit(datasource_id))
    location_ids = (
        explode_trip_endpoints(datasource_facts).select("location_id").distinct()
    )
    regions = location_regions(star.locations).join(
        location_ids, "location_id", "left_semi"
    )
    return regions.select("region").distinct()


def answer_both_questions(star: Star, name: str = DEFAULT_DATASOURCE) -> DataFrame:
    """Union the results of both queries, labelled by the ``question`` column."""
    latest_datasource = get_latest_datasource_in_top_regions(star).select(
        lit("latest_datasource").alias("question"),
        "region",
        col("latest_datasource").alias("source_name"),
        "datasource_id",
        "latest_datetime",
    )
    datasource_id = find_datasource_id(star.datasources, name)
    datasource_regions = get_datasource_regions(star, datasource_id).withColumns(
        {
            "question": lit("datasource_regions"),
            "source_name": lit(name),
            "datasource_id": lit(datasource_id).cast("bigint"),
        }
    )
    return latest_datasource.unionByName(datasource_regions, allowMissingColumns=True)


def latest_datasource_top_regions(
    spark: SparkSession, folder: str, regions: int = 2
) -> DataFrame:
    """Return the datasource of the latest trip in the most frequent regions.

    The result has at most one row: the datasource's name and id, and the trip's region and date.
    Ties are broken by lowest region name, then lowest datasource id.
    """
    return get_latest_datasource_in_top_regions(read_star(spark, folder), regions)


def regions_for_datasource(
    spark: SparkSession, folder: str, name: str = DEFAULT_DATASOURCE
) -> DataFrame:
    """List the regions in which a datasource has trips, sorted with nulls last.

    An unknown name returns no rows; a duplicated name raises ``AmbiguousDatasourceError``.
    """
    star = read_star(spark, folder)
    regions = get_datasource_regions(star, find_datasource_id(star.datasources, name))
    return regions.orderBy(asc_nulls_last("region"))
