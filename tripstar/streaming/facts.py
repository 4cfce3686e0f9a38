"""Streaming versions of the two business reports, updated incrementally as facts are appended.

Each micro-batch is aggregated by the batch code, which handles skewed locations and a large
location dimension, and is then merged into a small persisted table. That table is the only state.
Dimensions are reloaded for each micro-batch so that they are never stale relative to its facts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnull,
    posexplode,
    sort_array,
    struct,
)

from tripstar.operators.star_joins import (
    location_regions,
    explode_trip_endpoints,
    with_source_name,
)
from tripstar.plans.reports.questions import (
    trip_count_ordering,
    merge_trip_stats,
    compute_region_stats,
)
from tripstar.schema import FACTS, Table
from tripstar.scratch import materialize
from tripstar.sources.tables import output_warehouse, read_star
from tripstar.sources.warehouse import Warehouse
from tripstar.streaming.batches import FILES_PER_BATCH, process_appended_rows

REGION_STATS = Table(
    "region_standings",
    {
        "region": "string",
        "trip_count": "bigint",
        "datetime": "timestamp_ntz",
        "datasource_id": "bigint",
    },
)

TOP_REGIONS = Table(
    "top_regions",
    {
        "region_rank": "int",
        "region": "string",
        "trip_count": "bigint",
        "latest_datasource": "string",
        "datasource_id": "bigint",
        "latest_datetime": "timestamp_ntz",
    },
)

FIRST_APPEARANCES = Table(
    "datasource_regions",
    {
        "datasource_id": "bigint",
        "source_name": "string",
        "region": "string",
        "trip_id": "bigint",
    },
)


def stream_latest_datasource_top_regions(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    regions: int = 2,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Write the busiest regions and their latest datasources to ``root`` after each micro-batch."""
    output = output_warehouse(spark, root)
    handler = partial(_publish_top_regions, folder, regions)
    process_appended_rows(folder, FACTS, output, TOP_REGIONS.name, handler, max_files)
    return output.read(TOP_REGIONS)


def stream_datasource_regions(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append a row at ``root`` whenever a datasource appears in a region for the first time.

    Return all (datasource, region) pairs seen so far, each with an example ``trip_id``.
    """
    output = output_warehouse(spark, root)
    handler = partial(_append_new_datasource_regions, folder)
    process_appended_rows(
        folder, FACTS, output, FIRST_APPEARANCES.name, handler, max_files
    )
    return output.read(FIRST_APPEARANCES)


def _publish_top_regions(
    folder: str,
    regions: int,
    output: Warehouse,
    facts: DataFrame,
    batch: tuple[str, int],
) -> None:
    star = read_star(output.spark, folder)
    partial_stats = output.read(REGION_STATS).unionByName(
        compute_region_stats(facts, star.locations)
    )
    region_stats = materialize(merge_trip_stats(partial_stats, "region"))

    top_regions = region_stats.orderBy(*trip_count_ordering()).limit(regions)
    sort_key = struct(-col("trip_count"), isnull("region"), *REGION_STATS.columns)
    ranked = (
        top_regions.agg(sort_array(collect_list(sort_key)).alias("leaders"))
        .select(posexplode("leaders"))
        .select((col("pos") + 1).alias("region_rank"), "col.*")
    )
    result = with_source_name(
        ranked, star.datasources, spread_by="region"
    ).withColumnsRenamed(
        {"source_name": "latest_datasource", "datetime": "latest_datetime"}
    )
    output.commit(
        replace={REGION_STATS: region_stats, TOP_REGIONS: result}, batch=batch
    )


def _append_new_datasource_regions(
    folder: str, output: Warehouse, facts: DataFrame, batch: tuple[str, int]
) -> None:
    star = read_star(output.spark, folder)
    location_sources = (
        explode_trip_endpoints(facts)
        .groupBy("location_id", "datasource_id")
        .agg(F.min("id").alias("id"))
    )
    pair_key = struct("datasource_id", "region").alias("pair")
    new_pairs = (
        location_sources.join(location_regions(star.locations), "location_id")
        .groupBy(pair_key)
        .agg(F.min("id").alias("trip_id"))
        .join(output.read(FIRST_APPEARANCES).select(pair_key), "pair", "left_anti")
        .select("pair.*", "trip_id")
    )
    enriched_pairs = with_source_name(new_pairs, star.datasources, spread_by="region")
    output.commit(append={FIRST_APPEARANCES: enriched_pairs}, batch=batch)
