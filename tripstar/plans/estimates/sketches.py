"""Approximate distinct counts and frequent items using bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    spark_partition_id,
    substring_index,
)

from tripstar.functions.times import month_start
from tripstar.operators.staging import extract_point_references, stage
from tripstar.schema import FACTS, POINT, RAW_TRIPS, Table
from tripstar.sources.tables import output_warehouse, read_table

LOCATION_SKETCHES = Table(
    "location_sketches",
    {
        "datasource_id": "bigint",
        "month_start": "date",
        "trips": "bigint",
        "sketch": "binary",
    },
)

# HyperLogLog with 2^15 registers: at most 32 KiB, and a standard error of 0.6%.
_HLL_BITS = 15

# Number of intermediate groups used to merge per-task frequent-item sketches before the final merge.
_MERGE_GROUPS = 256


def sketch_locations(facts: DataFrame) -> DataFrame:
    """Count trips and build an HLL sketch of endpoint locations per datasource and month."""
    sketch = hll_union(
        hll_sketch_agg("location_orig_id", _HLL_BITS),
        hll_sketch_agg("location_dest_id", _HLL_BITS),
    )
    return (
        facts.dropna(subset="datetime")
        .groupBy("datasource_id", month_start(col("datetime")).alias("month_start"))
        .agg(count("*").alias("trips"), sketch.alias("sketch"))
    )


def estimate_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct locations per datasource and month, plus an all-months rollup (null month).

    Filter the sketches first to roll up a quarter, a year or any other period.
    """
    grouping_sets = [["datasource_id", "month_start"], ["datasource_id"]]
    return sketches.groupingSets(grouping_sets, "datasource_id", "month_start").agg(
        F.sum("trips").alias("trips"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("locations_estimate"),
    )


def find_frequent_points(raw: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all points with a relative frequency of at least ``share``, and none below half that.

    Runs in a single pass and shuffles only sketches. With ``16 / share`` counters, the sketch's
    error is less than ``share / 4``, so the filter threshold is ``0.75 * share``.
    """
    max_items_tracked = round(16 / share)
    top_k = round(2 / share)
    point_refs = extract_point_references(stage(raw)).select(
        concat_ws(" ", *POINT).alias("point"),
        (spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    partial_sketches = point_refs.groupBy("merge_group").agg(
        count("*").alias("mentions"),
        expr(f"approx_top_k_accumulate(point, {max_items_tracked})").alias("sketch"),
    )
    # Use a grouped aggregation so empty input yields no rows: Spark can't combine zero sketches.
    merged = partial_sketches.groupBy(col("mentions") > 0).agg(
        F.sum("mentions").alias("total_mentions"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        merged.select("total_mentions", top_items)
        .filter(col("count") >= 0.75 * share * col("total_mentions"))
        .select(
            substring_index("item", " ", 1).alias("longitude"),
            substring_index("item", " ", -1).alias("latitude"),
            col("count").alias("mentions_estimate"),
            "total_mentions",
        )
    )


def approx_distinct_locations(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Estimate distinct locations per datasource, writing the sketches to ``root``.

    Returns one row per datasource and month, plus a rollup row per datasource with a null month.
    """
    output = output_warehouse(spark, root)
    output.commit(
        replace={LOCATION_SKETCHES: sketch_locations(read_table(spark, folder, FACTS))}
    )
    return estimate_locations(output.read(LOCATION_SKETCHES))


def approx_frequent_points(
    spark: SparkSession, folder: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters among the uploaded points, such as hubs and spurious coordinates.

    Returns each point's ``mentions_estimate`` and the exact ``total_mentions`` across all points.
    """
    return find_frequent_points(read_table(spark, folder, RAW_TRIPS), share)
