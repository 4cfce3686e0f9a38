"""Cluster and compact tables for data skipping, the Parquet counterpart of database indexes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.lookup import lookup
from tripstar.operators.numbering import sort_in_ranges
from tripstar.operators.star_joins import location_regions
from tripstar.schema import (
    DATASOURCES,
    FACT_LINEAGE,
    FACTS,
    LOCATIONS,
    UPLOAD_LOG,
    Table,
)
from tripstar.sources.tables import writable_warehouse
from tripstar.sources.warehouse import Warehouse

DEFAULT_CLUSTER_KEYS = {
    FACTS: ("datasource_id", "location_orig_id"),
    LOCATIONS: ("id",),
}


def cluster_tables(
    warehouse: Warehouse,
    cluster_keys: Mapping[Table, Sequence[str]] = DEFAULT_CLUSTER_KEYS,
) -> None:
    """Rewrite tables sorted by cluster key so that filters can skip data using Parquet statistics.

    The surrogate key breaks ties, so a hot key can span adjacent files instead of skewing
    a single file.
    """
    clustered = {}
    for table, columns in cluster_keys.items():
        tie_breaker = [table.key] if table.key and table.key not in columns else []
        clustered[table] = sort_in_ranges(
            warehouse.read(table), [*columns, *tie_breaker]
        )
    warehouse.commit(replace=clustered)


def compact(warehouse: Warehouse) -> None:
    """Compact each table that gains a folder on every load into a single clustered folder."""
    surrogate_key_only = dict.fromkeys((DATASOURCES, UPLOAD_LOG), ())
    cluster_tables(
        warehouse, {**DEFAULT_CLUSTER_KEYS, **surrogate_key_only, FACT_LINEAGE: ("id",)}
    )


def clustered_write(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Cluster facts by datasource and origin, cluster locations by id, and read the facts back.

    Values are unchanged. Returns all facts with ``origin_region`` from the rewritten dimension.
    """
    warehouse = writable_warehouse(spark, folder, root)
    cluster_tables(warehouse)
    regions = location_regions(warehouse.read(LOCATIONS), "location_orig_id")
    facts = lookup(warehouse.read(FACTS), regions, "location_orig_id", spread_by="id")
    return facts.withColumnRenamed("region", "origin_region")
