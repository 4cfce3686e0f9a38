"""Delete dimension members. Deleted ids are never reused."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit

from tripstar.operators.lookup import lookup
from tripstar.operators.star_joins import explode_trip_endpoints
from tripstar.parallel import run_in_parallel
from tripstar.schema import (
    DATASOURCES,
    DELETE_REQUESTS,
    FACTS,
    FOREIGN_KEYS,
    LOCATIONS,
    Table,
)
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import Star, read_table, writable_warehouse
from tripstar.sources.warehouse import Warehouse

# Processed requests, recorded in the same commit as their deletes.
PROCESSED_DELETE_REQUESTS = Table("settled_delete_requests", DELETE_REQUESTS.columns)


def delete_members(warehouse: Warehouse, requests: DataFrame) -> int:
    """Delete the requested members, and all facts that reference them, in a single commit.

    A request specifies a ``location_id``, a ``datasource_id`` or both. An id that is not in the
    dimension is ignored, even if a fact references it. Returns the number of facts deleted.
    """

    def find_existing_ids(table: Table, id_column: str) -> DataFrame:
        requested_ids = requests.select(col(id_column).alias("id")).dropna().distinct()
        return materialize(
            warehouse.read(table).select("id").join(requested_ids, "id", "left_semi")
        )

    with temporary_tables(warehouse.spark):
        id_columns = {LOCATIONS: "location_id", DATASOURCES: "datasource_id"}
        existing_ids = run_in_parallel(
            warehouse.spark,
            *(partial(find_existing_ids, *item) for item in id_columns.items()),
        )
        ids_to_delete = dict(zip(id_columns, existing_ids))

        facts = flagged_facts = warehouse.read(FACTS)
        for key, table in FOREIGN_KEYS.items():
            delete_flags = (
                ids_to_delete[table].select("id", lit(True)).toDF(key, f"{key}_gone")
            )
            flagged_facts = lookup(
                flagged_facts, delete_flags, key, spread_by="id", keys_from=facts
            )
        orphan_flag = coalesce(*(f"{key}_gone" for key in FOREIGN_KEYS))
        observation = Observation()
        remaining_facts = flagged_facts.observe(
            observation, count(orphan_flag).alias("lost")
        ).filter(orphan_flag.isNull())
        remaining_members = {
            table: warehouse.read(table).join(ids, "id", "left_anti")
            for table, ids in ids_to_delete.items()
        }
        warehouse.commit(
            replace={**remaining_members, FACTS: remaining_facts},
            append={PROCESSED_DELETE_REQUESTS: requests},
        )
    return observation.get["lost"]


def prune_members(warehouse: Warehouse) -> DataFrame:
    """Delete dimension members that no fact references; return each one's table, id and label."""
    facts = warehouse.read(FACTS)

    def find_unused_members(
        table: Table, used_ids: DataFrame, label_column: str
    ) -> DataFrame:
        unused = warehouse.read(table).join(
            used_ids.toDF("id").distinct(), "id", "left_anti"
        )
        table_name = lit(table.name).alias("table_name")
        return materialize(
            unused.select(table_name, "id", col(label_column).alias("label"))
        )

    unused_locations, unused_datasources = run_in_parallel(
        warehouse.spark,
        partial(
            find_unused_members,
            LOCATIONS,
            explode_trip_endpoints(facts).select("location_id"),
            "region",
        ),
        partial(
            find_unused_members,
            DATASOURCES,
            facts.select("datasource_id"),
            "source_name",
        ),
    )
    warehouse.commit(
        replace={
            table: warehouse.read(table).join(unused_members, "id", "left_anti")
            for table, unused_members in (
                (LOCATIONS, unused_locations),
                (DATASOURCES, unused_datasources),
            )
        }
    )
    return unused_locations.union(unused_datasources)


def cascade_delete(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Apply the delete requests, and list the remaining location, datasource and fact ids.

    Deleting a member cascades to all its trips. Other members left without trips are retained.
    """
    warehouse = writable_warehouse(spark, folder, root)
    delete_members(warehouse, read_table(spark, folder, DELETE_REQUESTS))
    locations, datasources, facts = (
        df.select(lit(table.name).alias("table_name"), "id")
        for table, df in Star.of(warehouse).by_table().items()
    )
    return locations.union(datasources).union(facts)


def prune_unused_members(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Delete the locations and datasources that no trip references, and list them.

    Returns ``table_name``, ``id`` and ``label``, which is the region or the datasource's name.
    """
    return prune_members(writable_warehouse(spark, folder, root))
