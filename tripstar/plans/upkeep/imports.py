"""Merge an imported warehouse that has its own surrogate keys and no enforced constraints."""

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
)

from tripstar.operators.dimensions import (
    USAGE_COUNT_COLUMN,
    within_length_limits,
    plan_dimension_update,
)
from tripstar.operators.lookup import lookup
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.staging import rejection_reasons
from tripstar.parallel import run_in_parallel
from tripstar.schema import DATASOURCES, FACTS, FOREIGN_KEYS, IMPORTED, LOCATIONS, Table
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import Star, read_imported_star, writable_warehouse
from tripstar.sources.warehouse import Warehouse

# Rejected rows from all three imported tables; ``content`` is the row serialized as JSON.
IMPORT_QUARANTINE = Table(
    "import_quarantine",
    {
        "table_name": "string",
        "import_id": "bigint",
        "content": "string",
        "reasons": "string",
    },
)
IMPORT_LINEAGE = Table("import_lineage", {"id": "bigint", "import_id": "bigint"})

_EXACT_JSON = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


class _MergedDimension(NamedTuple):
    new: DataFrame
    stored_ids: DataFrame
    skipped: DataFrame


def merge_star(warehouse: Warehouse, imported: Star) -> None:
    """Merge imported dimension members by natural key and append the facts with new ids.

    A row is valid if its id is non-null and unique, its values satisfy the column constraints and,
    for a fact, all three foreign keys reference valid members. Invalid rows are quarantined. The
    commit is atomic, so a failed run can be retried, but rerunning a completed merge duplicates
    the facts.
    """
    with temporary_tables(warehouse.spark):
        locations, datasources, facts = run_in_parallel(
            warehouse.spark,
            partial(_merge_dimension, warehouse, LOCATIONS, imported.locations),
            partial(_merge_dimension, warehouse, DATASOURCES, imported.datasources),
            partial(_with_id_count, imported.facts),
        )
        merged_dimensions = {LOCATIONS: locations, DATASOURCES: datasources}
        for key, table in FOREIGN_KEYS.items():
            id_mapping = merged_dimensions[table].stored_ids.toDF(key, f"stored_{key}")
            facts = lookup(
                facts, id_mapping, key, spread_by="_row", keys_from=imported.facts
            )
        fk_rules = {f"unmatched_{key}": isnull(f"stored_{key}") for key in FOREIGN_KEYS}
        facts = materialize(
            facts.withColumn("reasons", rejection_reasons(_id_rules() | fk_rules))
        )

        valid_facts = facts.filter(isnull("reasons")).select(
            col("id").alias("import_id"),
            *(col(f"stored_{key}").alias(key) for key in FOREIGN_KEYS),
            "datetime",
        )
        new_facts = add_row_numbers(
            valid_facts, ["import_id"], after=warehouse.highest_id(FACTS)
        )
        rejected = [
            locations.skipped,
            datasources.skipped,
            _build_quarantine_rows(facts, FACTS),
        ]
        warehouse.commit(
            append={
                LOCATIONS: locations.new,
                DATASOURCES: datasources.new,
                FACTS: new_facts,
                IMPORT_LINEAGE: new_facts,
                IMPORT_QUARANTINE: reduce(DataFrame.union, rejected),
            }
        )


def merge_imported_warehouse(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Merge the imported tables into the warehouse and return the new facts with their source ids.

    Invalid rows are written to ``import_quarantine`` with their rejection reasons.
    """
    warehouse = writable_warehouse(spark, folder, root)
    previous_max_id = warehouse.highest_id(FACTS)
    merge_star(warehouse, read_imported_star(spark, folder))
    new_facts = warehouse.read(FACTS).filter(col("id") > previous_max_id)
    return new_facts.join(warehouse.read(IMPORT_LINEAGE), "id")


def _merge_dimension(
    warehouse: Warehouse, table: Table, rows: DataFrame
) -> _MergedDimension:
    null_key_rules = {f"null_{name}": isnull(name) for name in table.natural_key}
    rules = _id_rules() | null_key_rules | {"too_long": ~within_length_limits(table)}
    checked_rows = materialize(
        _with_id_count(rows).withColumn("reasons", rejection_reasons(rules))
    )

    valid_rows = checked_rows.filter(isnull("reasons")).select(*table.columns)
    incoming = valid_rows.withColumnRenamed("id", "import_id")
    existing = warehouse.read(table)
    max_id = warehouse.highest_id(table)
    update = plan_dimension_update(incoming, existing, table, ["import_id"], max_id)
    matched = lookup(
        incoming,
        update.ids,
        table.natural_key,
        "inner",
        spread_by="import_id",
        counted_in=USAGE_COUNT_COLUMN,
    )
    id_mapping = materialize(matched.select("import_id", "id"))
    return _MergedDimension(
        update.new, id_mapping, _build_quarantine_rows(checked_rows, table)
    )


def _with_id_count(rows: DataFrame) -> DataFrame:
    """Add ``count`` for duplicate ids and a unique ``_row`` to distinguish rows in joins."""
    duplicate_ids = (
        rows.dropna(subset="id").groupBy("id").count().filter(col("count") > 1)
    )
    indexed_rows, duplicate_ids = run_in_parallel(
        rows.sparkSession,
        partial(materialize, rows.withColumn("_row", monotonically_increasing_id())),
        partial(materialize, duplicate_ids),
    )
    return lookup(indexed_rows, duplicate_ids, "id", spread_by="_row")


def _id_rules() -> dict[str, Column]:
    return {"null_id": isnull("id"), "repeated_id": isnotnull("count")}


def _build_quarantine_rows(checked_rows: DataFrame, table: Table) -> DataFrame:
    return checked_rows.filter(isnotnull("reasons")).select(
        lit(IMPORTED[table].name).alias("table_name"),
        col("id").alias("import_id"),
        to_json(struct(*table.columns), _EXACT_JSON).alias("content"),
        "reasons",
    )
