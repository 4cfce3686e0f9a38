"""Plan the dimension and fact inserts for a batch of trips.

Uploads are applied in order, but any number of them can be planned in one pass: each dimension
member is attributed to its first reference, ordered by (upload, origins before destinations,
row), which takes a single aggregation.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    xxhash64,
)

from tripstar.operators import staging
from tripstar.operators.dimensions import (
    DimensionUpdate,
    plan_dimension_update,
    resolve_keys,
)
from tripstar.operators.lookup import is_broadcastable, lookup
from tripstar.operators.numbering import add_row_numbers, add_exclusive_prefix_sum
from tripstar.parallel import run_in_parallel
from tripstar.schema import (
    DATASOURCES,
    FACT_LINEAGE,
    FACTS,
    FROM_UPLOAD,
    LOCATIONS,
    Table,
)
from tripstar.scratch import materialize
from tripstar.sources.tables import Store


class LoadOrdering(NamedTuple):
    """Sort columns that define the load order of rows and of the points they reference."""

    rows: Sequence[str]
    points: Sequence[str]


PER_UPLOAD_ORDER = LoadOrdering(
    ("upload_id", "row_seq"), ("upload_id", "role", "row_seq")
)
SINGLE_BATCH_ORDER = LoadOrdering(("row_seq",), ("role", "row_seq"))


class PlannedInserts(NamedTuple):
    """A batch's ``trips`` with their fact ids, and the dimension and fact rows to insert."""

    trips: DataFrame
    datasources: DataFrame
    locations: DataFrame
    facts: DataFrame

    def by_table(self, loaded_from: str = FROM_UPLOAD) -> dict[Table, DataFrame]:
        """Return the rows to append per table, dimensions before the facts that reference them."""
        return {
            DATASOURCES: self.datasources,
            LOCATIONS: self.locations,
            FACTS: self.facts,
            FACT_LINEAGE: self.trips.withColumn("loaded_from", lit(loaded_from)),
        }


def aggregate_validation_counts(
    staged: DataFrame, by: Sequence[str] = (), order_col: str = "row_seq"
) -> DataFrame:
    """Aggregate validation metrics per upload and ``by``, with the ``first`` row of each group."""
    rules = staging.validation_rules()
    is_valid = staging.rejection_reasons(rules).isNull()
    row_hash = xxhash64("region", "datasource", "datetime", *staging.COORDINATES)
    return staged.groupBy("upload_id", *by).agg(
        count("*").alias("rows_read"),
        count_if(~is_valid).alias("bad_rows"),
        count_if(is_valid & isnull("datetime")).alias("null_times"),
        F.sum(row_hash.cast("decimal(28)")).alias("hash_sum"),
        F.min(order_col).alias("first"),
        *(bool_or(violated).alias(name) for name, violated in rules.items()),
    )


def validate_uploads(
    validation_counts: DataFrame, uploads: DataFrame | None = None
) -> DataFrame:
    """Return one status per upload: ``rejected``, with ``reasons``, if any row violates a rule.

    ``uploads`` optionally lists uploads by ``upload_id`` and ``file_name``, including empty ones.
    An upload with a ``problem`` is rejected for that reason; a ``held_back`` one is ``withdrawn``.
    """
    count_cols = ["rows_read", "bad_rows", "null_times"]
    statuses = validation_counts.groupBy("upload_id").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        xxhash64(F.sum("hash_sum")).alias("content_hash"),
        F.min("first").alias("first"),
        staging.rejection_reasons(
            {name: bool_or(name) for name in staging.validation_rules()}
        ).alias("reasons"),
    )
    if uploads is not None:
        statuses = statuses.join(uploads, "upload_id", "full").fillna(
            0, [*count_cols, "content_hash"]
        )
    if "problem" in statuses.columns:
        statuses = statuses.withColumn("reasons", coalesce("problem", "reasons")).drop(
            "problem"
        )
    status = when(isnotnull("reasons"), "rejected")
    if "held_back" in statuses.columns:
        status = status.when(col("held_back"), "withdrawn")
    return statuses.withColumn("status", status.otherwise("loaded"))


def is_accepted() -> Column:
    """Return a predicate for uploads whose ``status`` allows their valid rows to be loaded."""
    return col("status").isin("loaded", "partial")


def filter_accepted_rows(rows: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the rows that belong to accepted uploads."""
    accepted = statuses.filter(is_accepted()).select("upload_id")
    return lookup(rows, accepted, "upload_id", "left_semi", spread_by="row_seq")


def filter_accepted_trips(staged: DataFrame, statuses: DataFrame) -> DataFrame:
    """Apply :func:`filter_accepted_rows` to a materialized table, for reuse without a shuffle."""
    trips = filter_accepted_rows(staged, statuses)
    return (
        trips if is_broadcastable(statuses.select("upload_id")) else materialize(trips)
    )


def assign_fact_ids(store: Store, staged: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return the staged rows of accepted uploads, each with its fact ``id``.

    ``position`` is consecutive within an upload, so adding one offset per upload yields the ids
    without sorting the rows.
    """
    accepted = statuses.filter(is_accepted()).select("upload_id", "rows_read", "first")
    offset = col("before") + (store.highest_id(FACTS) + 1) - col("first")
    prefix_sums = add_exclusive_prefix_sum(accepted, "upload_id", "rows_read", "before")
    offsets = materialize(prefix_sums.select("upload_id", offset.alias("offset")))
    trips = lookup(staged, offsets, "upload_id", "inner", spread_by="row_seq")
    trips = trips.withColumn("id", col("position") + col("offset")).drop(
        "position", "offset"
    )
    return trips if is_broadcastable(offsets) else materialize(trips)


def plan_inserts(store: Store, trips: DataFrame, order: LoadOrdering) -> PlannedInserts:
    """Compute the rows that valid trips add to the store, without writing to it.

    Trips without an ``id`` are sorted and numbered last, after surrogate keys have replaced their
    string columns.
    """

    def plan_dimension(
        table: Table, references: DataFrame, order_by: Sequence[str]
    ) -> DimensionUpdate:
        existing = store.read(table)
        highest_id = store.highest_id(table)
        return plan_dimension_update(references, existing, table, order_by, highest_id)

    datasources, locations = run_in_parallel(
        store.spark,
        partial(
            plan_dimension,
            DATASOURCES,
            staging.extract_datasource_references(trips),
            order.rows,
        ),
        partial(
            plan_dimension,
            LOCATIONS,
            staging.extract_point_references(trips),
            order.points,
        ),
    )
    facts = resolve_keys(trips, locations.ids, datasources.ids)
    if "id" not in trips.columns:
        narrow_facts = facts.drop("region", "datasource", *staging.COORDINATES)
        trips = facts = add_row_numbers(
            narrow_facts, order.rows, after=store.highest_id(FACTS)
        )
    return PlannedInserts(trips, datasources.new, locations.new, facts)


def add_insert_counts(
    statuses: DataFrame, new_datasources: DataFrame, new_locations: DataFrame
) -> DataFrame:
    """Add the counts of inserted fact and dimension rows to each upload's status."""
    new_members = new_locations.select("upload_id", "role").unionByName(
        new_datasources.select("upload_id"), allowMissingColumns=True
    )
    member_counts = new_members.groupBy("upload_id").agg(
        count_if(isnull("role")).alias("new_datasources"),
        count_if(col("role") == staging.ORIGIN).alias("new_origins"),
        count_if(col("role") == staging.DESTINATION).alias("new_destinations"),
    )
    valid_count = col("rows_read") - col("bad_rows")
    fact_counts = {
        "facts_added": when(is_accepted(), valid_count).otherwise(0),
        "null_times": when(is_accepted(), col("null_times")).otherwise(0),
    }
    with_counts = statuses.withColumns(fact_counts).join(
        member_counts, "upload_id", "left"
    )
    return with_counts.fillna(0, member_counts.columns[1:])
