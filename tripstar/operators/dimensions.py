"""Insert-only dimensions: find new members, assign surrogate keys and resolve trip foreign keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    xxhash64,
)

from tripstar.operators.lookup import is_broadcastable, lookup, prefilter_by_keys
from tripstar.operators.numbering import add_row_numbers
from tripstar.operators.staging import DESTINATION_POINT, ORIGIN_POINT
from tripstar.schema import POINT, Table
from tripstar.scratch import materialize

USAGE_COUNT_COLUMN = "uses"


class DimensionUpdate(NamedTuple):
    """The rows to insert and the key mapping for one dimension in a batch.

    ``new`` holds the first occurrence of each new member, with its assigned ``id``.
    ``ids`` holds the natural key, ``id`` and occurrence count (``uses``) of every member that the
    batch references.
    """

    new: DataFrame
    ids: DataFrame


def within_length_limits(table: Table) -> Column:
    """Return whether a row's values are within the table's column length limits."""
    excess_lengths = [length(name) - limit for name, limit in table.max_lengths.items()]
    return greatest(lit(0), *excess_lengths) == 0


def get_min_id_per_key(dimension: DataFrame, table: Table) -> DataFrame:
    """Return one ``id`` per natural key, resolving duplicate keys to the lowest ``id``."""
    return dimension.groupBy(*table.natural_key).agg(F.min("id").alias("id"))


def get_first_occurrences(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key, with optional ``aggregates`` over all of the key's rows.

    Uses an aggregation so that hot keys are reduced map-side before the shuffle.
    """
    value_columns = [
        name for name in df.columns if name not in (*key_columns, *order_by)
    ]
    first_row = F.min(struct(*order_by, *value_columns)).alias("first")
    agg_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        df.groupBy(*key_columns)
        .agg(first_row, *agg_columns)
        .select(*key_columns, "first.*", *aggregates)
    )


def find_new_members(
    incoming: DataFrame, dimension: DataFrame, table: Table, order_by: Sequence[str]
) -> DataFrame:
    """Return the first occurrence of each member that is not yet in the dimension."""
    natural_key = list(table.natural_key)
    existing_ids = get_min_id_per_key(
        prefilter_by_keys(dimension, incoming, natural_key), table
    )
    return get_first_occurrences(incoming, natural_key, order_by).join(
        existing_ids, natural_key, "left_anti"
    )


def plan_dimension_update(
    incoming: DataFrame,
    dimension: DataFrame,
    table: Table,
    order_by: Sequence[str],
    max_id: int,
) -> DimensionUpdate:
    """Assign surrogate keys after ``max_id`` to new members, in order of first occurrence."""
    natural_key = list(table.natural_key)
    existing_ids = get_min_id_per_key(
        prefilter_by_keys(dimension, incoming, natural_key), table
    )
    first_occurrences = get_first_occurrences(
        incoming, natural_key, order_by, uses=count("*")
    )
    members = materialize(first_occurrences.join(existing_ids, natural_key, "left"))
    new_members = add_row_numbers(
        members.filter(isnull("id")).drop("id"), order_by, after=max_id
    )
    member_ids = members.filter(isnotnull("id")).unionByName(new_members)
    return DimensionUpdate(
        new_members.drop(USAGE_COUNT_COLUMN),
        member_ids.select(*table.natural_key, "id", USAGE_COUNT_COLUMN),
    )


def point_hash(point_columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a point's two string columns. Collisions are possible."""
    return xxhash64(*point_columns)


def resolve_keys(
    staged: DataFrame, location_ids: DataFrame, datasource_ids: DataFrame
) -> DataFrame:
    """Add the three foreign keys to staged trips, leaving unmatched keys null.

    The ID tables come from :func:`get_min_id_per_key` or :func:`plan_dimension_update`. Tables from
    the latter identify hot keys through ``uses``, so the trips are scanned only once. They also
    contain every point in the trips, so if no point hashes collide, the hashes can safely replace
    the long strings as join keys.
    """
    point_key = POINT
    origin_key = ORIGIN_POINT
    destination_key = DESTINATION_POINT
    if USAGE_COUNT_COLUMN in location_ids.columns and not is_broadcastable(
        location_ids
    ):
        hashed_locations = location_ids.select(
            point_hash(POINT).alias("_point"), "id", USAGE_COUNT_COLUMN
        )
        if (
            hashed_locations.groupBy("_point").count().filter(col("count") > 1).count()
            == 0
        ):
            hash_columns = {
                "_origin": point_hash(origin_key),
                "_destination": point_hash(destination_key),
            }
            staged = staged.withColumns(hash_columns)
            location_ids = hashed_locations
            point_key = ["_point"]
            origin_key = ["_origin"]
            destination_key = ["_destination"]
    resolved = staged
    for dimension_ids, dimension_key, join_key, foreign_key in (
        (datasource_ids, ["source_name"], ["datasource"], "datasource_id"),
        (location_ids, point_key, origin_key, "location_orig_id"),
        (location_ids, point_key, destination_key, "location_dest_id"),
    ):
        resolved = lookup(
            resolved,
            dimension_ids.withColumnsRenamed(
                dict(zip(dimension_key, join_key), id=foreign_key)
            ),
            join_key,
            spread_by=["upload_id", "row_seq"],
            keys_from=staged,
            counted_in=(
                USAGE_COUNT_COLUMN
                if USAGE_COUNT_COLUMN in dimension_ids.columns
                else None
            ),
        )
    return resolved.drop("_origin", "_destination")
