"""Parse raw uploads into typed trips, and define the validation rules for loading them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from tripstar.functions.points import parse_point
from tripstar.functions.text import empty_to_null
from tripstar.functions.times import parse_timestamp
from tripstar.schema import (
    MAX_COORDINATE_LENGTH,
    MAX_REGION_LENGTH,
    MAX_SOURCE_NAME_LENGTH,
)

# A point's role in a trip. Origins sort first because they are inserted into the dimension first.
ORIGIN = 0
DESTINATION = 1

ORIGIN_POINT = ("origin_longitude", "origin_latitude")
DESTINATION_POINT = ("destin_longitude", "destin_latitude")
COORDINATES = (*ORIGIN_POINT, *DESTINATION_POINT)


def stage(raw: DataFrame, *extra_cols: Column) -> DataFrame:
    """Parse raw trips. No rows are dropped: unparseable values become null."""
    return _with_coordinates(raw).select(
        "row_seq",
        "upload_id",
        empty_to_null("region").alias("region"),
        empty_to_null("datasource").alias("datasource"),
        parse_timestamp("datetime").alias("datetime"),
        *COORDINATES,
        *extra_cols,
    )


def stage_with_originals(raw: DataFrame) -> DataFrame:
    """Stage trips, adding the rejection ``reasons`` and ``original`` raw row to invalid ones."""
    staged = stage(raw, struct(*raw.columns).alias("original"))
    validated = staged.withColumn("reasons", rejection_reasons(validation_rules()))
    return validated.withColumn("original", when(isnotnull("reasons"), col("original")))


def validation_rules() -> dict[str, Column]:
    """Map each rule name, alphabetically, to a predicate that is true if a staged trip violates it.

    A missing region or an unparseable timestamp is not a violation.
    """
    longest_coordinate = greatest(*(length(name) for name in COORDINATES))
    return {
        "coordinate_length": longest_coordinate > MAX_COORDINATE_LENGTH,
        "datasource_length": length("datasource") > MAX_SOURCE_NAME_LENGTH,
        "datasource_missing": empty_to_null("datasource").isNull(),
        "destination_point": isnull("destin_longitude"),
        "origin_point": isnull("origin_longitude"),
        "region_length": length("region") > MAX_REGION_LENGTH,
    }


def rejection_reasons(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the violated rules, or null if there are none."""
    return empty_to_null(
        concat_ws(",", *(when(violated, name) for name, violated in rules.items()))
    )


def with_rejection_reasons(raw: DataFrame) -> DataFrame:
    """Add the rejection ``reasons`` to raw trips, leaving the other columns unchanged."""
    return _with_coordinates(raw).select(
        *raw.columns, rejection_reasons(validation_rules()).alias("reasons")
    )


def extract_point_references(staged: DataFrame) -> DataFrame:
    """Return one row per non-null origin or destination of a staged trip, with its ``role``."""
    endpoints = [
        struct(
            lit(role).alias("role"), col(x).alias("longitude"), col(y).alias("latitude")
        )
        for role, (x, y) in ((ORIGIN, ORIGIN_POINT), (DESTINATION, DESTINATION_POINT))
    ]
    references = staged.select(
        "upload_id", "row_seq", "region", inline(array(*endpoints))
    )
    return references.filter(isnotnull("longitude"))


def extract_datasource_references(staged: DataFrame) -> DataFrame:
    """Return one row per staged trip with a non-null datasource."""
    references = staged.select(
        "upload_id", "row_seq", col("datasource").alias("source_name")
    )
    return references.filter(isnotnull("source_name"))


def _with_coordinates(raw: DataFrame) -> DataFrame:
    parsed = (*parse_point("origin_coord"), *parse_point("destination_coord"))
    return raw.withColumns(dict(zip(COORDINATES, parsed)))
