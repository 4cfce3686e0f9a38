"""Export warehouse trips as CSV files in the upload format."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstar.functions.points import format_point
from tripstar.functions.text import empty_to_null
from tripstar.functions.times import format_timestamp
from tripstar.operators.star_joins import with_endpoint_details, with_source_name
from tripstar.schema import POINT
from tripstar.scratch import scratch_folder
from tripstar.sources.csv_files import read_csv, write_csv
from tripstar.sources.tables import Star, read_star


def to_upload_format(star: Star) -> DataFrame:
    """Denormalize each fact to its id and the five upload text fields, using the origin region."""
    locations = star.locations.select(
        "id", "region", format_point(*POINT).alias("coord")
    )
    denormalized = with_source_name(
        with_endpoint_details(star.facts, locations), star.datasources, spread_by="id"
    )
    return denormalized.select(
        "id",
        empty_to_null("origin_region").alias("region"),
        "origin_coord",
        "destination_coord",
        format_timestamp(col("datetime")).alias("datetime"),
        empty_to_null("source_name").alias("datasource"),
    )


def export_trips_csv(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Export all trips as CSV files into the new folder ``target``, and read them back.

    The files contain the fact's ``id`` and the five upload fields. A field is left empty if its
    dimension member is missing.
    """
    target = target or scratch_folder(spark, "export")
    trips = to_upload_format(read_star(spark, folder))
    write_csv(trips, target)
    return read_csv(spark, target, trips.schema)
