"""Source-to-target reconciliation of uploaded trips against stored trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit

from tripstar.operators import loading, staging
from tripstar.operators.star_joins import with_endpoint_details, with_source_name
from tripstar.schema import POINT, RAW_TRIPS, Table
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import Star, output_warehouse, read_star, read_table

_TRIP_SCHEMA = {
    **dict.fromkeys((*staging.COORDINATES, "source_name"), "string"),
    "datetime": "timestamp_ntz",
}
_COUNT_COLUMNS = ("uploaded_trips", "stored_trips")

TRIP_DIFFERENCES = Table(
    "trip_differences", {**_TRIP_SCHEMA, **dict.fromkeys(_COUNT_COLUMNS, "bigint")}
)


def count_uploaded_and_stored(raw: DataFrame, star: Star) -> DataFrame:
    """Count each trip's occurrences in the fully valid uploads and in the warehouse.

    Both sides are unioned into one aggregation, which combines duplicates before the shuffle and
    treats null timestamps as equal. A fact missing a point or source name matches no loadable row.
    """
    staged = materialize(staging.stage(raw))
    validation_results = materialize(
        loading.validate_uploads(loading.aggregate_validation_counts(staged))
    )
    uploaded = loading.filter_accepted_rows(
        staged, validation_results
    ).withColumnRenamed("datasource", "source_name")

    with_endpoints = with_endpoint_details(
        star.facts, star.locations.select("id", *POINT)
    )
    stored = with_source_name(
        with_endpoints, star.datasources, spread_by="id"
    ).withColumnsRenamed(
        {
            f"destination_{axis}": name
            for axis, name in zip(POINT, staging.DESTINATION_POINT)
        }
    )
    combined = uploaded.select(*_TRIP_SCHEMA, lit(True).alias("sent")).union(
        stored.select(*_TRIP_SCHEMA, lit(False))
    )
    return combined.groupBy(*_TRIP_SCHEMA).agg(
        count_if("sent").alias("uploaded_trips"),
        count_if(~col("sent")).alias("stored_trips"),
    )


def reconcile_by_day(trip_counts: DataFrame) -> DataFrame:
    """Count uploaded, stored, matched, missing and surplus trips per datasource and date."""
    daily_counts = trip_counts.groupBy(
        "source_name", col("datetime").cast("date").alias("trip_date")
    ).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.sum(least(*_COUNT_COLUMNS)).alias("matched_trips"),
    )
    diff_cols = zip(("missing_trips", "surplus_trips"), _COUNT_COLUMNS)
    return daily_counts.withColumns(
        {name: col(count_col) - col("matched_trips") for name, count_col in diff_cols}
    )


def reconcile_uploads(
    spark: SparkSession,
    folder: str,
    warehouse: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Count uploaded trips missing from the warehouse, and stored trips with no matching upload.

    Trips are compared by points, datasource name and timestamp, counting duplicates and without
    relying on logs. Trips with mismatched counts are written to ``trip_differences`` at ``root``.

    :param warehouse: root path of the warehouse to check; defaults to the uploads folder.
    """
    raw = read_table(spark, folder, RAW_TRIPS)
    star = read_star(spark, warehouse or folder)
    with temporary_tables(spark) as retain:
        trip_counts = materialize(count_uploaded_and_stored(raw, star))
        mismatches = trip_counts.filter(col("uploaded_trips") != col("stored_trips"))
        output_warehouse(spark, root).commit(replace={TRIP_DIFFERENCES: mismatches})
        return retain(reconcile_by_day(trip_counts))
