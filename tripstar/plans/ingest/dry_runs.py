"""Dry runs that preview each load step without modifying the warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    split,
)

from tripstar.operators import loading, staging
from tripstar.operators.dimensions import (
    get_min_id_per_key,
    resolve_keys,
    find_new_members,
)
from tripstar.operators.time_layouts import upload_layouts, with_read_times
from tripstar.schema import (
    DATASOURCES,
    FOREIGN_KEYS,
    LOCATIONS,
    POINT,
    RAW_TRIPS,
    TRIP_UPLOADS,
    UPLOAD_LOG,
    Table,
)
from tripstar.scratch import materialize, temporary_tables
from tripstar.sources.tables import output_warehouse, read_table

UPLOAD_STATUS = Table("upload_status", UPLOAD_LOG.columns)
NEW_DATASOURCES = Table(
    "new_datasources", {"source_name": "string", "upload_id": "bigint"}
)
UPLOAD_LAYOUTS = Table(
    "upload_layouts",
    {"upload_id": "bigint", "upload_layout": "string", "untimed_rows": "bigint"},
)


def list_rule_violations(raw: DataFrame) -> DataFrame:
    """Return one row per raw trip and failed validation ``rule``."""
    rule = explode(split("reasons", ",")).alias("rule")
    return staging.with_rejection_reasons(raw).select("row_seq", "upload_id", rule)


def look_up_keys(
    raw: DataFrame, locations: DataFrame, datasources: DataFrame
) -> DataFrame:
    """Look up each raw trip's dimension keys; ``resolved`` is true if all three are found."""
    keyed = resolve_keys(
        staging.stage(raw),
        get_min_id_per_key(locations, LOCATIONS),
        get_min_id_per_key(datasources, DATASOURCES),
    )
    is_resolved = (
        isnotnull("location_orig_id")
        & isnotnull("location_dest_id")
        & isnotnull("datasource_id")
    )
    return keyed.select(
        "row_seq", *FOREIGN_KEYS, "datetime", is_resolved.alias("resolved")
    )


def count_matches(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Count each uploaded point's origin and destination references and matching location rows."""
    is_origin = col("role") == staging.ORIGIN
    reference_counts = (
        staging.extract_point_references(staging.stage(raw))
        .groupBy(*POINT)
        .agg(
            count_if(is_origin).alias("origin_rows"),
            count_if(~is_origin).alias("destination_rows"),
        )
    )
    match_counts = locations.groupBy(*POINT).agg(count("*").alias("stored_matches"))
    return reference_counts.join(match_counts, list(POINT), "left").fillna(
        0, "stored_matches"
    )


def preview_load(
    raw: DataFrame, uploads: DataFrame, locations: DataFrame, datasources: DataFrame
) -> dict[Table, DataFrame]:
    """Return the upload log entries and new datasources that a regular load would write."""
    order = loading.PER_UPLOAD_ORDER
    staged = staging.stage(raw)
    # One scan yields the validation results and each datasource's first occurrence per upload;
    # a second scan extracts the points.
    validation_counts = materialize(
        loading.aggregate_validation_counts(staged, by=["datasource"])
    )
    upload_results = materialize(
        loading.validate_uploads(
            validation_counts, uploads.select("upload_id", "file_name")
        )
    )
    first_rows = loading.filter_accepted_rows(
        validation_counts.withColumnRenamed("first", "row_seq"), upload_results
    )
    references = staging.extract_datasource_references(first_rows)
    new_datasources = materialize(
        find_new_members(references, datasources, DATASOURCES, order.rows)
    )
    references = staging.extract_point_references(
        staging.stage(loading.filter_accepted_rows(raw, upload_results))
    )
    new_locations = find_new_members(references, locations, LOCATIONS, order.points)
    report = loading.add_insert_counts(upload_results, new_datasources, new_locations)
    return {UPLOAD_STATUS: report, NEW_DATASOURCES: new_datasources}


def stage_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Split each raw trip's endpoints into coordinates and parse its timestamp.

    Keeps every row. Coordinates remain strings, and empty or unparseable values become null.
    """
    return staging.stage(read_table(spark, folder, RAW_TRIPS))


def validate_trip_rows(spark: SparkSession, folder: str) -> DataFrame:
    """List validation failures by row and rule so that data providers can fix them.

    Returns ``row_seq``, ``upload_id`` and the ``rule`` name. Valid rows are omitted.
    """
    return list_rule_violations(read_table(spark, folder, RAW_TRIPS))


def resolve_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each raw trip's origin, destination and datasource keys without inserting rows.

    Returns one row per input row. An id is null if no dimension row matches; if several match,
    the minimum id is used.
    """
    read = partial(read_table, spark, folder)
    return look_up_keys(read(RAW_TRIPS), read(LOCATIONS), read(DATASOURCES))


def key_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each uploaded point matches zero, one or multiple existing locations.

    Returns one row per distinct point, with its ``origin_rows``, ``destination_rows`` and
    ``stored_matches``.
    """
    read = partial(read_table, spark, folder)
    return count_matches(read(RAW_TRIPS), read(LOCATIONS))


def ingest_report(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Report each upload's expected load status, invalid row count and insert counts.

    Writes the report to ``upload_status`` at ``root``, along with ``new_datasources``.
    """
    read = partial(read_table, spark, folder)
    output = output_warehouse(spark, root)
    with temporary_tables(spark):
        inputs = read(RAW_TRIPS), read(TRIP_UPLOADS), read(LOCATIONS), read(DATASOURCES)
        output.commit(replace=preview_load(*inputs))
    return output.read(UPLOAD_STATUS).drop("reasons", "loaded_from", "content_hash")


def infer_time_layouts(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Infer each upload's timestamp format and use it to parse the upload's rows.

    Returns each row's ``layout`` and ``datetime``, both null if the value matches neither ISO nor
    the inferred format. Writes each upload's format and null timestamp count to
    ``upload_layouts`` at ``root``.
    """
    raw = read_table(spark, folder, RAW_TRIPS)
    layouts = upload_layouts(raw)
    parsed = with_read_times(raw, layouts)
    null_counts = parsed.groupBy("upload_id").agg(
        count_if(isnull("time")).alias("untimed_rows")
    )
    report = null_counts.join(layouts, "upload_id", "left")
    output_warehouse(spark, root).commit(replace={UPLOAD_LAYOUTS: report})
    return parsed.select(
        "row_seq", "upload_id", "layout", col("time").alias("datetime")
    )
