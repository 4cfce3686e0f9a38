"""Duplicate upload detection, independent of row order."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, xxhash64

from tripstar.operators.lookup import lookup
from tripstar.schema import RAW_TRIPS, TRIP_FIELDS
from tripstar.scratch import materialize, materialize_and_measure
from tripstar.sources.tables import read_table

_FINGERPRINT = ["row_count", "hash_sum"]


def find_duplicate_uploads(raw: DataFrame) -> DataFrame:
    """Return each duplicate upload with the lowest upload id that has the same multiset of rows.

    An order-independent sum of row hashes selects a few candidates, and only their rows are
    shuffled. Each candidate is compared row by row with the first upload sharing its fingerprint.
    Candidates that turn out to be hash collisions are compared with each other in another pass.
    """
    content = struct(*(coalesce(name, lit("")).alias(name) for name in TRIP_FIELDS))
    rows = raw.select("upload_id", "row_seq", content.alias("content"))
    pending = materialize(
        rows.groupBy("upload_id").agg(
            count("*").alias("row_count"), F.sum(_row_hash()).alias("hash_sum")
        )
    )
    pass_results = []
    while True:
        compared, collision_count = materialize_and_measure(
            _compare_with_first(pending, rows), count_if(~col("equal"))
        )
        pass_results.append(compared)
        if not collision_count:
            duplicates = reduce(DataFrame.union, pass_results).filter("equal")
            return duplicates.select("upload_id", "original_upload_id", "row_count")
        pending = compared.filter(~col("equal")).select("upload_id", *_FINGERPRINT)


def resent_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate uploads, which would double-count trips if loaded.

    Rows are compared as unparsed text. Returns each duplicate with its ``original_upload_id``.
    """
    return find_duplicate_uploads(read_table(spark, folder, RAW_TRIPS))


def _row_hash() -> Column:
    return xxhash64("content").cast("decimal(28)")


def _compare_with_first(uploads: DataFrame, rows: DataFrame) -> DataFrame:
    """Compare each later upload with the first sharing its fingerprint, adding an ``equal`` flag."""
    originals = (
        uploads.groupBy(*_FINGERPRINT)
        .agg(
            F.min("upload_id").alias("original_upload_id"), count("*").alias("uploads")
        )
        .filter(col("uploads") > 1)
        .drop("uploads")
    )
    candidates = materialize(
        lookup(uploads, originals, _FINGERPRINT, "inner", spread_by="upload_id")
    )
    content_counts = materialize(
        lookup(rows, candidates, "upload_id", "inner", spread_by="row_seq")
        .groupBy("original_upload_id", "upload_id", "content")
        .count()
    )
    is_original = col("upload_id") == col("original_upload_id")
    join_keys = ["original_upload_id", "content", "count"]
    original_counts = content_counts.filter(is_original).select(*join_keys)
    # Total row counts already match, so a one-way anti join is enough to test multiset equality.
    mismatches = (
        lookup(
            content_counts.filter(~is_original),
            original_counts,
            join_keys,
            "left_anti",
            spread_by="upload_id",
        )
        .select("upload_id", lit(False).alias("equal"))
        .distinct()
    )
    return (
        candidates.filter(~is_original)
        .join(mismatches, "upload_id", "left")
        .fillna(True, "equal")
    )
