"""Helpers that preserve input rows through an operator, regardless of their schema and ids."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tripstar.operators.numbering import add_row_numbers
from tripstar.scratch import materialize, temporary_tables

_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# 16 MiB of keys: cheap to broadcast compared with shuffling the texts they are joined to.
_MAX_BROADCAST_KEYS = 1 << 21


def pack_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with working columns."""
    aliased_cols = [column.alias(name) for name, column in working_cols.items()]
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_columns(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Unpack the ``row`` struct. Result columns replace same-named columns or are appended."""
    columns = [
        (
            result_cols.pop(name.lower()).alias(name.lower())
            if name.lower() in result_cols
            else col("row").getField(name).alias(name)
        )
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in result_cols.items())
    )


def apply_preserving_columns(
    docs: DataFrame,
    required_cols: Sequence[str],
    operator: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply an operator and return its output rows with only their original columns and values."""
    return unpack_columns(
        operator(pack_columns(docs, **{name: col(name) for name in required_cols}))
    )


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Pack the rows and add a unique ``key`` that increases with ``doc_id``.

    Null ids sort last, and rows with duplicate ids are ordered by a content hash. Sorting is only
    needed if there are null or duplicate ids; otherwise the ids are used as keys.
    """
    id_counts = docs.groupBy("doc_id").count()
    if id_counts.filter(col("doc_id").isNull() | (col("count") > 1)).isEmpty():
        return pack_columns(docs, key=col("doc_id").cast("long"))
    content_hash = xxhash64(to_json(struct("*")))
    packed = pack_columns(
        docs, content=content_hash, place=monotonically_increasing_id()
    )
    sort_cols = [asc_nulls_last("row.doc_id"), "content", "place"]
    return add_row_numbers(packed, sort_cols, "key").select("row", "key")


def join_results_by_key(
    rows: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join one result row per ``key``, using a sort-merge join regardless of size.

    Per-document arrays grow with the corpus, and their compressed size is a poor estimate of their
    size in memory, so they are never broadcast.
    """
    return rows.join(results.hint("merge"), "key", how)


def exclude_keys(rows: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join on ``key`` against a materialized table, broadcasting its keys if few enough."""
    keys = excluded.select("key")
    can_broadcast = keys.count() <= _MAX_BROADCAST_KEYS
    return rows.join(broadcast(keys) if can_broadcast else keys, "key", "left_anti")


def sanitize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def text_bytes(text: Column | str) -> Column:
    """Cast the text to binary, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def uniform(*values: Column | str) -> Column:
    """Hash the values to a deterministic pseudorandom number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(1 << 52)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Wrap :func:`temporary_tables`, also deleting each step's shuffle files when it finishes.

    Each step's result is materialized, so nothing reads those files again. They would otherwise
    accumulate on the executors' disks until the next garbage collection.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with temporary_tables(spark) as persist_result:
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_setting)


def iter_broadcast_batches(
    rows: DataFrame, weight: Column, limit: int
) -> Iterator[DataFrame]:
    """Split a DataFrame into batches that are each small enough to broadcast.

    A batch's total ``weight``, excluding its last row, is less than ``limit``. Only one total per
    partition and one id per batch are collected.
    """
    weighted = materialize(
        pack_columns(
            rows,
            weight=weight,
            part=spark_partition_id(),
            at=monotonically_increasing_id(),
        )
    )
    totals = weighted.groupBy("part").agg(F.sum("weight").alias("total"))
    totals = totals.withColumn(
        "before", F.sum("total").over(Window.orderBy("part")) - col("total")
    )
    local_offset = F.sum("weight").over(Window.partitionBy("part").orderBy("at")) - col(
        "weight"
    )
    batch_col = floor((col("before") + local_offset) / limit)
    batched = materialize(
        weighted.join(totals, "part").select("row", batch_col.alias("batch"))
    )
    for (batch_id,) in sorted(batched.select("batch").distinct().collect()):
        yield unpack_columns(batched.filter(col("batch") == batch_id))
