"""Gap-free row numbering in a given order, for surrogate keys and ranks.

An unpartitioned window would send every row through one task. Instead, the rows are
range-partitioned and sorted, and only one row count per partition is collected to the driver.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from tripstar.operators.lookup import is_broadcastable
from tripstar.scratch import materialize

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

_ROWS_PER_SUBTOTAL = 1 << 20


def sort_in_ranges(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows.

    If ``order`` has no ties, the partitions are balanced even when its leading columns are skewed.
    """
    return rows.repartitionByRange(*order).sortWithinPartitions(*order)


def add_row_numbers_presorted(
    rows: DataFrame, output_col: str = "id", after: int = 0
) -> DataFrame:
    """Number the output of :func:`sort_in_ranges`, or a projection of it, from ``after + 1``.

    The rows are materialized with their partition ids and offsets, so the numbers are stable
    across reads, even after an executor is lost.
    """
    indexed = materialize(rows.withColumn("_place", monotonically_increasing_id()))
    partition_id = shiftright("_place", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(indexed.groupBy(partition_id).count().collect())
    ordered_sizes = [sizes.get(index, 0) for index in range(max(sizes, default=0))]
    starts_json = json.dumps(list(accumulate(ordered_sizes, initial=after + 1)))

    partition_start = get(from_json(lit(starts_json), "array<bigint>"), partition_id)
    row_offset = col("_place").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    return indexed.withColumn(output_col, partition_start + row_offset).drop("_place")


def add_row_numbers(
    rows: DataFrame,
    order: Sequence[Column | str],
    output_col: str = "id",
    after: int = 0,
) -> DataFrame:
    """Add row numbers from ``after + 1`` as ``output_col``. ``order`` must have no ties.

    A table that is small enough to broadcast is numbered by one task, which saves several jobs.
    """
    if is_broadcastable(rows):
        row_number = F.row_number().over(Window.orderBy(*order)).cast("bigint") + after
        return materialize(rows.repartition(1).withColumn(output_col, row_number))
    return add_row_numbers_presorted(sort_in_ranges(rows, order), output_col, after)


def add_exclusive_prefix_sum(
    rows: DataFrame, order: str, value: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value`` over all preceding rows. ``order`` must have no ties."""

    def sum_preceding(window: Window, column: str) -> Column:
        return F.sum(column).over(window) - col(column)

    if is_broadcastable(rows):
        return rows.coalesce(1).withColumn(
            output_col, sum_preceding(Window.orderBy(order), value)
        )
    block_id = floor(col("_block") / _ROWS_PER_SUBTOTAL)
    blocks = add_row_numbers(rows, [order], "_block").withColumn("_block", block_id)
    subtotals = blocks.groupBy("_block").agg(F.sum(value).alias(output_col))
    offsets = subtotals.withColumn(
        output_col, sum_preceding(Window.orderBy("_block"), output_col)
    )
    local_sum = sum_preceding(Window.partitionBy("_block").orderBy(order), value)
    return (
        blocks.join(offsets, "_block")
        .withColumn(output_col, col(output_col) + local_sum)
        .drop("_block")
    )
