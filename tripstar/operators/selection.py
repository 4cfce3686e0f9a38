"""Exact selection by rank within groups of any size.

Sorting a group in one window partition fails when the group is a third of the table. Instead, a
histogram locates the bucket that contains the target rank, and only that bucket is sorted.
"""

from collections.abc import Mapping
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from tripstar.operators.lookup import lookup
from tripstar.scratch import materialize, materialize_and_measure, temporary_tables

_VALUE_BITS_PER_BUCKET = 16
_DRAWS_PER_BUCKET = 1_000_000
_MIN_DRAW_BUCKET_BITS = 8


def exact_quantiles(
    rows: DataFrame,
    group_col: str,
    value_col: str,
    fractions: Mapping[str, float],
    spread_by: str,
) -> DataFrame:
    """Compute exact quantiles of an integer column per group, at ranks ``ceil(fraction * n)``.

    ``fractions`` maps output column names to quantile fractions. The input is read twice.
    """
    bucketed = rows.withColumn("bucket", shiftright(value_col, _VALUE_BITS_PER_BUCKET))
    ranks = {name: _rank_of(fraction) for name, fraction in fractions.items()}
    target_buckets = _histogram(bucketed, group_col).filter(
        reduce(or_, map(_holds, ranks.values()))
    )
    candidates = lookup(
        bucketed,
        materialize(target_buckets),
        [group_col, "bucket"],
        "inner",
        spread_by=spread_by,
        null_safe=True,
    )
    bucket_window = Window.partitionBy(group_col, "bucket").orderBy(value_col)
    cumulative_counts = (
        candidates.groupBy(group_col, "bucket", "before", "total", value_col)
        .count()
        .withColumn("through", col("before") + F.sum("count").over(bucket_window))
    )
    return cumulative_counts.groupBy(group_col).agg(
        *(
            F.min(when(col("through") >= rank, col(value_col))).alias(name)
            for name, rank in ranks.items()
        )
    )


def stratified_sample(
    rows: DataFrame, group_col: str, key_col: str, fraction: float, seed: int
) -> DataFrame:
    """Sample exactly ``ceil(fraction * n)`` of each group's ``n`` rows and add their ``weight``.

    The rows with the lowest hashes of the unique ``key_col`` are selected, so the sample depends
    on the seed but not on the order or the partitioning of the input.
    """
    with temporary_tables(rows.sparkSession) as keep:
        return keep(
            _select_lowest_hashes(rows, group_col, key_col, _rank_of(fraction), seed)
        )


def _select_lowest_hashes(
    rows: DataFrame, group_col: str, key_col: str, sample_size: Column, seed: int
) -> DataFrame:
    rows, row_count = materialize_and_measure(rows, count("*"))
    bucket_bits = max(
        _MIN_DRAW_BUCKET_BITS, (row_count // _DRAWS_PER_BUCKET).bit_length()
    )
    key_hash = xxhash64(lit(seed), key_col)
    bucketed = rows.withColumn("bucket", shiftright(key_hash, 64 - bucket_bits))

    cutoffs = _histogram(bucketed, group_col).filter(_holds(sample_size))
    cutoffs = cutoffs.select(
        group_col,
        col("bucket").alias("last_bucket"),
        (sample_size - col("before")).alias("from_last_bucket"),
        (col("total") / sample_size).alias("weight"),
    )
    with_cutoffs = lookup(
        bucketed,
        materialize(cutoffs),
        group_col,
        "inner",
        spread_by=key_col,
        null_safe=True,
    )
    below_cutoff = with_cutoffs.filter(col("bucket") < col("last_bucket"))
    at_cutoff = (
        with_cutoffs.filter(col("bucket") == col("last_bucket"))
        .withColumn(
            "place",
            row_number().over(Window.partitionBy(group_col).orderBy(key_hash, key_col)),
        )
        .filter(col("place") <= col("from_last_bucket"))
    )
    return below_cutoff.union(at_cutoff.drop("place")).select(*rows.columns, "weight")


def _histogram(bucketed: DataFrame, group_col: str) -> DataFrame:
    """Return each bucket's ``count``, the row count ``before`` it, and its group's ``total``."""
    group_window = Window.partitionBy(group_col)
    counts = bucketed.groupBy(group_col, "bucket").count()
    return counts.withColumns(
        {
            "before": F.sum("count").over(group_window.orderBy("bucket"))
            - col("count"),
            "total": F.sum("count").over(group_window),
        }
    )


def _rank_of(fraction: float) -> Column:
    """Compute ``ceil(fraction * total)`` in integer arithmetic, since 0.07 * 100 > 7 in doubles."""
    ratio = Fraction(fraction).limit_denominator(10**12)
    if not 0 < ratio <= 1:
        raise ValueError(f"The fraction must be above 0 and at most 1, not {fraction}.")
    numerator, denominator = ratio.as_integer_ratio()
    return expr(
        f"(CAST(total AS DECIMAL(20)) * {numerator} + {denominator - 1}) DIV {denominator}"
    )


def _holds(rank: Column) -> Column:
    return (col("before") < rank) & (rank <= col("before") + col("count"))
