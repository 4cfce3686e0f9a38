"""A uniform random shuffle into shards of exact sizes (Gustedt, 2003), using only SQL functions.

1. Every input partition permutes its own rows.
2. A communication matrix gives the number of rows each partition sends to each shard. It is sampled
   from the hypergeometric distribution implied by a uniform permutation of all rows.
3. The rows are exchanged in a single shuffle, and each shard permutes the rows it receives.

Each shard is split into buckets that are permuted separately, so no task holds a whole shard.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    get,
    inline_outer,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from tripstar.llm.distributions import array_sum, multivariate_hypergeometric
from tripstar.llm.rows import pack_columns, unpack_columns
from tripstar.scratch import materialize, materialize_and_measure

# monotonically_increasing_id() stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33

_BUCKETS_PER_PARTITION = 4
_MIN_BUCKETS = 1024
_LEVELS_PER_STAGE = 6

# Routing tables with up to this many counts (32 MiB) are broadcast; larger ones use a regular join.
_MAX_BROADCAST_COUNTS = 1 << 22


def assign_shards(df: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` (contiguous position in the shard), in uniformly random order.

    Shard sizes differ by at most one row, with the larger shards first. Column values are ignored,
    so rows with nulls, long texts or duplicate content are assigned independently like any other.
    The result is deterministic for a given seed, input partitioning and row order.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_id = monotonically_increasing_id()
    permuted = pack_columns(df, draw=xxhash64(lit(seed), row_id)).sortWithinPartitions(
        "draw"
    )
    rank = row_id.bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    ranked = permuted.select(
        "row", spark_partition_id().alias("part"), rank.alias("rank")
    )
    # Materialize so partition ids and ranks still match the counts if an executor is lost.
    materialized, max_partition_id = materialize_and_measure(ranked, F.max("part"))
    num_partitions = (max_partition_id or 0) + 1

    matrix = sample_communication_matrix(
        materialized.groupBy("part").count(), num_shards, seed
    )
    cumulative_counts = aggregate(
        "counts",
        array().cast("array<long>"),
        lambda acc, count: array_append(
            acc, count + coalesce(try_element_at(acc, lit(-1)), lit(0))
        ),
    )
    routes = materialize(matrix.select("part", cumulative_counts.alias("ends")))
    num_buckets = (
        max(_MIN_BUCKETS, _BUCKETS_PER_PARTITION * num_partitions) // num_shards + 1
    )
    shuffle_hash = xxhash64(lit(seed), "part", "rank")
    with_routes = materialized.join(
        _broadcast_if_small(routes, num_partitions * num_shards), "part"
    )
    routed = _add_shard(with_routes, num_shards).select(
        "row",
        "shard",
        pmod(shuffle_hash, lit(num_buckets)).alias("bucket"),
        struct(shuffle_hash, "part", "rank").alias("order"),
    )

    bucket_offset = F.sum("count").over(
        Window.partitionBy("shard").orderBy("bucket")
    ) - col("count")
    bucket_counts = routed.groupBy("shard", "bucket").count()
    offsets = bucket_counts.select("shard", "bucket", bucket_offset.alias("first"))
    with_offsets = routed.join(
        _broadcast_if_small(offsets, 3 * num_shards * num_buckets), ["shard", "bucket"]
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("shard", "bucket").orderBy("order")
    )
    return unpack_columns(
        with_offsets, shard=col("shard"), slot=col("first") + rank_in_bucket - 1
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard to a new path, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    partition_sizes: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Given each ``part`` and its row ``count``, sample the ``counts`` it sends to the shards.

    All partitions start in one group whose counts are the exact shard sizes. Groups are bisected
    down to single partitions, and one hypergeometric draw divides the counts at each split.
    """
    total_rows = array_sum(col("parts.count"))
    shard_sizes = transform(
        sequence(lit(1), lit(num_shards)),
        lambda i: floor((total_rows + num_shards - i) / num_shards),
    )
    root_group = partition_sizes.agg(
        sort_array(collect_list(struct("part", "count"))).alias("parts")
    )
    groups, num_partitions = materialize_and_measure(
        root_group.withColumn("counts", shard_sizes), F.max(size("parts"))
    )
    for level in range(max(num_partitions - 1, 0).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            shuffle_partitions = int(
                partition_sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            groups = groups.repartition(shuffle_partitions, get("parts.part", 0))
        groups = _bisect_groups(groups, seed, level)
    return groups.select(explode("parts.part").alias("part"), "counts")


def _add_shard(df: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard``, the number of sorted ``ends`` that are at most ``rank``, by binary search.

    Unlike a higher-order array function, plain expressions are code-generated together with the
    join that supplies ``ends``, so the array is not copied into every row.
    """
    df = df.withColumn("shard", lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        candidate = col("shard") + (1 << bit)
        should_advance = get("ends", candidate - 1) <= col("rank")
        df = df.withColumn(
            "shard", when(should_advance, candidate).otherwise(col("shard"))
        )
    return df


def _bisect_groups(groups: DataFrame, seed: int, level: int) -> DataFrame:
    midpoint = shiftright(size("parts"), 1)
    halves = groups.select(
        F.slice("parts", 1, midpoint).alias("left"),
        F.slice("parts", midpoint + 1, midpoint + 1).alias("right"),
        xxhash64(lit(seed), lit(level), get("parts.part", 0)).alias("seed"),
        "counts",
    )
    num_draws = array_sum(col("left.count"))
    sampled = halves.withColumn(
        "drawn", multivariate_hypergeometric(col("counts"), num_draws, col("seed"))
    )
    right_counts = zip_with(
        "counts", "drawn", lambda total, left_count: total - left_count
    )
    children = array(
        struct(col("left").alias("parts"), col("drawn").alias("counts")),
        struct(col("right").alias("parts"), right_counts.alias("counts")),
    )
    return sampled.select(inline_outer(children))


def _broadcast_if_small(df: DataFrame, num_values: int) -> DataFrame:
    return broadcast(df) if num_values <= _MAX_BROADCAST_COUNTS else df
