"""Mix sources to target weights using Poisson sampling.

A source's repetition rate is its target size divided by its current size. Each document's copy
count is drawn from a Poisson distribution with that mean, which handles both downsampling large
sources and upsampling small ones. Sampling is hash-based, so reruns and task retries produce the
same rows.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    when,
    xxhash64,
)

from tripstar.llm.distributions import poisson_quantile
from tripstar.llm.rows import pack_with_row_key, text_bytes, uniform, unpack_columns
from tripstar.operators.lookup import lookup
from tripstar.scratch import materialize

# Documents from sources with a higher rate are replicated in chunks of at most this many copies.
_COPIES_PER_CHUNK = 64


def compute_repetition_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 2.0,
    scale: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, target ``share`` and repetition ``rate`` of each ``source``.

    A document's size is its UTF-8 byte length plus one. Null is treated as a source of its own.

    :param weights: relative target sizes. Unlisted sources get zero weight, and the weight of a
        source with no documents is redistributed to the others.
    :param temperature: without ``weights``, targets are proportional to ``size ** (1 / temperature)``.
    :param scale: the expected size of the mixture, as a multiple of the corpus size.
    """
    if not all(0 <= value < math.inf for value in (scale, *(weights or {}).values())):
        raise ValueError("Weights and scale must be finite and not negative.")
    if temperature <= 0:
        raise ValueError("The temperature must be positive.")
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        weight = coalesce(*cases, lit(0.0))
    size = F.sum(length(text_bytes("text")) + 1).alias("size")
    sources = materialize(docs.groupBy("source").agg(size).withColumn("weight", weight))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * scale * (total_size or 0) / col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, *, seed: int = 0) -> DataFrame:
    """Resample each document at its source's ``rate`` and shuffle the result.

    Adds ``copy``, a zero-based index per document, and ``shuffle_key``. Rows are hash-partitioned by
    that key and sorted within partitions; order by it to get the same sequence on any cluster.
    Duplicate rows are sampled independently, and sources without a rate are dropped.
    """
    rows = pack_with_row_key(docs).withColumn("source", col("row.source"))
    is_high_rate = col("rate") > _COPIES_PER_CHUNK
    copies = _explode_copies(
        _sample_copy_counts(rows, rates.filter(~is_high_rate), seed),
        lit(0),
        col("copies"),
    )
    if not rates.filter(is_high_rate).isEmpty():
        # Avoid skew: a tiny source with a large share would otherwise be exploded in a single task.
        chunk_starts = explode(
            sequence(lit(0), col("copies") - 1, lit(_COPIES_PER_CHUNK))
        )
        chunks = _sample_copy_counts(rows, rates.filter(is_high_rate), seed).withColumn(
            "first", chunk_starts
        )
        n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        repartitioned = chunks.repartition(n_partitions, "key", "first")
        chunk_end = least("copies", col("first") + _COPIES_PER_CHUNK)
        copies = copies.unionByName(
            _explode_copies(repartitioned, col("first"), chunk_end)
        )
    keyed = copies.withColumn("shuffle_key", xxhash64(lit(seed), "key", "copy"))
    shuffled = keyed.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
    return unpack_columns(shuffled, copy=col("copy"), shuffle_key=col("shuffle_key"))


def _sample_copy_counts(rows: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Sample a ``copies`` count for each row and drop the rows where it is zero."""
    rates = rates.select("source", "rate")
    with_rates = lookup(rows, rates, "source", "inner", spread_by="key", null_safe=True)
    n_copies = poisson_quantile(col("rate"), uniform(lit(seed), "key"))
    return with_rates.select("row", "key", n_copies.alias("copies")).filter(
        col("copies") > 0
    )


def _explode_copies(rows: DataFrame, start: Column, end: Column) -> DataFrame:
    return rows.select("row", "key", explode(sequence(start, end - 1)).alias("copy"))
