"""A skew-tolerant equi-join for data in which a few keys account for most of the rows.

A single hub is the origin of a large share of all trips, and the location dimension grows with
the trips, so neither a plain shuffle join nor an unconditional broadcast join scales.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

SALT = "_salt"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 20

# Any key outside the top thousand has under 0.1% of the rows.
_MAX_HOT_KEYS = 1000

# A hot key's lookup rows are replicated to every salt bucket, which is wasteful for tiny buckets.
_MAX_SALT_BUCKETS = 16_384
_MIN_ROWS_PER_SLICE = 10

# Prefiltering prunes most of a table only if it is at least this many times larger than the batch.
_PREFILTER_SIZE_RATIO = 8


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(rows) <= threshold


@dataclass(frozen=True)
class HotKeys:
    """Hashes of a table's most frequent keys, and the number of salt buckets (``slices``) per key.

    Sampling only determines which keys are salted, so it affects performance but not correctness.
    """

    hashes: tuple[int, ...]
    slices: int

    @classmethod
    def find(cls, rows: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Estimate the hot keys in one pass over the key columns."""
        sampled = rows.select(*keys).sample(_SAMPLE_FRACTION, seed=0)
        estimated_count = F.count("*") / _SAMPLE_FRACTION
        return cls._commonest(sampled.groupBy(xxhash64(*keys)).agg(estimated_count))

    @classmethod
    def from_counts(
        cls, key_counts: DataFrame, keys: Sequence[str], count: str
    ) -> "HotKeys":
        """Find the hot keys from precomputed row counts per key."""
        return cls._commonest(key_counts.select(xxhash64(*keys), count))

    @classmethod
    def _commonest(cls, hash_counts: DataFrame) -> "HotKeys":
        num_buckets = min(4 * _shuffle_partitions(hash_counts), _MAX_SALT_BUCKETS)
        min_count = round(
            max(_MIN_SAMPLED_ROWS / _SAMPLE_FRACTION, num_buckets * _MIN_ROWS_PER_SLICE)
        )
        hot = hash_counts.toDF("hash", "count").filter(col("count") >= min_count)
        top_keys = hot.orderBy(desc("count")).limit(_MAX_HOT_KEYS)
        return cls(tuple(row["hash"] for row in top_keys.collect()), num_buckets)

    def spread(
        self, rows: DataFrame, keys: Sequence[str], by: Sequence[str]
    ) -> DataFrame:
        """Add a salt column that distributes the rows of hot keys across the salt buckets.

        The salt is a hash rather than a random number, so task retries are deterministic.
        """
        salt = pmod(F.hash(*by), lit(self.slices))
        return rows.withColumn(SALT, when(self._holds(keys), salt).otherwise(0))

    def repeat(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate the lookup rows of hot keys to every salt bucket."""
        max_salt = when(self._holds(keys), self.slices - 1).otherwise(0)
        return lookup_df.withColumn(SALT, explode(sequence(lit(0), max_salt)))

    def _holds(self, keys: Sequence[str]) -> Column:
        return xxhash64(*keys).isin(list(self.hashes))


def prefilter_by_keys(
    lookup_df: DataFrame, rows: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Semi-join a large table to the keys of a small batch to avoid shuffling unmatched rows."""
    row_keys = rows.select(*keys)
    is_selective = _estimated_bytes(
        lookup_df
    ) > _PREFILTER_SIZE_RATIO * _estimated_bytes(row_keys)
    if is_broadcastable(lookup_df) or not (is_selective and is_broadcastable(row_keys)):
        return lookup_df
    return _join(
        lookup_df, broadcast(row_keys.distinct()), list(keys), "left_semi", null_safe
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: str | Sequence[str],
    null_safe: bool = False,
    keys_from: DataFrame | None = None,
    counted_in: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which has only a few rows per key.

    A small lookup table is broadcast. Otherwise both sides are shuffled, with the hot keys salted;
    for a small batch of rows, the lookup table is first filtered to the batch's keys.

    :param on: join key columns, with the same names and types on both sides.
    :param how: ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    :param spread_by: columns to hash for the salt. They should vary within a key, like a row id.
    :param null_safe: whether a null key matches a null key.
    :param keys_from: a table with the same keys as ``rows`` that is cheaper to read, such as
        ``rows`` before earlier lookups.
    :param counted_in: the row count column of a ``lookup_df`` aggregated from ``rows``. It avoids
        a scan of ``rows`` to find the hot keys, and is dropped from the result.
    :param hot: precomputed hot keys of ``rows``, if available.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup keeps or drops rows; it can't be a {how!r} join.")
    keys = _as_list(on)
    if rows.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"The key {keys} must have the same types on both sides to hash alike."
        )
    key_counts = lookup_df
    lookup_df = lookup_df.drop(counted_in) if counted_in else lookup_df
    if is_broadcastable(lookup_df):
        return _join(rows, broadcast(lookup_df), keys, how, null_safe)

    if counted_in:
        hot = HotKeys.from_counts(key_counts, keys, counted_in)
    else:
        key_source = rows if keys_from is None else keys_from
        lookup_df = prefilter_by_keys(lookup_df, key_source, keys, null_safe)
        hot = hot or HotKeys.find(key_source, keys)
    if not hot.hashes:
        return _join(rows, lookup_df, keys, how, null_safe)
    salted_rows = hot.spread(rows, keys, _as_list(spread_by))
    return _join(
        salted_rows, hot.repeat(lookup_df, keys), [*keys, SALT], how, null_safe
    ).drop(SALT)


@contextmanager
def repeated_lookup(
    rows: DataFrame, on: str, *, spread_by: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield an inner :func:`lookup` of fixed rows against a table that changes per iteration.

    A large ``rows`` is salted, shuffled and sorted once, then cached until the context exits. Pass
    a materialized table so that cached partitions can be rebuilt after an executor is lost.
    """
    if is_broadcastable(rows):
        yield lambda lookup_df: lookup(
            rows, lookup_df, on, "inner", spread_by=spread_by
        )
        return
    hot, keys = HotKeys.find(rows, [on]), [on, SALT]
    salted = hot.spread(rows, [on], [spread_by]).repartition(
        _shuffle_partitions(rows), *keys
    )
    cached = salted.sortWithinPartitions(*keys).persist()
    try:
        yield lambda lookup_df: _join(
            cached, hot.repeat(lookup_df, [on]), keys, "inner"
        ).drop(SALT)
    finally:
        cached.unpersist()


def _estimated_bytes(rows: DataFrame) -> int:
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) if null_safe else col(key) == col(alias)
        for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _as_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
