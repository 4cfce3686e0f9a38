"""Hamming distance similarity join of 64-bit fingerprints by anchor points (Afrati et al., 2012).

Anchors are the codewords of a covering code over the low bits: one or two blocks of the Golay
code, in which every 23-bit value is within distance 3 of exactly one codeword. That anchor is the
fingerprint's home anchor. Each fingerprint is also replicated to every anchor within the covering
radius plus the threshold, which by the triangle inequality includes the home anchor of each of its
neighbours. Fingerprints are only compared within an anchor.

In column names, a "resident" is a fingerprint at its home anchor, and a "visitor" is a replica
that the residents are compared against.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tripstar.llm.arrays import lengths_to_offsets, concat_ranges
from tripstar.operators.lookup import lookup
from tripstar.scratch import materialize

# The binary Golay code: its length, dimension, covering radius and generator polynomial.
_CODE_BITS = 23
_MESSAGE_BITS = 12
_RADIUS = 3
_GENERATOR = 0b110001110101

# Skewed anchors with more residents or visitors than this are salted into buckets about this size.
_CELL_MEMBERS = 1 << 17

# One block has 4,096 anchors and makes 22 replicas at threshold 2; two have 16 million and make 61.
_MAX_SINGLE_BLOCK_FINGERPRINTS = 20_000_000

_COMPARISON_BATCH_SIZE = 1 << 20


def link_fingerprints(
    fingerprints_df: DataFrame, count: int, max_distance: int
) -> DataFrame:
    """Return (``source``, ``target``) edges that connect similar fingerprints.

    The edges have the same connected components as the graph of all pairs within ``max_distance``.

    :param fingerprints_df: DataFrame with distinct values in the ``fingerprint`` column.
    :param count: approximate row count; it sizes the code and does not affect the components.
    """
    code_blocks = 1 if count <= _MAX_SINGLE_BLOCK_FINGERPRINTS else 2
    replicas_df = fingerprints_df.select("fingerprint").mapInArrow(
        partial(
            _replicate_to_anchors, code_blocks=code_blocks, max_distance=max_distance
        ),
        "anchor long, fingerprint long, resident boolean",
    )
    is_resident = col("resident")
    fingerprint = col("fingerprint")
    bucket_counts_df = replicas_df.groupBy("anchor").agg(
        ceil(count_if(is_resident) / _CELL_MEMBERS).alias("rows"),
        ceil(count_if(~is_resident) / _CELL_MEMBERS).alias("columns"),
    )
    skewed_anchors_df = materialize(bucket_counts_df.filter(col("columns") > 1))

    def salt_or_replicate(is_salted_side: Column, bucket_count_col: str) -> Column:
        num_buckets = greatest(bucket_count_col, lit(1))
        salt = array(pmod(xxhash64(fingerprint), num_buckets))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), num_buckets - 1))
        )

    salted_df = lookup(
        replicas_df, skewed_anchors_df, "anchor", spread_by="fingerprint"
    )
    salted_df = salted_df.withColumn("row", salt_or_replicate(is_resident, "rows"))
    salted_df = salted_df.withColumn(
        "column", salt_or_replicate(~is_resident, "columns")
    )
    cells_df = salted_df.groupBy("anchor", "row", "column").agg(
        collect_list(when(is_resident, fingerprint)).alias("residents"),
        collect_list(when(~is_resident, fingerprint)).alias("visitors"),
    )
    compare = partial(_compare_cells, max_distance=max_distance)
    return cells_df.filter(size("residents") > 0).mapInArrow(
        compare, "source long, target long"
    )


def golay_codewords() -> np.ndarray:
    """Return all 4,096 codewords of the binary Golay code."""
    codewords = np.zeros(1, np.uint32)
    for shift in range(_MESSAGE_BITS):
        codewords = np.concatenate((codewords, codewords ^ (_GENERATOR << shift)))
    return codewords


def find_nearby_anchors(
    fingerprints: np.ndarray, code_blocks: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find anchors within the covering radius plus ``max_distance``, both per block and overall.

    Returns each anchor, the index of its fingerprint, and whether it is the home anchor.
    """
    codewords, input_indices = golay_codewords(), np.arange(len(fingerprints))
    anchors, distances = np.zeros((2, len(input_indices)), np.int64)
    is_home = np.ones(len(input_indices), bool)
    for block in range(code_blocks):
        bits = (fingerprints >> (block * _CODE_BITS)) & ((1 << _CODE_BITS) - 1)
        block_distances = np.bitwise_count(bits.astype(np.uint32)[:, None] ^ codewords)
        rows, nearby_ids = np.divmod(
            np.flatnonzero(block_distances <= _RADIUS + max_distance), len(codewords)
        )
        nearby_counts = np.bincount(rows)
        codeword_ids = nearby_ids[
            concat_ranges(
                lengths_to_offsets(nearby_counts)[input_indices],
                nearby_counts[input_indices],
            )
        ]
        input_indices, anchors, distances, is_home = [
            np.repeat(values, nearby_counts[input_indices])
            for values in (input_indices, anchors, distances, is_home)
        ]
        anchors = anchors << _MESSAGE_BITS | codeword_ids
        distances += block_distances[input_indices, codeword_ids]
        is_home &= block_distances[input_indices, codeword_ids] <= _RADIUS
    in_range = distances <= code_blocks * _RADIUS + max_distance
    return anchors[in_range], input_indices[in_range], is_home[in_range]


def _replicate_to_anchors(
    batches: Iterator[pa.RecordBatch], code_blocks: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    chunk_size = _COMPARISON_BATCH_SIZE >> _MESSAGE_BITS
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            fingerprints = batch["fingerprint"][start : start + chunk_size].to_numpy()
            anchors, input_indices, is_home = find_nearby_anchors(
                fingerprints, code_blocks, max_distance
            )
            replica_indices = np.append(
                np.flatnonzero(is_home), np.arange(len(anchors))
            )
            is_resident = np.arange(len(replica_indices)) < len(fingerprints)
            columns = [
                anchors[replica_indices],
                fingerprints[input_indices[replica_indices]],
                is_resident,
            ]
            yield pa.record_batch(columns, ["anchor", "fingerprint", "resident"])


def _compare_cells(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest per cell, so a dense cluster emits at most one edge per member."""
    for batch in batches:
        edges = []
        for residents, visitors in zip(batch["residents"], batch["visitors"]):
            fingerprints = np.union1d(residents.values, visitors.values)
            roots = np.arange(len(fingerprints))
            resident_indices = np.searchsorted(fingerprints, residents.values)
            for left, right in _find_neighbour_pairs(
                fingerprints, resident_indices, max_distance
            ):
                roots = _union_sets(roots, left, right)
            edges.append(
                np.stack((fingerprints, fingerprints[roots]))[
                    :, fingerprints != fingerprints[roots]
                ]
            )
        yield pa.record_batch(list(np.hstack(edges)), ["source", "target"])


def _find_neighbour_pairs(
    fingerprints: np.ndarray, query_indices: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, neighbour indices) into the sorted ``fingerprints`` array.

    If there are more fingerprints than possible neighbours, enumerate and look up the neighbours
    instead of comparing all pairs. This bounds the work per query, regardless of how many
    near-duplicates share an anchor.
    """
    hamming_ball_size = sum(math.comb(64, bits) for bits in range(max_distance + 1))
    flip_masks = (
        _generate_flip_masks(max_distance)
        if hamming_ball_size < len(fingerprints)
        else None
    )
    chunk_size = max(
        1, _COMPARISON_BATCH_SIZE // min(hamming_ball_size, len(fingerprints))
    )
    for chunk in np.split(
        query_indices, range(chunk_size, len(query_indices), chunk_size)
    ):
        if flip_masks is None:
            differences = (fingerprints[chunk, None] ^ fingerprints).view(np.uint64)
            rows, neighbour_indices = np.nonzero(
                np.bitwise_count(differences) <= max_distance
            )
        else:
            candidates = fingerprints[chunk, None] ^ flip_masks
            positions = np.searchsorted(fingerprints, candidates) % len(fingerprints)
            rows, columns = np.nonzero(fingerprints[positions] == candidates)
            neighbour_indices = positions[rows, columns]
        yield chunk[rows], neighbour_indices


def _generate_flip_masks(max_bits: int) -> np.ndarray:
    """Return all 64-bit masks with at most ``max_bits`` bits set."""
    masks = np.zeros(1, np.int64)
    single_bit_masks = np.append(0, np.int64(1) << np.arange(64))
    for _ in range(max_bits):
        masks = np.unique(masks[:, None] | single_bit_masks)
    return masks


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every element points to its set's minimum."""
    while (roots[left] != roots[right]).any():
        pair_roots = np.stack((roots[left], roots[right]))
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
