"""A distributed suffix array over many sequences of symbols, with its LCP array.

A suffix's rank is the number of suffixes that are smaller in their first ``depth`` symbols. Sorting
by the ranks at ``position`` and ``position + depth`` doubles that depth (Manber and Myers, 1993).
Suffixes whose rank is final are not sorted again (Dementiev et al., 2008). All sorts are range
partitioned with position as the last sort key, avoiding skew even if a third of the suffixes tie.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    from_json,
    get,
    inline,
    lead,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zip_with,
)

from tripstar.operators.numbering import sort_in_ranges
from tripstar.scratch import materialize

_STATE_COLUMNS = ["key", "position", "start", "end", "rank", "agreed"]


def build_suffix_array(sequences: DataFrame, symbol_cols: Sequence[str]) -> DataFrame:
    """Return each suffix's ``index`` in sorted order and its ``lcp`` with the preceding suffix.

    A symbol that occurs only once cannot be part of a match. It terminates the suffixes before it,
    and its own suffix may be omitted, which leaves a gap in the indexes.

    :param sequences: one row per symbol, with its sequence's ``key`` and a contiguous ``position``.
    :param symbol_cols: the long-typed columns that together identify a symbol.
    """
    ranked = _refine_ranks(
        sequences.withColumn("rank", lit(0).cast("long")), symbol_cols
    )
    repeated_symbols = materialize(_add_segment_bounds(ranked.filter(~col("alone"))))

    resolved_dfs = []
    current = repeated_symbols
    depth = 1
    segment_window = Window.partitionBy("key", "start").orderBy("position")
    while True:
        is_unresolved = ~col("alone") & (col("end") - col("position") >= depth)
        flagged = current.select(*_STATE_COLUMNS, "tie", is_unresolved.alias("open"))
        resolved_dfs.append(flagged.filter(~col("open")))
        resolved = reduce(DataFrame.union, resolved_dfs)
        unresolved = flagged.filter("open")
        if unresolved.isEmpty():
            break
        segments = resolved.filter(col("end") - col("start") > depth).union(unresolved)
        rank_pairs = segments.withColumn(
            "next", lead("rank", depth, -1).over(segment_window)
        )
        current = _refine_ranks(
            rank_pairs.filter("open").select(*_STATE_COLUMNS, "next"), ["next"]
        )
        split_depth = when(col("moved"), depth).otherwise(col("agreed"))
        current = current.withColumn("agreed", split_depth)
        depth = 2 * depth

    suffixes = materialize(
        resolved.withColumn("index", col("rank") + col("tie")).drop("open")
    )
    return _add_lcp(suffixes, repeated_symbols)


def _add_segment_bounds(df: DataFrame) -> DataFrame:
    """Add the ``start`` and exclusive ``end`` of each row's run of consecutive positions."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("position"))
    window = Window.partitionBy("key", "gaps")
    bounds = {
        "start": F.min("position").over(window),
        "end": F.max("position").over(window) + 1,
    }
    with_bounds = df.withColumn("gaps", col("position") - row_number).withColumns(
        bounds
    )
    return with_bounds.withColumn("agreed", lit(0)).select(
        *_STATE_COLUMNS, "tie", "alone"
    )


def _refine_ranks(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Increase each ``rank`` by the number of rows with the same rank and smaller ``sort_cols``.

    Adds ``moved`` (whether the rank changed), ``tie`` (the row's offset among the rows still tied
    with it) and ``alone`` (whether its rank is known to be unique).
    """
    sorted_df = sort_in_ranges(df, ["rank", *sort_cols, "key", "position"])
    sorted_df = sorted_df.withColumn("part", spark_partition_id())
    groupings = {"old_tie": ["rank"], "tie": ["rank", *sort_cols]}
    tie_fields = "old_tie long, tie long, place long, alone boolean, edge boolean"
    count_ties = partial(_count_ties, groupings=groupings)
    with_ties = materialize(
        sorted_df.mapInArrow(count_ties, f"{sorted_df.schema.toDDL()}, {tie_fields}")
    )

    boundary_rows = sorted(
        with_ties.filter("edge").collect(), key=lambda row: (row.part, row.place)
    )
    ties = {
        name: _count_ties_across_partitions(boundary_rows, name, cols)
        for name, cols in groupings.items()
    }
    num_smaller = col("old_tie") - col("tie")
    rank_updates = {"rank": col("rank") + num_smaller, "moved": num_smaller > 0}
    return with_ties.withColumns(ties).withColumns(rank_updates)


def _count_ties(
    batches: Iterator[pa.RecordBatch], groupings: dict[str, list[str]]
) -> Iterator[pa.RecordBatch]:
    """Count each row's preceding ties in a sorted partition, and flag the first and last rows."""
    offset, last_row = 0, {}
    for batch, next_batch in pairwise(chain(filter(len, batches), [None])):
        indices = np.arange(offset, offset + len(batch))
        for name, columns in groupings.items():
            values = np.array([batch[column] for column in columns])
            continues_run = values[:, 0].tolist() == [
                last_row.get(column) for column in columns
            ]
            first_start = offset - 1 - last_row[name] if continues_run else offset
            run_starts = np.append(
                first_start, indices[1:] * (values[:, 1:] != values[:, :-1]).any(axis=0)
            )
            batch = batch.append_column(
                name, pa.array(indices - np.maximum.accumulate(run_starts))
            )
        is_run_start = batch["tie"].to_numpy() == 0
        is_unique = is_run_start & np.append(is_run_start[1:], False) & (indices > 0)
        is_boundary = (indices == 0) | ((indices == indices[-1]) & (next_batch is None))
        offset, last_row = offset + len(batch), batch[-1:].to_pylist()[0]
        names = [*batch.schema.names, "place", "alone", "edge"]
        yield pa.record_batch([*batch.columns, indices, is_unique, is_boundary], names)


def _count_ties_across_partitions(
    boundary_rows: list[Row], tie_col: str, columns: list[str]
) -> Column:
    """Return the ``tie_col`` count adjusted to include tied rows in earlier partitions."""
    offsets = [0] * (boundary_rows[-1].part + 1 if boundary_rows else 0)
    for prev_row, row in pairwise(boundary_rows):
        if prev_row.part != row.part and all(
            prev_row[name] == row[name] for name in columns
        ):
            prev_offset = (
                offsets[prev_row.part] if prev_row[tie_col] == prev_row.place else 0
            )
            offsets[row.part] = prev_offset + prev_row[tie_col] + 1
    offset = get(from_json(lit(json.dumps(offsets)), "array<long>"), col("part"))
    return col(tie_col) + when(col(tie_col) == col("place"), offset).otherwise(0)


def _add_lcp(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the longest common prefix (LCP) length of each suffix and its predecessor.

    Adjacent suffixes whose ranks split at depth ``agreed`` have ``agreed <= lcp < 2 * agreed``.
    Where this does not determine the LCP, symbols are compared, but only at the start of each
    common run; these LCP values sum to O(n log n) (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    position = col("position")
    output_cols = ["index", "key", "position"]
    is_lcp_known = (col("tie") > 0) | (col("agreed") < 2)
    known_lcp = when(col("tie") > 0, col("end") - position).otherwise(col("agreed"))

    location = struct("key", "start", "position").alias("other")
    predecessors = suffixes.select((col("index") + 1).alias("index"), location)
    sequence_window = Window.partitionBy("key").orderBy("position")
    diagonal = struct(
        "key",
        (position - F.row_number().over(sequence_window)).alias("gaps"),
        col("other.key").alias("other_key"),
        (col("other.position") - position).alias("shift"),
    )
    unresolved = (
        suffixes.filter(~is_lcp_known)
        .join(predecessors, "index")
        .withColumn("diagonal", diagonal)
    )
    common_runs = unresolved.groupBy("key", "diagonal").agg(
        F.min(struct("position", "start", "agreed", "other")).alias("head"),
        collect_list(struct("index", "position")).alias("members"),
    )

    ordered_ranks = sort_array(collect_list(struct("position", "rank")))["rank"]
    segments = (
        symbols.groupBy("key", "start")
        .agg(ordered_ranks)
        .toDF("in_key", "from", "symbols")
    )
    for side, key_col, struct_col in (
        ("theirs", "head.other.key", "head.other"),
        ("ours", "key", "head"),
    ):
        join_condition = (col(key_col) == col("in_key")) & (
            col(f"{struct_col}.start") == col("from")
        )
        slice_start = col(f"{struct_col}.position") - col("from") + 1
        prefix = F.slice("symbols", slice_start, 2 * col("head.agreed"))
        common_runs = common_runs.join(segments, join_condition).withColumn(
            side, prefix
        )
        common_runs = common_runs.drop(*segments.columns)

    matches = zip_with("ours", "theirs", lambda left, right: left.eqNullSafe(right))
    run_end = col("head.position") + array_position(matches, False).cast("int") - 1
    with_run_end = common_runs.select("key", run_end.alias("run_end"), "members")
    with_run_end = with_run_end.select("key", "run_end", inline("members"))
    return (
        suffixes.filter(is_lcp_known)
        .select(*output_cols, known_lcp.alias("lcp"))
        .union(with_run_end.select(*output_cols, col("run_end") - position))
    )
