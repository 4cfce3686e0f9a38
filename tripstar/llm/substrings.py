"""Exact substring deduplication using suffix sorting.

1. Split each text into pieces around content-defined anchors, and shuffle only their hashes.
2. Fetch the bytes of pieces with a duplicate anchor and group them into small buckets (cells).
3. Within each cell, sort the suffixes at which a match can start. Adjacent suffixes with a long
   enough common prefix are duplicates.

A skewed anchor is salted into slices. Each slice finds its own duplicates and emits its distinct
windows, which go through the same steps again with their full content as the anchor.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tripstar.llm.arrays import (
    flatten_lists,
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
)
from tripstar.llm.pieces import (
    MATCH_SCHEMA,
    PIECE_SCHEMA,
    cut_pieces,
    find_repeats,
    locate_pieces,
)
from tripstar.llm.rows import (
    pack_with_row_key,
    text_bytes,
    unpack_columns,
    join_results_by_key,
    working_tables,
)
from tripstar.operators.lookup import lookup
from tripstar.scratch import materialize, materialize_and_measure

# Target number of pieces per cell or slice. An anchor with over an eighth of this gets its own cell.
_CELL_PIECES = 1 << 13

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(docs: DataFrame, *, min_bytes: int = 400) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never span documents. Matching uses the original input, and duplicate rows match each other.

    Adds ``n_bytes`` (the input length), ``removed_spans`` (maximal half-open byte ranges) and
    ``kept_bytes`` (the remaining bytes). ``text`` is replaced with the remaining bytes, dropping
    any partially removed character. A null text is treated as empty and stays null.
    """
    if min_bytes < 1:
        raise ValueError("A string has at least one byte.")
    rows = pack_with_row_key(docs)
    with working_tables(docs.sparkSession) as persist_result:
        repeated_spans = _find_repeated_spans(
            rows.select("key", text_bytes("row.text").alias("text")), min_bytes
        )
        spans_by_key = repeated_spans.groupBy("key").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
        merged_spans = persist_result(
            spans_by_key.withColumn(
                "spans", arrow_udf(_merge_span_lists, _SPANS_TYPE)("spans")
            )
        )

    original_bytes = text_bytes("row.text")
    spans = coalesce("spans", array())
    kept_bytes = arrow_udf(_remove_spans_from_bytes, "binary")(original_bytes, spans)
    deduplicated_text = arrow_udf(_remove_spans_from_text, "string")(
        original_bytes, spans
    )
    return unpack_columns(
        join_results_by_key(rows, merged_spans),
        text=when(col("spans").isNull(), col("row.text")).otherwise(deduplicated_text),
        n_bytes=F.length(original_bytes).cast("long"),
        removed_spans=spans,
        kept_bytes=kept_bytes,
    )


def _find_repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Return the possibly overlapping spans to remove, as ``key``, ``start`` and ``end``."""
    pieces = materialize(
        texts.mapInArrow(partial(locate_pieces, length=length), PIECE_SCHEMA)
    )
    self_repeating = pieces.filter(col("echo") > 0)
    spans = [
        self_repeating.select("key", "start", (col("end") + col("echo")).alias("end"))
    ]
    for iteration in count(1):
        duplicate_anchors = pieces.groupBy("anchor").count().filter(col("count") > 1)
        duplicate_anchors, total = materialize_and_measure(
            duplicate_anchors, F.sum("count")
        )
        if not total:
            break
        assignments = materialize(_assign_cells(pieces, duplicate_anchors, total))
        matches, num_unresolved = materialize_and_measure(
            _find_repeats_per_cell(
                join_results_by_key(texts, assignments, "inner"), length, iteration
            ),
            F.count("anchor"),
        )
        spans.append(matches.filter(col("anchor").isNull()).drop("anchor"))
        if not num_unresolved:
            break
        pieces = matches.filter(col("anchor").isNotNull()).withColumn("offset", lit(0))
    return reduce(DataFrame.union, spans)


def _assign_cells(
    pieces: DataFrame, duplicate_anchors: DataFrame, total: int
) -> DataFrame:
    """Assign a cell to each piece with a duplicate anchor, and collect the ``pieces`` per text."""
    pieces_with_counts = lookup(
        pieces, duplicate_anchors, "anchor", "inner", spread_by=["key", "start"]
    )
    num_slices = ceil(col("count") / _CELL_PIECES)
    dedicated_cell = xxhash64("anchor", _hash_bucket(num_slices, "key", "start"))
    shared_cell = _hash_bucket(lit(2 * total // _CELL_PIECES + 1), "anchor")
    cell = when(col("count") > _CELL_PIECES // 8, dedicated_cell).otherwise(shared_cell)
    piece = struct(
        cell.alias("cell"),
        (num_slices > 1).alias("sliced"),
        "anchor",
        "offset",
        "start",
        "end",
    )
    return pieces_with_counts.groupBy("key").agg(collect_list(piece).alias("pieces"))


def _find_repeats_per_cell(
    texts_with_pieces: DataFrame, length: int, seed: int
) -> DataFrame:
    piece_ddl = texts_with_pieces.schema["pieces"].dataType.elementType.toDDL()
    cells = texts_with_pieces.mapInArrow(
        cut_pieces, f"{piece_ddl}, key long, bytes binary"
    ).groupBy("cell")
    return cells.applyInArrow(
        lambda cell: find_repeats(cell, length, seed), MATCH_SCHEMA
    )


def _hash_bucket(choices: Column, *by: str) -> Column:
    return pmod(xxhash64(*by), choices)


def _merge_span_lists(lists: pa.Array) -> pa.Array:
    spans, sizes = flatten_lists(lists)
    row_offsets = lengths_to_segment_ids(sizes) << 32
    starts, ends = merge_spans(
        *(row_offsets + np.asarray(bounds) for bounds in spans.flatten())
    )
    merged = pa.StructArray.from_arrays(
        [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["start", "end"]
    )
    offsets = lengths_to_offsets(np.bincount(starts >> 32, minlength=len(sizes)))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), merged)


def _remove_spans_from_bytes(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        map(b"".join, map(_split_around_spans, texts, spans.to_pylist())), pa.binary()
    )


def _remove_spans_from_text(texts: pa.Array, spans: pa.Array) -> pa.Array:
    parts_per_text = map(_split_around_spans, texts, spans.to_pylist())
    decoded = [
        "".join(part.decode(errors="ignore") for part in parts)
        for parts in parts_per_text
    ]
    return pa.array(decoded, pa.string())


def _split_around_spans(text: pa.BinaryScalar, spans: list[dict]) -> list[bytes]:
    data = text.as_py()
    bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
    return [data[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
