"""Deduplicate repeated runs of lines, keeping the first occurrence.

Each line is hashed to an id, and a suffix array is built over the documents' id sequences. Each
LCP interval represents one repeated run and all of its start positions. The earliest occurrence is
the original, and the rest are duplicates.
"""

from functools import reduce
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    posexplode,
    split,
    xxhash64,
)

from tripstar.llm.prefix_doubling import build_suffix_array
from tripstar.llm.rows import (
    pack_with_row_key,
    sanitize_text,
    unpack_columns,
    join_results_by_key,
    working_tables,
)
from tripstar.scratch import materialize, materialize_and_measure

# Each task scans one block of the suffix array, or merges the open intervals of several blocks.
_BLOCK_SUFFIXES = 1 << 15
_BLOCKS_PER_MERGE = 1 << 10

_ENTRY_FIELDS = {
    "index": pa.int64(),
    "lcp": pa.int32(),
    "key": pa.int64(),
    "position": pa.int32(),
}


def remove_repeated_lines(
    docs: DataFrame, *, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove from ``text`` every sufficiently long run of lines that also starts earlier.

    Occurrences are ordered by ``doc_id`` (nulls last), then by line number; among duplicate rows,
    one counts as the first. Lines are split on line feeds and must match exactly. Runs are detected
    on the original input and never span documents, so the first occurrence of any line is kept.

    Adds ``n_lines``, ``n_removed`` and ``removed_runs``: the zero-based start ``line`` and the number
    of ``lines`` of each maximal run. A null or empty text has no lines and is left unchanged. A
    document whose lines are all removed is kept with an empty text.

    :param min_lines: the minimum number of lines for a run to be removed.
    :param min_chars: the minimum number of characters in the run, excluding line feeds. By default
        any repeated text is removed, however short; empty lines only separate paragraphs, so they
        are removed only as part of a run that contains text.
    """
    rows = pack_with_row_key(docs)
    with working_tables(docs.sparkSession) as persist_result:
        line_ids, count = materialize_and_measure(_hash_lines(rows), F.count("*"))
        duplicates = _find_duplicate_suffixes(
            build_suffix_array(line_ids, ["high", "low"]), count
        )
        candidates = duplicates.filter(col("lcp") >= min_lines)
        by_end = candidates.groupBy("key", (col("position") + col("lcp")).alias("end"))
        maximal_runs = by_end.agg(F.min("position").alias("start")).groupBy("key")
        runs = persist_result(
            maximal_runs.agg(collect_list(array("start", "end")).alias("runs"))
        )

    def remove_runs(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        run_type = pa.struct({"line": pa.int32(), "lines": pa.int32()})
        count_fields = dict.fromkeys(("n_lines", "n_removed"), pa.int32())
        result_type = pa.struct(
            {"text": pa.string(), **count_fields, "removed_runs": pa.list_(run_type)}
        )
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            [
                _remove_line_runs(text.as_py(), spans or [], min_chars)
                for text, spans in pairs
            ],
            result_type,
        )

    result_schema = "text string, n_lines int, n_removed int"
    result_schema += ", removed_runs array<struct<line: int, lines: int>>"
    cleaned = arrow_udf(remove_runs, result_schema)(sanitize_text("row.text"), "runs")
    return unpack_columns(
        join_results_by_key(rows, runs).withColumn("cleaned", cleaned),
        text=coalesce("cleaned.text", "row.text"),
        **{
            name: col("cleaned")[name]
            for name in ("n_lines", "n_removed", "removed_runs")
        },
    )


def _hash_lines(rows: DataFrame) -> DataFrame:
    """Hash each line to a 128-bit id, since 64-bit hashes would collide on a large corpus."""
    text = sanitize_text("row.text")
    lines = rows.select("key", posexplode(split(text, "\n")).alias("position", "line"))
    high, low = (xxhash64(lit(salt), "line") for salt in range(2))
    return lines.select("key", "position", high.alias("high"), low.alias("low"))


def _find_duplicate_suffixes(suffixes: DataFrame, count: int) -> DataFrame:
    """Find suffixes that share a prefix with an earlier one; ``lcp`` is the longest shared length.

    LCP intervals are merged block by block. A block leaves at most two open entries per run length,
    regardless of how often a line occurs, and these are merged in progressively larger blocks.
    """

    def merge_blocks(entries: DataFrame, block_size: int) -> DataFrame:
        by_block = entries.groupBy(floor(col("index") / block_size))
        schema = "index long, lcp int, key long, position int"
        return by_block.applyInArrow(
            lambda block: _merge_lcp_intervals(block, block_size >= count), schema
        )

    duplicates, block_size = [], _BLOCK_SUFFIXES
    while True:
        entries = materialize(merge_blocks(suffixes, block_size))
        duplicates.append(entries.filter(col("index").isNull()))
        if block_size >= count:
            return reduce(DataFrame.union, duplicates)
        suffixes, block_size = (
            entries.filter(col("index").isNotNull()),
            block_size * _BLOCKS_PER_MERGE,
        )


def _merge_lcp_intervals(block: pa.Table, is_last: bool) -> pa.Table:
    """Merge LCP intervals bottom-up, keeping the earliest occurrence in each.

    The other occurrences are duplicates, and are returned with a null index.
    """
    entries = list(
        zip(*block.select(list(_ENTRY_FIELDS)).sort_by("index").to_pydict().values())
    )
    stack, duplicates = [], []

    def close_intervals(next_lcp: int) -> None:
        while len(stack) > 1 and stack[-1][1] >= max(next_lcp, stack[-2][1]):
            (_, depth, *location), (index, lcp, *other_location) = (
                stack.pop(),
                stack.pop(),
            )
            stack.append((index, lcp, *min(location, other_location)))
            if depth:
                duplicates.append((None, depth, *max(location, other_location)))

    for entry in entries:
        close_intervals(entry[1])
        stack.append(entry)
    if is_last:
        close_intervals(0)
    return pa.table(list(zip(*stack, *duplicates)), schema=pa.schema(_ENTRY_FIELDS))


def _remove_line_runs(text: str, runs: list[list[int]], min_chars: int) -> tuple:
    """Return the cleaned text (None if unchanged), total and removed line counts, and removed runs."""
    lines = text.split("\n") if text else []
    keep_mask, removed_runs = [True] * len(lines), []
    for start, end in sorted(runs) if lines else []:
        if sum(map(len, lines[start:end])) >= min_chars:
            keep_mask[start:end] = [False] * (end - start)
            removed_runs.append((start, end - start))
    cleaned_text = "\n".join(compress(lines, keep_mask)) if removed_runs else None
    return cleaned_text, len(lines), keep_mask.count(False), removed_runs
