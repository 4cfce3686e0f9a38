"""Split texts into pieces by minimizer to co-locate equal substrings, then find the repeats.

Every window of ``length`` bytes has an anchor, or minimizer: its lowest-hashing n-gram, where n is a
quarter of the window length. The anchor depends only on the window's contents, so equal windows
have equal anchors. Consecutive windows usually share an anchor, and together form a piece.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tripstar.llm.arrays import (
    merge_spans,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
)
from tripstar.llm.suffix_sort import SuffixSorter, byte_ranges_equal
from tripstar.llm.texts import blocks, concat_text_bytes

# ``offset`` is the anchor's byte offset within the piece. ``echo`` is the number of bytes past the
# end of the piece that are covered by overlapping repeats of it.
PIECE_SCHEMA = "key long, start int, end int, anchor long, offset int, echo int"

# A repeated span if the anchor is null; otherwise a window still to be matched against other slices.
MATCH_SCHEMA = "key long, start int, end int, anchor long"

_STRIP = 1 << 16


class WindowHasher:
    """Polynomial rolling hash over fixed-length windows, for chunks of up to ``capacity`` bytes."""

    def __init__(self, length: int, capacity: int, seed: int = 0):
        base = int(np.random.default_rng(seed).integers(1 << 60)) * 8 + 5
        self._length = length
        self._powers = np.cumprod(np.full(capacity, base, np.uint64))
        self._inverses = (
            np.cumprod(np.full(capacity, pow(base, -1, 1 << 64), np.uint64)) * base
        )

    def __call__(self, chunk: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(chunk * self._powers[: len(chunk)], out=prefix_sums[1:])
        window_sums = prefix_sums[self._length :] - prefix_sums[: -self._length]
        return (window_sums * self._inverses[: len(window_sums)]).view(np.int64)


def locate_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the pieces of each ``text``, without their bytes.

    Every window is covered by a piece or by its overlapping repeats (``echo``).
    """
    ngram_length = max(1, length // 4)
    hasher = WindowHasher(ngram_length, _STRIP + length)
    for batch in batches:
        data, offsets = concat_text_bytes(batch["text"])
        pieces = []
        for chunk_start in range(0, len(data) - length + 1, _STRIP):
            chunk = data[chunk_start : chunk_start + _STRIP + length - 1]
            pieces.append(
                _extract_pieces(chunk, offsets - chunk_start, hasher(chunk), length)
            )
        if pieces:
            text_ids, starts, ends, anchors, anchor_offsets, repeat_extents = np.hstack(
                pieces
            )
            span_columns = _build_span_columns(
                batch["key"].take(text_ids), starts, ends, anchors
            )
            piece_columns = {
                "offset": anchor_offsets.astype(np.int32),
                "echo": repeat_extents.astype(np.int32),
            }
            yield pa.record_batch(span_columns | piece_columns)


def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each text's requested ``pieces`` into rows, adding the ``key`` and the ``bytes``."""
    for block in (batch[rows] for batch in batches for rows in blocks(batch["text"])):
        pieces, text_ids = (
            block["pieces"].flatten(),
            block["pieces"].value_parent_indices(),
        )
        texts = block["text"].to_pylist()
        bounds = (
            np.asarray(column).tolist()
            for column in (text_ids, *map(pieces.field, ("start", "end")))
        )
        piece_bytes = pa.array(
            [texts[i][start:end] for i, start, end in zip(*bounds)], pa.binary()
        )
        rows = pa.RecordBatch.from_struct_array(pieces)
        yield rows.append_column("key", block["key"].take(text_ids)).append_column(
            "bytes", piece_bytes
        )


def find_repeats(pieces: pa.Table, length: int, seed: int) -> pa.Table:
    """Find spans of at least ``length`` bytes shared by two pieces with the same anchor.

    If the input is only a slice of its anchor's pieces, its distinct windows are returned as well.
    """
    data, offsets = concat_text_bytes(pieces["bytes"].combine_chunks())
    anchors = pieces["anchor"].to_numpy()
    anchor_offsets = pieces["offset"].to_numpy().astype(np.int64)
    anchor_col = anchor_offsets.max()
    start_cols = anchor_col - anchor_offsets
    end_cols = start_cols + np.diff(offsets)
    columns = np.arange(end_cols.max() + 1, dtype=np.int32)
    matrix = np.zeros((len(anchors), len(columns)), np.uint8)
    start_mask = columns >= start_cols.astype(np.int32)[:, None]
    matrix[start_mask & (columns < end_cols.astype(np.int32)[:, None])] = data
    sorter = SuffixSorter(matrix, end_cols)

    # Deduplicate whole pieces first, so the substring search only processes one copy of each.
    rows = np.lexsort((start_cols, anchors))
    piece_groups = (
        lengths_to_segment_ids(find_runs(anchors[rows])[1]) * len(columns)
        + start_cols[rows]
    )
    rows, lcp = sorter.sort(rows, start_cols[rows], piece_groups)
    spans = [_find_long_matches(rows * len(columns) + start_cols[rows], lcp, length)]
    distinct_rows = rows[lcp < (end_cols - start_cols)[rows]]

    rows, left_extents, groups = _find_match_starts(
        matrix[:, :anchor_col], anchor_offsets, anchors, distinct_rows
    )
    has_min_length = end_cols[rows] - anchor_col + left_extents >= length
    rows, lcp = sorter.sort(
        rows[has_min_length],
        anchor_col - left_extents[has_min_length],
        groups[has_min_length],
    )
    spans.append(
        _find_long_matches(
            rows * len(columns) + anchor_col - left_extents[has_min_length], lcp, length
        )
    )

    starts, ends = merge_spans(*np.hstack(spans))
    rows = starts // len(columns)
    match_offsets = starts % len(columns) - start_cols[rows]
    matches = [
        _build_match_table(
            pieces, rows, match_offsets, ends - starts, pa.nulls(len(rows), pa.int64())
        )
    ]
    if pieces["sliced"][0].as_py():
        distinct_pieces = pieces.take(distinct_rows)
        rows, match_offsets, hashes = _deduplicate_windows(
            distinct_pieces["bytes"].combine_chunks(), length, seed
        )
        matches.append(
            _build_match_table(distinct_pieces, rows, match_offsets, length, hashes)
        )
    return pa.concat_tables(matches)


def _extract_pieces(
    chunk: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, length: int
) -> np.ndarray:
    """Return a six-row array: each piece's text index, start, end, anchor, offset and ``echo``."""
    n_windows = len(chunk) - length + 1
    anchor_pos = _sliding_window_argmin(hashes, len(hashes) - n_windows + 1)
    for boundary in np.unique(offsets[(offsets > 0) & (offsets < len(chunk))]).tolist():
        anchor_pos[max(0, boundary - length + 1) : boundary] = -1
    starts, counts = find_runs(anchor_pos)
    starts, sizes = (
        starts[anchor_pos[starts] >= 0],
        counts[anchor_pos[starts] >= 0] + length - 1,
    )
    text_ids = np.searchsorted(offsets, starts, "right") - 1
    signatures = np.stack(
        (text_ids, sizes, hashes[anchor_pos[starts]], anchor_pos[starts] - starts)
    )

    # Periodic text produces the same piece once per period. Collapse the repeats into the first.
    candidates = np.flatnonzero((signatures[:, 1:] == signatures[:, :-1]).all(axis=0))
    is_new = np.ones(len(starts), bool)
    is_new[candidates + 1] = ~byte_ranges_equal(
        chunk.tobytes(), starts[candidates], starts[candidates + 1], sizes[candidates]
    )
    run_starts, run_lengths = find_runs(np.cumsum(is_new))
    repeat_extents = starts[run_starts + run_lengths - 1] - starts[run_starts]
    text_ids, sizes, anchors, anchor_offsets = signatures[:, run_starts]
    starts = starts[run_starts] - offsets[text_ids]
    return np.stack(
        (text_ids, starts, starts + sizes, anchors, anchor_offsets, repeat_extents)
    )


def _sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes; ties go to the first."""
    position_mask = (1 << (_STRIP + width).bit_length()) - 1
    minima = hashes & ~position_mask | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & position_mask


def _find_match_starts(
    before: np.ndarray,
    anchor_offsets: np.ndarray,
    anchors: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Find candidate match starts: groups of rows and how many bytes they share before the anchor.

    The groups are the LCP intervals obtained by sorting the reversed bytes before each anchor.
    """
    group_sizes = find_runs(anchors[rows])[1]
    rows = rows[np.repeat(group_sizes > 1, group_sizes)]
    reversed_prefixes = np.pad(before[rows, ::-1], ((0, 0), (0, 1)))
    indices = np.arange(len(rows))
    order, lcp = SuffixSorter(reversed_prefixes, anchor_offsets[rows]).sort(
        indices, 0 * indices, anchors[rows]
    )

    match_starts = [np.empty((3, 0), np.int64)]
    for left_extent in np.unique(lcp[lcp >= 0]):
        interval_ids = np.cumsum(lcp < left_extent)
        is_branching = np.zeros(interval_ids[-1] + 1, bool)
        is_branching[interval_ids[lcp == left_extent]] = True
        members = np.flatnonzero(is_branching[interval_ids])
        groups = left_extent * len(rows) + interval_ids[members]
        match_starts.append(
            np.stack((rows[order[members]], np.full(len(members), left_extent), groups))
        )
    return np.hstack(match_starts)


def _find_long_matches(starts: np.ndarray, lcp: np.ndarray, length: int) -> np.ndarray:
    """Return the span of each sorted suffix's longest match with a neighbour, if at least ``length``."""
    max_lcp = np.maximum(lcp, np.roll(lcp, -1))
    return np.stack((starts, starts + max_lcp))[:, max_lcp >= length]


def _deduplicate_windows(
    pieces: pa.Array, length: int, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, offset and hash of one occurrence of each distinct window."""
    data, offsets = concat_text_bytes(pieces)
    hasher = WindowHasher(length, _STRIP + length, seed)
    chunk_starts = range(0, len(data) - length + 1, _STRIP)
    hashes = np.concatenate(
        [hasher(data[start : start + _STRIP + length - 1]) for start in chunk_starts]
    )
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)
    starts = starts[np.argsort(hashes[starts])]
    hashes = hashes[starts]
    raw_bytes = data.tobytes()
    is_new = np.ones(len(starts), bool)
    candidates = np.flatnonzero(hashes[1:] == hashes[:-1])
    for batch in np.split(candidates, range(_STRIP, len(candidates), _STRIP)):
        sizes = np.full(len(batch), length)
        is_new[batch + 1] = ~byte_ranges_equal(
            raw_bytes, starts[batch], starts[batch + 1], sizes
        )
    rows = np.searchsorted(offsets, starts[is_new], "right") - 1
    return rows, starts[is_new] - offsets[rows], hashes[is_new]


def _build_match_table(
    pieces: pa.Table,
    rows: np.ndarray,
    match_offsets: np.ndarray,
    sizes: np.ndarray | int,
    anchors: np.ndarray | pa.Array,
) -> pa.Table:
    starts = pieces["start"].to_numpy()[rows] + match_offsets
    return pa.table(
        _build_span_columns(pieces["key"].take(rows), starts, starts + sizes, anchors)
    )


def _build_span_columns(
    keys: pa.Array, starts: np.ndarray, ends: np.ndarray, anchors: np.ndarray | pa.Array
) -> dict:
    bounds = {"start": starts.astype(np.int32), "end": ends.astype(np.int32)}
    return {"key": keys, **bounds, "anchor": anchors}
