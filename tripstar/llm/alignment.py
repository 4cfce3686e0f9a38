"""Seeding and local alignment of word sequences, represented as arrays of word ids.

A match scores 1, and a substitution, insertion or deletion costs 1. An alignment with score
``s`` therefore preserves at least ``s - 1`` of an item's bigrams, so seeding on bigrams produces
no false negatives.
"""

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripstar.llm.arrays import (
    merge_spans,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    iter_batch_slices,
)
from tripstar.llm.texts import lookup_word_ids, split_words

# Seed hits required before a passage is aligned. Each extra hit requires one more seed per item.
_SEED_HITS = 5

# Batch size for hits. Thousands of items may share a seed, so hits can far outnumber input words.
_HITS_AT_ONCE = 1 << 18

# Each alignment cell packs the score into the high bits and the start position into the low bits.
_SCORE_UNIT = 1 << 32


class Items(NamedTuple):
    """Test items encoded as concatenated word ids.

    ``needed`` holds the minimum score at which each item counts as copied.
    ``pairs`` holds the sorted codes of the items' distinct bigrams.
    """

    vocabulary: pa.Array
    words: np.ndarray
    offsets: np.ndarray
    needed: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(
        cls, words: pa.Array, lengths: np.ndarray, min_scores: np.ndarray
    ) -> "Items":
        """Encode items from their concatenated words and per-item word counts."""
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        bigrams = np.unique(_encode_bigrams(word_ids, lengths)[1])
        return cls(
            encoded.dictionary,
            word_ids,
            lengths_to_offsets(lengths),
            min_scores,
            bigrams,
        )

    def find_pairs(
        self, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and the index in ``pairs`` of each item bigram found in the texts."""
        positions, codes = _encode_bigrams(word_ids, lengths)
        bigram_ids = np.searchsorted(self.pairs, codes) % len(self.pairs)
        is_match = self.pairs[bigram_ids] == codes
        return positions[is_match], bigram_ids[is_match]


class Seeds(NamedTuple):
    """An inverted index from bigrams to seeds.

    For bigram ``p``, the slice ``offsets[p]:offsets[p + 1]`` selects the item ids in ``items``
    and the word positions in ``places``.
    """

    offsets: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def of_items(self, item_mask: np.ndarray) -> "Seeds":
        """Return the seeds of the items selected by ``item_mask``."""
        indices = np.flatnonzero(item_mask[self.items])
        return Seeds(
            np.searchsorted(indices, self.offsets),
            self.items[indices],
            self.places[indices],
        )


class Alignment(NamedTuple):
    """An alignment score and the half-open range of aligned words in the passage."""

    score: int
    start: int
    end: int


def select_rarest_seeds(items: Items, corpus_counts: np.ndarray) -> Seeds:
    """Select just enough of each item's rarest bigrams for any copy to have the required hits."""
    lengths = np.diff(items.offsets)
    positions, bigram_ids = items.find_pairs(items.words, lengths)
    item_ids = lengths_to_segment_ids(lengths)[positions]
    rarity_order = np.lexsort(
        ((corpus_counts + np.bincount(bigram_ids))[bigram_ids], item_ids)
    )
    seed_counts = lengths - items.needed + _required_seed_hits(items)
    selected = rarity_order[
        concat_ranges(lengths_to_offsets(lengths - 1)[:-1], seed_counts)
    ]
    selected = selected[np.argsort(bigram_ids[selected])]
    offsets = lengths_to_offsets(
        np.bincount(bigram_ids[selected], minlength=len(items.pairs))
    )
    return Seeds(offsets, item_ids[selected], positions[selected])


def align_texts(
    texts: pa.Array, items: Items, seeds: Seeds
) -> Iterator[tuple[int, int, Alignment]]:
    """Yield (text id, item id, best alignment) for each passage that meets the item's threshold."""
    words, lengths = split_words(texts)
    word_ids = lookup_word_ids(items.vocabulary, words)
    offsets = lengths_to_offsets(lengths)
    hit_batches = _find_seed_hits(*items.find_pairs(word_ids, lengths), items, seeds)
    passages = (
        _find_candidate_passages(*hits, lengths, items, seeds) for hits in hit_batches
    )
    for text_id, item_id, start, end in chain.from_iterable(passages):
        passage = word_ids[offsets[text_id] + start : offsets[text_id] + end]
        best = smith_waterman(
            items.words[items.offsets[item_id] : items.offsets[item_id + 1]], passage
        )
        if best.score >= items.needed[item_id]:
            yield text_id, item_id, Alignment(
                best.score, start + best.start, start + best.end
            )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment, vectorized by row and using O(len(passage)) memory."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * _SCORE_UNIT
    row, best = initial_row, initial_row
    for word in item:
        cells = np.maximum(initial_row, row - _SCORE_UNIT)
        np.maximum(
            cells[1:],
            row[:-1] + np.where(passage == word, _SCORE_UNIT, -_SCORE_UNIT),
            out=cells[1:],
        )
        row = np.maximum.accumulate(cells + gap_penalties) - gap_penalties
        best = np.maximum(best, row)
    end = int(np.argmax(best // _SCORE_UNIT))
    return Alignment(*divmod(int(best[end]), _SCORE_UNIT), end)


def _find_seed_hits(
    positions: np.ndarray, bigram_ids: np.ndarray, items: Items, seeds: Seeds
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (seed ids, text positions) of hits in size-limited batches, never splitting an item.

    Items with too few matching seeds across all texts have no candidate passage and are skipped.
    """
    bigram_order = np.argsort(bigram_ids)
    run_starts, run_lengths = find_runs(bigram_ids[bigram_order])
    distinct_bigrams = bigram_ids[bigram_order[run_starts]]
    seeds_per_bigram = (
        seeds.offsets[distinct_bigrams + 1] - seeds.offsets[distinct_bigrams]
    )
    seed_ids = concat_ranges(seeds.offsets[distinct_bigrams], seeds_per_bigram)
    item_order = np.argsort(seeds.items[seed_ids])
    seed_ids = seed_ids[item_order]
    run_ids = lengths_to_segment_ids(seeds_per_bigram)[item_order]

    starts, counts = find_runs(seeds.items[seed_ids])
    has_enough_seeds = (
        counts >= _required_seed_hits(items)[seeds.items[seed_ids[starts]]]
    )
    starts = starts[has_enough_seeds]
    counts = counts[has_enough_seeds]
    hit_offsets = lengths_to_offsets(run_lengths[run_ids])
    for batch in iter_batch_slices(
        hit_offsets[starts + counts] - hit_offsets[starts], _HITS_AT_ONCE, len(starts)
    ):
        selected = concat_ranges(starts[batch], counts[batch])
        hit_counts = run_lengths[run_ids[selected]]
        yield np.repeat(seed_ids[selected], hit_counts), positions[
            bigram_order[concat_ranges(run_starts[run_ids[selected]], hit_counts)]
        ]


def _find_candidate_passages(
    hits: np.ndarray,
    positions: np.ndarray,
    text_lengths: np.ndarray,
    items: Items,
    seeds: Seeds,
) -> list[list[int]]:
    """Return [text id, item id, start, end] for each span with enough seeds to contain a copy."""
    item_ids = seeds.items[hits]
    seed_positions = seeds.places[hits]
    text_ids = np.searchsorted(lengths_to_offsets(text_lengths), positions, "right") - 1

    item_lengths = items.offsets[item_ids + 1] - items.offsets[item_ids]
    max_edits = item_lengths - items.needed[item_ids]
    expected_starts = (
        positions
        - lengths_to_offsets(text_lengths)[text_ids]
        - (seed_positions - items.offsets[item_ids])
    )
    stride = text_lengths.max() + 1
    base_offsets = (item_ids * len(text_lengths) + text_ids) * stride
    window_starts = base_offsets + np.maximum(expected_starts - max_edits, 0)
    starts, ends = merge_spans(
        window_starts,
        base_offsets
        + np.minimum(
            expected_starts + item_lengths + max_edits, text_lengths[text_ids]
        ),
    )

    passage_ids = np.searchsorted(starts, window_starts, "right") - 1
    seed_counts = np.bincount(
        np.unique(passage_ids * len(items.words) + seed_positions) // len(items.words)
    )
    item_ids, text_ids = np.divmod(starts // stride, len(text_lengths))
    passages = np.column_stack((text_ids, item_ids, starts % stride, ends % stride))
    return passages[seed_counts >= _required_seed_hits(items)[item_ids]].tolist()


def _required_seed_hits(items: Items) -> np.ndarray:
    return np.minimum(_SEED_HITS, items.needed - 1)


def _encode_bigrams(
    word_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and code of each in-vocabulary bigram that lies within a single text."""
    text_ids = lengths_to_segment_ids(lengths)
    positions = np.flatnonzero(
        (word_ids[:-1] >= 0) & (word_ids[1:] >= 0) & (text_ids[:-1] == text_ids[1:])
    )
    return positions, word_ids[positions] << 32 | word_ids[positions + 1]
