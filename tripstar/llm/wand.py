"""Block-max WAND (Ding and Suel, 2011) over one shard, vectorised across a batch of queries.

All posting lists are split at the same document boundaries, so a block holds a few documents and
all of their postings. Queries scan the blocks together, each using its current k-th best score as
a threshold. For each query and block:

1. Skip the block if the block maxima of the query's terms sum to less than the threshold.
2. Otherwise accumulate the maxima, longest list first, up to the pivot. Lists before the pivot are
   non-essential: a document can't reach the threshold on them alone, so they are not scanned.
3. Generate candidates from the essential lists. Fully score a candidate, by probing the
   non-essential lists, only if its partial score plus their block maxima reaches the threshold.

Each step is an array operation over all queries rather than a loop over cursors. Scores are
integers, so sums and bounds are exact and identical documents score the same on any shard.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tripstar.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    find_runs,
    iter_batch_slices,
)
from tripstar.llm.texts import lookup_word_ids, split_words

SCORE_UNIT = 1 << 30

BLOCK_DOCS = 256
BLOCK_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, list_sizes array<int>, "
    "posting_docs binary, posting_counts binary"
)

# The pivot is where the cumulative maxima reach this fraction of the threshold. Any value up to 1
# gives exact results; a higher value scans fewer lists but leaves more candidates to fully score.
_PIVOT_SHARE = 0.35

_TERM_BATCH_SIZE = 1 << 14
_QUERY_BATCH_SIZE = 1 << 10

_HIT_DTYPE = np.dtype([("score", np.int64), ("unnamed", bool), ("doc_id", np.int64)])


class Bm25Params(NamedTuple):
    """BM25 term frequency saturation (``k1``) and document length normalisation (``b``)."""

    k1: float = 1.2
    b: float = 0.75


class QueryBatch(NamedTuple):
    """A batch of queries with corpus-wide statistics.

    ``terms`` holds the concatenated vocabulary indices of all queries, with the most frequent term
    first within each query.
    """

    sizes: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array
    idf: np.ndarray
    mean_length: float
    bm25: Bm25Params


class _PostingLists(NamedTuple):
    """A block's scored postings, with the posting range and maximum score of each query term."""

    starts: np.ndarray
    sizes: np.ndarray
    maxima: np.ndarray
    docs: np.ndarray
    scores: np.ndarray
    sort_keys: np.ndarray


def build_index_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one index row containing the posting lists of up to ``BLOCK_DOCS`` documents."""
    words, doc_lengths = split_words(texts)
    encoded = words.dictionary_encode()
    term_doc_keys = np.sort(
        encoded.indices.to_numpy().astype(np.int64) * BLOCK_DOCS
        + lengths_to_segment_ids(doc_lengths)
    )
    run_starts, term_freqs = find_runs(term_doc_keys)
    terms, docs = np.divmod(term_doc_keys[run_starts], BLOCK_DOCS)
    list_columns = {
        "doc_ids": doc_ids,
        "lengths": pa.array(doc_lengths),
        "terms": encoded.dictionary,
        "list_sizes": pa.array(np.bincount(terms), pa.int32()),
    }
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in list_columns.items()
        }
        | {"posting_docs": [docs.astype(np.uint8).tobytes()]}
        | {
            "posting_counts": [
                term_freqs.astype(
                    np.min_scalar_type(term_freqs.max(initial=0))
                ).tobytes()
            ]
        }
    )


def search_shard(
    blocks: Iterator[pa.RecordBatch], queries: QueryBatch, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shard's top-k ``hits`` for each ``query``, identified by its index in the batch."""
    top_k = np.zeros((len(queries.sizes), k), _HIT_DTYPE)
    offsets = lengths_to_offsets(queries.sizes)
    query_slices = list(
        iter_batch_slices(queries.sizes, _TERM_BATCH_SIZE, _QUERY_BATCH_SIZE)
    )
    for block in (block for batch in blocks for block in batch.to_struct_array()):
        postings = _load_posting_lists(block, queries)
        doc_ids = block["doc_ids"].values
        thresholds = np.maximum(top_k["score"][:, -1], 1)
        block_results = []
        for query_slice in query_slices:
            terms = queries.terms[
                offsets[query_slice.start] : offsets[query_slice.stop]
            ]
            scored = _score_block(
                postings, terms, queries.sizes[query_slice], thresholds[query_slice]
            )
            block_results.append(scored + [[query_slice.start], [0], [0]])
        query_indices, docs, scores = np.hstack(block_results)
        hits = np.empty(len(docs), _HIT_DTYPE)
        hits["score"] = scores
        hits["unnamed"] = np.asarray(doc_ids.is_null())[docs]
        hits["doc_id"] = np.asarray(doc_ids.fill_null(0))[docs]
        _update_top_k(top_k, query_indices, hits)

    is_hit = top_k["score"] > 0
    hits = top_k[is_hit]
    hit_counts = is_hit.sum(axis=1)
    columns = [pa.array(hits["doc_id"], mask=hits["unnamed"]), pa.array(hits["score"])]
    structs = pa.StructArray.from_arrays(columns, ["doc_id", "score"])
    hits_per_query = pa.ListArray.from_arrays(
        lengths_to_offsets(hit_counts).astype(np.int32), structs
    )
    yield pa.record_batch(
        {"query": np.arange(len(top_k)), "hits": hits_per_query}
    ).filter(hit_counts > 0)


def _load_posting_lists(block: pa.StructScalar, queries: QueryBatch) -> _PostingLists:
    terms = lookup_word_ids(queries.vocabulary, block["terms"].values)
    sizes = block["list_sizes"].values.to_numpy()
    starts = lengths_to_offsets(sizes)[:-1]
    docs = np.frombuffer(block["posting_docs"].as_buffer(), np.uint8)
    freq_buffer = block["posting_counts"].as_buffer()
    term_freqs = np.frombuffer(
        freq_buffer, f"u{len(freq_buffer) // len(docs) if len(docs) else 1}"
    )

    k1, b = queries.bm25
    length_norms = k1 * (
        1 - b + b * block["lengths"].values.to_numpy() / queries.mean_length
    )
    weights = (
        np.repeat(queries.idf[terms], sizes)
        * term_freqs
        * (k1 + 1)
        / (term_freqs + length_norms[docs])
    )
    scores = np.ceil(weights * SCORE_UNIT)

    # Terms that appear in no query have index -1, so they are written to an unused last column.
    term_stats = np.zeros((3, len(queries.vocabulary) + 1), np.int64)
    term_stats[:, terms] = starts, sizes, np.maximum.reduceat(scores, starts)
    return _PostingLists(
        *term_stats, docs, scores, np.repeat(starts, sizes) * BLOCK_DOCS + docs
    )


def _score_block(
    postings: _PostingLists,
    terms: np.ndarray,
    query_sizes: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return a block's hits that reach the thresholds, as three rows: query, document and score."""
    offsets = lengths_to_offsets(query_sizes)
    cumulative_maxima = lengths_to_offsets(postings.maxima[terms])
    starts, ends = offsets[:-1], offsets[1:]
    pivots = np.searchsorted(
        cumulative_maxima,
        cumulative_maxima[starts] + (thresholds * _PIVOT_SHARE).astype(np.int64),
    )
    is_pruned = cumulative_maxima[ends] - cumulative_maxima[starts] < thresholds
    pivots = np.where(is_pruned, ends, np.clip(pivots - 1, starts, ends))

    essential_terms = terms[concat_ranges(pivots, ends - pivots)]
    list_sizes = postings.sizes[essential_terms]
    posting_indices = concat_ranges(postings.starts[essential_terms], list_sizes)
    postings_per_query = np.diff(
        lengths_to_offsets(list_sizes)[lengths_to_offsets(ends - pivots)]
    )
    query_doc_keys = (
        np.repeat(np.arange(len(query_sizes)) * BLOCK_DOCS, postings_per_query)
        + postings.docs[posting_indices]
    )
    partial_scores = np.bincount(
        query_doc_keys, postings.scores[posting_indices], len(query_sizes) * BLOCK_DOCS
    )

    min_partial_scores = thresholds - (
        cumulative_maxima[pivots] - cumulative_maxima[starts]
    )
    candidates = np.flatnonzero(
        partial_scores.reshape(-1, BLOCK_DOCS) >= min_partial_scores[:, None]
    )
    query_indices, docs = np.divmod(candidates, BLOCK_DOCS)

    probe_counts = (pivots - starts)[query_indices]
    probe_terms = terms[concat_ranges(starts[query_indices], probe_counts)]
    candidate_indices = lengths_to_segment_ids(probe_counts)
    probe_keys = postings.starts[probe_terms] * BLOCK_DOCS + docs[candidate_indices]
    positions = np.minimum(
        np.searchsorted(postings.sort_keys, probe_keys), len(postings.docs) - 1
    )
    is_match = (postings.sort_keys[positions] == probe_keys) & (
        postings.sizes[probe_terms] > 0
    )
    scores = partial_scores[candidates] + np.bincount(
        candidate_indices, postings.scores[positions] * is_match, len(docs)
    )
    return np.stack((query_indices, docs, scores.astype(np.int64)))[
        :, scores >= thresholds[query_indices]
    ]


def _update_top_k(
    top_k: np.ndarray, query_indices: np.ndarray, hits: np.ndarray
) -> None:
    """Merge hits into ``top_k`` in place, keeping each query's row in rank order."""
    updated_queries = np.unique(query_indices)
    k = top_k.shape[1]
    query_indices = np.append(np.repeat(updated_queries, k), query_indices)
    hits = np.append(top_k[updated_queries], hits)
    order = np.lexsort((hits["doc_id"], hits["unnamed"], -hits["score"], query_indices))
    run_starts, _ = find_runs(query_indices[order])
    top_k[updated_queries] = hits[order[run_starts[:, None] + np.arange(k)]]
