import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
import regex

from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tripstar.llm import search as searching
from tripstar.llm import wand
from tripstar.llm.queries import read_corpus_table, similar_documents
from tripstar.llm.search import InvertedIndex, build_index, search


def words(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def reference_search(docs, queries, k: int) -> list[tuple]:
    term_freqs = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    idf = {
        term: math.log(1 + (len(docs) - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(docs)
    hits = []
    for query_id, text in queries:
        query_terms, scores = set(words(text)), []
        for doc_id, tf in term_freqs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            term_scores = [
                idf[term] * tf[term] * 2.2 / (tf[term] + length_norm)
                for term in query_terms & tf.keys()
            ]
            scores += [(-math.fsum(term_scores), doc_id is None, doc_id)] * bool(
                term_scores
            )
        ranked = enumerate(sorted(scores)[:k], start=1)
        hits += [
            (query_id, rank, doc_id, -score) for rank, (score, _, doc_id) in ranked
        ]
    return hits


def assert_same_hits(actual, expected) -> None:
    for hits in (actual, expected):
        hits.sort(key=lambda hit: (str(hit[:3]), hit[3]))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx([hit[3] for hit in expected])


def test_similar_documents_matches_brute_force(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    docs = (
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    )
    expected = reference_search(
        docs, [doc for doc in docs if doc.doc_id % 100 == 0], 10
    )
    assert_same_hits(similar_documents(spark, sf_dir).collect(), expected)


@pytest.mark.parametrize("k", [1, 7])
def test_breaks_ties_across_blocks_shards_and_query_batches(spark, tmp_path, k):
    docs = [
        (n, generate_text(n if n % 3 else 0, 5 + n % 3 * (n % 40))) for n in range(600)
    ]
    queries = [(n, generate_text(n, 1 + n % 12)) for n in range(30)] + [
        (99, "unheard of")
    ]
    with patch.multiple(searching, BLOCK_DOCS=16, _BATCH_ENTRIES=150):
        build_index(make_documents_df(spark, docs, parts=4), str(tmp_path))
        queries_df = make_documents_df(spark, queries).toDF("query_id", "text")
        actual = search(
            InvertedIndex.open(spark, str(tmp_path)), queries_df, k
        ).collect()
    assert_same_hits(actual, reference_search(docs, queries, k))


def test_skips_posting_lists_that_cannot_reach_threshold():
    texts = ["rare common", *["common filler"] * 99]
    block = wand.build_index_block(
        pa.array(range(100)), pa.array(texts)
    ).to_struct_array()[0]
    vocabulary = pa.array(["common", "rare"])
    idf = np.array([0.1, 5.0])
    query = wand.QueryBatch(
        np.array([2]), np.array([0, 1]), vocabulary, idf, 2.0, wand.Bm25Params()
    )
    posting_lists = wand._load_posting_lists(block, query)

    def count_postings_and_hits(threshold: float) -> tuple[int, int]:
        thresholds = np.array([int(threshold * wand.SCORE_UNIT)])
        with patch.object(np, "bincount", wraps=np.bincount) as bincount_spy:
            hits = wand._score_block(
                posting_lists, query.terms, query.sizes, thresholds
            )
        return len(bincount_spy.call_args_list[0].args[0]), hits.shape[1]

    assert [count_postings_and_hits(threshold) for threshold in (0.01, 3, 6)] == [
        (101, 100),
        (1, 1),
        (0, 0),
    ]


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (1, "again " * 70_000)]
    docs = add_conflicting_columns(make_documents_df(spark, rows), "terms", "score")
    actual = search(
        build_index(docs), docs.withColumnRenamed("doc_id", "query_id"), 20
    ).collect()
    assert_same_hits(actual, reference_search(rows, rows, 20))


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_documents_or_queries_return_no_hits(spark, docs, queries):
    queries_df = make_documents_df(spark, queries).toDF("query_id", "text")
    result = search(build_index(make_documents_df(spark, docs)), queries_df)
    assert (
        result.columns == ["query_id", "rank", "doc_id", "score"] and result.isEmpty()
    )
