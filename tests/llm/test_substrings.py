import hashlib
import os
import random
from collections import Counter
from itertools import pairwise
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    add_conflicting_columns,
)
from tripstar.llm import pieces, substrings, suffix_sort
from tripstar.llm.queries import read_corpus_table, repeated_substring_report
from tripstar.llm.substrings import remove_repeated_substrings
from tripstar.llm.suffix_sort import SuffixSorter


def compute_repeated_byte_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    substring_counts = Counter(
        doc[offset : offset + length]
        for doc in texts
        for offset in range(len(doc) - length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for offset in range(len(text) - length + 1):
            if substring_counts[text[offset : offset + length]] > 1:
                mask[offset : offset + length] = True
    return masks


def reference_remove_repeated_substrings(rows, length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    result = Counter()
    for (doc_id, _), text, mask in zip(
        rows, texts, compute_repeated_byte_masks(texts, length)
    ):
        boundaries = tuple(
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        )
        result[
            doc_id,
            len(text),
            boundaries,
            np.frombuffer(text, np.uint8)[~mask].tobytes(),
        ] += 1
    return result


def result_to_multiset(result: list[dict]) -> Counter:
    for row in result:
        row["borders"] = tuple(
            boundary for span in row["removed_spans"] for boundary in span.values()
        )
    return to_multiset(result, "doc_id", "n_bytes", "borders", "kept_bytes")


def test_repeated_substring_report_matches_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    rows = (
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(boundaries) // 2,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, boundaries, kept_bytes in reference_remove_repeated_substrings(
            rows, 400
        )
    ]
    assert sorted(repeated_substring_report(spark, corpus_dir).collect()) == sorted(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=60), min_size=1, max_size=6), st.integers(1, 12)
)
def test_finds_all_repeats_in_single_bucket(texts, length):
    texts = [text.encode() for text in texts] + [b"c" * length]
    batch = pa.record_batch({"key": range(len(texts)), "text": texts})
    with patch.object(pieces, "_STRIP", 64):
        segments = pa.Table.from_batches(
            pieces.locate_pieces([batch], length)
        ).to_pylist()
    segment_bytes = [
        texts[segment["key"]][segment["start"] : segment["end"]] for segment in segments
    ]
    bucket_rows = [
        segment | {"bytes": data, "sliced": False}
        for segment, data in zip(segments, segment_bytes)
    ]
    spans = pieces.find_repeats(
        pa.Table.from_pylist(bucket_rows), length, seed=0
    ).to_pylist()
    spans += [
        segment | {"end": segment["end"] + segment["echo"]}
        for segment in segments
        if segment["echo"]
    ]
    actual = {
        (span["key"], offset)
        for span in spans
        for offset in range(span["start"], span["end"])
    }
    masks = compute_repeated_byte_masks(texts, length)
    assert actual == {
        (key, offset)
        for key, mask in enumerate(masks)
        for offset in np.flatnonzero(mask)
    }


def test_suffix_sort_retries_on_hash_collision():
    matrix = np.random.default_rng(0).integers(2, size=(40, 13), dtype=np.uint8)
    row_indices = np.arange(40)
    rehash = SuffixSorter._rehash
    with (
        patch.object(suffix_sort, "_MODULUS", 5),
        patch.object(
            SuffixSorter, "_rehash", autospec=True, side_effect=rehash
        ) as rehash_spy,
    ):
        sorter = SuffixSorter(matrix, np.full(40, 12))
        suffix_sort._MODULUS = 1_000_003
        sorted_indices, lcp_lengths = sorter.sort(
            row_indices, 0 * row_indices, 0 * row_indices
        )
    sorted_suffixes = [row[:12].tobytes() for row in matrix[sorted_indices]]
    assert rehash_spy.call_count > 1 and sorted_suffixes == sorted(
        row[:12].tobytes() for row in matrix
    )
    assert lcp_lengths[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted_suffixes)
    ]


@pytest.mark.parametrize("length", [12, 60])
def test_splitting_skewed_anchor_buckets_finds_all_repeats(
    spark, no_broadcasts, length
):
    rng = random.Random(length)
    shared_text = generate_text(0, 20)[: length - 2]
    texts = [
        shared_text.join(generate_text(rng.randrange(150), 3) for _ in range(2))
        for _ in range(150)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *[generate_text(1000, 30)] * 70,
                "ab" * 100,
                generate_text(1001, 40),
            ]
        )
    )
    with patch.object(substrings, "_CELL_PIECES", 16):
        result = collect_records(
            remove_repeated_substrings(make_documents_df(spark, rows), min_bytes=length)
        )
    assert result_to_multiset(result) == reference_remove_repeated_substrings(
        rows, length
    )


def test_handles_edge_case_rows_and_min_length_boundary(spark):
    passage = generate_text(1, 200, "ka lo mi ren tu sha".split())
    rows = [
        *make_edge_case_rows(),
        (1, "x" * 400),
        (2, "y" * 401),
        (3, passage[:399]),
        (4, passage[:399]),
    ]
    rows += [(5, f"<{passage[400:799]}é>"), (6, f"[{passage[400:799]}è]")]
    result = collect_records(
        remove_repeated_substrings(
            add_conflicting_columns(make_documents_df(spark, rows), "n_bytes")
        )
    )
    assert result_to_multiset(result) == reference_remove_repeated_substrings(rows, 400)
    assert_conflicting_columns_preserved(result)
    text_by_id = {row["doc_id"]: row["text"] for row in result}
    assert [text_by_id[doc_id] for doc_id in (900, 1, 2, 3, 5)] == [
        None,
        "x" * 400,
        "",
        passage[:399],
        "<>",
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).isEmpty()
