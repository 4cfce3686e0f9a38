import random
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    make_parquet_df,
    add_conflicting_columns,
)
from tripstar.llm import anchors, simhash
from tripstar.llm.queries import read_corpus_table, simhash_components
from tripstar.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), 42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            smaller, larger = sorted((components[a], components[b]), key=len)
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(component)
        for component in {
            id(members): members for members in components.values()
        }.values()
    }


def reference_hamming_components(
    fingerprints: set[int], distance: int
) -> set[frozenset]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= distance
    )
    return reference_components(fingerprints, pairs)


def reference_near_duplicate_groups(rows) -> Counter:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    result = Counter()
    for group in reference_hamming_components({value for _, value in fingerprints}, 2):
        members = [(doc_id, value) for doc_id, value in fingerprints if value in group]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result.update((doc_id, value, min_doc_id) for doc_id, value in members)
    return result


@settings(deadline=None)
@given(st.text("aBé \n\x0b\x1c", max_size=40), st.integers(1, 9))
def test_fingerprint_is_independent_of_chunk_size(text, chunk_size):
    with patch.object(simhash, "_STRETCH_BYTES", chunk_size):
        assert simhash._compute_fingerprint(
            text.encode(), 3
        ) % 2**64 == reference_simhash(text)


def test_simhash_components_match_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    rows = (
        read_corpus_table(spark, corpus_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (doc_id, f"{value:016x}", min_doc_id)
        for doc_id, value, min_doc_id in reference_near_duplicate_groups(rows)
    }
    assert sorted(simhash_components(spark, corpus_dir).collect()) == sorted(expected)


def compute_linked_components(
    spark, fingerprints: set[int], distance: int, estimated_count: int
) -> set[frozenset]:
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = anchors.link_fingerprints(
        make_parquet_df(spark, signed_rows, "fingerprint long"),
        estimated_count,
        distance,
    )
    return reference_components(
        fingerprints, [(a % 2**64, b % 2**64) for a, b in edges_df.collect()]
    )


@pytest.mark.parametrize("distance, claimed", [(0, 1), (2, 1), (3, 1), (2, 10**10)])
def test_splitting_anchor_buckets_preserves_components(
    spark, no_broadcasts, distance, claimed
):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(25):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(value)
    with patch.object(anchors, "_CELL_MEMBERS", 4):
        assert compute_linked_components(
            spark, fingerprints, distance, claimed
        ) == reference_hamming_components(fingerprints, distance)


def test_dense_cluster_components_match_brute_force(spark):
    rng = random.Random(0)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(23, 64), 5)) for _ in range(2500)
    }
    assert compute_linked_components(
        spark, fingerprints, 2, len(fingerprints)
    ) == reference_hamming_components(fingerprints, 2)


@pytest.mark.parametrize("code_blocks, replicas", [(1, 21.75), (2, 62)])
def test_each_fingerprint_has_one_primary_anchor(code_blocks, replicas):
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    _, fingerprint_indices, is_primary = anchors.find_nearby_anchors(
        fingerprints, code_blocks, 2
    )
    assert fingerprint_indices[is_primary].tolist() == list(range(len(fingerprints)))
    assert len(fingerprint_indices) / len(fingerprints) == pytest.approx(
        replicas, rel=0.05
    )


def test_groups_and_deduplicates_edge_case_rows(spark, no_broadcasts):
    rows = [
        *make_edge_case_rows(),
        (1, "One  TWO"),
        (2, "one\x0btwo"),
        (3, "É"),
        (4, "é"),
        (5, "a\xa0b"),
    ]
    rows += [(10 + n, f"{generate_text(7, 900)} {n}") for n in range(30)]
    docs_df = add_conflicting_columns(make_documents_df(spark, rows))
    expected = reference_near_duplicate_groups(rows)
    actual = find_near_duplicate_groups(docs_df).collect()
    assert (
        Counter(
            (doc_id, value % 2**64, min_doc_id) for doc_id, value, min_doc_id in actual
        )
        == expected
    )

    deduplicated = collect_records(drop_near_duplicates(docs_df))
    assert_conflicting_columns_preserved(deduplicated)
    groups = reference_hamming_components({value for _, value, _ in expected}, 2)
    min_doc_ids = {value: min_doc_id for _, value, min_doc_id in expected}
    assert to_multiset(deduplicated, "doc_id") == Counter(
        (min_doc_ids[min(group)],) for group in groups
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
