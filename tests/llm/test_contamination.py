import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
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
from tripstar.llm import alignment, contamination
from tripstar.llm.alignment import (
    Items,
    align_texts,
    select_rarest_seeds,
    smith_waterman,
)
from tripstar.llm.contamination import (
    ContaminationThreshold,
    decontaminate,
    flag_contamination,
)
from tripstar.llm.queries import benchmark_leaks, read_corpus_table
from tripstar.llm.texts import split_words

BENCHMARK_SCHEMA = "item_id long, text string"


def reference_alignment_score(item, passage) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for i, passage_word in enumerate(passage):
            diagonal_score = prev_row[i] + (1 if item_word == passage_word else -1)
            row.append(max(0, diagonal_score, prev_row[i + 1] - 1, row[-1] - 1))
        best_score = max(best_score, *row)
    return best_score


@given(
    st.lists(st.integers(0, 3), max_size=15), st.lists(st.integers(0, 3), max_size=25)
)
def test_smith_waterman_matches_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", min_size=3, max_size=9), min_size=1, max_size=6),
    st.lists(st.text("abcd", max_size=25), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_finds_all_items_with_shared_seeds_for_any_batch_size(
    items, texts, hits_per_batch
):
    encoded = Items.of(
        *split_words(pa.array(map(" ".join, items))), np.full(len(items), 3)
    )
    seeds = select_rarest_seeds(encoded, np.zeros(len(encoded.pairs), np.int64))
    with patch.object(alignment, "_HITS_AT_ONCE", hits_per_batch):
        matches = sorted(align_texts(pa.array(map(" ".join, texts)), encoded, seeds))
    assert {
        (text_idx, item_idx): best.score for text_idx, item_idx, best in matches
    } == {
        (text_idx, item_idx): score
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (score := reference_alignment_score(item, text)) >= 3
    }


def test_seeded_alignment_matches_all_pairs_alignment(spark, no_broadcasts):
    rng = random.Random(0)
    vocabulary = "a b c d e f g h i j k l".split()
    items = [rng.choices(vocabulary, k=size) for size in (3, 6, 9, 14, 20, 25, 30, 40)]

    def apply_random_edits(item: list[str], rate: float) -> list[str]:
        edits = [
            ([], ["x"], [word, "y"]) if rng.random() < rate else ([word],)
            for word in item
        ]
        return [word for choices in edits for word in rng.choice(choices)]

    texts = [
        rng.choices(vocabulary, k=n % 7 * 9)
        + apply_random_edits(items[n % 8], n % 11 / 16)
        + ["z"] * (n % 3)
        for n in range(200)
    ]
    expected = {
        (doc_id, item_id, score)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (score := reference_alignment_score(item, text))
        >= max(4, min(12, math.ceil(len(item) * 2 / 5)))
    }
    docs = make_documents_df(spark, enumerate(map(" ".join, texts)))
    benchmark = make_parquet_df(
        spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA
    )
    with patch.object(contamination, "_BATCH_WORDS", 60):
        result = flag_contamination(
            docs, benchmark, ContaminationThreshold(0.4, at_least=4, always=12)
        ).collect()
    assert {
        (row.doc_id, leak.item_id, leak.score) for row in result for leak in row.leaks
    } == expected
    assert 50 < sum(row.contaminated for row in result) < 190


def test_handles_edge_case_rows_and_benchmark_items(spark):
    # The benchmark item and its modified copies are synthetic.
    item = generate_text(1, 30)
    reworded = " ".join(
        "so" if i % 5 == 2 else word for i, word in enumerate(item.split())
    )
    contaminated_rows = [
        (1, f"{generate_text(2, 50_000)} {item}"),
        (2, item.upper().replace(" ", ",\n«")),
        (904, reworded),
        (904, reworded),
        (None, item),
    ]
    clean_rows = [
        *make_edge_case_rows(),
        (3, " ".join(item.split()[:8])),
        (4, " ".join(item.split()[::-1])),
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, contaminated_rows + clean_rows), "leaks"
    )
    benchmark = make_parquet_df(
        spark,
        [(7, item), (7, item), (8, None), (9, ""), (None, "ka lo")],
        BENCHMARK_SCHEMA,
    )

    result = collect_records(
        flag_contamination(docs, add_conflicting_columns(benchmark, "words"))
    )
    flagged_rows = [row for row in result if row["contaminated"]]
    assert to_multiset(flagged_rows, "doc_id", "text") == Counter(contaminated_rows)
    full_match = {
        "similarity": 1.0,
        "item_id": 7,
        "score": 30,
        "start_word": 50_000,
        "end_word": 50_030,
    }
    assert [row["leaks"] for row in result if row["doc_id"] == 1] == [[full_match]]
    decontaminated_rows = collect_records(decontaminate(docs, benchmark))
    assert to_multiset(decontaminated_rows, "doc_id", "text") == Counter(clean_rows)
    assert_conflicting_columns_preserved(result + decontaminated_rows)


def test_detects_short_items_and_long_excerpts(spark):
    # The benchmark items and their copies are synthetic.
    long_item = generate_text(1, 59)
    items = [
        "Which river runs through the city of Velmora?",
        "Zorblat quenched",
        long_item,
        "ka lo",
    ]
    rows = [
        (0, f"{generate_text(2, 40)} {items[0]} {generate_text(3, 40)}"),
        (1, " ".join(["before", *long_item.split()[10:33], "after"])),
        (2, "Which river runs through the city of Tessaly?"),
        (3, f"{generate_text(4, 20_000)} ka lo"),
        *((n, f"{generate_text(n, 5)} {items[1]}") for n in range(10, 310)),
    ]
    benchmark = make_parquet_df(spark, enumerate(items), BENCHMARK_SCHEMA)
    result = flag_contamination(make_documents_df(spark, rows), benchmark).collect()
    leaks = {
        (row.doc_id, leak.item_id, leak.score) for row in result for leak in row.leaks
    }
    assert leaks == {(0, 0, 8), (1, 2, 23), *((n, 1, 2) for n in range(10, 310))}


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 20))]
    assert flag_contamination(
        make_documents_df(spark, []), make_parquet_df(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        decontaminate(
            make_documents_df(spark, rows), make_parquet_df(spark, [], BENCHMARK_SCHEMA)
        ).collect()
        == rows
    )


def test_job_lists_all_matched_items_per_document(spark, tmp_path):
    # The benchmark items and their copies are synthetic.
    verbatim_item = generate_text(1, 20)
    excerpted_item = generate_text(2, 30)
    rows = [
        (1, " ".join([verbatim_item, *excerpted_item.split()[:15]])),
        (2, generate_text(3, 40)),
    ]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_parquet_df(
        spark, [(7, verbatim_item), (8, excerpted_item)], BENCHMARK_SCHEMA
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    contaminated_row, clean_row = (
        benchmark_leaks(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert (contaminated_row.n_items, contaminated_row.item_id) == (2, 7)
    assert contaminated_row.leaks == [(1.0, 7, 20, 0, 20), (0.5, 8, 15, 20, 35)]
    assert clean_row.leaks == []


def test_detects_known_leaks_with_few_false_positives(spark, data_dir):
    sf_dir = str(data_dir / "sf0.01")
    items = [
        row.text for row in read_corpus_table(spark, sf_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, sf_dir, "documents").collect()
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    result = benchmark_leaks(spark, sf_dir).collect()
    assert len(result) == len(docs)
    assert verbatim_ids and verbatim_ids <= {
        row.doc_id for row in result if row.similarity == 1
    }
    assert sum(row.contaminated for row in result) < len(docs) / 20
