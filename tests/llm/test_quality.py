import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_records,
    make_parquet_df,
    add_conflicting_columns,
)
from tripstar.llm.boosting import BoostingParams, train_boosted_trees
from tripstar.llm.quality import (
    score_quality,
    compute_text_statistics,
    train_quality_model,
)
from tripstar.llm.queries import quality_scores, read_corpus_table

LABELS_SCHEMA = "doc_id long, quality long"


def test_text_statistics_match_expected_values():
    statistics = compute_text_statistics(
        pa.array(["Go go GO, now!\nGo go GO, now!", "", "now"])
    )
    first_row = {name: values[0] for name, values in statistics.items()}
    assert (first_row["bytes"], first_row["word_count"], first_row["line_count"]) == (
        29,
        8,
        2,
    )
    assert (first_row["word_distinct"], first_row["word_commonest"]) == (2 / 8, 6 / 8)
    assert (first_row["word_stutter"], first_row["line_distinct"]) == (4 / 8, 1 / 2)
    assert first_row["upper_case"] == pytest.approx(6 / 29)
    assert not any(values[1] for values in statistics.values())
    assert statistics["word_stutter"][2] == 0


def test_boosted_trees_learn_interaction_and_match_reference_traversal():
    examples = np.random.default_rng(0).normal(size=(3000, 4))
    labels = (examples[:, 0] > 0.4) ^ (examples[:, 2] > -0.3)
    model = train_boosted_trees(
        examples[:2500], labels[:2500].astype(float), BoostingParams(trees=40)
    )
    test_examples = examples[2500:]
    assert np.mean((model.probabilities(test_examples) > 0.5) == labels[2500:]) > 0.96

    def traverse_tree(example, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if example[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    trees = list(zip(model.features, model.thresholds, model.leaves))
    margins = np.array(
        [
            model.bias + sum(traverse_tree(row, *tree) for tree in trees)
            for row in test_examples
        ]
    )
    assert model.probabilities(test_examples) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_handles_edge_case_rows_and_labels(spark):
    # The uppercase texts are synthetic low-quality examples.
    texts = [
        generate_text(n, 40) if n % 2 else generate_text(n, 40).upper() + "!!"
        for n in range(80)
    ]
    docs = add_conflicting_columns(
        make_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()]),
        "score",
        "label",
    )
    labels = [(n, n % 2) for n in range(60)] + [(1, 1), (3, None), (None, 0), (5000, 0)]
    model = train_quality_model(
        docs, make_parquet_df(spark, labels, LABELS_SCHEMA), sample_rows=40
    )
    result = collect_records(score_quality(docs, model))
    assert len(result) == len(texts) + len(make_edge_case_rows())
    assert_conflicting_columns_preserved(result)
    for row in result:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        assert row["doc_id"] not in range(80) or row["predicted"] == row["doc_id"] % 2
    assert len({row["score"] for row in result if not row["text"]}) == 1


def test_unmatched_labels_do_not_shrink_training_sample(spark):
    # The uppercase texts are synthetic low-quality examples.
    texts = [
        generate_text(n, 40) if n % 2 else generate_text(n, 40).upper()
        for n in range(60)
    ]
    docs = make_documents_df(spark, enumerate(texts))
    labels = make_parquet_df(spark, [(n, n % 2) for n in range(20_000)], LABELS_SCHEMA)
    result = collect_records(
        score_quality(docs, train_quality_model(docs, labels, sample_rows=60))
    )
    assert all(row["predicted"] == row["doc_id"] % 2 for row in result)


def test_handles_empty_labels_or_documents(spark):
    docs = make_documents_df(spark, [(1, "ka lo")])
    empty_df = make_documents_df(spark, [])
    model_without_labels = train_quality_model(
        docs, make_parquet_df(spark, [], LABELS_SCHEMA)
    )
    assert tuple(score_quality(docs, model_without_labels).first()) == (
        1,
        "ka lo",
        0.5,
        1,
    )
    model = train_quality_model(
        empty_df, make_parquet_df(spark, [(1, 0)], LABELS_SCHEMA)
    )
    assert score_quality(empty_df, model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    sf_dir = data_dir / "sf0.01"
    (tmp_path / "documents.parquet").symlink_to(sf_dir / "documents.parquet")
    labels = read_corpus_table(spark, str(sf_dir), "labels")
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    result = collect_records(
        quality_scores(spark, str(tmp_path)).join(labels.filter(is_held_out), "doc_id")
    )
    assert all(row["held_out"] for row in result)
    assert np.mean([row["predicted"] == row["quality"] for row in result]) > 0.95
