import math
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, crc32, when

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
from tripstar.llm import language
from tripstar.llm.ftrl import FtrlParams, OnlineSoftmax, fit_temperature, log_softmax
from tripstar.llm.language import identify_languages, train_language_model
from tripstar.llm.queries import document_languages, read_corpus_table

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka lo mi ren tu".split(),
    "bb": "sch ung eit öl".split(),
    "cc": "да не жи".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 300, "bb": 40, "cc": 2}
    rows = [
        (n, generate_text(n, 30, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [
        (1, "ka lo", None),
        (2, None, "dd"),
        (3, "123", "ee"),
        (None, "ka mi ren", "aa"),
    ]
    return train_language_model(
        make_parquet_df(spark, rows, LABELLED_DOCS_SCHEMA), sample_rows=90
    )


def test_learns_rare_languages_and_ignores_unusable_labels(spark, model):
    assert model.languages == ("aa", "bb", "cc")
    test_rows = [
        (n, generate_text(1000 + n, 12, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(10)
    ]
    for row in collect_records(
        identify_languages(
            make_parquet_df(spark, test_rows, LABELLED_DOCS_SCHEMA), model
        )
    ):
        assert row["lang_pred"] == row["lang"] and 0.5 < row["score"] <= 1


@settings(deadline=None)
@given(
    st.lists(st.text("aB é🙂", max_size=12), min_size=1, max_size=4), st.integers(1, 9)
)
def test_counts_each_ngram_once_for_any_chunk_size(texts, chunk_size):
    expected = language._count_ngrams(pa.array(texts))
    with patch.object(language, "_STRETCH_CHARACTERS", chunk_size):
        assert all(
            map(np.array_equal, language._count_ngrams(pa.array(texts)), expected)
        )
    assert expected.values.sum() == sum(3 * len(text) + 3 for text in texts)


def test_long_text_is_not_truncated(spark, model):
    text = (
        generate_text(1, 2000, SYLLABLES_BY_LANGUAGE["bb"][:1])
        + " "
        + generate_text(2, 200_000, SYLLABLES_BY_LANGUAGE["aa"])
    )
    assert (
        identify_languages(make_documents_df(spark, [(1, text)]), model)
        .first()
        .lang_pred
        == "aa"
    )


def test_handles_edge_case_rows(spark, model):
    result = collect_records(
        identify_languages(
            add_conflicting_columns(
                make_documents_df(spark, make_edge_case_rows()), "score"
            ),
            model,
        )
    )
    assert len(result) == len(make_edge_case_rows())
    assert_conflicting_columns_preserved(result)
    for row in result:
        has_letters = any(character.isalpha() for character in row["text"] or "")
        assert (row["lang_pred"] != "und") == has_letters == (0 < row["score"] <= 1)
    assert len(to_multiset(result, "text", "score")) == len(to_multiset(result, "text"))


def test_handles_empty_tables(spark, model):
    empty_df = make_parquet_df(spark, [], LABELLED_DOCS_SCHEMA)
    assert identify_languages(empty_df, model).isEmpty()
    result = identify_languages(
        make_documents_df(spark, [(1, "ka lo")]), train_language_model(empty_df)
    )
    assert tuple(result.first()) == (1, "ka lo", "und", 0.0)


def test_idf_uses_all_documents_not_only_the_sample(model):
    assert model.idf.max() == pytest.approx(1 + math.log(1 + 343))
    assert model.idf.min() == 1


def test_counts_ngrams_per_text():
    texts = ["Abab", "", "né ÉTÉ 🙂"]
    offsets, _, counts = language._count_ngrams(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        padded = f" {text.lower()} "
        expected_counts = Counter(
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        )
        assert sorted(counts[start:end]) == sorted(expected_counts.values())


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    learner = OnlineSoftmax(202, 2, FtrlParams(l1=1.0))
    for label in rng.integers(2, size=400):
        learner.learn(
            np.array([label, rng.integers(2, 202)]), np.array([1.0, 0.3]), label
        )
    weights = learner.weights()
    assert weights[0, 0] > 0 > weights[0, 1] and not weights[2:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3)) * 2
    labels = np.array([rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))])
    assert fit_temperature(5 * logits, labels) == pytest.approx(5, rel=0.1)


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    docs = read_corpus_table(spark, str(data_dir / "sf0.01"), "documents")
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    masked_df = docs.withColumn(
        "lang", when(is_held_out, "wrong").otherwise(col("lang"))
    )
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_records(
        document_languages(spark, str(tmp_path)).join(
            docs.filter(is_held_out), "doc_id"
        )
    )
    assert all(row["held_out"] for row in result)
    assert np.mean([row["lang_pred"] == row["lang"] for row in result]) > 0.97
