"""A quality classifier: histogram gradient-boosted trees over document-level text statistics.

Training broadcast-joins a bounded sample of labels to the corpus and collects only the features
of those documents to the driver. Scoring is a single pass without a shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, xxhash64

from tripstar.llm.arrays import flatten_lists, lengths_to_segment_ids, find_runs
from tripstar.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    train_boosted_trees,
)
from tripstar.llm.rows import sanitize_text
from tripstar.llm.texts import blocks, concat_text_bytes, split_words

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^~",
    "markup": b"<>[]{}|\\/_`",
    "non_ascii": bytes(range(0x80, 0x100)),
}
_SHORT_WORD_BYTES = 3


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a classifier for ``quality`` (0 or 1) on texts joined to ``labels`` by ``doc_id``.

    Null and unmatched labels are ignored, and multiple labels for the same id are averaged.

    :param sample_rows: maximum number of labelled documents to train on, sampled by id hash.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    mean_labels = labels_by_doc.agg(avg("quality").alias("label"))
    # Drop unmatched labels first, or they would use up the sample when docs is a corpus subset.
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id")).limit(sample_rows)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def extract_features(texts: pa.Array) -> pa.Array:
        examples = [
            row
            for block in blocks(texts)
            for row in _build_feature_matrix(texts[block])
        ]
        return pa.array(examples, pa.list_(pa.float64()))

    features = arrow_udf(extract_features, "array<double>")(sanitize_text("text"))
    training_df = labelled.select(
        xxhash64("doc_id").alias("draw"), "label", features.alias("of")
    )
    table = training_df.orderBy("draw", "of").limit(sample_rows).toArrow()
    num_features = len(compute_text_statistics(pa.array([""])))
    examples = flatten_lists(table["of"])[0].to_numpy().reshape(-1, num_features)
    return train_boosted_trees(examples, table["label"].to_numpy(), boosting)


def score_quality(
    docs: DataFrame, model: GradientBoostedTrees, *, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Null and empty texts are scored normally, with all features zero. Identical texts get
    identical scores, and a model trained without labels returns 0.5.
    """

    def predict_probabilities(texts: pa.Array) -> pa.Array:
        block_scores = [
            model.probabilities(_build_feature_matrix(texts[block]))
            for block in blocks(texts)
        ]
        return pa.array(np.concatenate(block_scores))

    # Declared non-deterministic so that a later filter doesn't make Spark score each text twice.
    score = arrow_udf(predict_probabilities, "double").asNondeterministic()(
        sanitize_text("text")
    )
    predicted = (col("score") >= threshold).cast("int")
    return docs.withColumn("score", score).withColumn("predicted", predicted)


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute byte, word and line statistics for each text, keyed by feature name."""
    data, offsets = concat_text_bytes(texts)
    sizes = np.diff(offsets)
    histograms = np.bincount(
        lengths_to_segment_ids(sizes) * 256 + data, minlength=256 * len(texts)
    )
    byte_freqs = histograms.reshape(-1, 256) / np.maximum(sizes, 1)[:, None]
    word_stats = _compute_token_statistics(*split_words(texts))
    line_stats = _compute_token_statistics(
        *flatten_lists(pc.split_pattern(texts, "\n"))
    )
    return {
        "bytes": sizes,
        "byte_entropy": -(
            byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))
        ).sum(axis=1),
        **{
            name: byte_freqs[:, list(byte_class)].sum(axis=1)
            for name, byte_class in _BYTE_CLASSES.items()
        },
        **{f"word_{name}": values for name, values in word_stats.items()},
        **{f"line_{name}": values * (sizes > 0) for name, values in line_stats.items()},
    }


def _compute_token_statistics(
    tokens: pa.Array, counts: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute length and repetition statistics for each text's tokens (words or lines)."""
    text_ids = lengths_to_segment_ids(counts)
    lengths = pc.binary_length(tokens).to_numpy()
    token_keys = text_ids << 32 | tokens.dictionary_encode().indices.to_numpy()
    run_starts, frequencies = find_runs(np.sort(token_keys))
    max_frequencies = np.zeros(len(counts), np.int64)
    np.maximum.at(max_frequencies, text_ids[run_starts], frequencies)
    totals = {
        "length": np.bincount(text_ids, lengths, len(counts)),
        "short": np.bincount(text_ids, lengths <= _SHORT_WORD_BYTES, len(counts)),
        "distinct": np.bincount(text_ids[run_starts], minlength=len(counts)),
        "commonest": max_frequencies,
        "stutter": np.bincount(
            text_ids[1:], token_keys[1:] == token_keys[:-1], len(counts)
        ),
    }
    return {"count": counts} | {
        name: total / np.maximum(counts, 1) for name, total in totals.items()
    }


def _build_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_text_statistics(texts).values()))
