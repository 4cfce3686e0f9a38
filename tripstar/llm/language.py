"""Language identification: logistic regression on TF-IDF vectors of character n-grams.

Document frequencies are computed over all labelled documents. The weights are trained with FTRL on
a bounded sample, 20% of which is held out to calibrate the temperature. Prediction is a single
pass with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    explode,
    lit,
    row_number,
    when,
    xxhash64,
)

from tripstar.llm.arrays import lengths_to_offsets, find_runs
from tripstar.llm.ftrl import FtrlParams, OnlineSoftmax, fit_temperature, log_softmax
from tripstar.llm.rows import sanitize_text, uniform
from tripstar.llm.texts import blocks, concat_text_bytes, lowercase_and_pad

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 17
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CALIBRATION_INTERVAL = 5

# Counting n-grams takes about 50 bytes of memory per character, so process long texts in chunks.
_STRETCH_CHARACTERS = 1 << 19

# Together with the number of features, this caps the broadcast model at 128 MiB.
_MAX_LANGUAGES = 256


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: IDF values, feature-by-language weights and a temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def train_language_model(
    docs: DataFrame,
    *,
    sample_rows: int = 6000,
    epochs: int = 2,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with no label or no letters.

    :param sample_rows: the maximum number of documents used to fit the weights and temperature.
        Each language gets an equal quota, so rare languages are learned as well as common ones.
    """
    labelled = docs.select("doc_id", "lang", sanitize_text("text").alias("text"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        labelled.groupBy("lang").count().limit(_MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"A model can tell at most {_MAX_LANGUAGES} languages apart.")
    if not lang_counts:
        return LanguageModel(
            (), np.ones(_NUM_FEATURES), np.zeros((_NUM_FEATURES, 0)), 1.0
        )

    languages = tuple(sorted(lang_counts))
    idf = _compute_idf(labelled, sum(lang_counts.values()))
    examples = _build_training_stream(
        labelled, lang_counts, max(1, sample_rows // len(lang_counts)), epochs
    )
    fit = partial(_fit, languages=languages, idf=idf, ftrl=ftrl)
    fitted = examples.mapInArrow(fit, "weights binary, temperature double").first()
    weights = np.frombuffer(fitted.weights, np.float32).reshape(
        _NUM_FEATURES, len(languages)
    )
    return LanguageModel(languages, idf, weights, fitted.temperature)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and its probability ``score``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Identical texts get identical results.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_predict(model, texts[rows]) for rows in blocks(texts)]
        )

    prediction = arrow_udf(predict, "lang_pred string, score double")(
        sanitize_text("text")
    )
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


class _SparseVectors(NamedTuple):
    """Vectors in CSR format: text ``i`` has the entries from ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        dot_products = [
            np.add.reduceat(column[self.features] * self.values, self.offsets[:-1])
            for column in weights.T
        ]
        return np.column_stack(dot_products)


class _Tally(NamedTuple):
    """N-gram counts by sorted key: text index in the high bits, feature index in the low bits."""

    entries: np.ndarray
    counts: np.ndarray

    def plus(self, other: "_Tally") -> "_Tally":
        entries, inverse = np.unique(
            np.append(self.entries, other.entries), return_inverse=True
        )
        return _Tally(
            entries, np.bincount(inverse, np.append(self.counts, other.counts))
        )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count the hashed n-grams in each text. Padding ensures that no row is empty."""
    padded = lowercase_and_pad(texts)
    concatenated = str(concat_text_bytes(padded)[0], "utf-8")
    offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
    prefixes = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS

    def count_chunk(start: int) -> _Tally:
        end = start + _STRETCH_CHARACTERS + _MAX_NGRAM_LENGTH - 1
        code_points = np.frombuffer(
            concatenated[start:end].encode("utf-32-le"), np.uint32
        )
        return _count_chunk_ngrams(
            code_points, np.repeat(prefixes[:-1], np.diff(offsets.clip(start, end)))
        )

    chunk_counts = map(count_chunk, range(0, len(concatenated), _STRETCH_CHARACTERS))
    entries, counts = reduce(_Tally.plus, chunk_counts)
    features = (entries & (_NUM_FEATURES - 1)).astype(np.intp)
    return _SparseVectors(np.searchsorted(entries, prefixes), features, counts)


def _count_chunk_ngrams(code_points: np.ndarray, text_prefixes: np.ndarray) -> _Tally:
    """Count the n-grams that start in one chunk. ``code_points`` extends to the last one's end."""
    hashes = np.ones(min(len(code_points), _STRETCH_CHARACTERS), np.uint32)
    entries = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = hashes[: len(code_points[offset:])]
        ends = slice(offset, offset + len(hashes))
        hashes = (hashes ^ (hashes >> 15) ^ code_points[ends]) * _HASH_MULTIPLIER
        in_same_text = text_prefixes[: len(hashes)] == text_prefixes[ends]
        entries.append(
            (text_prefixes[ends] | (hashes >> (32 - _FEATURE_BITS)))[in_same_text]
        )
    sorted_entries = np.sort(np.concatenate(entries))
    starts, counts = find_runs(sorted_entries)
    return _Tally(sorted_entries[starts], counts)


def _compute_tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Compute L2-normalised TF-IDF vectors with log-scaled term frequencies."""
    offsets, features, counts = _count_ngrams(texts)
    values = (1 + np.log(counts)) * idf[features]
    norms = np.sqrt(np.add.reduceat(values * values, offsets[:-1]))
    return _SparseVectors(
        offsets, features, values / np.repeat(norms, np.diff(offsets))
    )


def _compute_idf(labelled: DataFrame, documents: int) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for texts in (batch["text"] for batch in batches):
            for rows in blocks(texts):
                counts += np.bincount(
                    _count_ngrams(texts[rows]).features, minlength=_NUM_FEATURES
                )
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_documents, "feature long, count long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("count").alias("count")).toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["count"].to_numpy()
    return (1 + np.log((1 + documents) / (1 + doc_freqs))).astype(np.float32)


def _build_training_stream(
    labelled: DataFrame, lang_counts: dict[str, int], quota: int, epochs: int
) -> DataFrame:
    """Build a single-partition stratified sample: training rows per epoch, then calibration rows."""
    lang_count = create_map(
        *(lit(value) for pair in lang_counts.items() for value in pair)
    )[col("lang")]
    candidates = labelled.filter(uniform("doc_id", "text") * lang_count < quota).select(
        "lang", "text"
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy(xxhash64("text")))
    sample = candidates.distinct().withColumn("rank", rank).filter(col("rank") <= quota)

    is_calibration = col("rank") % _CALIBRATION_INTERVAL == 0
    epoch_ids = when(is_calibration, lit([epochs])).otherwise(lit(list(range(epochs))))
    examples = sample.withColumns(
        {"calibrates": is_calibration, "turn": explode(epoch_ids)}
    )
    return examples.repartition(1).sortWithinPartitions(
        "turn", xxhash64("turn", "lang", "rank")
    )


def _fit(
    batches: Iterator[pa.RecordBatch],
    languages: tuple[str, ...],
    idf: np.ndarray,
    ftrl: FtrlParams,
) -> Iterator[pa.RecordBatch]:
    def vectorize(rows: pa.RecordBatch) -> Iterator[tuple[_SparseVectors, list[int]]]:
        labels = [languages.index(lang) for lang in rows["lang"].to_pylist()]
        return (
            (_compute_tf_idf(rows["text"][block], idf), labels[block])
            for block in blocks(rows["text"])
        )

    classifier = OnlineSoftmax(_NUM_FEATURES, len(languages), ftrl)
    holdout_logits, holdout_labels = [], []
    for batch in batches:
        for vectors, labels in vectorize(batch.filter(pc.invert(batch["calibrates"]))):
            for start, end, label in zip(vectors.offsets, vectors.offsets[1:], labels):
                classifier.learn(
                    vectors.features[start:end], vectors.values[start:end], label
                )
        weights = classifier.weights()
        for vectors, labels in vectorize(batch.filter(batch["calibrates"])):
            holdout_logits.extend(vectors.times(weights))
            holdout_labels.extend(labels)
    temperature = fit_temperature(np.array(holdout_logits), np.array(holdout_labels))
    yield pa.record_batch(
        {"weights": [classifier.weights().tobytes()], "temperature": [temperature]}
    )


def _predict(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    label_ids = np.zeros(len(texts), np.int64)
    scores = np.zeros(len(texts))
    if model.languages:
        log_probs = log_softmax(
            _compute_tf_idf(texts, model.idf).times(model.weights) / model.temperature
        )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        label_ids[has_letters] = 1 + log_probs[has_letters].argmax(axis=1)
        scores[has_letters] = np.exp(log_probs[has_letters].max(axis=1))
    labels = pa.array([UNDETERMINED, *model.languages]).take(label_ids)
    return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])
