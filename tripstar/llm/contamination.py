"""Detect and remove documents that contain exact or edited copies of benchmark items.

The first pass counts the items' words and bigrams in the corpus. The second uses each item's rarest
bigrams as seeds to find candidate passages, and scores them with Smith-Waterman alignment. The
benchmark is broadcast in batches of bounded size, so no text is shuffled and a frequently copied
item doesn't cause task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
)

from tripstar.llm.alignment import Items, Seeds, align_texts, select_rarest_seeds
from tripstar.llm.arrays import flatten_lists
from tripstar.llm.rows import (
    iter_broadcast_batches,
    pack_with_row_key,
    sanitize_text,
    unpack_columns,
    exclude_keys,
)
from tripstar.llm.texts import blocks, lookup_word_ids, split_words, tokenize
from tripstar.scratch import AppendableTable, materialize

_BATCH_WORDS = 1 << 21

_LEAK_SCHEMA = "key long, item_id long, score long, similarity double, start_word long, end_word long"


@dataclass(frozen=True)
class ContaminationThreshold:
    """The minimum alignment score for a passage to count as a copy of a benchmark item.

    A matching word scores 1; a substitution, insertion or deletion costs 1. Case and punctuation
    are ignored.

    :param share: the required score as a fraction of the item's word count. At 0.4, a passage
        matches with up to 30% of the words changed, or with 40% of the item quoted exactly.
    :param at_least: the minimum score for a partial or edited copy, to rule out random matches. An
        item with fewer words must match in full. It is skipped only if it is a single word, or if
        its words are so common that it is expected to occur in the corpus by chance.
    :param always: a score that is sufficient regardless of item length, such as that of an exact
        excerpt of this many words.
    """

    share: float = 0.4
    at_least: int = 9
    always: int = 13


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array, sorted by descending similarity.

    A leak is the best alignment with one benchmark row (``item_id``, ``text``): its ``similarity``
    (at most 1), its ``score`` and its word span in the document. The result is equivalent to
    aligning every document with every item. Null and empty texts, on either side, match nothing.
    Duplicate documents are each flagged, and duplicate items are listed once.
    """
    rows = pack_with_row_key(docs)
    leak = struct("similarity", "item_id", "score", "start_word", "end_word")
    sorted_leaks = sort_array(collect_set(leak), asc=False).alias("leaks")
    leaks = materialize(
        _find_leaks(rows, benchmark, threshold).groupBy("key").agg(sorted_leaks)
    )
    return unpack_columns(
        rows.join(leaks, "key", "left"),
        contaminated=col("leaks").isNotNull(),
        leaks=coalesce("leaks", array()),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: ContaminationThreshold = ContaminationThreshold(),
) -> DataFrame:
    """Drop the documents that :func:`flag_contamination` would flag; return the rest unchanged."""
    rows = pack_with_row_key(docs)
    return unpack_columns(exclude_keys(rows, _find_leaks(rows, benchmark, threshold)))


def _find_leaks(
    rows: DataFrame, benchmark: DataFrame, threshold: ContaminationThreshold
) -> DataFrame:
    if threshold.at_least < 2:
        raise ValueError("A copy needs a score of at least 2, which is one word pair.")
    texts = rows.select("key", sanitize_text("row.text").alias("text"))
    n_words = size("words")
    proportional_score = ceil(F.round(n_words * threshold.share, 9))
    min_score = greatest(
        lit(threshold.at_least), least(lit(threshold.always), proportional_score)
    )
    items = benchmark.select(
        col("item_id").cast("long"), tokenize("text").alias("words")
    )
    items = items.withColumn("needed", least(min_score, n_words)).filter(n_words >= 2)

    leaks = AppendableTable(rows.sparkSession, _LEAK_SCHEMA)
    for batch in iter_broadcast_batches(items, n_words, _BATCH_WORDS):
        table = batch.toArrow()
        encoded = Items.of(*flatten_lists(table["words"]), table["needed"].to_numpy())
        bigram_counts, word_counts = _count_bigrams_and_words(texts, encoded)
        is_distinctive = encoded.needed >= threshold.at_least
        is_distinctive |= (
            _estimate_random_matches(encoded, bigram_counts, word_counts) < 1
        )
        seeds = select_rarest_seeds(encoded, bigram_counts).of_items(is_distinctive)
        leaks.append(
            _align_to_benchmark(
                texts, encoded, seeds, table["item_id"].combine_chunks()
            )
        )
    return leaks.read()


def _count_bigrams_and_words(
    texts: DataFrame, items: Items
) -> tuple[np.ndarray, np.ndarray]:
    """Count the corpus occurrences of each benchmark bigram and word.

    The last word count is the total for all out-of-vocabulary words.
    """
    n_bigrams = len(items.pairs)
    n_words = len(items.vocabulary) + 1

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_bigrams + n_words, np.int64)
        for column in (batch["text"] for batch in batches):
            for words, lengths in (
                split_words(column[rows]) for rows in blocks(column)
            ):
                word_ids = lookup_word_ids(items.vocabulary, words)
                _, bigram_ids = items.find_pairs(word_ids, lengths)
                np.add.at(counts, bigram_ids, 1)
                np.add.at(counts[n_bigrams:], word_ids, 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_terms, "term long, count long"
    )
    totals = partial_counts.groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(n_bigrams + n_words, np.int64)
    counts[totals["term"].to_numpy()] = totals["count"].to_numpy()
    return counts[:n_bigrams], counts[n_bigrams:]


def _estimate_random_matches(
    items: Items, bigram_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Estimate each item's expected number of full matches if the corpus were in random word order.

    The count of an item's rarest bigram is an upper bound on its copies. These are counted only
    once, so that a frequently copied item doesn't inflate the frequencies of its own words.
    """
    lengths = np.diff(items.offsets)
    starts = items.offsets[:-1]
    _, bigram_ids = items.find_pairs(items.words, lengths)
    max_copies = np.minimum.reduceat(
        bigram_counts[bigram_ids], starts - np.arange(len(lengths))
    )
    total_words = word_counts.sum() + 1
    word_probs = (
        word_counts[items.words] - np.repeat(max_copies, lengths) + 1
    ) / total_words
    return total_words * np.multiply.reduceat(word_probs, starts)


def _align_to_benchmark(
    texts: DataFrame, items: Items, seeds: Seeds, item_ids: pa.Array
) -> DataFrame:
    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows] for batch in batches for rows in blocks(batch["text"])
        ):
            best = {}
            for text, item, alignment in align_texts(block["text"], items, seeds):
                if alignment.score > best.setdefault((text, item), alignment).score:
                    best[text, item] = alignment
            if best:
                text, item, score, start, end = np.array(
                    [key + value for key, value in best.items()]
                ).T
                similarity = score / (items.offsets[item + 1] - items.offsets[item])
                yield pa.record_batch(
                    [
                        block["key"].take(text),
                        item_ids.take(item),
                        score,
                        similarity,
                        start,
                        end,
                    ],
                    ["key", "item_id", "score", "similarity", "start_word", "end_word"],
                )

    return texts.mapInArrow(align_partition, _LEAK_SCHEMA)
