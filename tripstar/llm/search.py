"""Exact top-k BM25 search on an inverted index that is sharded by document.

Building the index shuffles no text, and a frequent term's postings are spread across all shards.
Every shard scores with corpus-wide statistics, so merging the per-shard top k gives the exact
global top k.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    desc,
    explode,
    inline,
    octet_length,
    row_number,
    size,
)

from tripstar.llm.arrays import flatten_lists, lengths_to_segment_ids, iter_batch_slices
from tripstar.llm.rows import iter_broadcast_batches, sanitize_text
from tripstar.llm.texts import lookup_word_ids, tokenize
from tripstar.llm.wand import (
    BLOCK_DOCS,
    BLOCK_SCHEMA,
    SCORE_UNIT,
    Bm25Params,
    QueryBatch,
    build_index_block,
    search_shard,
)
from tripstar.scratch import AppendableTable, scratch_folder

_BLOCK_BYTES = 1 << 22

# Approximate limit on the number of terms plus result slots in a broadcast batch of queries.
_BATCH_ENTRIES = 1 << 21

_HIT_SCHEMA = "query_id long, rank int, doc_id long, score double"


class InvertedIndex(NamedTuple):
    """Blocks of posting lists, and the document frequency (``documents``) of each ``term``."""

    blocks: DataFrame
    frequencies: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        """Load an index written by :func:`build_index`."""
        blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
        frequencies = spark.read.schema("term string, documents long").parquet(
            f"{path}/terms"
        )
        return cls(blocks, frequencies)


def build_index(docs: DataFrame, path: str | None = None) -> InvertedIndex:
    """Index all words of all rows, writing to a new ``path`` (default: the shared scratch folder).

    A null text or one without words counts as a zero-length document. Duplicate rows each count.
    """
    spark = docs.sparkSession
    path = path or scratch_folder(spark, "index")
    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    # Documents of similar length score similarly, so sorting keeps the block-max bounds tight.
    sorted_texts = texts.sortWithinPartitions(octet_length("text").desc())
    sorted_texts.mapInArrow(_build_index_blocks, BLOCK_SCHEMA).write.parquet(
        f"{path}/blocks"
    )

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    posting_counts = blocks.select(inline(arrays_zip("terms", "list_sizes"))).toDF(
        "term", "size"
    )
    posting_counts.groupBy("term").agg(F.sum("size").alias("documents")).write.parquet(
        f"{path}/terms"
    )
    return InvertedIndex.open(spark, path)


def search(
    index: InvertedIndex,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25Params = Bm25Params(),
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top k documents for each ``query_id``.

    A query's terms are the distinct words of its whole ``text``. A term's IDF is
    ``ln(1 + (N - n + 0.5) / (n + 0.5))`` if ``n`` of ``N`` documents contain it, and its score
    contribution is rounded up to a multiple of 2^-30. Ties are broken by ``doc_id``, nulls last.
    A hit must share a term with the query, so a null query or one without words has no hits.
    Each row is a separate query.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = queries.sparkSession
    lengths = index.blocks.select(explode("lengths").alias("length"))
    num_docs, mean_length = lengths.agg(count("*"), avg("length")).first()
    terms = array_distinct(tokenize("text")).alias("terms")
    tokenized = queries.select(col("query_id").cast("long"), terms)

    results = AppendableTable(spark, _HIT_SCHEMA)
    for batch in iter_broadcast_batches(tokenized, size("terms") + k, _BATCH_ENTRIES):
        query_terms = batch.select(explode("terms").alias("term")).distinct()
        doc_freqs = index.frequencies.join(broadcast(query_terms), "term").toArrow()
        if doc_freqs.num_rows:
            table = batch.toArrow()
            query_batch = _prepare_query_batch(
                table["terms"], doc_freqs, num_docs, mean_length, bm25
            )
            results.append(
                _search_batch(index, table["query_id"].combine_chunks(), query_batch, k)
            )
    return results.read()


def _build_index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_batch_slices(
            pc.binary_length(batch["text"]).to_numpy(), _BLOCK_BYTES, BLOCK_DOCS
        ):
            yield build_index_block(*batch[row_slice].columns)


def _prepare_query_batch(
    term_lists: pa.ChunkedArray,
    doc_freqs: pa.Table,
    documents: int,
    mean_length: float,
    bm25: Bm25Params,
) -> QueryBatch:
    doc_freqs = doc_freqs.sort_by([("documents", "descending")])
    vocabulary = doc_freqs["term"].combine_chunks()
    doc_counts = doc_freqs["documents"].to_numpy()
    words, query_lengths = flatten_lists(term_lists)
    term_ids = lookup_word_ids(vocabulary, words)
    packed_keys = np.sort(
        (lengths_to_segment_ids(query_lengths) * len(vocabulary) + term_ids)[
            term_ids >= 0
        ]
    )
    query_indices, term_ids = np.divmod(packed_keys, len(vocabulary))
    idf = np.log1p((documents - doc_counts + 0.5) / (doc_counts + 0.5))
    query_lengths = np.bincount(query_indices, minlength=len(query_lengths))
    return QueryBatch(query_lengths, term_ids, vocabulary, idf, mean_length, bm25)


def _search_batch(
    index: InvertedIndex, query_ids: pa.Array, queries: QueryBatch, k: int
) -> DataFrame:
    def search_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hit_batch in search_shard(blocks, queries, k):
            yield hit_batch.append_column(
                "query_id", query_ids.take(hit_batch["query"])
            )

    schema = "query long, hits array<struct<doc_id: long, score: long>>, query_id long"
    shard_hits = index.blocks.mapInArrow(search_blocks, schema)
    hits = shard_hits.select("query", "query_id", inline("hits"))
    rank_window = Window.partitionBy("query").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    top_hits = hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return top_hits.select(
        "query_id", "rank", "doc_id", (col("score") / SCORE_UNIT).alias("score")
    )
