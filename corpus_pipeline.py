"""Pipeline that transforms raw documents into shuffled training shards.

Each stage takes the SparkSession, the previous stage's output, and the input directory, from
which it may read labels or the benchmark. Every stage except the last preserves the input schema.
See each operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from tripstar.llm.contamination import decontaminate
from tripstar.llm.mixing import mix_sources, compute_repetition_rates
from tripstar.llm.quality import score_quality, train_quality_model
from tripstar.llm.queries import (
    MAX_HAMMING_DISTANCE,
    SHARDS,
    SHINGLE_WORDS,
    read_corpus_table,
)
from tripstar.llm.rows import apply_preserving_columns, working_tables
from tripstar.llm.sharding import assign_shards
from tripstar.llm.simhash import drop_near_duplicates
from tripstar.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop any document it rejects.

    If there are no labels, all documents are kept.
    """
    model = train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return apply_preserving_columns(
        docs, ["text"], lambda df: score_quality(df, model).filter("predicted = 1")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping each group's smallest id. Texts with no words form one group."""
    return drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, max_distance=MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item, verbatim or edited."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Downsample large sources and upsample small ones; copies keep their ``doc_id``.

    A null source is treated like any other source.
    """
    rates = compute_repetition_rates(docs, temperature=2.0)
    return apply_preserving_columns(
        docs, ["doc_id", "source"], lambda df: mix_sources(df, rates)
    )


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (``shard``, ``slot``) pair to every row, including duplicates."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with working_tables(spark) as materialize_result:
        for _, stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))
