"""Jobs that run the operators on a folder of tables, with their production settings.

The folder holds ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url), each as ``NAME.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sha2,
    size,
    try_element_at,
)

from tripstar.llm.contamination import flag_contamination
from tripstar.llm.language import identify_languages, train_language_model
from tripstar.llm.lines import remove_repeated_lines
from tripstar.llm.mixing import mix_sources, compute_repetition_rates
from tripstar.llm.quality import score_quality, train_quality_model
from tripstar.llm.rows import text_bytes
from tripstar.llm.search import build_index, search
from tripstar.llm.sharding import assign_shards
from tripstar.llm.simhash import find_near_duplicate_groups
from tripstar.llm.substrings import remove_repeated_substrings
from tripstar.llm.urls import ALLOW, BLOCK, Rule, filter_urls, url_path
from tripstar.operators.lookup import lookup

SHARDS = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from the corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are ``held_out`` from training."""
    docs = read_corpus_table(spark, folder, "documents")
    is_held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        docs, train_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate runs of lines and return each document's cleaned text and removal details."""
    cleaned = remove_repeated_lines(_read_document_texts(spark, folder))
    return cleaned.select("doc_id", "n_lines", "n_removed", "removed_runs", "text")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_document_texts(spark, folder),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_HAMMING_DISTANCE,
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot, with its text size and checksum after the shuffle.

    ``law`` is always ``rows``: shards are balanced by row count, so ``grown_shard`` is null.
    """
    return assign_shards(_read_document_texts(spark, folder), SHARDS).select(
        "doc_id",
        (length(text_bytes("text")).cast("long") + 1).alias("size"),
        crc32(text_bytes("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches in the corpus for each document whose id is divisible by 100."""
    docs = _read_document_texts(spark, folder)
    queries = docs.filter(col("doc_id") % 100 == 0).withColumnRenamed(
        "doc_id", "query_id"
    )
    return search(build_index(docs), queries, k=10)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its path template.

    A page inherits the labels of the document whose id is the last number in its path. It is
    labelled bad if that document is toxic or of low quality.
    """
    pages = read_corpus_table(spark, folder, "pages").select("page_id", "url")
    path_numbers = regexp_extract_all(url_path(col("url")), lit("[0-9]+"), 0)
    pages = pages.withColumn(
        "doc_id", try_element_at(path_numbers, lit(-1)).try_cast("long")
    )
    is_bad = F.max((col("quality") == 0) | (col("toxic") == 1)).alias("bad")
    labels = read_corpus_table(spark, folder, "labels")
    labels = labels.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(is_bad)
    labelled = lookup(pages, labels, "doc_id", spread_by="page_id")
    verdicts = filter_urls(labelled, col("bad"), URL_RULES)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's benchmark contamination flag, closest alignment and all ``leaks``."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    flagged = flag_contamination(_read_document_texts(spark, folder), benchmark)
    with_closest = flagged.withColumns(
        {"closest": get("leaks", 0), "n_items": size("leaks")}
    )
    return with_closest.select(
        "doc_id", "contaminated", "n_items", "closest.*", "leaks"
    )


def repeated_substring_report(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate substrings of 400+ bytes; report each document's removals and output digest."""
    return remove_repeated_substrings(
        _read_document_texts(spark, folder), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return a shuffled, same-size corpus with sources weighted by the square root of their size."""
    docs = read_corpus_table(spark, folder, "documents")
    return mix_sources(docs, compute_repetition_rates(docs, temperature=2.0))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality. A fifth of the documents are ``held_out`` from training."""
    docs = _read_document_texts(spark, folder)
    is_held_out = _in_fold(0, of=5)
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out)
    scored = score_quality(docs, train_quality_model(docs, labels), threshold=0.3)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def _read_document_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
