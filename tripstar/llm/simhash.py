"""Near-duplicate document detection using SimHash fingerprints of word shingles.

Fingerprints are deduplicated before any comparison, so a large group of exact duplicates costs no
more than a single document. Distinct fingerprints are linked at anchor points, and the connected
components form the duplicate groups.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count

from tripstar.llm.anchors import link_fingerprints
from tripstar.llm.rows import (
    pack_with_row_key,
    text_bytes,
    unpack_columns,
    exclude_keys,
    working_tables,
)
from tripstar.operators.components import connected_components
from tripstar.operators.lookup import lookup
from tripstar.scratch import materialize, materialize_and_measure

_HASH_SEED = 42

# Hashing takes over 100 bytes of memory per word, so long texts are processed in chunks.
_STRETCH_BYTES = 1 << 18
_WORD_END = re.compile(rb"\s|\Z")


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. A text with too few words is one shingle; a null text or one without words gives zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word.")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "long")(text_bytes(text))


def find_near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked. A connected component's id is
    its smallest ``doc_id``, which is null only if all its ids are null. Texts without words all
    have fingerprint zero, so they share a component. Duplicate rows are preserved.
    """
    with working_tables(docs.sparkSession) as persist_result:
        grouped = _assign_duplicate_groups(
            pack_with_row_key(docs.select("doc_id", "text")),
            shingle_words,
            max_distance,
        )
        return persist_result(grouped.select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row with the smallest id from each :func:`find_near_duplicate_groups` group."""
    rows = pack_with_row_key(docs)
    with working_tables(docs.sparkSession) as persist_result:
        grouped = _assign_duplicate_groups(rows, shingle_words, max_distance)
        duplicate_keys = persist_result(
            grouped.filter(col("key") != col("leader")).select("key")
        )
    return unpack_columns(exclude_keys(rows, duplicate_keys))


def _assign_duplicate_groups(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint with its group's minimum key (``leader``) and minimum id."""
    if max_distance < 0:
        raise ValueError("A distance can't be negative.")
    fingerprint = simhash("row.text", shingle_words).alias("fingerprint")
    fingerprints = materialize(rows.select("key", "row.doc_id", fingerprint))
    min_aggs = [F.min("key").alias("key"), F.min("doc_id").alias("doc_id")]
    distinct_fingerprints, num_distinct = materialize_and_measure(
        fingerprints.groupBy("fingerprint").agg(*min_aggs, count("*").alias("uses")),
        count("*"),
    )
    edges = materialize(
        link_fingerprints(distinct_fingerprints, num_distinct, max_distance)
    )
    components = connected_components(edges).toDF("fingerprint", "component")

    duplicates = materialize(
        distinct_fingerprints.join(components, "fingerprint", "left")
        .filter((col("uses") > 1) | col("component").isNotNull())
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = (
        duplicates.groupBy("component")
        .agg(*min_aggs)
        .toDF("component", "leader", "component_id")
    )
    members = duplicates.select("fingerprint", "component")
    groups = materialize(
        lookup(members, representatives, "component", spread_by="fingerprint")
    )
    return lookup(fingerprints, groups, "fingerprint", spread_by="key").withColumns(
        {
            "leader": coalesce("leader", "key"),
            "component_id": coalesce("component_id", "doc_id"),
        }
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.uint32)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(bit_counts > num_shingles // 2), "little", signed=True
    )


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield shingles one chunk of text at a time, carrying trailing words into the next chunk."""
    words, start, num_words = [], 0, 0
    while start < len(text):
        end = _WORD_END.search(text, start + _STRETCH_BYTES).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        yield map(
            b" ".join,
            zip(*(islice(words, shift, None) for shift in range(shingle_words))),
        )
        start = end
        num_words = num_words + len(chunk_words)
    if 0 < num_words < shingle_words:
        yield [b" ".join(words)]
