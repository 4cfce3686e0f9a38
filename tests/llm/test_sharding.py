import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    add_conflicting_columns,
)
from tests.support import get_physical_plan
from tripstar.llm.distributions import multivariate_hypergeometric
from tripstar.llm.queries import document_shards
from tripstar.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)


def assert_exact_slots(records: list[dict], num_shards: int) -> None:
    expected = Counter((n % num_shards, n // num_shards) for n in range(len(records)))
    assert to_multiset(records, "shard", "slot") == expected


@pytest.mark.parametrize(
    "rows, parts, shards",
    [(0, 1, 8), (3, 5, 8), (1003, 70, 7), (50, 2, 1), (1500, 4, 1025)],
)
def test_shard_sizes_are_exact_and_slots_are_contiguous(spark, rows, parts, shards):
    result = collect_records(
        assign_shards(spark.range(rows, numPartitions=parts), shards)
    )
    assert sorted(row["id"] for row in result) == list(range(rows))
    assert_exact_slots(result, shards)


def test_shuffle_is_uniform_and_deterministic_without_python_udfs(spark):
    df = spark.range(8000, numPartitions=5)
    sharded_df = assign_shards(df, 8)
    assert "Python" not in get_physical_plan(
        sharded_df
    ) and "Arrow" not in get_physical_plan(sharded_df)
    ids, shards, slots = np.array(sorted(sharded_df.collect())).T
    counts = np.bincount(ids // 800 * 16 + shards * 2 + slots // 500)
    assert 85 < ((counts - 50) ** 2 / 50).sum() < 195
    assert sorted(assign_shards(df, 8).collect()) == sorted(sharded_df.collect())
    assert sorted(assign_shards(df, 8, seed=1).collect()) != sorted(
        sharded_df.collect()
    )


def test_samples_follow_hypergeometric_distribution(spark):
    category_sizes, trials = [3, 0, 5, 2], 20_000
    sample = multivariate_hypergeometric(
        lit(category_sizes).cast("array<long>"), lit(4).cast("long"), col("id")
    )
    for counts, frequency in spark.range(trials).groupBy(sample).count().collect():
        prob = math.prod(map(math.comb, category_sizes, counts)) / math.comb(10, 4)
        assert sum(counts) == 4 and abs(frequency - trials * prob) < 4.5 * math.sqrt(
            trials * prob
        )


def test_communication_matrix_has_exact_marginals_for_billions_of_rows(spark):
    partition_sizes = (
        spark.range(5).select("id", col("id") * 10**9 + 1).toDF("part", "count")
    )
    matrix = np.array(
        [
            counts
            for _, counts in sorted(
                sample_communication_matrix(partition_sizes, 3, 0).collect()
            )
        ]
    )
    assert matrix.sum(axis=1).tolist() == [
        partition_id * 10**9 + 1 for partition_id in range(5)
    ]
    assert matrix.sum(axis=0).tolist() == [3_333_333_335] * 3
    assert 1000 < np.abs(matrix[4] - 4e9 / 3).max() < 150_000


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_rows() * 3), "shard", "bucket", "order"
    )
    write_shards(assign_shards(docs, 4), str(tmp_path / "shards"))
    result = collect_records(spark.read.parquet(str(tmp_path / "shards")))
    assert to_multiset(result, "doc_id", "text") == Counter(make_edge_case_rows() * 3)
    assert_exact_slots(result, 4)
    assert_conflicting_columns_preserved(result)


def test_job_reports_document_sizes_and_checksums(spark, tmp_path):
    make_documents_df(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = collect_records(document_shards(spark, str(tmp_path)))
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text in make_edge_case_rows()
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded
    )
    assert (
        to_multiset(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_exact_slots(result, 8)
