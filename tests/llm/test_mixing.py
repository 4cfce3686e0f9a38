import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, transform

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_edge_case_rows,
    collect_records,
    make_parquet_df,
    add_conflicting_columns,
)
from tripstar.llm.distributions import poisson_quantile
from tripstar.llm.mixing import mix_sources, compute_repetition_rates

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


@pytest.mark.parametrize("mean", [0.0, 0.2, 3.5, 2000.0])
def test_poisson_quantile_inverts_cdf(spark, mean):
    log_pmf = [
        n * math.log(mean or 1e-300) - mean - math.lgamma(n + 1) for n in range(3000)
    ]
    cdf = list(accumulate(map(math.exp, log_pmf)))
    probs = [1e-9, 0.1, 0.5, 0.9, 1 - 1e-9]
    quantiles = transform(lit(probs), lambda prob: poisson_quantile(lit(mean), prob))
    expected = [
        sum(cumulative_prob < prob for cumulative_prob in cdf) for prob in probs
    ]
    assert spark.range(1).select(quantiles).first()[0] == expected


def test_repetition_rates_match_expected_values(spark):
    docs = make_parquet_df(
        spark,
        [(1, "x" * 15, "a"), (2, "é ", None), (3, None, "b")],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    rates = {
        row.source: row.rate
        for row in compute_repetition_rates(docs, temperature=2).collect()
    }
    assert rates == pytest.approx({"a": 12 / 16, None: 6 / 4, "b": 3})
    weighted_rates = compute_repetition_rates(
        docs, {"a": 1, None: 3, "absent": 9}, scale=2
    ).collect()
    assert {row.source: row.rate for row in weighted_rates} == {
        "a": 10.5 / 16,
        None: 31.5 / 4,
        "b": 0,
    }
    with pytest.raises(ValueError):
        compute_repetition_rates(docs, {"a": -1})


def test_mixture_matches_target_weights_for_any_partitioning(spark, no_broadcasts):
    sources = ["hot"] * 5000 + ["mid"] * 990 + ["tiny"] * 4 + ["unwanted"] * 6
    rows = [(n, "text", source) for n, source in enumerate(sources)]
    rates = compute_repetition_rates(
        make_parquet_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
        {"hot": 1, "mid": 2, "tiny": 1},
    )
    mixed, mixed_repartitioned = (
        mix_sources(
            make_parquet_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA, n), rates
        ).collect()
        for n in (2, 7)
    )
    assert sorted(mixed) == sorted(mixed_repartitioned)
    source_counts = Counter(row.source for row in mixed)
    assert source_counts == pytest.approx(
        {"hot": 1500, "mid": 3000, "tiny": 1500}, rel=0.1
    )
    prefix_counts = Counter(row.source for row in mixed[:600])
    assert prefix_counts == pytest.approx(
        {"hot": 150, "mid": 300, "tiny": 150}, rel=0.3
    )
    copy_counts = Counter(row.doc_id for row in mixed)
    expected_copies = [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row.copy) for row in mixed) == expected_copies


def test_handles_edge_case_rows(spark):
    rows = [(*row, None) for row in make_edge_case_rows()] + [(1, "same", "b")] * 400
    docs = add_conflicting_columns(
        make_parquet_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), "copy"
    )
    rates = spark.sql(
        "SELECT * FROM VALUES (NULL, 12D), ('b', 0.5D) AS rates(source, rate)"
    )
    result = collect_records(mix_sources(docs, rates))
    copy_counts = to_multiset(result, "doc_id", "text", "source")
    assert copy_counts.keys() == set(rows) and 150 < copy_counts[1, "same", "b"] < 250
    assert_conflicting_columns_preserved(result)


def test_handles_empty_table(spark):
    docs = make_parquet_df(spark, [], DOCS_WITH_SOURCE_SCHEMA)
    assert mix_sources(docs, compute_repetition_rates(docs)).isEmpty()
