from collections import Counter

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    collect_records,
    make_parquet_df,
    add_conflicting_columns,
)
from tests.support import get_physical_plan
from tripstar.llm.queries import URL_RULES, url_verdicts
from tripstar.llm.urls import TemplateTreeParams, filter_urls

PAGES_SCHEMA = "url string, bad boolean"

# All URLs in this file are synthetic.
RULE_CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, "allow"),
    (
        "https://EXAMPLE.com/en/1?x://b.net/es/",
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    ("http://m.example.com/en/#x", "m.example.com", "/en/", "example.com/en/", "block"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    (
        "x://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("://net/es/\n1", "net", "/es/\n1", "net/es/", "block"),
    ("http://É.net/fr", "É.net", "/fr", None, "allow"),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
    ("http://a.net?/fr/", "a.net", "", None, "allow"),
    (
        "http://a.net/fr" + "/a" * 50_000,
        "a.net",
        "/fr" + "/a" * 50_000,
        "net/fr/",
        "block",
    ),
    ("a.net/fr/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_applies_rules_to_edge_case_urls(spark):
    pages_df = add_conflicting_columns(
        make_parquet_df(spark, [(url, None) for url, *_ in RULE_CASES], PAGES_SCHEMA),
        "host",
        "verdict",
    )
    result = collect_records(
        filter_urls(pages_df, col("bad"), URL_RULES, TemplateTreeParams(max_depth=2))
    )
    assert to_multiset(result, "url", "host", "path", "rule", "verdict") == Counter(
        RULE_CASES
    )
    assert {row["template"] for row in result} == {"/", "/*", "/*/*", "/*/*/**"}
    assert_conflicting_columns_preserved(result)


def test_generalises_merges_and_blocks_templates(spark, no_broadcasts):
    def make_url_rows(pattern: str, num_urls: int, labels: list[bool]) -> list[tuple]:
        padded_labels = labels + [None] * (num_urls - len(labels))
        return [
            ("http://" + pattern.format(n), is_bad)
            for n, is_bad in enumerate(padded_labels)
        ]

    rows = [
        *make_url_rows("big.org/ads/{}.html", 200, [True] * 40),
        *make_url_rows("big.org/promo/offer-{}", 8, [True]),
        *make_url_rows("big.org/news/story-{}", 60, [False] * 29 + [True]),
        *make_url_rows("big.org/news/sponsored?page={}", 12, [True] * 10),
        *make_url_rows("big.org/unknown/{}", 9, []),
        *make_url_rows("clean.org/ads/{}", 150, [False] * 150),
        *make_url_rows("tiny.org/ads/{}", 6, [True]),
        *make_url_rows("ruled.com/ads/{}", 30, [True] * 30),
    ]
    result = collect_records(
        filter_urls(make_parquet_df(spark, rows, PAGES_SCHEMA), col("bad"), URL_RULES)
    )
    assert to_multiset(result, "host", "template", "verdict") == {
        ("big.org", "/ads/*", "block"): 208,
        ("big.org", "/news/*", "allow"): 60,
        ("big.org", "/news/sponsored", "block"): 12,
        ("big.org", "/unknown/*", "allow"): 9,
        ("clean.org", "/ads/*", "allow"): 150,
        ("tiny.org", "/ads/*", "allow"): 6,
        ("ruled.com", "/ads/*", "allow"): 30,
    }
    purities = {row["purity"] for row in result if row["host"] == "tiny.org"}
    assert list(purities) == [pytest.approx((1 + 4 * 84 / 264) / 5)]


def test_distinguishes_branches_at_any_depth(spark):
    prefix, trap_path = "/a/b/c/d/e/f", "/loop" * 2000
    rows = [
        *((f"http://deep.org{prefix}/ads/{n}", True) for n in range(20)),
        *((f"http://deep.org{prefix}/news/{n}", False) for n in range(20)),
        *((f"http://trap.org{trap_path}/ads", True) for _ in range(20)),
        *((f"http://trap.org{trap_path}/news", False) for _ in range(20)),
        (f"http://rare.org{trap_path}", None),
    ]
    result = collect_records(
        filter_urls(make_parquet_df(spark, rows, PAGES_SCHEMA), col("bad"))
    )
    assert to_multiset(result, "template", "verdict") == {
        (f"{prefix}/ads/*", "block"): 20,
        (f"{prefix}/news/*", "allow"): 20,
        (f"{trap_path}/ads", "block"): 20,
        (f"{trap_path}/news", "allow"): 20,
        ("/*" * 2000, "allow"): 1,
    }


def test_pools_labels_of_siblings_that_differ_from_largest(spark):
    rows = [
        *((f"http://a.org/news?{n}", False) for n in range(200)),
        *((f"http://a.org/forum?{n}", n < 10) for n in range(100)),
        *(
            (f"http://a.org/ad{n % 10}?{n}", True if n < 20 else None)
            for n in range(50)
        ),
        *((f"http://a.org/unknown?{n}", None) for n in range(5)),
    ]
    result = collect_records(
        filter_urls(make_parquet_df(spark, rows, PAGES_SCHEMA), col("bad"))
    )
    assert to_multiset(result, "template", "verdict") == {
        ("/news", "allow"): 200,
        ("/forum", "allow"): 100,
        ("/ad9", "block"): 50,
        ("/unknown", "allow"): 5,
    }


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(make_parquet_df(spark, [], PAGES_SCHEMA), col("bad")).isEmpty()


def test_url_verdicts_uses_document_labels_without_python_udfs(spark, tmp_path):
    hosts = ("good.org", "toxic.org", "poor.org")
    pages = [(n, f"http://{hosts[n % 3]}/2020/{n}.html?p=1") for n in range(150)]
    labels = [(n, int(n % 3 != 2), int(n % 3 == 1)) for n in range(90)] + [
        (None, None, None)
    ]
    make_parquet_df(spark, pages, "page_id long, url string").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels_df = make_parquet_df(spark, labels, "doc_id long, quality long, toxic long")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert "Python" not in get_physical_plan(
        verdicts_df
    ) and "Arrow" not in get_physical_plan(verdicts_df)
    expected = dict.fromkeys(zip(hosts, ("allow", "block", "block")), 50)
    assert to_multiset(collect_records(verdicts_df), "host", "verdict") == expected
