import os
import random
from collections import Counter, defaultdict
from unittest.mock import patch

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_documents_df,
    make_edge_case_rows,
    collect_records,
    make_parquet_df,
    add_conflicting_columns,
)
from tests.support import settings
from tripstar.llm import lines
from tripstar.llm.lines import remove_repeated_lines
from tripstar.llm.prefix_doubling import build_suffix_array
from tripstar.llm.queries import documents_without_repeated_lines

# Many small partitions and batches, so that ties cross their borders.
SMALL_BATCH_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def reference_remove_repeated_lines(rows, min_lines=1, min_chars=1) -> Counter:
    earlier, result = defaultdict(list), Counter()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        own, gone = text.split("\n") if text else [], set()
        for start, line in enumerate(own):
            matches = (
                os.path.commonprefix([tuple(own[start:]), of]) for of in earlier[line]
            )
            run = max(matches, key=len, default=())
            if len(run) >= min_lines and sum(map(len, run)) >= min_chars:
                gone.update(range(start, start + len(run)))
            earlier[line].append(tuple(own[start:]))
        kept = "\n".join(line for at, line in enumerate(own) if at not in gone)
        result[doc_id, kept if gone else text, len(own), len(gone)] += 1
    return result


def result_to_multiset(result: list[dict]) -> Counter:
    return to_multiset(result, "doc_id", "text", "n_lines", "n_removed")


def test_maximal_runs_by_hand(spark):
    rows = [
        (1, "head\na\nfoot"),
        (2, "head\nb\n\nfoot"),
        (3, "new\nhead\nb\n\nx\nb"),
        (4, "b\n"),
    ]
    result = (
        remove_repeated_lines(make_documents_df(spark, rows), min_chars=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == ["head\na\nfoot", "b\n", "new\nx\nb", "b\n"]
    assert [row.removed_runs for row in result] == [[], [(0, 1), (3, 1)], [(1, 3)], []]


def test_the_job_deletes_short_lines_between_unique_ones(spark, tmp_path):
    rows = [(n, f"first {n}\nShare\nsecond {n}\n\nthird {n}") for n in range(25)]
    rows.append((25, "x\nonce\nx"))
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = (
        documents_without_repeated_lines(spark, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    later = [f"first {n}\nsecond {n}\n\nthird {n}" for n in range(1, 25)]
    assert [row.text for row in result] == [rows[0][1], *later, "x\nonce"]
    assert [row.removed_runs for row in result] == [[], *[[(1, 1)]] * 24, [(2, 1)]]


@pytest.mark.parametrize("min_lines, min_chars", [(3, 0), (1, 12)])
def test_matches_brute_force_with_a_hot_line(spark, min_lines, min_chars):
    draw = random.Random(min_lines)
    choices = ["hot"] * 4 + ["", "b", "longer line", "ü"]
    texts = [
        "\n".join(
            draw.choice([*choices, f"once {n} {at}"])
            for at in range(draw.randrange(20))
        )
        for n in range(70)
    ]
    rows = list(enumerate([*texts, *texts[:5], *[texts[7]] * 20, "hot\n" * 25]))
    small_blocks = patch.multiple(lines, _BLOCK_SUFFIXES=32, _BLOCKS_PER_MERGE=8)
    with settings(spark, SMALL_BATCH_CONF), small_blocks:
        docs = make_documents_df(spark, rows)
        result = collect_records(
            remove_repeated_lines(docs, min_lines=min_lines, min_chars=min_chars)
        )
    assert result_to_multiset(result) == reference_remove_repeated_lines(
        rows, min_lines, min_chars
    )


def test_the_suffix_array_and_its_lcp_values(spark):
    draw = random.Random(3)
    sequences = [
        tuple(draw.choices((0, 0, 0, 1, 2), k=draw.randint(1, 15))) for _ in range(25)
    ]
    rows = [
        (key, at, symbol)
        for key, of in enumerate(sequences)
        for at, symbol in enumerate(of)
    ]
    symbols = make_parquet_df(spark, rows, "key long, position long, symbol long")
    with settings(spark, SMALL_BATCH_CONF):
        found = build_suffix_array(symbols, ["symbol"]).orderBy("index").collect()
    expected = sorted((sequences[key][at:], key, at) for key, at, _ in rows)
    assert found == [
        (index, key, at, len(os.path.commonprefix([suffix, before])))
        for index, ((before, *_), (suffix, key, at)) in enumerate(
            zip([((),), *expected], expected)
        )
    ]


def test_odd_rows(spark):
    result = collect_records(
        remove_repeated_lines(
            add_conflicting_columns(
                make_documents_df(spark, make_edge_case_rows()), "n_lines"
            )
        )
    )
    assert result_to_multiset(result) == reference_remove_repeated_lines(
        make_edge_case_rows()
    )
    assert_conflicting_columns_preserved(result)


def test_an_empty_table(spark):
    result = remove_repeated_lines(make_documents_df(spark, []))
    assert result.columns == ["doc_id", "text", "n_lines", "n_removed", "removed_runs"]
    assert result.isEmpty()
