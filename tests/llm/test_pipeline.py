from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    to_multiset,
    make_edge_case_rows,
    generate_text,
    collect_records,
    make_parquet_df,
    add_conflicting_columns,
)
from tripstar.llm.queries import read_corpus_table
from tripstar.scratch import materialize


def write_corpus_tables(spark, output_dir, docs, labels, items) -> str:
    tables = {
        "documents": add_conflicting_columns(
            make_parquet_df(spark, docs, "doc_id long, text string, source string"),
            "score",
            "copy",
        ),
        "labels": make_parquet_df(spark, labels, "doc_id long, quality long"),
        "benchmark": make_parquet_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The low-quality documents, duplicates and leaked benchmark item are synthetic.
    clean = [(n, generate_text(n, 120), "big" if n % 5 else None) for n in range(200)]
    low_quality = [
        (n, generate_text(n, 120).replace(" ", "### "), "big") for n in range(200, 240)
    ]
    duplicates = [
        (300, generate_text(3, 120), "big"),
        (301, generate_text(4, 120).replace(" ", "  ", 3), "big"),
    ]
    contaminated = [(400, f"{generate_text(400, 100)} {generate_text(999, 25)}", "big")]
    docs = (
        clean
        + low_quality
        + duplicates
        + contaminated
        + [(*row, "odd") for row in make_edge_case_rows()]
    )
    labels = [(n, int(n < 200)) for n in range(0, 240, 2)] + [
        (n, 1) for n in range(900, 908)
    ]
    sf_dir = write_corpus_tables(
        spark, tmp_path, docs, labels, [(1, generate_text(999, 25))]
    )

    df = read_corpus_table(spark, sf_dir, "documents")
    stage_outputs = []
    input_dtypes = df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_dtypes
        df = materialize(stage(spark, df, sf_dir))
        stage_outputs.append(collect_records(df))
    filtered, deduped, decontaminated, mixed, sharded = (
        to_multiset(records, "doc_id", "text", "source") for records in stage_outputs
    )

    assert Counter(docs) - filtered == Counter(low_quality)
    assert set(duplicates) <= (filtered - deduped).keys() and max(deduped.values()) == 1
    assert (
        deduped - decontaminated == Counter(contaminated)
        and set(clean) <= decontaminated.keys()
    )
    assert mixed.keys() < decontaminated.keys() and max(mixed.values()) > 1
    assert sharded == mixed
    assert to_multiset(stage_outputs[-1], "shard", "slot") == {
        (n % 8, n // 8): 1 for n in range(mixed.total())
    }
    assert to_multiset(stage_outputs[-1], "score", "copy").keys() == {("score", "copy")}
    assert_conflicting_columns_preserved(stage_outputs[-1])
    assert (
        to_multiset(
            collect_records(corpus_pipeline.run(spark, sf_dir)),
            "doc_id",
            "text",
            "source",
        )
        == sharded
    )


def test_handles_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus_tables(spark, tmp_path, [], [], [])
    )
    assert result.columns[-2:] == ["shard", "slot"] and result.isEmpty()
