"""Synthetic text and edge-case data for testing the corpus operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripstar.scratch import materialize

SYLLABLES = "ka lo mi ren tu sha ve dor ni ba qué öl".split()

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row key count part rank position fingerprint rate copies shape runs spans a.b".split()

_ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate random words. Texts with different seeds share phrases only by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_parquet_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str, parts: int = 3
) -> DataFrame:
    """Create a Parquet-backed DataFrame, matching how operators receive their input."""
    fields = dict(field.split() for field in ddl.split(", "))
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in fields.items()})
    arrow_table = pa.Table.from_pylist(
        [dict(zip(fields, row, strict=True)) for row in rows], schema
    )
    return materialize(spark.createDataFrame(arrow_table, ddl).repartition(parts))


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], parts: int = 3
) -> DataFrame:
    return make_parquet_df(spark, rows, "doc_id long, text string", parts)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with null, duplicate or extreme ids and null, empty, wordless, duplicate or very long texts."""
    return [
        (-5, generate_text(901, 90)),
        (900, None),
        (901, ""),
        (902, " \t\n"),
        (903, "12 345 !?"),
        (904, generate_text(902, 90)),
        (904, generate_text(902, 90)),
        (904, generate_text(903, 90)),
        (905, generate_text(904, 60_000)),
        (906, "é" * 3000),
        (907, "nul\x00byte 日本語 🙂 İstanbul"),
        (2**63 - 1, generate_text(901, 90)),
        (None, generate_text(905, 90)),
        (None, generate_text(901, 90)),
        (None, None),
    ]


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


def assert_conflicting_columns_preserved(records: list[dict]) -> None:
    assert records and all(
        row[name] == name for row in records for name in CONFLICTING_COLUMNS
    )


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(records: list[dict], *columns: str) -> Counter:
    return Counter(tuple(row[name] for name in columns) for row in records)
