"""Helpers for writing small tables and for comparing results."""

import io
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tripstar.schema import Table
from tripstar.sources.files import SharedPath
from tripstar.sources.tables import Star, Store
from tripstar.statements import sql_statement

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.ddl)


def write_tables(folder: Path, tables: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write each table to a single Parquet file in `folder`."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in tables.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def append_file(folder: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Add a part file to a table directory, with an mtime one year before the previous file's."""
    table_dir = folder / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(make_arrow_table(table, rows), table_dir / f"{part_number}.parquet")
    mtime = datetime(2025 - part_number, 1, 1).timestamp()
    os.utime(table_dir / f"{part_number}.parquet", (mtime, mtime))


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in `folder`."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            path_glob = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path_glob}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples. Nulls sort first, and double columns only break ties."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.schema.types[i] == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def collect_star_rows(store: Store) -> list[list[tuple]]:
    return [collect_sorted_rows(df) for df in Star.of(store)]


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        with redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(
    result_df: DataFrame, statement_name: str, folder: str | Path
) -> None:
    """Assert that the result has the same columns, types and rows as the named SQL statement."""
    actual = result_df.toArrow()
    expected = run_sql(folder, sql_statement(statement_name))
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} != {_get_column_types(expected)}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changes}
    try:
        for name, value in changes.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def crash_before_commit():
    """Simulate and expect a crash after a job writes its files but before it commits them."""
    return _simulate_crash(lambda path, text: None)


def crash_after_commit():
    """Simulate and expect a crash right after a commit, before the job can acknowledge it."""
    return _simulate_crash(SharedPath.publish_text)


@contextmanager
def _simulate_crash(last_step):
    def crash(path, text):
        last_step(path, text)
        raise RuntimeError("simulated crash")

    with patch.object(SharedPath, "publish_text", crash):
        with pytest.raises(Exception, match="simulated crash"):
            yield


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type)) for field in table.schema]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
