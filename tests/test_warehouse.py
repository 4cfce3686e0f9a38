import shutil
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from tests.batches import FACT_ROWS, STAR_ROWS
from tests.support import make_df, collect_sorted_rows, collect_star_rows
from tripstar.schema import DATASOURCES, FACTS, LOCATIONS, Table
from tripstar.sources.tables import read_star, writable_warehouse
from tripstar.sources.warehouse import ConcurrentWriteError, Warehouse

MONTHLY_TABLE = Table(
    "monthly", {"time": "timestamp_ntz", "value": "bigint"}, month_of="time"
)


def test_commit_resolves_columns_by_name_and_fills_missing_with_null(spark, root):
    warehouse = Warehouse(spark, root)
    df = spark.range(1).selectExpr("'x' AS other", "'5' AS longitude", "7 AS id")
    warehouse.commit(append={LOCATIONS: df})
    assert collect_sorted_rows(warehouse.read(LOCATIONS)) == [(7, None, None, "5")]


def test_multi_table_commit_is_atomic(spark, stocked):
    failing_df = spark.range(1).select(raise_error(lit("made to fail")).alias("id"))
    with pytest.raises(PySparkException):
        stocked.commit(
            append={FACTS: failing_df},
            replace={LOCATIONS: make_df(spark, LOCATIONS, [])},
        )
    assert (
        collect_star_rows(stocked)
        == collect_star_rows(Warehouse(spark, stocked.root))
        == STAR_ROWS
    )


def test_second_concurrent_writer_is_rejected(spark, stocked):
    stale_writer = Warehouse(spark, stocked.root)
    stocked.commit(append={DATASOURCES: make_df(spark, DATASOURCES, [(5, "first")])})
    with pytest.raises(ConcurrentWriteError):
        stale_writer.commit(
            append={DATASOURCES: make_df(spark, DATASOURCES, [(5, "second")])}
        )
    assert collect_sorted_rows(Warehouse(spark, stocked.root).read(DATASOURCES))[
        4:
    ] == [(5, "first")]


def test_overwrite_preserves_highest_id_and_earlier_snapshots(spark, stocked):
    snapshot_df = stocked.read(FACTS)
    stocked.commit(replace={FACTS: snapshot_df.filter("id < 3")})
    reopened = Warehouse(spark, stocked.root)
    assert collect_sorted_rows(reopened.read(FACTS)) == FACT_ROWS[:2]
    assert reopened.highest_id(FACTS) == 8
    assert collect_sorted_rows(snapshot_df) == FACT_ROWS


def test_unreferenced_folders_are_listed_after_overwrite(spark, root):
    warehouse = Warehouse(spark, root)
    tables = {
        FACTS: make_df(spark, FACTS, FACT_ROWS),
        MONTHLY_TABLE: make_df(spark, MONTHLY_TABLE, [(None, 1)]),
    }
    warehouse.commit(append=tables)
    assert warehouse.unused_folders() == []
    snapshot_df = warehouse.read(FACTS)
    warehouse.commit(replace={FACTS: snapshot_df})
    (unused_folder,) = warehouse.unused_folders()
    assert all(unused_folder in path for path in snapshot_df.inputFiles())


def test_plain_input_tables_are_never_modified(spark, plain_star):
    warehouse = writable_warehouse(spark, plain_star)
    warehouse.commit(replace={FACTS: make_df(spark, FACTS, [])})
    assert [collect_sorted_rows(df) for df in read_star(spark, plain_star)] == STAR_ROWS


def test_warehouse_with_only_reports_is_seeded_from_input_tables(
    spark, plain_star, root
):
    Warehouse(spark, root).commit(create=[MONTHLY_TABLE])
    assert collect_star_rows(writable_warehouse(spark, plain_star, root)) == STAR_ROWS


def test_warehouse_can_be_copied_to_another_path(spark, root, tmp_path):
    Warehouse(spark, root).commit(append={FACTS: make_df(spark, FACTS, FACT_ROWS)})
    facts_df = Warehouse(spark, shutil.copytree(root, str(tmp_path / "the copy"))).read(
        FACTS
    )
    assert collect_sorted_rows(facts_df) == FACT_ROWS
    assert all("/the%20copy/" in path for path in facts_df.inputFiles())


def test_only_specified_month_partitions_are_overwritten(spark, root):
    january, february, march = (datetime(2024, month, 1) for month in (1, 2, 3))
    warehouse = Warehouse(spark, root)
    warehouse.commit(
        append={
            MONTHLY_TABLE: make_df(spark, MONTHLY_TABLE, [(january, 1), (february, 2)])
        }
    )
    january_files = warehouse.read(MONTHLY_TABLE, [202401]).inputFiles()
    replacement_df = make_df(spark, MONTHLY_TABLE, [(march, 3)])
    warehouse.commit(replace={MONTHLY_TABLE: replacement_df}, months=[202402, 202403])
    assert collect_sorted_rows(warehouse.read(MONTHLY_TABLE)) == [
        (january, 1),
        (march, 3),
    ]
    assert warehouse.read(MONTHLY_TABLE, [202401]).inputFiles() == january_files
