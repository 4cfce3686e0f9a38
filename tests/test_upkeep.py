import json
from datetime import date, datetime
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.batches import DATASOURCE_ROWS, FACT_ROWS, LOCATION_ROWS, STAR_ROWS
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_df,
    collect_sorted_rows,
    settings,
    collect_star_rows,
    crash_before_commit,
)
from tripstar.plans import quality, upkeep
from tripstar.plans.upkeep.deletes import delete_members
from tripstar.plans.upkeep.imports import IMPORT_QUARANTINE
from tripstar.plans.upkeep.layout import cluster_tables
from tripstar.plans.upkeep.repairs import MERGED_LOCATIONS
from tripstar.schema import (
    CALENDAR,
    DELETE_REQUESTS,
    FACTS,
    IMPORTED,
    LOCATIONS,
    RAW_TRIPS,
)
from tripstar.sources.warehouse import Warehouse


def test_location_delete_cascades_to_trips_by_origin_or_destination(spark, stocked):
    requests_df = make_df(spark, DELETE_REQUESTS, [(1, 2, None)])
    with crash_before_commit():
        delete_members(stocked, requests_df)
    assert collect_star_rows(Warehouse(spark, stocked.root)) == STAR_ROWS

    delete_members(stocked, requests_df)
    assert collect_star_rows(stocked) == [
        [row for row in LOCATION_ROWS if row[0] != 2],
        DATASOURCE_ROWS,
        [row for row in FACT_ROWS if row[0] in (3, 4, 6, 7, 8)],
    ]
    assert quality.check_foreign_keys(spark, stocked.root, imported=False).isEmpty()


def test_repairs_are_idempotent(spark, stocked):
    stocked.commit(
        append={
            LOCATIONS: make_df(
                spark, LOCATIONS, [(8, "Elm", "10.0", "1.0"), (9, "Fir", "0", "0")]
            ),
            FACTS: make_df(spark, FACTS, [(9, 8, *FACT_ROWS[0][2:])]),
        }
    )
    for expected_changes in (1, 0):
        merged_df = upkeep.merge_duplicate_locations(spark, stocked.root)
        assert merged_df.filter("repointed").count() == expected_changes
        assert (
            upkeep.deduplicate_facts(spark, stocked.root).filter("copies > 1").count()
            == expected_changes
        )
        assert (
            upkeep.prune_unused_members(spark, stocked.root).count() == expected_changes
        )

    repaired = Warehouse(spark, stocked.root)
    assert collect_star_rows(repaired) == STAR_ROWS
    assert collect_sorted_rows(repaired.read(MERGED_LOCATIONS)) == [(8, 1)]
    assert repaired.highest_id(LOCATIONS) == repaired.highest_id(FACTS) == 9


def test_extend_calendar_adds_whole_years_and_preserves_ids(spark, stocked):
    def add_trip_and_extend(year):
        trip_df = make_df(spark, FACTS, [(year, 1, 1, 1, datetime(year, 6, 1))])
        Warehouse(spark, stocked.root).commit(append={FACTS: trip_df})
        return collect_sorted_rows(
            upkeep.extend_calendar(spark, stocked.root), "time_id", "full_date"
        )

    assert add_trip_and_extend(2028)[::365] == [
        (5480, date(2028, 1, 1)),
        (5845, date(2028, 12, 31)),
    ]
    assert add_trip_and_extend(2026)[0] == (5846, date(2026, 1, 1))
    assert add_trip_and_extend(2015) == []
    assert Warehouse(spark, stocked.root).read(CALENDAR).count() == 5479 + 366 + 365


def test_clustering_sorts_rows_and_splits_hot_key_across_files(spark, root):
    warehouse = Warehouse(spark, root)
    facts_df = spark.range(9000).selectExpr(
        "id",
        "if(id % 2 = 0, 3, pmod(hash(id), 7)) AS datasource_id",
        "if(id % 2 = 0, 5, pmod(hash(id, 1), 900)) AS location_orig_id",
    )
    warehouse.commit(append={FACTS: facts_df})
    original_rows = collect_sorted_rows(warehouse.read(FACTS))
    cluster_keys = ["datasource_id", "location_orig_id"]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        cluster_tables(warehouse, {FACTS: cluster_keys})

    paths = sorted(urlparse(uri).path for uri in warehouse.read(FACTS).inputFiles())
    rows_per_file = [
        pq.read_table(path, columns=cluster_keys).to_pylist() for path in paths
    ]
    keys_in_file_order = [tuple(row.values()) for rows in rows_per_file for row in rows]
    assert keys_in_file_order == sorted(keys_in_file_order)
    assert max(map(len, rows_per_file)) < 9000 / 4
    assert collect_sorted_rows(warehouse.read(FACTS)) == original_rows


def test_every_imported_fact_is_merged_or_quarantined(spark, folders, root):
    merged_df = upkeep.merge_imported_warehouse(spark, folders["odd"], root)
    quarantined_rows = collect_sorted_rows(
        Warehouse(spark, root).read(IMPORT_QUARANTINE)
    )
    quarantined_facts = [row for row in quarantined_rows if row[0] == "import_facts"]
    assert (
        0
        < merged_df.count()
        == len(EDGE_CASE_TABLES[IMPORTED[FACTS]]) - len(quarantined_facts)
    )
    assert [
        (*json.loads(content).values(), reasons)
        for table, _, content, reasons in quarantined_rows
        if table == "import_datasources"
    ] == [
        (None, "a", "null_id"),
        *[(2, "b", "repeated_id")] * 2,
        (3, "c", "repeated_id"),
        (3, "d", "repeated_id"),
        (4, None, "null_source_name"),
        (5, "e" * 256, "too_long"),
    ]
