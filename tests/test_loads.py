from datetime import date

import pytest
from hypothesis import settings
from hypothesis import strategies as st

from tests.batches import FIRST_BATCH, SECOND_BATCH, MALFORMED_BATCH, make_raw_rows
from tests.support import (
    make_df,
    collect_sorted_rows,
    run_sql,
    collect_star_rows,
    crash_after_commit,
    crash_before_commit,
)
from tripstar.plans import ingest
from tripstar.plans.ingest.backfill import MERGE_LOG, QUARANTINE, backfill, merge_trips
from tripstar.plans.ingest.dry_runs import NEW_DATASOURCES
from tripstar.plans.reports import questions, summary
from tripstar.schema import DATASOURCES, FACTS, LOCATIONS, RAW_TRIPS, UPLOAD_LOG
from tripstar.sources.tables import Star, read_star, read_table
from tripstar.sources.warehouse import Warehouse
from tripstar.statements import sql_statement


@pytest.fixture
def uploads(spark):
    return make_df(
        spark,
        RAW_TRIPS,
        make_raw_rows({1: FIRST_BATCH, 2: MALFORMED_BATCH, 3: SECOND_BATCH}),
    )


points = st.sampled_from(["1 1", "1.0 1", "2 2", "3 3", "4 4", "5 5", "6 6", "7 7"])
trips = st.tuples(
    st.sampled_from(["", "Alder", "Birch"]), points, points, st.sampled_from("abcd")
)


def test_backfill_loads_one_batch_and_quarantines_invalid_rows_unchanged(
    spark, root, uploads
):
    warehouse = Warehouse(spark, root)
    backfill(warehouse, uploads)
    backfill(warehouse, uploads)
    assert warehouse.read(FACTS).count() == 9
    # Within one batch, the second upload's origin gets an ID before the first upload's destination.
    assert (6, "Dogwood", "-30.5", "-3.5") in collect_sorted_rows(
        warehouse.read(LOCATIONS)
    )
    invalid_row = make_raw_rows({2: MALFORMED_BATCH})[1]
    assert collect_sorted_rows(warehouse.read(QUARANTINE)) == [
        (*invalid_row, "datasource_missing,origin_point")
    ]
    log_rows = collect_sorted_rows(
        warehouse.read(UPLOAD_LOG), "upload_id", "status", "facts_added"
    )
    assert log_rows == [(1, "loaded", 6), (2, "partial", 1), (3, "loaded", 2)]


def test_merge_trips_is_idempotent(stocked, uploads):
    merge_trips(stocked, uploads)
    merged_tables = collect_star_rows(stocked)
    merge_trips(stocked, uploads)
    assert collect_star_rows(stocked) == merged_tables
    assert [len(rows) for rows in merged_tables] == [9, 5, 9]
    assert collect_sorted_rows(stocked.read(MERGE_LOG)) == [(0, 9, 1), (1, 8, 1)]


@pytest.mark.parametrize("upsert", [ingest.upsert_datasources, ingest.upsert_locations])
def test_upsert_is_idempotent(spark, folders, root, upsert):
    first_run = collect_sorted_rows(upsert(spark, folders["odd"], root))
    assert any(is_new for *_, is_new in first_run)
    assert collect_sorted_rows(upsert(spark, folders["odd"], root)) == [
        (*row[:-1], False) for row in first_run
    ]


def test_upserting_origins_then_destinations_matches_full_upsert(spark, folders, root):
    ingest.upsert_origins(spark, folders["odd"], root)
    two_step_df = ingest.upsert_destinations(spark, folders["odd"], root)
    one_step_df = ingest.upsert_locations(spark, folders["odd"])
    assert collect_sorted_rows(two_step_df.drop("is_new")) == collect_sorted_rows(
        one_step_df.drop("is_new")
    )


def test_ingest_report_attributes_new_datasources_to_uploads(spark, folders, root):
    report_df = ingest.ingest_report(spark, folders["odd"], root)
    counts = collect_sorted_rows(report_df, "upload_id", "new_datasources")
    new_sources = collect_sorted_rows(
        Warehouse(spark, root).read(NEW_DATASOURCES), "upload_id", "source_name"
    )
    assert [id_ for id_, _ in new_sources] == [
        id_ for id_, count in counts for _ in range(count)
    ]
    assert {"beacon", "a,b"} <= {name for _, name in new_sources}


def test_daily_summary_counts_each_upload_exactly_once(spark, folders, root):
    folder = folders["odd"]
    raw_df = read_table(spark, folder, RAW_TRIPS)
    star = read_star(spark, folder)
    summary.create_summary(Warehouse(spark, root), star.facts, star.datasources)
    with crash_after_commit():
        summary.merge_into_summary(
            Warehouse(spark, root), raw_df.filter("upload_id < 8")
        )
    with crash_before_commit():
        summary.refresh_daily_summary(spark, folder, root)

    summary_df = summary.refresh_daily_summary(spark, folder, root)
    columns = ("source_name", "trip_date", "trips")
    expected = run_sql(folder, sql_statement("refresh_daily_summary"))
    assert collect_sorted_rows(summary_df, *columns) == collect_sorted_rows(
        expected, *columns
    )
    assert collect_sorted_rows(
        summary.refresh_daily_summary(spark, folder, root)
    ) == collect_sorted_rows(summary_df)


def test_latest_datasource_depends_on_number_of_top_regions(spark, stocked):
    def get_latest_datasource(top_n):
        return collect_sorted_rows(
            questions.latest_datasource_top_regions(spark, stocked.root, top_n)
        )

    assert get_latest_datasource(2) == [("kiosk", 1, "Alder", date(2021, 3, 30))]
    assert get_latest_datasource(3) == [("tram", 4, "Cedar", date(2021, 4, 2))]


def test_null_region_counts_toward_top_n_but_is_excluded_from_result(stocked):
    star = Star.of(stocked)
    null_region_star = star._replace(locations=star.locations.replace("Alder", None))
    assert (
        collect_sorted_rows(
            questions.get_latest_datasource_in_top_regions(null_region_star, 1)
        )
        == []
    )
    assert collect_sorted_rows(
        questions.get_latest_datasource_in_top_regions(null_region_star, 2), "region"
    ) == [("Birch",)]


def test_regions_for_datasource_are_sorted_nulls_last(spark, stocked):
    def get_regions(source_name):
        regions_df = questions.regions_for_datasource(spark, stocked.root, source_name)
        return [row.region for row in regions_df.collect()]

    stocked.commit(replace={LOCATIONS: stocked.read(LOCATIONS).replace("Alder", None)})
    assert get_regions("kiosk") == ["Birch", "Cedar", None]
    assert get_regions("Kiosk") == []
    stocked.commit(append={DATASOURCES: make_df(spark, DATASOURCES, [(9, "kiosk")])})
    with pytest.raises(questions.AmbiguousDatasourceError):
        get_regions("kiosk")
