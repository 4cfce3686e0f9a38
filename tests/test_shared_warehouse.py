"""Test a single warehouse across multiple ingestion paths and repeated runs."""

import shutil
from datetime import datetime

import pytest

from tests.batches import (
    FIRST_BATCH,
    MALFORMED_BATCH,
    STAR_ROWS,
    make_csv_text,
    make_raw_rows,
)
from tests.support import collect_sorted_rows, crash_after_commit, write_tables
from tripstar import schema
from tripstar.plans import reports, upkeep
from tripstar.schema import CALENDAR, FACTS, RAW_TRIPS, UPLOAD_LOG
from tripstar.sources.tables import STAR_TABLES
from tripstar.sources.warehouse import Warehouse


def read_upload_statuses(spark, root: str) -> list[tuple]:
    return collect_sorted_rows(
        Warehouse(spark, root).read(UPLOAD_LOG), "loaded_from", "upload_id", "status"
    )


def test_daily_maintenance_matches_expected_rows_and_is_idempotent_after_crash(
    spark, root, tmp_path
):
    late_trip = "Fir,POINT (7.0 70.0),POINT (1.0 10.0),2026-01-02,tram"
    folder = write_tables(
        tmp_path / "day",
        {
            **dict(zip(STAR_TABLES, STAR_ROWS)),
            # Location 8 doesn't exist yet. The first file adds it, and a rerun must not delete it.
            schema.DELETE_REQUESTS: [(1, 6, 4), (2, 2, 3), (3, 8, None)],
            schema.TRIP_FILES: [
                (1, "a", make_csv_text([late_trip])),
                (2, "b", make_csv_text(MALFORMED_BATCH)),
            ],
            RAW_TRIPS: make_raw_rows({1: MALFORMED_BATCH[:1], 2: [FIRST_BATCH[4]]}),
            schema.WITHDRAW_REQUESTS: [(1, 1), (2, None)],
        },
    )
    expected = [
        (
            3,
            1,
            5,
            1,
            datetime(2021, 3, 3, 10),
            "stored",
            None,
            "Alder",
            "Cedar",
            "kiosk",
            4080,
        ),
        (
            6,
            4,
            4,
            1,
            datetime(2021, 4, 1),
            "stored",
            None,
            "Cedar",
            "Cedar",
            "kiosk",
            4109,
        ),
        (9, 8, 1, 5, datetime(2026, 1, 2), "file", 1, "Fir", "Alder", "tram", 5481),
        (11, 11, 1, 2, None, "upload", 2, "Birch", "Alder", "cheap_mobile", None),
    ]
    assert (
        collect_sorted_rows(upkeep.maintain_warehouse(spark, folder, root)) == expected
    )
    with crash_after_commit():
        upkeep.maintain_warehouse(spark, folder, root)
    assert (
        collect_sorted_rows(upkeep.maintain_warehouse(spark, folder, root)) == expected
    )
    assert read_upload_statuses(spark, root) == [
        *[("file", 1, "loaded"), ("file", 2, "rejected")],
        *[("upload", 1, "withdrawn"), ("upload", 2, "loaded")],
    ]


def test_trips_by_calendar_day_uses_stored_calendar(spark, folders, root):
    upkeep.extend_calendar(spark, folders["typical"], root)
    warehouse = Warehouse(spark, root)
    daily_counts = reports.trips_by_calendar_day(spark, root).toArrow()
    assert collect_sorted_rows(daily_counts, *CALENDAR.columns) == collect_sorted_rows(
        warehouse.read(CALENDAR)
    )
    assert (
        sum(daily_counts["trips"].to_pylist()) == warehouse.read(FACTS).dropna().count()
    )

    warehouse.commit(replace={CALENDAR: warehouse.read(CALENDAR).filter("year = 2025")})
    assert reports.trips_by_calendar_day(spark, root).count() == 365


def test_warehouse_opens_at_latest_version(spark, root):
    warehouse = Warehouse(spark, root)
    for version in range(19):
        assert Warehouse(spark, root).version == version
        warehouse.commit(create=[FACTS])
