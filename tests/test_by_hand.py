"""Test reports and audits on a small synthetic dataset against hand-computed results."""

import math
from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from tests.support import collect_sorted_rows, write_tables
from tripstar import schema
from tripstar.catalog import JOBS

WED = datetime(2024, 1, 31, 8)
THU = WED + timedelta(days=1)
FRI = THU + timedelta(days=1, microseconds=1)
MON = datetime(2024, 2, 5)
DEGREE_KM = 6371 * math.pi / 180

ONE, TWO = "POINT (1 0)", "POINT (1.0 0)"

TABLES = {
    schema.LOCATIONS: [
        *[(1, "A", "0", "0"), (2, "A", "0", "1"), (3, None, "0", "1.0")],
        *[(4, "B", "x", "5"), (5, "C", "0", "1")],
    ],
    schema.DATASOURCES: [(1, "bus"), (2, "tram"), (3, "bus")],
    # Location 99 and datasource 9 are missing from the dimension tables.
    schema.FACTS: [
        (1, 1, 2, 1, WED),
        (2, 1, 2, 1, THU),
        (3, 2, 3, 1, FRI),
        (4, 3, 3, 2, FRI),
        (5, 4, 1, 9, None),
        (6, 99, 4, 2, MON),
    ],
    schema.REPORT_AREAS: [
        (1, "edge", 1.0, 0.0, 1.0, 0.0),
        (2, "swapped", 2.0, 1.0, -1.0, -1.0),
        (3, None, -1.0, -1.0, 0.5, 1.0),
    ],
    schema.RAW_TRIPS: [
        (1, 1, "", ONE, TWO, "2024-01-29", "bus"),
        (2, 1, "B", TWO, ONE, "2024-01-28 23:59:59", "bus"),
        (3, 1, "A", ONE, "POINT(1 0)", "2024-02-05 00:00:00.5", ""),
        (4, 2, "a ", ONE, "POINT (7 7)", "13/02/2025", "Bus"),
        (5, 2, "A", None, None, "03/02/2025", "bus"),
        (6, 3, "B", ONE, ONE, "03/02/2025", "tram"),
    ],
    schema.TRIP_UPLOADS: [(1, "a.csv", MON)],
}

EXPECTED = {
    "region_endpoint_counts": [
        ("A", 6, 4, 2, 1),
        ("B", 2, 2, 1, 2),
        (None, 2, 2, 1, 3),
    ],
    "latest_datasource_top_regions": [("tram", 2, "B", MON.date())],
    "latest_datasource_per_region": [
        *[("A", "bus", 1, 3, FRI), (None, "bus", 1, 3, FRI), ("B", "tram", 2, 6, MON)]
    ],
    "datasource_region_coverage": [
        *[(1, "bus", "A", 3, WED, FRI, 3), (1, "bus", None, 1, FRI, FRI, 1)],
        *[(2, "tram", None, 1, FRI, FRI, 1), (2, "tram", "B", 1, MON, MON, 1)],
        *[(9, None, "A", 1, None, None, 0), (9, None, "B", 1, None, None, 0)],
    ],
    "region_flow_matrix": [
        *[("A", "A", 2, 2, 2 / 3), ("A", None, 1, 0, 1 / 3)],
        *[(None, None, 1, 1, 1.0), ("B", "A", 1, 0, 1.0)],
    ],
    "top_routes_per_region": [
        *[
            ("A", 1, 1, 2, 2, 1, THU),
            ("A", 2, 2, 3, 1, 1, FRI),
            ("B", 1, 4, 1, 1, 1, None),
        ]
    ],
    "location_flow_balance": [
        *[
            (1, "A", 2, 1, 0, -1, THU),
            (2, "A", 1, 2, 0, 1, FRI),
            (3, None, 1, 2, 1, 1, FRI),
        ],
        *[(4, "B", 1, 1, 0, 0, MON), (5, "C", 0, 0, 0, 0, None)],
    ],
    "monthly_datasource_share": [
        ("A", date(2024, 1, 1), "bus", 1, 1.0, None),
        ("A", date(2024, 2, 1), "bus", 2, 1.0, 1.0),
        (None, date(2024, 2, 1), "tram", 1, 1.0, None),
    ],
    # Monday's trip has no matching origin: it adds a second week for areas, but not for regions.
    "weekly_average_by_region": [
        *[
            ("A", 3, 1, 3.0, date(2024, 1, 29), 3),
            (None, 1, 1, 1.0, date(2024, 1, 29), 1),
        ]
    ],
    "weekly_average_by_area": [
        *[(1, "edge", 4, 2, 2.0), (2, "swapped", 0, 2, 0.0), (3, None, 2, 2, 1.0)]
    ],
    "similar_trip_groups": [(0, 0, 100, 0, 8, 2, 1, 1), (100, 0, 100, 0, 8, 2, 2, 3)],
    "trip_distance_stats": [
        ("A", 1, 3, 3, 2 * DEGREE_KM, 2 * DEGREE_KM / 3, DEGREE_KM),
        (None, 2, 1, 1, 0.0, 0.0, 0.0),
        ("B", 9, 1, 0, None, None, None),
    ],
    "datasource_silences": [
        (1, "bus", THU, FRI, 86_400),
        (2, "tram", FRI, MON, 230_399),
    ],
    "coordinate_spelling_variants": [
        *[(2, "1", "0", 2, 2), (3, "1.0", "0", 2, 2), (5, "1", "0", 2, 2)]
    ],
    "validate_trip_rows": [
        *[(3, 1, "destination_point"), (3, 1, "datasource_missing")],
        *[(5, 2, "origin_point"), (5, 2, "destination_point")],
    ],
    "resolve_trip_keys": [
        (1, 2, 3, 1, datetime(2024, 1, 29), True),
        (2, 3, 2, 1, datetime(2024, 1, 28, 23, 59, 59), True),
        (3, 2, None, None, MON + timedelta(seconds=0.5), False),
        (4, 2, None, None, None, False),
        (5, None, None, 1, None, False),
        (6, 2, 2, 2, None, True),
    ],
    "key_match_counts": [
        ("1", "0", 4, 2, 2),
        ("1.0", "0", 1, 1, 1),
        ("7", "7", 0, 1, 0),
    ],
    "region_conflicts": [("1", "0", 3, 6, None, "B", 3)],
    "name_variants": [
        *[("region", "A", "a", 2, "A"), ("region", "a ", "a", 1, "A")],
        *[
            ("datasource", "bus", "bus", 3, "bus"),
            ("datasource", "Bus", "bus", 1, "bus"),
        ],
    ],
    "arrival_delay_by_source": [
        *[("bus", 2, 0, 1, 604_800, 604_801, 604_801), (None, 1, 1, 0, -1, -1, -1)]
    ],
    "profile_raw_columns": [
        ("region", 6, 1, 3, 1, 2, "A", 2),
        ("origin_coord", 6, 1, 2, 11, 13, ONE, 4),
        ("destination_coord", 6, 1, 4, 10, 13, ONE, 2),
        ("datetime", 6, 0, 5, 10, 21, "03/02/2025", 2),
        ("datasource", 6, 1, 3, 3, 4, "bus", 3),
    ],
    "infer_time_layouts": [
        (1, 1, "iso", datetime(2024, 1, 29)),
        (2, 1, "iso", datetime(2024, 1, 28, 23, 59, 59)),
        (3, 1, "iso", MON + timedelta(seconds=0.5)),
        (4, 2, "dd/MM/yyyy", datetime(2025, 2, 13)),
        (5, 2, "dd/MM/yyyy", datetime(2025, 2, 3)),
        (6, 3, "MM/dd/yyyy", datetime(2025, 3, 2)),
    ],
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


def to_rounded_multiset(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, tables, name):
    assert to_rounded_multiset(
        collect_sorted_rows(JOBS[name](spark, tables))
    ) == to_rounded_multiset(EXPECTED[name])
