"""Check the physical plans Spark generates when no table is small enough to broadcast."""

import re

import pytest

from tests.support import get_physical_plan
from tripstar.catalog import JOBS

LAZY_JOBS = [
    "calendar_rollup",
    "check_foreign_keys",
    "datasource_region_coverage",
    "datasource_silences",
    "key_match_counts",
    "latest_datasource_per_region",
    "latest_datasource_top_regions",
    "location_flow_balance",
    "monthly_datasource_share",
    "region_conflicts",
    "region_flow_matrix",
    "regions_for_datasource",
    "resolve_trip_keys",
    "similar_trip_groups",
    "top_routes_per_region",
    "trip_distance_stats",
    "weekday_hour_profile",
]


@pytest.fixture
def plan_of(spark, folders, no_broadcasts):
    return lambda name: get_physical_plan(JOBS[name](spark, folders["typical"]))


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_broadcast_cartesian_join_python_udf_or_single_partition(
    plan_of, name
):
    assert not re.search(
        "Broadcast|Cartesian|EvalPython|SinglePartition", plan_of(name)
    )


@pytest.mark.parametrize("name", ["stage_trips", "validate_trip_rows"])
def test_row_level_jobs_do_not_shuffle(plan_of, name):
    assert "Exchange" not in plan_of(name)


def test_latest_datasource_query_scans_facts_once_and_prunes_coordinates(plan_of):
    plan = plan_of("latest_datasource_top_regions")
    assert plan.count("fact_trips.parquet") == 1
    assert "latitude" not in plan


def test_latest_datasource_query_uses_hash_aggregate_for_trip_endpoints(plan_of):
    plan = plan_of("latest_datasource_top_regions")
    assert not re.search(r"SortAggregate\(key=\[location_id", plan)
    assert re.search(r"HashAggregate\(keys=\[location_id.*partial_max\(datetime", plan)


def test_filters_are_pushed_down_to_scan(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(datasource_id,", plan_of("regions_for_datasource")
    )


def test_top_routes_applies_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("top_routes_per_region")
