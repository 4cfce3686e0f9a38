"""Jobs for ingesting trips into the warehouse."""

from tripstar.plans.ingest.backfill import ingest_with_quarantine, merge_new_trips
from tripstar.plans.ingest.dry_runs import (
    infer_time_layouts,
    ingest_report,
    key_match_counts,
    resolve_trip_keys,
    stage_trips,
    validate_trip_rows,
)
from tripstar.plans.ingest.members import (
    distinct_datasources,
    distinct_locations,
    upsert_datasources,
    upsert_destinations,
    upsert_locations,
    upsert_origins,
)

__all__ = [
    "distinct_datasources",
    "distinct_locations",
    "infer_time_layouts",
    "ingest_report",
    "ingest_with_quarantine",
    "key_match_counts",
    "merge_new_trips",
    "resolve_trip_keys",
    "stage_trips",
    "upsert_datasources",
    "upsert_destinations",
    "upsert_locations",
    "upsert_origins",
    "validate_trip_rows",
]
