"""Analytical queries and reports on the stored trips."""

from tripstar.plans.reports.flows import (
    location_flow_balance,
    region_flow_matrix,
    top_routes_per_region,
)
from tripstar.plans.reports.periods import (
    calendar_rollup,
    monthly_datasource_share,
    trips_by_calendar_day,
    weekday_hour_profile,
)
from tripstar.plans.reports.questions import (
    latest_datasource_top_regions,
    regions_for_datasource,
)
from tripstar.plans.reports.regions import (
    datasource_region_coverage,
    endpoint_join,
    latest_datasource_per_region,
    region_endpoint_counts,
    top_region_trips_latest_first,
)
from tripstar.plans.reports.series import (
    daily_region_series,
    daily_volume_anomalies,
    weekly_average_by_region,
)
from tripstar.plans.reports.summary import refresh_daily_summary

__all__ = [
    "calendar_rollup",
    "daily_region_series",
    "daily_volume_anomalies",
    "datasource_region_coverage",
    "endpoint_join",
    "latest_datasource_per_region",
    "latest_datasource_top_regions",
    "location_flow_balance",
    "monthly_datasource_share",
    "refresh_daily_summary",
    "region_endpoint_counts",
    "region_flow_matrix",
    "regions_for_datasource",
    "top_region_trips_latest_first",
    "top_routes_per_region",
    "trips_by_calendar_day",
    "weekday_hour_profile",
    "weekly_average_by_region",
]
