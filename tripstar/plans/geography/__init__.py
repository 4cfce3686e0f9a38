"""Geospatial reports. Only locations with numeric coordinates are used."""

from tripstar.plans.geography.areas import weekly_average_by_area
from tripstar.plans.geography.cells import hotspot_zones, similar_trip_groups
from tripstar.plans.geography.distances import (
    approx_distance_quantiles,
    snap_points_to_locations,
    trip_distance_stats,
)

__all__ = [
    "approx_distance_quantiles",
    "hotspot_zones",
    "similar_trip_groups",
    "snap_points_to_locations",
    "trip_distance_stats",
    "weekly_average_by_area",
]
