"""Sketch- and sample-based approximations for queries that are too expensive to run exactly."""

from tripstar.plans.estimates.sample import sample_trips_by_region
from tripstar.plans.estimates.sketches import (
    approx_distinct_locations,
    approx_frequent_points,
)

__all__ = [
    "approx_distinct_locations",
    "approx_frequent_points",
    "sample_trips_by_region",
]
