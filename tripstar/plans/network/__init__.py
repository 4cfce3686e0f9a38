"""Graph analytics with locations as nodes and trips as edges."""

from tripstar.plans.network.trip_graph import (
    hops_from_busiest_location,
    location_components,
    location_rank,
)

__all__ = ["hops_from_busiest_location", "location_components", "location_rank"]
