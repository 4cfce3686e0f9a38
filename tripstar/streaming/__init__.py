"""Structured Streaming jobs that incrementally process input folders.

Each run processes the data that has arrived since the previous run, then stops. Trips can arrive
months late, so no job uses a watermark or drops late data.
"""

from tripstar.streaming.facts import (
    stream_datasource_regions,
    stream_latest_datasource_top_regions,
)
from tripstar.streaming.raw_trips import (
    stream_deduplicate_trips,
    stream_hourly_region_counts,
)
from tripstar.streaming.spells import stream_location_busy_spells

__all__ = [
    "stream_datasource_regions",
    "stream_deduplicate_trips",
    "stream_hourly_region_counts",
    "stream_latest_datasource_top_regions",
    "stream_location_busy_spells",
]
