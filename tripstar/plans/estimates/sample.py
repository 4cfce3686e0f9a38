"""Stratified sampling of the fact table."""

from pyspark.sql import DataFrame, SparkSession

from tripstar.operators.selection import stratified_sample
from tripstar.operators.star_joins import with_origin_region
from tripstar.sources.tables import read_facts_and_locations


def sample_trips_by_region(
    spark: SparkSession, folder: str, fraction: float = 0.05, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample covering every origin region, with sampling weights."""
    trips = with_origin_region(*read_facts_and_locations(spark, folder))
    return stratified_sample(trips, "region", "id", fraction, seed)
