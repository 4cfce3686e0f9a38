"""Feed health checks for arrival delays and data gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lag

from tripstar.functions.times import seconds_between
from tripstar.operators.lookup import lookup
from tripstar.operators.selection import exact_quantiles
from tripstar.operators.staging import stage
from tripstar.operators.star_joins import with_source_name
from tripstar.schema import DATASOURCES, FACTS, RAW_TRIPS, TRIP_UPLOADS
from tripstar.scratch import materialize
from tripstar.sources.tables import read_table

DAY_SECONDS = 24 * 60 * 60
LATE_SECONDS = 7 * DAY_SECONDS


def measure_delays(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Compute exact trip-to-upload delay statistics per datasource, in whole seconds."""
    arrivals = uploads.select("upload_id", "received_at")
    received_trips = lookup(
        stage(raw), arrivals, "upload_id", "inner", spread_by="row_seq", keys_from=raw
    )
    delay_seconds = floor(seconds_between(col("datetime"), col("received_at"))).cast(
        "bigint"
    )
    delays = materialize(
        received_trips.select("row_seq", "datasource", delay_seconds.alias("delay"))
    )
    delays = delays.dropna(subset="delay")

    totals = delays.groupBy("datasource").agg(
        count("*").alias("trips"),
        count_if(col("delay") < 0).alias("early_trips"),
        count_if(col("delay") > LATE_SECONDS).alias("late_trips"),
        F.max("delay").alias("max_delay"),
    )
    probabilities = {"median_delay": 0.5, "p95_delay": 0.95}
    quantiles = exact_quantiles(
        delays, "datasource", "delay", probabilities, spread_by="row_seq"
    )
    join_condition = col("datasource").eqNullSafe(col("source"))
    return totals.join(
        quantiles.withColumnRenamed("datasource", "source"), join_condition
    ).select(
        "datasource", "trips", "early_trips", "late_trips", *probabilities, "max_delay"
    )


def find_feed_gaps(facts: DataFrame, datasources: DataFrame) -> DataFrame:
    """Find gaps of more than 24 hours between a datasource's consecutive trips.

    Such a gap always crosses a date boundary, so only each day's first and last trip are needed.
    The window therefore processes one row per day, regardless of a datasource's trip volume.
    """
    daily_bounds = (
        facts.dropna(subset="datetime")
        .groupBy("datasource_id", col("datetime").cast("date").alias("day"))
        .agg(
            F.min("datetime").alias("silent_until"),
            F.max("datetime").alias("last_trip"),
        )
    )
    prev_trip_time = lag("last_trip").over(
        Window.partitionBy("datasource_id").orderBy("day")
    )
    gap_seconds = seconds_between(col("silent_from"), col("silent_until"))
    gaps = daily_bounds.withColumn("silent_from", prev_trip_time).filter(
        gap_seconds > DAY_SECONDS
    )
    return with_source_name(gaps, datasources, spread_by="day").select(
        "datasource_id",
        "source_name",
        "silent_from",
        "silent_until",
        floor(gap_seconds).cast("bigint").alias("silent_seconds"),
    )


def arrival_delay_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Measure arrival delays per datasource and count future-dated rows.

    Delays are in seconds. ``early_trips`` counts negative delays, and ``late_trips`` counts delays
    of over a week. Rows without a parsed timestamp or a known upload are excluded.
    """
    raw = read_table(spark, folder, RAW_TRIPS)
    uploads = read_table(spark, folder, TRIP_UPLOADS)
    return measure_delays(raw, uploads)


def datasource_silences(spark: SparkSession, folder: str) -> DataFrame:
    """Find outages: periods of more than a day in which a datasource reported no trips.

    Returns one row per gap, from the last trip before it to the first trip after it.
    """
    return find_feed_gaps(
        read_table(spark, folder, FACTS), read_table(spark, folder, DATASOURCES)
    )
