"""Daily and weekly time series of trip counts by origin region.

Only trips within the calendar range are counted. This prevents outlier timestamps such as
1970-01-01 from extending a series, and bounds every window partition by the calendar's length.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lag,
    lit,
    sort_array,
    when,
)

from tripstar.functions.aggregates import most_frequent
from tripstar.functions.calendar import (
    LAST_DAY,
    date_series,
    week_start,
    weeks_spanned,
    in_date_range,
)
from tripstar.operators.star_joins import with_origin_region
from tripstar.scratch import materialize_and_measure
from tripstar.sources.tables import read_facts_and_locations

# A daily count is anomalous if it deviates by more than this fraction of the expected count and by
# more than this many Poisson standard deviations, which avoids false positives in small regions.
_ANOMALY_SHARE = 0.5
_ANOMALY_DEVIATIONS = 4


class DailyCounts(NamedTuple):
    """``trips`` per ``region`` and ``trip_date``, with the date range across all regions."""

    counts: DataFrame
    first_day: Column
    last_day: Column

    def gap_free(self) -> DataFrame:
        """Return the counts with each region's missing dates in the range filled with zero."""
        dates = date_series(self.first_day, self.last_day).alias("trip_date")
        zero_counts = (
            self.counts.select("region").distinct().select("region", dates, lit(0))
        )
        grouped = self.counts.union(zero_counts).groupBy("region", "trip_date")
        return grouped.agg(F.sum("trips").alias("trips"))


def count_daily(
    facts: DataFrame, locations: DataFrame, end_date: date = LAST_DAY
) -> DailyCounts:
    """Count trips per origin region and day, in one pass over the facts."""
    timestamp = col("datetime")
    counts = (
        with_origin_region(
            facts.filter(in_date_range(timestamp, last=end_date)), locations
        )
        .groupBy("region", timestamp.cast("date").alias("trip_date"))
        .agg(count("*").alias("trips"))
    )
    bounds_expr = array(F.min("trip_date"), F.max("trip_date")).cast("array<string>")
    counts, date_bounds = materialize_and_measure(counts, bounds_expr)
    return DailyCounts(counts, *(lit(bound).cast("date") for bound in date_bounds))


def smooth_series(daily: DailyCounts) -> DataFrame:
    """Return the gap-filled series with a trailing seven-day average and a running total."""
    region_window = Window.partitionBy("region").orderBy("trip_date")
    return daily.gap_free().withColumns(
        {
            "average_7d": avg("trips").over(region_window.rowsBetween(-6, 0)),
            "running_trips": F.sum("trips").over(region_window),
        }
    )


def average_weekly_trips(daily: DailyCounts) -> DataFrame:
    """Compute each region's average weekly trips over the shared date range, and its peak week."""
    num_weeks = weeks_spanned(daily.first_day, daily.last_day)
    return (
        daily.counts.groupBy("region", week_start(col("trip_date")).alias("peak_week"))
        .agg(F.sum("trips").alias("peak_trips"))
        .groupBy("region")
        .agg(
            F.sum("peak_trips").alias("trips"),
            most_frequent("peak_week", "peak_trips").alias("peak"),
        )
        .select(
            "region",
            "trips",
            num_weeks.alias("weeks"),
            (col("trips") / num_weeks).alias("weekly_average"),
            "peak.*",
        )
    )


def is_anomalous(trips: Column, expected: Column) -> Column:
    """Check whether the deviation from the expected count exceeds both anomaly thresholds."""
    abs_diff = F.abs(trips - expected)
    return (abs_diff > _ANOMALY_SHARE * expected) & (
        abs_diff * abs_diff > _ANOMALY_DEVIATIONS**2 * (expected + 1)
    )


def flag_anomalies(daily: DailyCounts) -> DataFrame:
    """Return days that are anomalous against the same weekday's median in the prior four weeks."""
    region_window = Window.partitionBy("region").orderBy("trip_date")
    lagged_counts = sort_array(
        array(*(lag("trips", 7 * n).over(region_window) for n in range(1, 5)))
    )
    trips = col("trips")
    expected = col("expected")
    return (
        daily.gap_free()
        .withColumn("earlier", lagged_counts)
        .filter(get("earlier", 0).isNotNull())
        .withColumn("expected", (get("earlier", 1) + get("earlier", 2)) / 2)
        .filter(is_anomalous(trips, expected))
        .withColumn("kind", when(trips > expected, "spike").otherwise("drop"))
        .drop("earlier")
    )


def daily_region_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a daily series per region with a seven-day moving average and a running total.

    All regions share one date range, from the first trip to the last. Days without trips are
    filled with zero.
    """
    return smooth_series(count_daily(*read_facts_and_locations(spark, folder)))


def weekly_average_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return each region's average number of trips per week, and its peak week.

    Weeks run from Monday to Sunday. All regions use the same ``weeks`` denominator, which includes
    empty and partial weeks; ``peak_week`` is a Monday.
    """
    return average_weekly_trips(count_daily(*read_facts_and_locations(spark, folder)))


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the days on which a region had far more or far fewer trips than usual.

    Returns the day's ``trips``, the ``expected`` count and the ``kind``: ``spike`` or ``drop``.
    """
    return flag_anomalies(count_daily(*read_facts_and_locations(spark, folder)))
