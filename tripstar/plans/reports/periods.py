"""Trip reports by calendar hierarchy, month and hour of the week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    hour,
    lit,
    month,
    struct,
    transform,
    when,
)

from tripstar.frames import select_constants
from tripstar.functions.calendar import (
    FIRST_DAY,
    LAST_DAY,
    day_name,
    day_of_week,
    in_date_range,
)
from tripstar.functions.times import month_start
from tripstar.operators.calendar import build_calendar, missing_days, stored_calendar
from tripstar.operators.star_joins import with_origin_region, with_source_name
from tripstar.schema import FACTS
from tripstar.sources.tables import (
    Star,
    read_facts_and_locations,
    read_star,
    read_table,
)


def roll_up_calendar(facts: DataFrame) -> DataFrame:
    """Count trips, origins and datasources by month, quarter, year, total and out-of-range.

    ``ROLLUP`` with two distinct counts would shuffle every fact twelve times. Instead, collect
    each origin's distinct months (the calendar has only 180) and count the origin once in each
    period that contains any of them.
    """
    timestamp = col("datetime")
    with_month = facts.withColumn(
        "month", when(in_date_range(timestamp), month_start(timestamp))
    )

    # collect_set drops nulls, so use a struct to preserve the null month of out-of-range facts.
    origin_months = with_month.groupBy("location_orig_id").agg(
        collect_set(struct("month")).alias("used")
    )
    origin_periods = flatten(transform("used", lambda x: _periods_of(x["month"])))
    origins = origin_months.select(
        explode(array_distinct(origin_periods)).alias("period"), lit(1).alias("origins")
    )

    trip_counts = (
        with_month.groupBy("month", "datasource_id")
        .agg(count("*").alias("trips"))
        .select(
            explode(_periods_of(col("month"))).alias("period"), "datasource_id", "trips"
        )
    )
    required_periods = explode(array(_period("total"), _period("outside")))
    placeholder_rows = select_constants(
        facts.sparkSession, required_periods.alias("period")
    )
    return (
        trip_counts.unionByName(origins, allowMissingColumns=True)
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("origins").alias("origins"),
            count_distinct("datasource_id").alias("datasources"),
        )
        .select("period.*", "trips", "origins", "datasources")
        .fillna(0, ["trips", "origins"])
    )


def compute_monthly_shares(star: Star) -> DataFrame:
    """Compute each datasource's share of a region's trips for each month and the previous month.

    Datasources are grouped by name. ``previous_share`` is null if the region had no trips in the
    previous month.
    """
    counts_by_source_id = (
        with_origin_region(star.facts.dropna(subset="datetime"), star.locations)
        .groupBy(
            "region", month_start(col("datetime")).alias("month_start"), "datasource_id"
        )
        .count()
    )
    counts = (
        with_source_name(
            counts_by_source_id, star.datasources, spread_by=["region", "month_start"]
        )
        .groupBy("region", "month_start", "source_name")
        .agg(F.sum("count").alias("trips"))
    )

    month_index = F.year("month_start") * 12 + month("month_start")
    region_window = Window.partitionBy("region").orderBy("month")
    source_window = Window.partitionBy("region", "source_name").orderBy("month")
    total_trips = F.sum("trips")
    prev_source_trips = coalesce(
        total_trips.over(source_window.rangeBetween(-1, -1)), lit(0)
    )
    return counts.withColumn("month", month_index).select(
        *counts.columns,
        (col("trips") / total_trips.over(region_window.rangeBetween(0, 0))).alias(
            "share"
        ),
        (
            prev_source_trips / total_trips.over(region_window.rangeBetween(-1, -1))
        ).alias("previous_share"),
    )


def profile_week_hours(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Count departures by region, day of week and hour, with their share of the region's total."""
    timestamp = col("datetime")
    counts = (
        with_origin_region(facts.dropna(subset="datetime"), locations)
        .groupBy(
            "region",
            day_of_week(timestamp).alias("day_of_week"),
            hour(timestamp).alias("hour"),
        )
        .agg(count("*").alias("trips"))
    )
    return counts.select(
        "region",
        "day_of_week",
        day_name(col("day_of_week")).alias("day_name"),
        "hour",
        "trips",
        (col("trips") / F.sum("trips").over(Window.partitionBy("region"))).alias(
            "share"
        ),
    )


def count_trips_per_calendar_day(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add daily ``trips`` and distinct ``datasources`` counts to every calendar row."""
    daily_counts = facts.groupBy(col("datetime").cast("date").alias("full_date")).agg(
        count("*").alias("trips"), count_distinct("datasource_id").alias("datasources")
    )
    with_counts = calendar.join(daily_counts, "full_date", "left").fillna(
        0, ["trips", "datasources"]
    )
    return with_counts.select(*calendar.columns, "trips", "datasources")


def trips_by_calendar_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per calendar day, for slicing by week, weekday or month.

    Uses the stored ``dim_time`` if it exists. Otherwise, builds the default calendar and extends
    it to cover every year that has a trip.
    """
    facts = read_table(spark, folder, FACTS)
    calendar = stored_calendar(spark, folder)
    if calendar is None:
        default_calendar = build_calendar(spark)
        calendar = default_calendar.union(
            missing_days(default_calendar, facts, (LAST_DAY - FIRST_DAY).days + 1)
        )
    return count_trips_per_calendar_day(facts, calendar)


def calendar_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report trips by month, quarter and year, with total and out-of-range rows.

    ``level`` is ``month``, ``quarter``, ``year``, ``total`` or ``outside``; the last covers trips
    whose timestamp is null or outside the calendar range. The distinct counts are exact.
    """
    return roll_up_calendar(read_table(spark, folder, FACTS))


def monthly_datasource_share(spark: SparkSession, folder: str) -> DataFrame:
    """Track each datasource's share of a region's departures month over month."""
    return compute_monthly_shares(read_star(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report the distribution of each region's departures over the week.

    Counts departures per ``day_of_week`` (Sunday is 0) and ``hour``, with their ``share`` of the
    region's total.
    """
    return profile_week_hours(*read_facts_and_locations(spark, folder))


def _periods_of(first_day: Column) -> Column:
    """Return the rollup periods that contain a month; a null month maps to ``outside``."""
    year = F.year(first_day)
    quarter = F.quarter(first_day)
    calendar_periods = array(
        _period("month", year=year, quarter=quarter, month=month(first_day)),
        _period("quarter", year=year, quarter=quarter),
        _period("year", year=year),
        _period("total"),
    )
    return when(first_day.isNotNull(), calendar_periods).otherwise(
        array(_period("outside"))
    )


def _period(level: str, **date_parts: Column) -> Column:
    null_int = lit(None).cast("int")
    fields = [
        date_parts.get(name, null_int).alias(name)
        for name in ("year", "quarter", "month")
    ]
    return struct(lit(level).alias("level"), *fields)
