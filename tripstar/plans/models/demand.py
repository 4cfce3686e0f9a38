"""Daily trip demand forecast per region, modelled as (level + trend) * weekday factor.

Anomalous spikes are first replaced with the weekday median. The level is then the mean of the
last eight weeks. Weekly seasonality is estimated from the full history with exponential decay,
which is far less noisy than using eight samples per weekday. A trend is applied only if its
direction is consistent across three consecutive eight-week spans.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    date_add,
    datediff,
    floor,
    get,
    greatest,
    least,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from tripstar.functions.calendar import LAST_DAY, date_literal, date_series, day_of_week
from tripstar.plans.models.scores import record_scores
from tripstar.plans.reports.series import count_daily, is_anomalous
from tripstar.sources.tables import read_facts_and_locations

DAYS_AHEAD = 28
LAST_TRAINING_DAY = LAST_DAY - timedelta(days=DAYS_AHEAD)

_SPAN_DAYS = 56
_SEASONALITY_HALF_LIFE_WEEKS = 16

# Pseudocount added to each weekday, which keeps seasonality nearly flat for sparse regions.
_PRIOR_TRIPS = 5.0


def fit_demand(daily_counts: DataFrame, last_training_day: date) -> DataFrame:
    """Fit one demand model per region from ``trips`` per ``region`` and ``trip_date``.

    ``levels`` holds the daily means of the last three spans, newest first. ``factors`` and
    ``weekday_means`` hold one value per weekday; the means use the last span's uncapped counts.
    """
    age, span, weekday, trips = map(col, ("age", "span", "weekday", "trips"))
    median = F.median(trips).over(Window.partitionBy("region", span, weekday))
    history = (
        daily_counts.withColumn(
            "age", datediff(date_literal(last_training_day), "trip_date")
        )
        .filter(age >= 0)
        .withColumn("span", floor(age / _SPAN_DAYS))
        .withColumn("weekday", day_of_week(col("trip_date")))
        .withColumn("calm", least(trips, when(is_anomalous(trips, median), median)))
    )

    def sum_if(values: Column, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, values)).cast("double"), lit(0.0))

    capped = col("calm")
    # Decimal sums are order-independent, which keeps reruns deterministic.
    decayed = (capped * F.pow(0.5, floor(age / 7) / _SEASONALITY_HALF_LIFE_WEEKS)).cast(
        "decimal(24,6)"
    )
    mean_weekday_total = F.sum(decayed) / 7.0 + _PRIOR_TRIPS
    levels = [sum_if(capped, span == n) / _SPAN_DAYS for n in range(3)]
    factors = [
        (sum_if(decayed, weekday == n) + _PRIOR_TRIPS) / mean_weekday_total
        for n in range(7)
    ]
    means = [
        sum_if(trips, (weekday == n) & (span == 0)) / (_SPAN_DAYS / 7) for n in range(7)
    ]
    return history.groupBy("region").agg(
        array(*levels).alias("levels"),
        array(*factors).alias("factors"),
        array(*means).alias("weekday_means"),
    )


def forecast_demand(
    models: DataFrame, last_training_day: date, days_ahead: int
) -> DataFrame:
    """Return ``forecast_trips`` per region and future date, with the weekday mean as a baseline."""
    last_day = date_literal(last_training_day)
    weekday = day_of_week(col("trip_date"))
    level, prev_level, oldest_level = (get("levels", n) for n in range(3))
    slope = level - prev_level
    prev_slope = prev_level - oldest_level
    capped_slope = signum(slope) * least(F.abs(slope), F.abs(prev_slope))
    trend = when((slope * prev_slope > 0) & (oldest_level > 0), capped_slope).otherwise(
        0.0
    )
    # Add half a span because the level is centred on the midpoint of the last span.
    spans_ahead = datediff("trip_date", last_day) / _SPAN_DAYS + 0.5
    expected_level = greatest(level + trend * spans_ahead, lit(0.0))

    forecast_dates = date_series(date_add(last_day, 1), date_add(last_day, days_ahead))
    return models.withColumn("trip_date", forecast_dates).select(
        "region",
        "trip_date",
        (expected_level * get("factors", weekday)).alias("forecast_trips"),
        get("weekday_means", weekday).alias("baseline_trips"),
    )


def forecast_region_demand(
    spark: SparkSession,
    folder: str,
    last_training_day: date = LAST_TRAINING_DAY,
    days_ahead: int = DAYS_AHEAD,
    root: str | None = None,
) -> DataFrame:
    """Forecast each region's daily departures and return them alongside the actuals.

    The RMSE of the forecast and of the baseline is appended to ``model_scores``.
    """
    end_date = last_training_day + timedelta(days=days_ahead)
    daily_counts = count_daily(
        *read_facts_and_locations(spark, folder), end_date
    ).counts
    join_key = struct("region", "trip_date").alias("day")
    actuals = daily_counts.select(join_key, col("trips").alias("actual_trips"))
    forecast_with_actuals = (
        forecast_demand(
            fit_demand(daily_counts, last_training_day), last_training_day, days_ahead
        )
        .select("*", join_key)
        .join(actuals, "day", "left")
        .drop("day")
        .fillna(0, "actual_trips")
    )
    metrics = {
        f"{name}_rmse": sqrt(avg((col(f"{name}_trips") - col("actual_trips")) ** 2))
        for name in ("forecast", "baseline")
    }
    return record_scores(forecast_with_actuals, "demand", metrics, root).drop(
        "baseline_trips"
    )
