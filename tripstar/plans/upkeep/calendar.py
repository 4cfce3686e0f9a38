"""Extend the calendar dimension to cover all trip dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripstar.operators.calendar import build_calendar, missing_days
from tripstar.schema import CALENDAR, FACTS
from tripstar.scratch import temporary_tables
from tripstar.sources.tables import writable_warehouse
from tripstar.sources.warehouse import Warehouse


def add_missing_years(warehouse: Warehouse) -> DataFrame:
    """Append every year that has a trip but isn't in the calendar; return the added days."""
    if CALENDAR.name not in warehouse.tables():
        warehouse.commit(append={CALENDAR: build_calendar(warehouse.spark)})
    max_id = warehouse.highest_id(CALENDAR)
    with temporary_tables(warehouse.spark):
        new_days = missing_days(warehouse.read(CALENDAR), warehouse.read(FACTS), max_id)
        warehouse.commit(append={CALENDAR: new_days})
    return warehouse.read(CALENDAR).filter(col("time_id") > max_id)


def extend_calendar(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Add whole years to the calendar so that it covers every trip date.

    Returns the added days, with ``time_id`` assigned in date order after the existing maximum.
    """
    return add_missing_years(writable_warehouse(spark, folder, root))
