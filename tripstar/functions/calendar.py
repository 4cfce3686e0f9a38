"""Date expressions that follow the conventions of the calendar dimension."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    floor,
    get,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    weekofyear,
    when,
    year,
)

# Date range used to populate the calendar dimension of a new warehouse.
FIRST_DAY = date(2010, 1, 1)
LAST_DAY = date(2024, 12, 31)

# Calendar labels are in English regardless of locale and are space-padded to a fixed width.
DAY_NAMES = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
LABEL_WIDTH = 9


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of the time zone."""
    return lit(day.isoformat()).cast("date")


def in_date_range(
    timestamp: Column, first: date = FIRST_DAY, last: date = LAST_DAY
) -> Column:
    """Check whether a timestamp is in an inclusive date range, by default the calendar's range.

    The column is compared directly with literals so the predicate is pushed down to Parquet.
    """
    start = date_literal(first).cast("timestamp_ntz")
    end = date_literal(last + timedelta(days=1)).cast("timestamp_ntz")
    return (timestamp >= start) & (timestamp < end)


def date_series(first: Column, last: Column) -> Column:
    """Generate one row per day from ``first`` to ``last``, inclusive."""
    return explode(when(first <= last, sequence(first, last)))


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(day, "week")


def weeks_spanned(first: Column, last: Column) -> Column:
    """Count the Monday-to-Sunday weeks that overlap the inclusive date range."""
    return floor(datediff(last, week_start(first)) / 7) + 1


def day_of_week(day: Column) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def day_name(weekday: Column) -> Column:
    """Return the padded day name for a :func:`day_of_week` value."""
    return _padded_label(DAY_NAMES, weekday)


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Derive the calendar dimension columns from a date.

    The week is the ISO week but the year is the calendar year: 2010-01-01 has week 53.
    """
    return {
        "day": dayofmonth(day),
        "month": month(day),
        "year": year(day),
        "quarter": quarter(day),
        "week_of_year": weekofyear(day),
        "day_of_week": day_of_week(day),
        "day_name": day_name(day_of_week(day)),
        "month_name": _padded_label(MONTH_NAMES, month(day) - 1),
        "quarter_name": concat(lit("Q"), quarter(day).cast("string")),
    }


def _padded_label(names: list[str], index: Column) -> Column:
    return get(lit([name.ljust(LABEL_WIDTH) for name in names]), index)
