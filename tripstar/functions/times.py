"""Column expressions for wall-clock timestamps (``timestamp_ntz``).

Trip timestamps have no time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert through the session time zone, which shifts timestamps that fall in a daylight saving gap.
The expressions in this module avoid that conversion.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    from_json,
    hour,
    instr,
    lit,
    make_dt_interval,
    month,
    named_struct,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    to_json,
    trunc,
    when,
    year,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_WITH_SECONDS_PATTERN = rf"[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](?:\.[0-9]{{1,6}})?"
_WITHOUT_SECONDS_PATTERN = rf"(?:[ T]{_HOUR_MINUTE_PATTERN})?(?= *\z)"
_TIMESTAMP_PATTERN = rf"\A *({_DATE_PATTERN}(?:{_WITH_SECONDS_PATTERN}|{_WITHOUT_SECONDS_PATTERN}))(?:Z|[+-]{_HOUR_MINUTE_PATTERN})? *\z"

# Non-ISO date formats found in uploads, in the order they are tried.
DATE_FORMATS = (
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "MM-dd-yyyy",
    "dd-MM-yyyy",
    "MM.dd.yyyy",
    "dd.MM.yyyy",
    "yyyy/MM/dd",
)
_DATE_PART_PATTERNS = {
    "yyyy": "(?<y>[0-9]{4})",
    "MM": "(?<m>[0-9]{1,2}+)",
    "dd": "(?<d>[0-9]{1,2}+)",
}


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO date with an optional time of day, returning null for any other input.

    A UTC offset may follow the seconds. It is dropped without adjusting the timestamp.
    """
    return nullif(regexp_extract(text, _TIMESTAMP_PATTERN, 1), lit("")).try_cast(
        "timestamp_ntz"
    )


def parse_timestamp_with_format(text: Column, date_format: str) -> Column:
    """Like :func:`parse_timestamp`, for text that starts with a date in one of ``DATE_FORMATS``."""
    date_pattern = re.sub(
        r"\w+", lambda match: _DATE_PART_PATTERNS[match[0]], re.escape(date_format)
    )
    prefix_pattern = rf"\A *{date_pattern}(?![0-9])"
    zero_prefixed = regexp_replace(text, prefix_pattern, "${y}-0${m}-0${d}")
    iso_text = regexp_replace(
        zero_prefixed, r"\A(.{5})0?([0-9]{2}-)0?([0-9]{2})", "$1$2$3"
    )
    return when(text.rlike(prefix_pattern), parse_timestamp(iso_text))


def to_iso(text: Column | str, timestamp_format: str) -> Column:
    """Rewrite times in a layout such as ``dd/MM/yyyy HH:mm`` for :func:`parse_timestamp`.

    Other text stays as it is. Of Spark's parsers, only those of its file formats take a pattern,
    ignore the session's zone and give null instead of failing.
    """
    json_text = to_json(named_struct(lit("time"), text))
    parsed = from_json(
        json_text, "time timestamp_ntz", {"timestampNTZFormat": timestamp_format}
    )
    return coalesce(parsed["time"].cast("string"), text)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, with six decimals if there are fractional seconds."""
    text = timestamp.cast("string")
    dot_position = instr(text, ".")
    return when(dot_position > 0, rpad(text, dot_position + 6, "0")).otherwise(text)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in seconds, with microsecond precision."""
    return (end - start).cast("decimal(20,6)")


def floor_to_minutes(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to a multiple of ``minutes``, which must evenly divide an hour."""
    if minutes < 1 or 60 % minutes:
        raise ValueError(f"Slots of {minutes} minutes don't divide an hour.")
    minute = F.minute(timestamp)
    since_midnight = make_dt_interval(
        hours=hour(timestamp), mins=minute - minute % minutes
    )
    return timestamp.cast("date").cast("timestamp_ntz") + since_midnight


def month_start(timestamp: Column) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(timestamp.cast("date"), "month")


def year_month_key(timestamp: Column) -> Column:
    """Return the ``yyyyMM`` integer key of a timestamp or date, or 0 for null."""
    day = timestamp.cast("date")
    return coalesce(year(day) * 100 + month(day), lit(0))
