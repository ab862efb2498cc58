"""Arithmetic on timezone-naive (``timestamp_ntz``) timestamps.

``date_trunc`` and ``timestamp_diff`` first convert to the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of that time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    expr,
    hour,
    lit,
    make_dt_interval,
    to_timestamp_ntz,
    trunc,
)

from ordermart.functions.columns import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The order system's timestamp format, for example 05-Mar-2024 10:00:00.000000.
TEXT_TIME_PATTERN = "d-MMM-yyyy HH:mm:ss[.SSSSSS]"


def moment(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; plain ``F.lit`` would apply the system time zone."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def seconds_interval(seconds: int) -> Column:
    """Build an interval literal of the given number of seconds."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def days_interval(days: int) -> Column:
    """Build an interval literal of fixed-length, 86,400-second days."""
    return seconds_interval(days * SECONDS_PER_DAY)


def date_of(time_col: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(time_col).cast("date")


def start_of_day(time_col: ColumnOrName) -> Column:
    """Truncate a timestamp to midnight."""
    return date_of(time_col).cast("timestamp_ntz")


def start_of_hour(time_col: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return start_of_day(time_col) + make_dt_interval(hours=hour(time_col))


def start_of_week(time_col: ColumnOrName) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return trunc(date_of(time_col), "week")


def days_between(start_col: ColumnOrName, end_col: ColumnOrName) -> Column:
    """Return the difference in calendar days, ignoring the time of day."""
    return datediff(date_of(end_col), date_of(start_col)).cast("bigint")


def micros_between(start_col: ColumnOrName, end_col: ColumnOrName) -> Column:
    """Return the exact elapsed time from ``start_col`` to ``end_col`` in microseconds."""
    elapsed_seconds = (as_column(end_col) - as_column(start_col)).cast("decimal(18,6)")
    return (elapsed_seconds * MICROS_PER_SECOND).cast("bigint")


def time_bucket(time_col: ColumnOrName, width_seconds: int) -> Column:
    """Return the index of the ``width_seconds``-wide bucket containing the timestamp."""
    elapsed_micros = micros_between(moment(datetime.min), time_col)
    return call_function("div", elapsed_micros, lit(width_seconds * MICROS_PER_SECOND))


def parse_text_time(text_col: ColumnOrName) -> Column:
    """Parse an order system timestamp (case-insensitive month, up to six fractional digits)."""
    return to_timestamp_ntz(as_column(text_col), lit(TEXT_TIME_PATTERN))
