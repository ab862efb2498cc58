"""The inclusive range of creation timestamps that one run processes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, when

from ordermart.functions.times import moment

_BOUND_FORMAT = "%d-%b-%Y %H:%M:%S"


def _parse_bound(text: str) -> datetime:
    try:
        return datetime.strptime(text, _BOUND_FORMAT + (".%f" if "." in text else ""))
    except ValueError as error:
        raise ValueError(
            f"{text!r} is not a time like '05-Mar-2024 23:59:59.999999'"
        ) from error


@dataclass(frozen=True)
class Period:
    """A timezone-naive range from ``lower`` to ``upper`` inclusive, with microsecond precision."""

    lower: datetime
    upper: datetime

    @classmethod
    def parse(cls, lower: str, upper: str) -> Period:
        """Read bounds such as ``01-Jan-2024 00:00:00``; an impossible time raises ValueError."""
        return cls(_parse_bound(lower), _parse_bound(upper))

    @classmethod
    def of_days(cls, start: date, end: date | None = None) -> Period:
        """Create a period of whole days from ``start`` through ``end``, or for ``start`` alone."""
        return cls(
            datetime.combine(start, time.min), datetime.combine(end or start, time.max)
        )

    def contains(self, column: str) -> Column:
        """Return a predicate with literal bounds, which Spark pushes down to the Parquet scan."""
        return col(column).between(moment(self.lower), moment(self.upper))

    def days(self) -> list[date]:
        """Return the calendar dates that overlap the period."""
        start, end = self.lower.date(), self.upper.date()
        return [start + timedelta(days=n) for n in range((end - start).days + 1)]

    def each_day(self) -> Column:
        """Return an expression that explodes each row into one row per day of the period."""
        start = lit(self.lower.date())
        end = lit(self.upper.date())
        return explode(when(start <= end, sequence(start, end)))

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a date spine (one row per day) for reports that must include days with no data."""
        return spark.range(1, numPartitions=1).select(self.each_day().alias(column))


DEFAULT_PERIOD = Period.of_days(date(2024, 1, 1), date(2024, 3, 31))
