"""Shared helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_distinct, lit, when

from ordermart.rules import UNKNOWN

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(column) if isinstance(column, str) else column


def flag(condition: Column) -> Column:
    """Convert a condition to a bigint flag: 1 if true, 0 if false or null."""
    return when(condition, 1).otherwise(0).cast("bigint")


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated or published."""
    return coalesce(condition, lit(False))


def coalesce_unknown(*columns: ColumnOrName) -> Column:
    """Return the first non-null value, defaulting to the mart's ``UNKNOWN`` placeholder."""
    return coalesce(*columns, lit(UNKNOWN))


def count_distinct_if(condition: Column, column: str) -> Column:
    """Count the distinct non-null values in rows that match the condition."""
    return count_distinct(when(condition, col(column)))
