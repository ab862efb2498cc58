"""Row predicates. Their case and null handling differs, and the mart relies on the differences."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import col, upper

from ordermart.functions.columns import ColumnOrName, as_column, null_as_false
from ordermart.functions.times import seconds_interval, start_of_day
from ordermart.rules import CANCELLED, NO_SERVICE


def is_live(deleted_col: str = "logically_deleted") -> Column:
    """Check that the row is not soft-deleted. A null flag counts as deleted."""
    return col(deleted_col) == 0


def is_any_of(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Check that the column is in ``values``, ignoring case but not spaces. Propagates nulls."""
    return upper(column).isin([value.upper() for value in values])


def is_code(column: ColumnOrName, value: str) -> Column:
    """Check that the column equals ``value``, ignoring case but not spaces. Propagates nulls."""
    return upper(column) == value.upper()


def is_none_of(column: ColumnOrName, values: Iterable[str]) -> Column:
    """Check that the column is non-null and not in ``values``, ignoring case."""
    return as_column(column).isNotNull() & ~is_any_of(column, values)


def is_null_or_not(column: ColumnOrName, value: str) -> Column:
    """Check that the column is null or differs from ``value``, ignoring case."""
    return ~null_as_false(is_code(column, value))


def is_cancelled(status_col: str = "status_code") -> Column:
    """Check that the line's current status is cancelled. Propagates nulls."""
    return is_code(status_col, CANCELLED)


def not_cancelled_at_creation(
    status_col: str = "status_code",
    changed_col: str = "status_changed",
    created_col: str = "created",
) -> Column:
    """Check that the line is not cancelled or changed status after creation; null if unknown."""
    return ~is_cancelled(status_col) | (col(changed_col) > col(created_col))


def cancelled_after_creation() -> Column:
    """Check that the line was created as a sale and cancelled later."""
    return null_as_false(is_cancelled() & (col("status_changed") > col("created")))


def is_backdated(
    created_col: str = "created", effective_col: str = "effective_date"
) -> Column:
    """Check that the line's effective date is before its creation date. Never returns null."""
    return null_as_false(col(effective_col) < start_of_day(created_col))


def is_valid_service_id(column: str) -> Column:
    """Check that the id is neither null nor the order system's ``NO_SERVICE`` placeholder."""
    return col(column) != NO_SERVICE


def within_seconds(
    time_col: ColumnOrName, reference_col: ColumnOrName, tolerance: int
) -> Column:
    """Check that the timestamp is at most ``tolerance`` seconds before or after the reference."""
    reference_col = as_column(reference_col)
    interval = seconds_interval(tolerance)
    return as_column(time_col).between(
        reference_col - interval, reference_col + interval
    )
