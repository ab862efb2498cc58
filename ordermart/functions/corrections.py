"""Row-level corrections to source data from the order system."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, substring, when

from ordermart.functions.columns import (
    ColumnOrName,
    flag,
    null_as_false,
    coalesce_unknown,
)
from ordermart.functions.predicates import is_backdated, within_seconds


def corrected_time(
    created_col: str = "created", effective_col: str = "effective_date"
) -> Column:
    """Return the sale timestamp: the effective date if backdated, otherwise the creation time.

    A backdated line is a later correction to an earlier sale.
    """
    return when(is_backdated(created_col, effective_col), col(effective_col)).otherwise(
        col(created_col)
    )


def prefix_code(column: str, length: int) -> Column:
    """Extract a compound id's prefix. Short and empty ids are unchanged; null becomes unknown."""
    return coalesce_unknown(substring(column, 1, length))


def override_key(key_col: str, replacement_col: str, condition: Column) -> Column:
    """Return the replacement if it is non-null and the condition is true, otherwise the key."""
    return coalesce(when(condition, col(replacement_col)), key_col)


def flag_within_tolerance(
    time_col: ColumnOrName, reference_col: str, tolerance: int, exempt: Column
) -> Column:
    """Return 1 if the timestamps are within ``tolerance`` seconds; 0 if exempt or either is null."""
    return flag(
        ~null_as_false(exempt) & within_seconds(time_col, reference_col, tolerance)
    )
