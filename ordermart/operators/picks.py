"""Deduplication to one row per key.

These functions use aggregates rather than ranking windows. Partial aggregation reduces each task's
input to one row per key, so a heavily skewed key shuffles no more data than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _pick(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, Column],
) -> DataFrame:
    other_columns = [
        name for name in rows.columns if name not in (*keys, *order, *totals)
    ]
    return (
        rows.groupBy(*keys)
        .agg(
            agg_func(struct(*order, *other_columns)).alias("_pick"),
            *(agg_expr.alias(name) for name, agg_expr in totals.items()),
        )
        .select(*keys, "_pick.*", *totals)
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the highest ``order`` values for each key; nulls sort lowest.

    ``totals`` are additional aggregates over all rows of the key, computed in the same pass.
    """
    return _pick(F.max, rows, keys, order, totals)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **totals: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` values for each key; nulls sort lowest.

    ``totals`` are additional aggregates over all rows of the key, computed in the same pass.
    """
    return _pick(F.min, rows, keys, order, totals)
