"""Skew-tolerant ordered window functions.

Adaptive query execution splits skewed joins but not window partitions, so one very large order or
customer would be sorted by a single task. ``with_running_columns`` uses a standard window for
non-skewed groups. Groups with hot keys are range-partitioned into consecutive slices; the function
is evaluated within each slice and then combined with a one-row partial aggregate from each of the
other slices. Both paths produce the same rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ordermart.functions.columns import ColumnOrName, as_column
from ordermart.operators.joins import null_safe_join
from ordermart.operators.skew import hot_groups
from ordermart.storage.scratch import materialize

_SLICE = "_slice"
_ORIGIN = "_origin"


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningFunction(ABC):
    """A window function that can be evaluated over a whole group or slice by slice."""

    def __init__(self, value: ColumnOrName):
        self.value = as_column(value)

    @abstractmethod
    def over(self, rows: WindowSpec) -> Column:
        """Return the standard window expression over ``rows``."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the partial aggregate for one slice; ``sort_key`` matches the window ordering."""

    @abstractmethod
    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        """Compute a slice's carry-over value from the partial aggregates of the other slices."""

    @abstractmethod
    def stitch(self, rows: WindowSpec, carry_value: Column) -> Column:
        """Combine the slice-local result with ``carry_value`` to get the whole-group result."""


class RunningSum(RunningFunction):
    """Cumulative sum of a non-null value, up to and including the current row."""

    def over(self, rows: WindowSpec) -> Column:
        return F.sum(self.value).over(_cumulative_frame(rows))

    def summary(self, sort_key: Column) -> Column:
        return F.sum(self.value)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return coalesce(F.sum(summary_col).over(_before(slice_window)), lit(0))

    def stitch(self, rows: WindowSpec, carry_value: Column) -> Column:
        return self.over(rows) + carry_value


class RowNumber(RunningSum):
    """The 1-based row number within the group, as a bigint."""

    def __init__(self):
        super().__init__(lit(1))

    def over(self, rows: WindowSpec) -> Column:
        return row_number().over(rows).cast("bigint")


class LastNonNull(RunningFunction):
    """The last non-null value up to and including the current row (forward fill)."""

    def over(self, rows: WindowSpec) -> Column:
        return last(self.value, ignorenulls=True).over(_cumulative_frame(rows))

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, when(self.value.isNotNull(), sort_key))

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return last(summary_col, ignorenulls=True).over(_before(slice_window))

    def stitch(self, rows: WindowSpec, carry_value: Column) -> Column:
        return coalesce(self.over(rows), carry_value)


class Lag(RunningFunction):
    """The previous row's value; null on a group's first row."""

    def over(self, rows: WindowSpec) -> Column:
        return lag(self.value).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return max_by(self.value, sort_key)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return lag(summary_col).over(slice_window)

    def stitch(self, rows: WindowSpec, carry_value: Column) -> Column:
        return when(lag(lit(True)).over(rows), self.over(rows)).otherwise(carry_value)


class Lead(RunningFunction):
    """The next row's value; null on a group's last row."""

    def over(self, rows: WindowSpec) -> Column:
        return lead(self.value).over(rows)

    def summary(self, sort_key: Column) -> Column:
        return min_by(self.value, sort_key)

    def carry(self, summary_col: str, slice_window: WindowSpec) -> Column:
        return lead(summary_col).over(slice_window)

    def stitch(self, rows: WindowSpec, carry_value: Column) -> Column:
        return when(lead(lit(True)).over(rows), self.over(rows)).otherwise(carry_value)


@dataclass(frozen=True)
class WindowDefinition:
    """Window columns partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    Null keys are grouped together. Ties on ``order`` are broken arbitrarily.
    """

    keys: Sequence[str]
    order: Sequence[str]
    columns: Mapping[str, RunningFunction]


def with_running_columns(
    rows: DataFrame,
    *orderings: WindowDefinition,
    census: DataFrame | None = None,
    tasks: int | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Add each window definition's columns in turn; later ones may reference earlier columns.

    The definitions must share a partition key, on which non-skewed groups are shuffled only once.
    Hot keys are detected eagerly, using ``census`` if given: a subset of the common key columns,
    read from a table that is cheaper to scan than ``rows``, such as its source before any join.
    ``tasks`` sets the partition count for non-skewed groups, which is otherwise left to Spark.
    ``deal_by`` lists the common keys to repartition those groups by and defaults to all of them.
    """
    common_keys = [
        key
        for key in orderings[0].keys
        if all(key in other.keys for other in orderings)
    ]
    is_hot = hot_groups(rows.select(common_keys) if census is None else census)
    if is_hot is None:
        return _apply_unsliced_windows(rows, deal_by or common_keys, orderings, tasks)
    non_skewed_df = _apply_unsliced_windows(
        rows.filter(~is_hot), deal_by or common_keys, orderings, tasks
    )
    rebalanced_df = rows.filter(is_hot).hint("rebalance")
    return non_skewed_df.unionByName(
        reduce(_running_totals_by_slice, orderings, rebalanced_df)
    )


def _apply_unsliced_windows(
    rows: DataFrame,
    partition_keys: Sequence[str],
    orderings: Sequence[WindowDefinition],
    tasks: int | None,
) -> DataFrame:
    if tasks:
        rows = rows.repartition(tasks, *partition_keys)
    elif len(orderings) > 1:
        rows = rows.repartition(*partition_keys)
    for ordering in orderings:
        window = Window.partitionBy(*ordering.keys).orderBy(*ordering.order)
        rows = rows.withColumns(
            {name: func.over(window) for name, func in ordering.columns.items()}
        )
    return rows


def _running_totals_by_slice(rows: DataFrame, ordering: WindowDefinition) -> DataFrame:
    # The input is evenly distributed, and the source partition ID is the last sort key. This
    # splits even large runs of identical rows and, unlike a random salt, is stable across retries.
    # Range boundaries are sampled, so materialize the slices to keep both reads below consistent.
    sliced_df = materialize(
        rows.withColumn(_ORIGIN, spark_partition_id())
        .repartitionByRange(*ordering.keys, *ordering.order, _ORIGIN)
        .withColumn(_SLICE, spark_partition_id())
        .drop(_ORIGIN),
        "slices",
    )
    slice_keys = [*ordering.keys, _SLICE]
    carry_funcs = {f"_carried_{name}": func for name, func in ordering.columns.items()}

    sort_key = struct(*ordering.order)
    slice_window = Window.partitionBy(*ordering.keys).orderBy(_SLICE)
    carry_df = (
        sliced_df.groupBy(slice_keys)
        .agg(
            *(func.summary(sort_key).alias(name) for name, func in carry_funcs.items())
        )
        .withColumns(
            {name: func.carry(name, slice_window) for name, func in carry_funcs.items()}
        )
    )

    window = Window.partitionBy(*slice_keys).orderBy(*ordering.order)
    result_cols = {
        name: func.stitch(window, col(f"_carried_{name}"))
        for name, func in ordering.columns.items()
    }
    return (
        null_safe_join(sliced_df, carry_df, slice_keys)
        .withColumns(result_cols)
        .drop(_SLICE, *carry_funcs)
    )
