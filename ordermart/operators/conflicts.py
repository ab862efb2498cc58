"""Detect and resolve conflicting values in a column that should be constant within a group."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    when,
)

from ordermart.operators.joins import balanced_join
from ordermart.operators.skew import salt_hot_keys


def conflicting_keys(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the non-null keys that have more than one distinct non-null value of ``column``.

    Comparing min with max takes one shuffle; a distinct count takes two.
    """
    return (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys)
        .agg((F.min(column) != F.max(column)).alias("_disagree"))
        .filter("_disagree")
        .drop("_disagree")
    )


def find_resolutions(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    preferred_df: DataFrame,
    join_key: str,
) -> DataFrame:
    """Return the distinct preferred values for each conflicting group, as ``keys`` and ``column``.

    ``preferred_df`` maps ``join_key`` to a ``column`` value. Every row in the group is looked up,
    including rows whose own value is null.
    """
    conflicts = conflicting_keys(df, keys, column)
    lookup_keys = balanced_join(
        df.select(*keys, join_key).distinct(), conflicts, keys, "left_semi"
    )
    resolutions = balanced_join(
        lookup_keys, preferred_df.select(join_key, column), [join_key]
    )
    return resolutions.select(*keys, column).distinct()


def repair_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    preferred_df: DataFrame,
    join_key: str,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Overwrite ``column`` in conflicting groups with the values from ``find_resolutions``.

    If a group has several resolutions, its rows are repeated once per value. A group with none is
    unchanged. ``df`` is read several times, so it should be materialized.

    If ``df`` is already partitioned by ``keys``, you can instead pass a materialized ``summary`` of
    all its (keys, ``join_key``, value) combinations. ``df`` is then read once, without a shuffle.
    """
    resolutions = find_resolutions(
        df if summary is None else summary, keys, column, preferred_df, join_key
    )
    resolutions = resolutions.withColumnRenamed(column, "_settled")
    if summary is None:
        salted, resolutions, salt_cols = salt_hot_keys(
            df, resolutions, df.select(*keys), df.columns
        )
        joined = balanced_join(
            salted, resolutions, [*keys, *salt_cols], "left", scatter_by=join_key
        )
    else:
        joined = df.join(resolutions, list(keys), "left")
    return joined.withColumn(column, coalesce("_settled", column)).select(df.columns)


def repair_conflicts_in_place(
    df: DataFrame, keys: Sequence[str], column: str, preferred_col: str
) -> DataFrame:
    """Resolve conflicts like ``repair_conflicts``, using the nullable ``preferred_col`` of ``df``.

    ``df`` is read once, and is not shuffled if partitioned by ``keys``. It must have no hot keys.
    """
    window = Window.partitionBy(*keys)
    has_conflict = F.min(column).over(window) != F.max(column).over(window)
    resolutions = collect_set(when(col("_conflicted"), col(preferred_col))).over(window)
    return (
        df.withColumn("_conflicted", reduce(and_, map(isnotnull, keys), has_conflict))
        .withColumn("_settlements", resolutions)
        .withColumn("_settled", explode_outer("_settlements"))
        .withColumn(column, coalesce("_settled", column))
        .select(df.columns)
    )
