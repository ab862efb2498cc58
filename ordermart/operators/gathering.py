"""Apply multiple lookups to a wide DataFrame with a single shuffle.

A join shuffles both sides on all join keys, so wide rows are shuffled once per lookup. Here the
input is unioned with the narrow lookups, shuffled on shared group keys and matched using windows.
The result stays partitioned by those keys, so later windows and joins on them need no shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    inline_outer,
    lit,
    struct,
)

from ordermart.operators.joins import null_safe_join
from ordermart.operators.skew import hot_groups, salt_hot_keys

_IS_ROW = "_is_row"


class Lookup(NamedTuple):
    """A lookup ``table`` holding the group columns, additional join ``keys`` and value columns."""

    table: DataFrame
    keys: Sequence[str]


def _pack_lookup(lookup: Lookup, group_cols: Sequence[str], name: str) -> DataFrame:
    keys = [*group_cols, *lookup.keys]
    value_cols = [column for column in lookup.table.columns if column not in keys]
    return lookup.table.select(*keys, struct(*value_cols).alias(name))


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)


def with_matches(
    df: DataFrame,
    group_cols: Sequence[str],
    lookups: Mapping[str, Lookup],
    num_partitions: int | None = None,
    bucketed: bool = False,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Add an array column of null-safe matches for each lookup, named after the lookup.

    ``df`` is sampled, so it should be materialized. If a group is too large for one task, this
    falls back to equivalent salted joins. ``num_partitions`` sets the shuffle partition count.
    If ``df`` is ``bucketed`` by group into that many buckets, only the lookups are shuffled.
    ``deal_by`` is the subset of ``group_cols`` to partition by, and defaults to all of them.
    """
    if hot_groups(df.select(*group_cols)) is not None:
        return _join_lookups(df, group_cols, lookups)

    def repartition(input_df: DataFrame) -> DataFrame:
        keys = deal_by or group_cols
        return (
            input_df.repartition(num_partitions, *keys)
            if num_partitions
            else input_df.repartition(*keys)
        )

    tagged_df = df.withColumn(_IS_ROW, lit(True))
    lookups_df = reduce(
        _union_by_name,
        (_pack_lookup(lookup, group_cols, name) for name, lookup in lookups.items()),
    )
    combined_df = (
        _union_by_name(repartition(tagged_df), repartition(lookups_df))
        if bucketed
        else repartition(_union_by_name(tagged_df, lookups_df))
    )
    matches = {
        name: collect_list(name).over(Window.partitionBy(*group_cols, *lookup.keys))
        for name, lookup in lookups.items()
    }
    return combined_df.withColumns(matches).filter(_IS_ROW).drop(_IS_ROW)


def _join_lookups(
    materialized_df: DataFrame, group_cols: Sequence[str], lookups: Mapping[str, Lookup]
) -> DataFrame:
    df = materialized_df
    for name, lookup in lookups.items():
        keys = [*group_cols, *lookup.keys]
        matches = (
            _pack_lookup(lookup, group_cols, name)
            .groupBy(keys)
            .agg(collect_list(name).alias(name))
        )
        df, matches, salt_cols = salt_hot_keys(
            df, matches, materialized_df.select(keys), materialized_df.columns
        )
        df = null_safe_join(df, matches, [*keys, *salt_cols], "left").drop(*salt_cols)
    return df.withColumns({name: coalesce(name, array()) for name in lookups})


def explode_matches(df: DataFrame, *names: str) -> DataFrame:
    """Flatten match arrays with left join semantics: one row per match, or nulls if unmatched."""
    for name in names:
        df = df.select("*", inline_outer(name)).drop(name)
    return df
