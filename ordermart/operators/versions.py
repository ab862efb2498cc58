"""Change detection between two versions of a table in which a key may have any number of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    inline,
    least,
    struct,
    when,
)


def compare_versions(
    df: DataFrame,
    keys: Sequence[str],
    is_after: Column,
    aspects: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and per-aspect change flags for each key.

    ``df`` holds both versions, distinguished by ``is_after``. An aspect is a named column group.
    ``<aspect>_changed`` is true when its distinct values differ between versions, and
    ``<aspect>_recounted`` when the row count of any value differs. Comparisons are null-safe.

    Values are counted by grouping on them, so a key's rows are never collected into an array.
    """
    aspect_structs = [struct(*columns).alias(name) for name, columns in aspects.items()]
    value_counts = (
        df.select(*keys, is_after.alias("_is_after"), *aspect_structs)
        .groupingSets([[*keys, name] for name in aspects], *keys, *aspects)
        .agg(
            count_if(~col("_is_after")).alias("before"),
            count_if("_is_after").alias("after"),
        )
    )

    before, after = col("before"), col("after")
    is_first_aspect = col(next(iter(aspects))).isNotNull()
    agg_exprs = [
        F.sum(when(is_first_aspect, before)).alias("rows_before"),
        F.sum(when(is_first_aspect, after)).alias("rows_after"),
    ]
    for name in aspects:
        is_aspect_row = col(name).isNotNull()
        agg_exprs += [
            bool_or(is_aspect_row & (least(before, after) == 0)).alias(
                f"{name}_changed"
            ),
            bool_or(is_aspect_row & (before != after)).alias(f"{name}_recounted"),
        ]
    return value_counts.groupBy(*keys).agg(*agg_exprs)


def get_changed_rows(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the rows inserted, deleted or updated between two snapshots with a unique key.

    Comparisons are null-safe. An updated key produces both its old and its new row.
    """
    before, after = (
        df.select(key, struct(*old_df.columns).alias(name))
        for df, name in ((old_df, "_before"), (new_df, "_after"))
    )
    changed_df = before.join(after, key, "full").filter("NOT (_before <=> _after)")
    return changed_df.select(inline(array_compact(array("_before", "_after"))))
