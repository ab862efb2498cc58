"""Frequent itemset mining with exact support counts.

Itemsets grow one item at a time, in sorted order, from weighted projections: a ``prefix`` and the
``rest`` of a basket that may extend it. Infrequent extensions are pruned and duplicate projections
are merged before the next step, so a basket is never expanded into all its subsets. Row width is
bounded by the number of frequent items. Counts are partially aggregated before the shuffle, and no
structure such as an FP-tree has to fit in a single task's memory.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    sort_array,
)

from ordermart.operators.joins import balanced_join
from ordermart.storage.scratch import materialize


def _merge_duplicate_projections(projections: DataFrame) -> DataFrame:
    return projections.groupBy("prefix", "rest").agg(F.sum("weight").alias("weight"))


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Emit a row per item in ``rest``, appending it to ``prefix`` and keeping the later items."""
    return projections.select(
        "*", posexplode("rest").alias("place", "item")
    ).selectExpr(
        "array_append(prefix, item) AS prefix",
        "slice(rest, place + 2, size(rest)) AS rest",
        "weight",
    )


def _frequent_extensions(projections: DataFrame, min_baskets: int) -> DataFrame:
    return (
        projections.select("prefix", explode("rest").alias("item"), "weight")
        .groupBy("prefix", "item")
        .agg(F.sum("weight").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )


def _prune_infrequent_items(projections: DataFrame, extensions: DataFrame) -> DataFrame:
    """Filter ``rest`` to the prefix's frequent extensions; a larger itemset needs at least two."""
    items_by_prefix = extensions.groupBy("prefix").agg(
        collect_list("item").alias("usable")
    )
    return (
        balanced_join(
            projections, items_by_prefix.filter("size(usable) > 1"), ["prefix"]
        )
        .withColumn("rest", array_intersect("rest", "usable"))
        .filter("size(rest) > 1")
    )


def frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_size: int | None = None
) -> DataFrame:
    """Return the sorted ``items`` of every itemset found in at least ``min_baskets`` ``baskets``.

    ``basket_items`` holds distinct (``basket``, ``item``) pairs and should be materialized.
    Single items are included. ``max_size`` limits the itemset size and must be at least 2 if set.
    """
    frequent_items = materialize(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets),
        "itemsets",
    )
    itemsets_by_size = [frequent_items.select(array("item").alias("items"), "baskets")]
    projections = (
        balanced_join(basket_items, frequent_items, ["item"], "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("rest"))
        .filter("size(rest) > 1")
        .selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1L AS weight")
    )

    while True:
        extended = _extend_prefixes(
            materialize(_merge_duplicate_projections(projections), "projections")
        )
        extensions = materialize(
            _frequent_extensions(extended, min_baskets), "itemsets"
        )
        itemsets_by_size.append(
            extensions.selectExpr("array_append(prefix, item) AS items", "baskets")
        )
        # Apriori property: a frequent itemset of size n + 1 has n + 1 frequent subsets of size n.
        if len(itemsets_by_size) == max_size or extensions.count() <= len(
            itemsets_by_size
        ):
            break
        projections = _prune_infrequent_items(extended, extensions)
    return reduce(DataFrame.unionByName, itemsets_by_size)


def with_maximality(itemsets: DataFrame) -> DataFrame:
    """Add ``is_maximal``: no superset is frequent. Checking those with one more item suffices."""
    non_maximal = (
        itemsets.select("items", explode("items").alias("item"))
        .selectExpr("array_remove(items, item) AS items", "false AS is_maximal")
        .distinct()
    )
    return itemsets.join(non_maximal, "items", "left").fillna({"is_maximal": True})
