"""Market basket analysis of catalogue products sold together.

An order or bundle can have any number of lines, but only its distinct catalogue IDs are collected
into one row. Array size is therefore bounded by the catalogue rather than by order volume.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_set,
    count,
    count_if,
    expr,
    sort_array,
)

from ordermart.functions.predicates import is_cancelled
from ordermart.operators.itemsets import frequent_itemsets, with_maximality
from ordermart.plans.selection import deduplicate_lines, held_lines
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize


def _load_lines_with_holdings(spark: SparkSession, location: str) -> DataFrame:
    return held_lines(
        Sources(spark, location).require("order_line", "portfolio_product")
    )


def _get_order_baskets(spark: SparkSession, location: str) -> tuple[DataFrame, int]:
    """Return the distinct (order, catalogue ID) pairs and the number of non-empty baskets."""
    pairs = _load_lines_with_holdings(spark, location).selectExpr(
        "order_id AS basket", "catalogue_id AS item"
    )
    basket_items = materialize(pairs.dropna().distinct(), "baskets")
    return basket_items, basket_items.select("basket").distinct().count()


def bundle_mixes(spark: SparkSession, location: str) -> DataFrame:
    """Count bundles sold, fully cancelled and partly cancelled for each product mix."""
    bundle_lines = _load_lines_with_holdings(spark, location).dropna(
        subset=["bundle_id", "catalogue_id"]
    )
    lines = deduplicate_lines(
        bundle_lines, "bundle_id", "catalogue_id", is_cancelled().alias("lost")
    )
    bundles = lines.groupBy("bundle_id").agg(
        array_join(sort_array(collect_set("catalogue_id")), "+").alias("product_mix"),
        count("*").alias("lines"),
        count_if("lost").alias("cancelled"),
    )
    return bundles.groupBy("product_mix").agg(
        count("*").alias("bundle_count"),
        F.sum("lines").alias("line_count"),
        count_if(expr("cancelled = lines")).alias("fully_cancelled"),
        count_if(expr("cancelled > 0 AND cancelled < lines")).alias("partly_cancelled"),
    )


def product_pair_affinity(
    spark: SparkSession, location: str, min_orders: int = 5
) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_orders`` orders."""
    basket_items, total_orders = _get_order_baskets(spark, location)
    itemsets = frequent_itemsets(basket_items, min_orders, max_size=2)
    pairs = itemsets.filter("size(items) = 2").selectExpr(
        "get(items, 0) AS product_a",
        "get(items, 1) AS product_b",
        "baskets AS orders_both",
    )
    for side in "ab":
        item_counts = itemsets.filter("size(items) = 1").selectExpr(
            f"get(items, 0) AS product_{side}", f"baskets AS orders_{side}"
        )
        pairs = pairs.join(item_counts, f"product_{side}")
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "orders_a",
        "orders_b",
        "orders_both",
        "orders_both / orders_a AS confidence_ab",
        "orders_both / orders_b AS confidence_ba",
        f"orders_both * {total_orders}D / (CAST(orders_a AS double) * orders_b) AS lift",
    )


def frequent_product_sets(
    spark: SparkSession,
    location: str,
    min_orders: int = 5,
    support_denominator: int = 400,
) -> DataFrame:
    """Find frequent itemsets of two or more products as candidate bundles.

    An itemset must appear in at least ``min_orders`` orders and have a support of at least
    ``1 / support_denominator``.
    """
    basket_items, total_orders = _get_order_baskets(spark, location)
    itemsets = frequent_itemsets(
        basket_items, max(min_orders, math.ceil(total_orders / support_denominator))
    )
    return with_maximality(itemsets.filter("size(items) > 1")).selectExpr(
        "items AS products",
        "CAST(size(items) AS bigint) AS set_size",
        "baskets AS order_count",
        f"baskets / {total_orders} AS support",
        "is_maximal",
    )
