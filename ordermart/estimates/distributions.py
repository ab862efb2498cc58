"""Approximate order-line distributions: cancellation delay quantiles and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from ordermart.functions.columns import coalesce_unknown
from ordermart.functions.predicates import cancelled_after_creation
from ordermart.functions.times import micros_between
from ordermart.plans.selection import deduplicate_lines
from ordermart.sources.catalog import Sources

JOIN_KEYS = ("service_instance_id", "agent_id", "order_id", "portfolio_product_id")

# A quantile's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Number of intermediate groups that per-task sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def approx_cancel_delay_quantiles(
    spark: SparkSession, location: str, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the delay from line creation to cancellation, per delivery speed."""
    cancelled_df = (
        Sources(spark, location).live("order_line").filter(cancelled_after_creation())
    )
    delays_df = deduplicate_lines(
        cancelled_df,
        coalesce_unknown("salespeed").alias("salespeed"),
        micros_between("created", "status_changed").alias("delay"),
    )
    quantiles = percentile_approx(
        "delay", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return delays_df.groupBy("salespeed").agg(
        count("*").alias("line_count"),
        *(
            quantiles[i].alias(f"p{percentile}_micros")
            for i, percentile in enumerate(percentiles)
        ),
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float
) -> DataFrame:
    """Find non-null values with an estimated frequency of at least ``support``, in a single scan.

    Only frequent-items sketches are shuffled. A sketch tracking n items has an error below 3/n of
    the row count; n is chosen so that this bound is a tenth of ``support``.
    """
    max_tracked = math.ceil(30 / support)
    top_k = math.ceil(2 / support)
    sketches_df = df.groupBy(spark_partition_id() % _MERGE_GROUPS).agg(
        count("*").alias("rows"),
        *(
            expr(f"approx_top_k_accumulate(`{c}`, {max_tracked})").alias(c)
            for c in columns
        ),
    )
    # Group by a constant so that empty input yields no rows: Spark cannot combine zero sketches.
    top_k_df = sketches_df.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        *(
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(`{c}`, {max_tracked}), {top_k})"
            )
            .cast("array<struct<key_value: string, estimated_rows: bigint>>")
            .alias(c)
            for c in columns
        ),
    )
    return (
        top_k_df.unpivot("rows", list(columns), "key_column", "top")
        .select("rows", "key_column", inline("top"))
        .filter(
            col("key_value").isNotNull()
            & (col("estimated_rows") >= support * col("rows"))
        )
        .drop("rows")
    )


def approx_dominant_keys(
    spark: SparkSession, location: str, support: float = 0.015
) -> DataFrame:
    """Find skewed join key values in the order lines, such as placeholders and large customers."""
    return approx_frequent_values(
        Sources(spark, location)["order_line"], JOIN_KEYS, support
    )
