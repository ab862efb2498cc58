"""Approximate distinct counts using HyperLogLog sketches, which merge without a rescan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    trunc,
    upper,
    when,
    xxhash64,
)

from ordermart.functions.columns import ColumnOrName
from ordermart.functions.predicates import is_valid_service_id
from ordermart.functions.times import date_of
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.mart import MartPlan
from ordermart.sources.catalog import Sources
from ordermart.storage.tables import publish

# 2^15 registers: at most 32 KiB per sketch, with a standard error of about 0.6%.
_HLL_LG_CONFIG_K = 15


def _hll_sketch(column: str) -> Column:
    return hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def _hll_union_estimate(sketch_col: ColumnOrName) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_portfolio_reach(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Estimate distinct customers and orders per product type and month; null marks a total."""
    return (
        MartPlan.over(spark, location, period)
        .valid_lines()
        .groupBy(
            upper("cat_prod_type_desc").alias("product_type"),
            trunc(date_of("ol_created"), "month").alias("month_start"),
        )
        .agg(
            count("*").alias("rows"),
            _hll_sketch("portfolio_id").alias("portfolio_sketch"),
            _hll_sketch("order_id").alias("order_sketch"),
        )
        .cube("product_type", "month_start")
        .agg(
            F.sum("rows").alias("row_count"),
            _hll_union_estimate("portfolio_sketch").alias("portfolios"),
            _hll_union_estimate("order_sketch").alias("orders_reached"),
        )
    )


def daily_service_summaries(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``created_date`` with its ``row_count`` and a ``services`` HLL sketch."""
    return (
        lines_df.filter(
            col("created").isNotNull() & is_valid_service_id("service_instance_id")
        )
        # HLL sketches ignore empty strings, so hash the id to count them too.
        .withColumn("service", xxhash64("service_instance_id"))
        .groupBy(date_of("created").alias("created_date"))
        .agg(count("*").alias("row_count"), _hll_sketch("service").alias("services"))
    )


def estimate_rolling_services(
    summaries_df: DataFrame, window_days: Sequence[int]
) -> DataFrame:
    """Estimate distinct active services over trailing windows ending on each summarised day."""
    day_offset = col("age")
    return (
        summaries_df.withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
        )
        .groupBy(date_add("created_date", day_offset).alias("created_date"))
        .agg(
            F.sum(when(day_offset == 0, col("row_count"))).alias("row_count"),
            *(
                _hll_union_estimate(when(day_offset < days, col("services"))).alias(
                    f"services_{days}d"
                )
                for days in window_days
            ),
        )
        .filter(col("row_count").isNotNull())
    )


def approx_rolling_services(
    spark: SparkSession,
    location: str,
    window_days: Sequence[int] = (1, 7, 28),
    target: str | None = None,
) -> DataFrame:
    """Persist daily sketches of live lines and use them to estimate rolling active services."""
    summaries_df = daily_service_summaries(Sources(spark, location).live("order_line"))
    return estimate_rolling_services(
        publish(summaries_df, "daily_service_summaries", target), window_days
    )
