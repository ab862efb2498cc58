"""Audit backdating, which can move a sale into an earlier reporting period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    percentile,
    trunc,
    upper,
    when,
)

from ordermart.functions.columns import coalesce_unknown
from ordermart.functions.predicates import is_backdated
from ordermart.functions.times import date_of, days_between
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import deduplicate_lines
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize


def agent_backdating_outliers(
    spark: SparkSession, location: str, min_lines: int = 30, outlier_factor: float = 2.0
) -> DataFrame:
    """Return each agent's share of backdated lines and flag the outliers.

    An outlier has at least ``min_lines`` lines and a share above ``outlier_factor`` times the
    overall share. The median is exact, but is computed from a histogram of days backdated rather
    than from individual lines, since the number of distinct day values is bounded.
    """
    lines = (
        Sources(spark, location)
        .live("order_line")
        .dropna(subset=["agent_id", "created"])
    )
    days_backdated = when(is_backdated(), days_between("effective_date", "created"))
    histogram = (
        deduplicate_lines(lines, "agent_id", days_backdated.alias("days_back"))
        .groupBy("agent_id", "days_back")
        .agg(count("*").alias("lines"), count("days_back").alias("backdated"))
    )
    agent_stats = materialize(
        histogram.groupBy("agent_id").agg(
            F.sum("lines").alias("line_count"),
            F.sum("backdated").alias("backdated_lines"),
            (F.sum("backdated") / F.sum("lines")).alias("backdated_share"),
            percentile("days_back", 0.5, col("backdated")).alias("median_days_back"),
        ),
        "agents",
    )
    overall_share = agent_stats.agg(
        F.sum("backdated_lines") / F.sum("line_count")
    ).scalar()
    return agent_stats.withColumn(
        "is_outlier",
        (col("line_count") >= min_lines)
        & (col("backdated_share") > outlier_factor * overall_share),
    )


def closed_month_backdating(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count sales backdated into already reported months, by entry month, sale month and action type."""
    return (
        MartPlan.over(spark, location, period)
        .valid_lines()
        .groupBy(
            trunc(date_of("ol_created"), "month").alias("entry_month"),
            trunc(date_of("olp_created_dt"), "month").alias("sale_month"),
            coalesce_unknown(upper("bol_action_type")).alias("action_type"),
        )
        .agg(
            count_distinct("order_line_id").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
        )
        .filter("sale_month < entry_month")
    )
