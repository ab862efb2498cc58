"""Sales reports by day, week, product type, agent, retailer and account type."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    lit,
    map_from_entries,
    row_number,
    struct,
    unix_date,
    upper,
    when,
)

from ordermart.functions.columns import count_distinct_if, coalesce_unknown
from ordermart.functions.predicates import is_code
from ordermart.functions.times import date_of, days_between, start_of_week
from ordermart.operators.picks import first_per_key
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import enrichment
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import (
    order_by_entry_time,
    order_by_priority,
    deduplicate_lines,
)
from ordermart.storage.scratch import materialize


def sales_rollup(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count top-ranked lines, orders and accounts by sale date, product type and action type.

    Includes subtotals: ``detail_level`` is the number of dimensions that a row is grouped by.
    """
    plan = MartPlan.over(spark, location, period)
    dimensions = ["sale_date", "product_type", "action_type"]
    billed = plan.billed(
        plan.ranked(plan.valid_lines(), order_by_priority(plan.order_keys))
    ).select(
        date_of("olp_created_dt").alias("sale_date"),
        upper("cat_prod_type_desc").alias("product_type"),
        coalesce_unknown("bol_action_type").alias("action_type"),
        "order_line_id",
        "order_id",
        "portfolio_id",
        "account_number",
        "systemfix_flag",
        "rownum",
    )
    is_backdated = (col("systemfix_flag") == 1).alias("is_backdated")
    id_cols = ["order_line_id", "order_id", "account_number"]
    top_lines = (
        plan.repaired(billed)
        .filter("rownum = 1")
        .select(*dimensions, *id_cols, is_backdated)
    )
    top_lines = materialize(top_lines, "winners")

    # Avoid multiple distinct counts in one aggregation: Spark would expand the rows once per count.
    detail_level = (len(dimensions) - bit_count(grouping_id())).cast("bigint")
    group_cols = ["detail_level", *dimensions]

    def distinct_per_group(*keys: str) -> DataFrame:
        levels = [[*keys, *dimensions[:depth]] for depth in range(len(dimensions) + 1)]
        df = top_lines.select(*keys, *dimensions).distinct()
        return df.groupingSets(levels, *keys, *dimensions).agg(
            detail_level.alias(group_cols[0])
        )

    id_dfs = [
        distinct_per_group(id_cols[0], "is_backdated"),
        *map(distinct_per_group, id_cols[1:]),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), id_dfs)
        .groupBy(group_cols)
        .agg(
            count("order_line_id").alias("line_count"),
            count("order_id").alias("order_count"),
            count("account_number").alias("account_count"),
            count_if("is_backdated").alias("backdated_lines"),
        )
    )


def daily_net_adds(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute daily sales minus churn per product type, with a running total and 7-day mean."""
    lines = deduplicate_lines(
        MartPlan.over(spark, location, period).valid_lines(),
        upper("cat_prod_type_desc").alias("product_type"),
        date_of("ol_created").alias("day"),
        upper("bol_action_type").alias("action"),
    )
    changes = struct(
        count_if(col("action") == "SALE").alias("gains"),
        count_if(col("action") == "CHURN").alias("losses"),
    )
    daily_counts = (
        lines.groupBy("product_type", "day")
        .agg(changes.alias("changes"))
        .groupBy("product_type")
        .agg(map_from_entries(collect_list(struct("day", "changes"))).alias("by_day"))
        .withColumn("created_date", period.each_day())
        .selectExpr(
            "product_type",
            "created_date",
            "coalesce(by_day[created_date].gains, 0) AS gains",
            "coalesce(by_day[created_date].losses, 0) AS losses",
        )
        .withColumn("net_adds", col("gains") - col("losses"))
    )
    date_window = Window.partitionBy("product_type").orderBy("created_date")
    return daily_counts.withColumns(
        {
            "running_net": F.sum("net_adds").over(date_window),
            "mean_net_7d": avg("net_adds").over(
                date_window.rowsBetween(-6, Window.currentRow)
            ),
        }
    )


def agent_leaderboard(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    places: int = 10,
) -> DataFrame:
    """Return the top ``places`` agents by orders opened for each week and action type."""
    plan = MartPlan.over(spark, location, period)
    rank = order_by_entry_time(plan.order_keys)
    group_cols = ["week_start", "bol_action_type"]
    lines = (
        plan.valid_lines()
        .select(*rank.keys, *rank.order, "agent_id")
        .dropna(subset=rank.keys)
    )
    agent_counts = (
        first_per_key(lines, rank.keys, rank.order)
        .withColumn("week_start", start_of_week("ol_created"))
        .dropna(subset=["agent_id"])
        .groupBy(*group_cols, "agent_id")
        .agg(count("*").alias("order_count"))
    )
    totals = agent_counts.groupBy(group_cols).agg(
        F.sum("order_count").alias("all_orders")
    )
    # Spark applies the top-N window limit within each task, before the shuffle.
    rank_window = Window.partitionBy(group_cols).orderBy(
        desc("order_count"), "agent_id"
    )
    return (
        agent_counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .join(totals, group_cols)
        .selectExpr(
            *group_cols,
            "CAST(place AS bigint) AS place",
            "agent_id",
            "order_count",
            "order_count / all_orders AS order_share",
        )
    )


def retailer_weekly_sales(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count lines, orders and new subscriptions by retailer and week, with weekly order change."""
    plan = MartPlan.over(spark, location, period)
    lines = enrichment.with_retailer(plan.valid_lines(), plan.sources)
    lines = enrichment.with_telephony(
        lines.dropna(subset=["rpop_retailer_id"]), plan.sources
    )
    weekly_counts = (
        enrichment.with_subscription(lines, plan.sources, plan.rules)
        .groupBy(
            upper("rpop_retailer_id").alias("retailer_id"),
            start_of_week("olp_created_dt").alias("week_start"),
        )
        .agg(
            count_distinct("order_line_id").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct_if(col("bol_add_sub_flag") == 1, "subscription_id").alias(
                "new_subscriptions"
            ),
            count_distinct_if(
                col("telephony_order_type").isNotNull(), "order_line_id"
            ).alias("telephony_lines"),
        )
    )
    date_window = Window.partitionBy("retailer_id").orderBy(unix_date("week_start"))
    previous_week_orders = F.sum("order_count").over(date_window.rangeBetween(-7, -7))
    order_change = col("order_count") - coalesce(previous_week_orders, lit(0))
    return weekly_counts.withColumn("order_change", order_change)


def account_tenure_sales(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Aggregate sales by currency, account type and account tenure on the sale date."""
    plan = MartPlan.over(spark, location, period)
    tenure_days = days_between("account_created_date", "olp_created_dt")
    tenure_band = (
        when(tenure_days.isNull(), "unknown")
        .when(tenure_days <= 30, "new")
        .when(tenure_days <= 365, "first_year")
        .otherwise("established")
    )
    return (
        plan.billed(plan.valid_lines().filter(is_code("bol_action_type", "SALE")))
        .groupBy(
            "account_currency_code",
            "account_type_code",
            tenure_band.alias("tenure_band"),
        )
        .agg(
            count_distinct("order_line_id").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            count_distinct("billing_account_id").alias("account_count"),
        )
    )
