"""Views of counts, rankings and top rows per order, holding and portfolio."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from ordermart.operators.conflicts import conflicting_keys
from ordermart.operators.picks import last_per_key
from ordermart.plans import billing, pricing, repair, selection
from ordermart.plans.mart import MartPlan
from ordermart.rules import DEFAULT_RULES as RULES
from ordermart.sources.catalog import Sources


def accounts_per_order(spark: SparkSession, location: str) -> DataFrame:
    """Count the distinct account numbers on each order's sales lines before account repair."""
    lines = MartPlan.over(spark, location).line_accounts()
    return lines.groupBy("order_id").agg(
        count_distinct("account_number").alias("account_count")
    )


def orders_spanning_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Return orders whose active lines reference more than one portfolio."""
    lines = selection.held_lines(Sources(spark, location))
    return conflicting_keys(lines, ["order_id"], "portfolio_id")


def order_portfolios(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct (order, portfolio) pairs among active lines."""
    lines = selection.held_lines(Sources(spark, location))
    return lines.select("order_id", "portfolio_id").distinct()


def priority_ranks(spark: SparkSession, location: str) -> DataFrame:
    """Rank sales lines by sale type priority within each order and product."""
    plan = MartPlan.over(spark, location)
    ranked = plan.ranked(
        plan.valid_lines(), selection.order_by_priority(plan.order_keys)
    )
    return ranked.select(
        "order_id", "order_line_id", "product_sk", "saletyperanking", "rownum"
    )


def entry_sequence(spark: SparkSession, location: str) -> DataFrame:
    """Rank sales lines by uncorrected creation time within each order and action type."""
    plan = MartPlan.over(spark, location)
    ranked = plan.ranked(
        plan.valid_lines(), selection.order_by_entry_time(plan.order_keys)
    )
    return ranked.select(
        "order_id", "order_line_id", "bol_action_type", "ol_created", "rownum2"
    )


def newest_unit_per_holding(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest dated price unit for each holding."""
    units = pricing.held_units(Sources(spark, location), RULES)
    return last_per_key(units, ["portfolio_product_id"], pricing.UNIT_ORDER)


def latest_account_per_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Return each portfolio's most recently updated active account, the billing fallback."""
    return billing.portfolio_accounts(Sources(spark, location), "account_number")


def household_account_per_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Return each portfolio's least recently updated residential account, preferred for repair."""
    accounts = repair.get_household_accounts(Sources(spark, location), RULES)
    return accounts.select("portfolio_id", "billing_account_id", "account_number")
