"""Audits of the account repair step and its sensitivity to the run period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    lit,
    size,
    sort_array,
    when,
)

from ordermart.functions.columns import count_distinct_if
from ordermart.functions.times import date_of
from ordermart.operators.conflicts import conflicting_keys
from ordermart.operators.joins import balanced_join, left_lookup
from ordermart.operators.versions import compare_versions
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.layouts import RANK_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.plans.repair import get_household_accounts
from ordermart.storage.scratch import materialize
from ordermart.storage.tables import publish


def _get_conflicted_lines(plan: MartPlan) -> DataFrame:
    """Return billed lines of multi-account orders, with their portfolio's ``household_number``."""
    lines = materialize(plan.line_accounts(), "line_accounts")
    conflicted_order_ids = conflicting_keys(lines, ["order_id"], "account_number")
    households = get_household_accounts(plan.sources, plan.rules).selectExpr(
        "portfolio_id", "account_number AS household_number"
    )
    lines = balanced_join(lines, conflicted_order_ids, ["order_id"], "left_semi")
    return left_lookup(lines, households, "portfolio_id", scatter_by="order_line_id")


def conflicted_orders(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Classify multi-account orders by repair outcome: unresolved, repaired or multiplied."""
    repair_account_count = size("repair_numbers")
    return (
        _get_conflicted_lines(MartPlan.over(spark, location, period))
        .groupBy("order_id")
        .agg(
            sort_array(collect_set("account_number")).alias("account_numbers"),
            count_distinct("order_line_id").alias("line_count"),
            count_distinct("portfolio_id").alias("portfolio_count"),
            sort_array(collect_set("household_number")).alias("repair_numbers"),
        )
        .withColumn(
            "outcome",
            when(repair_account_count == 0, "unresolved")
            .when(repair_account_count == 1, "repaired")
            .otherwise("multiplied"),
        )
    )


def account_repair_audit(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Overwrite and return the audit trail of account numbers changed by the repair.

    ``other_portfolio`` flags lines reassigned to an account other than their own household's.
    """
    lines = materialize(
        _get_conflicted_lines(MartPlan.over(spark, location, period)), "conflicted"
    )
    repair_accounts = lines.selectExpr(
        "order_id", "household_number AS new_account_number"
    ).dropna()
    new_number = col("new_account_number")
    audit_trail = (
        balanced_join(lines, repair_accounts.distinct(), ["order_id"])
        .filter(~new_number.eqNullSafe(col("account_number")))
        .select(
            "order_line_id",
            "billing_account_id",
            col("account_number").alias("old_account_number"),
            new_number,
            "order_id",
            "portfolio_id",
            (~new_number.eqNullSafe(col("household_number"))).alias("other_portfolio"),
        )
        .distinct()
    )
    return publish(audit_trail, "account_repair_audit", target)


def window_split_drift(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Find orders that nightly runs rank or repair differently from a single full-period run.

    Only orders spanning multiple days can differ, so only those are staged, once in each mode.
    """
    plan = MartPlan.over(spark, location, period)
    lines = (
        plan.sources.require()
        .lines_created(period)
        .withColumn("day", date_of("created"))
    )
    multi_day_orders = conflicting_keys(lines, ["order_id"], "day")
    lines_by_run = materialize(
        balanced_join(lines, multi_day_orders, ["order_id"], "left_semi"), "spanning"
    ).withColumn("run", explode(array(col("day").cast("string"), lit("whole"))))

    run_plan = plan.for_lines(lines_by_run, "run").narrowed()
    comparison_cols = [
        "run",
        "order_id",
        "order_line_id",
        "portfolio_id",
        "account_number",
        *RANK_COLUMNS,
    ]
    staged = materialize(
        run_plan.repaired(run_plan.billed_lines().select(comparison_cols)), "both_ways"
    )

    is_full_run = col("run") == "whole"
    is_top_ranked = col("rownum") == 1
    counts = staged.groupBy("order_id").agg(
        count_distinct_if(~is_full_run, "run").alias("run_days"),
        count_if(~is_full_run).alias("daily_rows"),
        count_if(is_full_run).alias("whole_rows"),
        count_distinct_if(~is_full_run & is_top_ranked, "order_line_id").alias(
            "daily_winners"
        ),
        count_distinct_if(is_full_run & is_top_ranked, "order_line_id").alias(
            "whole_winners"
        ),
    )
    column_groups = {"ranks": RANK_COLUMNS, "account": ["account_number"]}
    differences = (
        compare_versions(
            staged, ["order_id", "order_line_id"], is_full_run, column_groups
        )
        .groupBy("order_id")
        .agg(
            count_if("ranks_changed").alias("reranked_lines"),
            count_if("account_changed").alias("rebilled_lines"),
        )
    )
    return counts.join(differences, "order_id").filter(
        "reranked_lines > 0 OR rebilled_lines > 0 OR daily_rows != whole_rows"
    )
