"""Data quality reports on rejected, unmapped and late-arriving order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    trim,
    upper,
    when,
)

from ordermart.functions.columns import null_as_false
from ordermart.functions.times import date_of, days_between
from ordermart.operators.joins import left_lookup
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import selection
from ordermart.plans.mart import MartPlan
from ordermart.sources.catalog import Sources
from ordermart.storage.tables import publish

_ACTION_KEY = ["action_code", "sale_type"]


def get_rejected_lines(plan: MartPlan) -> DataFrame:
    """Return the distinct source lines staging drops, with the first failed rule as ``reason``."""
    sources = plan.sources.require(*selection.TABLES)
    rules = plan.rules
    holdings = selection.get_active_holdings(sources).selectExpr(
        "portfolio_product_id", "catalogue_id", "true AS is_held"
    )
    actions = sources["action_map"].select(
        *_ACTION_KEY, selection.is_counted_action(rules).alias("is_counted")
    )
    products = (
        sources["product_dim"]
        .groupBy("catalogue_id")
        .agg(bool_or(selection.is_saleable_product(rules)).alias("is_saleable"))
    )
    checks = {
        **selection.build_line_filters(plan.period, rules),
        "portfolio_product": col("is_held"),
        "unmapped": col("is_counted").isNotNull(),
        "no_product": col("is_saleable").isNotNull(),
        "product_type": col("is_saleable"),
        "ignored": col("is_counted"),
    }
    reason = coalesce(
        *(when(~null_as_false(check), name) for name, check in checks.items())
    )

    lines = sources["order_line"]
    return (
        left_lookup(lines, holdings, "portfolio_product_id", scatter_by="order_line_id")
        .join(actions, _ACTION_KEY, "left")
        .join(products, "catalogue_id", "left")
        .select(*lines.columns, reason.alias("reason"))
        .filter(col("reason").isNotNull())
        .distinct()
    )


def line_rejects(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the quarantine table with the full rejected rows; return their IDs and reasons."""
    rejects = get_rejected_lines(MartPlan.over(spark, location, period))
    return publish(rejects, "line_rejects", target).select(
        "order_line_id", "order_id", "reason"
    )


def unmapped_actions(spark: SparkSession, location: str) -> DataFrame:
    """Count the non-deleted lines for each action and sale type pair missing from ``action_map``.

    ``spelling_only`` flags pairs that would match after trimming and case normalization.
    """
    sources = Sources(spark, location).require("order_line", "action_map")
    action_map = sources["action_map"]
    normalized_keys = {f"tidy_{name}": upper(trim(name)) for name in _ACTION_KEY}
    normalized_actions = (
        action_map.withColumns(normalized_keys)
        .select(*normalized_keys, lit(True).alias("spelling_only"))
        .distinct()
    )
    return (
        sources.live("order_line")
        .join(action_map, _ACTION_KEY, "left_anti")
        .groupBy(_ACTION_KEY)
        .agg(
            count_distinct("order_line_id").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
            F.min("created").alias("first_seen"),
            F.max("created").alias("last_seen"),
        )
        .withColumns(normalized_keys)
        .join(normalized_actions, list(normalized_keys), "left")
        .drop(*normalized_keys)
        .fillna({"spelling_only": False})
    )


def late_line_report(
    spark: SparkSession, location: str, allowed_days: int = 1
) -> DataFrame:
    """Count lines that missed their nightly run per creation date, with the latest load time.

    ``split_orders`` counts orders with both on-time and late lines, which the run ranked on
    incomplete data.
    """
    dated_lines = Sources(spark, location)["order_line"].filter(
        col("created").isNotNull()
    )
    lines = selection.deduplicate_lines(
        dated_lines, "order_id", date_of("created").alias("created_date"), "loaded_at"
    )
    per_order = lines.groupBy("created_date", "order_id").agg(
        count("*").alias("lines"),
        count_if(days_between("created_date", "loaded_at") > allowed_days).alias(
            "late"
        ),
        F.max("loaded_at").alias("loaded_at"),
    )
    return per_order.groupBy("created_date").agg(
        F.sum("lines").alias("line_count"),
        F.sum("late").alias("late_lines"),
        count(when(expr("late > 0 AND late < lines"), col("order_id"))).alias(
            "split_orders"
        ),
        F.max(days_between("created_date", "loaded_at")).alias("max_delay_days"),
        F.max("loaded_at").alias("complete_at"),
    )
