"""Reconcile the mart's subscription-add flag against source subscriptions and the legacy mart."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trim,
    upper,
)

from ordermart.functions.columns import (
    ColumnOrName,
    flag,
    null_as_false,
    coalesce_unknown,
)
from ordermart.functions.predicates import is_code
from ordermart.functions.times import date_of
from ordermart.operators.picks import first_per_key
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.enrichment import with_subscription
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import order_by_priority
from ordermart.storage.scratch import materialize


def subscription_add_reconciliation(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count new subscriptions with zero, one or multiple add lines, per day and technology."""
    plan = MartPlan.over(spark, location, period)
    adds_per_subscription = (
        with_subscription(plan.valid_lines(), plan.sources, plan.rules)
        .filter("bol_add_sub_flag = 1")
        .groupBy("subscription_id")
        .agg(count_distinct("order_line_id").alias("claims"))
    )
    line_count = coalesce("claims", lit(0))
    return (
        plan.sources.live("subscriptions")
        .filter(period.contains("created"))
        .join(adds_per_subscription, "subscription_id", "left")
        .groupBy(
            date_of("created").alias("created_date"),
            coalesce_unknown("technology_code").alias("technology_code"),
        )
        .agg(
            count("*").alias("subscription_count"),
            count_if(line_count == 0).alias("unclaimed"),
            count_if(line_count == 1).alias("claimed_once"),
            count_if(line_count > 1).alias("claimed_many"),
            F.sum(line_count).alias("claiming_lines"),
        )
    )


_RECONCILIATION_COLUMNS = (
    "mart_sales",
    "sales_without_add",
    "adds_without_sale",
    "adds_moved_in",
    "adds_moved_out",
    "opened_without_line",
    "expected_legacy_sales",
    "legacy_sales",
)


def _reconciliation_keys(date_col: ColumnOrName) -> list[Column]:
    """Build the date and technology keys, normalizing case and padding, which differ by mart."""
    technology = coalesce_unknown(upper(trim("technology_code"))).alias(
        "technology_code"
    )
    return [date_of(date_col).alias("report_date"), technology]


def reconcile_with_legacy(
    mart_lines: DataFrame, subscriptions: DataFrame, legacy_report: DataFrame
) -> DataFrame:
    """Reconcile this mart's sales with the legacy mart's, per day and technology.

    ``mart_lines`` holds lines from the enriched stage or later, and ``subscriptions`` the
    non-deleted subscriptions created in the same period. The legacy mart counted one sale per
    subscription, on its creation date. This mart counts the top-ranked SALE line of each product,
    on its corrected date. The two are related by:

        mart_sales - sales_without_add + adds_without_sale
            - adds_moved_in + adds_moved_out + opened_without_line = expected_legacy_sales

    A subscription with multiple add lines is attributed to one of them, preferring a sale. If that
    line has a different date (e.g. it was backdated), the add counts as moved out of the creation
    date and into the line's date. Any remaining variance from the legacy figure is reported as
    ``unexplained`` and should be investigated.
    """
    is_sale = null_as_false((col("rownum") == 1) & is_code("bol_action_type", "SALE"))
    is_add = col("bol_add_sub_flag") == 1
    lines = materialize(
        mart_lines.filter(is_sale | is_add)
        .groupBy(
            "order_line_id", "olp_created_dt", "technology_code", "subscription_id"
        )
        .agg(bool_or(is_add).alias("adds"), (~bool_or(is_sale)).alias("is_other")),
        "sales_and_adds",
    )
    add_lines = lines.filter("adds")
    deduplicated_report = legacy_report.distinct()
    attributed_lines = first_per_key(
        add_lines, ["subscription_id"], ["is_other", "order_line_id"]
    )
    new_subscriptions = subscriptions.select(
        "subscription_id", "created", "technology_code"
    )
    dates_differ = ~date_of("olp_created_dt").eqNullSafe(date_of("created"))
    has_line = col("order_line_id").isNotNull()
    one = lit(1).cast("bigint")

    metric_dfs = [
        lines.filter("NOT is_other").select(
            *_reconciliation_keys("olp_created_dt"),
            one.alias("mart_sales"),
            one.alias("sales_without_add"),
        ),
        attributed_lines.join(
            new_subscriptions.drop("technology_code"), "subscription_id", "left"
        ).select(
            *_reconciliation_keys("olp_created_dt"),
            (-flag(~col("is_other"))).alias("sales_without_add"),
            flag(col("is_other")).alias("adds_without_sale"),
            flag(dates_differ).alias("adds_moved_in"),
        ),
        new_subscriptions.join(
            attributed_lines.drop("technology_code"), "subscription_id", "left"
        ).select(
            *_reconciliation_keys("created"),
            flag(has_line & dates_differ).alias("adds_moved_out"),
            flag(~has_line).alias("opened_without_line"),
            one.alias("expected_legacy_sales"),
        ),
        deduplicated_report.select(
            *_reconciliation_keys("report_date"), col("sales").alias("legacy_sales")
        ),
    ]
    unexplained = col("legacy_sales") - col("expected_legacy_sales")
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs)
        .fillna(0, _RECONCILIATION_COLUMNS)
        .groupBy("report_date", "technology_code")
        .agg(*(F.sum(name).alias(name) for name in _RECONCILIATION_COLUMNS))
        .withColumns({"unexplained": unexplained, "reconciled": unexplained == 0})
    )


def legacy_mart_reconciliation(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Reconcile sales with the deduplicated legacy report. ``period`` must cover whole days."""
    plan = MartPlan.over(spark, location, period)
    sources = plan.sources
    ranked = plan.ranked(plan.valid_lines(), order_by_priority(plan.order_keys))
    in_period = col("report_date").between(period.lower.date(), period.upper.date())
    return reconcile_with_legacy(
        with_subscription(ranked, sources, plan.rules),
        sources.live("subscriptions").filter(period.contains("created")),
        sources["legacy_sales_report"].filter(in_period),
    )
