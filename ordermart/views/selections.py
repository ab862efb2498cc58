"""Views that read, store and filter source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from ordermart.functions.predicates import (
    is_code,
    is_none_of,
    not_cancelled_at_creation,
    within_seconds,
)
from ordermart.operators.joins import null_safe_join
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import billing, enrichment, repair, selection
from ordermart.plans.mart import MartPlan
from ordermart.rules import DEFAULT_RULES as RULES
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize
from ordermart.storage.tables import publish


def raw_order_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw order lines, validated against their declared schema."""
    return Sources(spark, location)["order_line"]


def period_lines(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the raw input lines for a run over ``period``."""
    return Sources(spark, location).lines_created(period)


def holdings_snapshot(
    spark: SparkSession, location: str, target: str | None = None
) -> DataFrame:
    """Overwrite the snapshot of active holdings and return it."""
    return publish(
        selection.get_active_holdings(Sources(spark, location)),
        "holdings_snapshot",
        target,
    )


def lines_with_order_size(spark: SparkSession, location: str) -> DataFrame:
    """Add the order's row count to each sales line, materializing lines to avoid recomputation."""
    valid_lines = MartPlan.over(spark, location).valid_lines()
    lines = materialize(valid_lines.select("order_id", "order_line_id"), "lines")
    order_sizes = lines.groupBy("order_id").agg(count("*").alias("order_rows"))
    return null_safe_join(lines, order_sizes, ["order_id"])


def lines_in_staging_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the raw line columns that staging renames, using their staging names."""
    lines = raw_order_lines(spark, location)
    columns = [name for name in selection.STAGING_RENAMES if name in lines.columns]
    return lines.select("order_line_id", *columns).withColumnsRenamed(
        selection.STAGING_RENAMES
    )


def order_size_distribution(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by their number of distinct active lines."""
    return (
        undeleted_lines(spark, location)
        .dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(count_distinct("order_line_id").alias("line_count"))
        .groupBy("line_count")
        .agg(count("*").alias("order_count"))
    )


def undeleted_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines whose soft-delete flag is 0."""
    return Sources(spark, location).live("order_line")


def chargeable_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines with a known type other than discount or pay-per-view."""
    lines = raw_order_lines(spark, location).select("order_line_id", "line_type")
    return lines.filter(is_none_of("line_type", RULES.excluded_line_types))


def exempt_action_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines whose action code (exact match) can never open a subscription."""
    lines = raw_order_lines(spark, location).select("order_line_id", "action_code")
    return lines.filter(enrichment.is_exempt_action("action_code", RULES))


def standing_lines(spark: SparkSession, location: str) -> DataFrame:
    """Filter out lines cancelled at creation, keeping those cancelled later."""
    lines = raw_order_lines(spark, location).filter(not_cancelled_at_creation())
    return lines.select("order_line_id", "status_code", "created", "status_changed")


def line_completeness(spark: SparkSession, location: str) -> DataFrame:
    """Flag whether each line is missing an action code and whether it has a receipt."""
    return raw_order_lines(spark, location).select(
        "order_line_id",
        col("action_code").isNull().alias("lacks_action"),
        col("retailproofofpurchaseid").isNotNull().alias("has_receipt"),
    )


def unignored_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines not marked as ignored in the action map, including unclassified lines."""
    sources = Sources(spark, location)
    return (
        sources["order_line"]
        .join(sources["action_map"], ["action_code", "sale_type"], "left")
        .filter(selection.is_counted_action(RULES))
        .select("order_line_id", "action_type")
    )


def accounts_with_service(spark: SparkSession, location: str) -> DataFrame:
    """Return active accounts that reference a real service rather than the placeholder."""
    accounts = billing.service_accounts(Sources(spark, location))
    return accounts.select("billing_account_id", "billing_service_id")


def residential_records(spark: SparkSession, location: str) -> DataFrame:
    """Return back-office records whose account category is residential (case-insensitive)."""
    records = repair.get_back_office_records(Sources(spark, location))
    return records.filter(is_code("account_category", RULES.preferred_category))


def lines_settled_at_entry(
    spark: SparkSession, location: str, tolerance: int = 3
) -> DataFrame:
    """Return lines whose status last changed within ``tolerance`` seconds of creation."""
    lines = raw_order_lines(spark, location).select(
        "order_line_id", "created", "status_changed"
    )
    return lines.filter(within_seconds("status_changed", "created", tolerance))
