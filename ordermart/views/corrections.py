"""Views of derived and corrected values alongside their source values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substr, substring, upper, when

from ordermart.functions.columns import ColumnOrName, flag, coalesce_unknown
from ordermart.functions.corrections import corrected_time, prefix_code
from ordermart.functions.predicates import is_backdated
from ordermart.functions.times import date_of, seconds_interval, start_of_day
from ordermart.plans import enrichment
from ordermart.plans.mart import MartPlan
from ordermart.rules import DEFAULT_RULES as RULES
from ordermart.sources.catalog import Sources


def _select_line_columns(
    spark: SparkSession, location: str, *columns: ColumnOrName
) -> DataFrame:
    return Sources(spark, location)["order_line"].select("order_line_id", *columns)


def folded_line_codes(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's type, status and action in upper case, as used by the exclusion rules."""
    code_columns = ("line_type", "status_code", "action_code")
    return _select_line_columns(
        spark, location, *(upper(c).alias(c) for c in code_columns)
    )


def unit_id_parts(spark: SparkSession, location: str) -> DataFrame:
    """Split each price unit's ``reference_id`` into its catalogue ID and variant suffix."""
    prefix_length = RULES.catalogue_id_length
    return Sources(spark, location)["price_unit"].select(
        "price_unit_id",
        substring("reference_id", 1, prefix_length).alias("catalogue_part"),
        substr("reference_id", lit(prefix_length + 1)).alias("variant_part"),
    )


def line_channels(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's delivery speed and campaign, with a placeholder for missing values."""
    code_columns = ("salespeed", "interest_source")
    return _select_line_columns(
        spark, location, *(coalesce_unknown(c).alias(c) for c in code_columns)
    )


def line_last_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's last status change time, falling back to creation time, then load time."""
    last_activity = coalesce("status_changed", "created", "loaded_at")
    return _select_line_columns(spark, location, last_activity.alias("last_activity"))


def line_timing(spark: SparkSession, location: str) -> DataFrame:
    """Classify each line as backdated, deferred to a later day, or effective as entered."""
    timing = (
        when(is_backdated(), "backdated")
        .when(date_of("effective_date") > date_of("created"), "deferred")
        .otherwise("as_entered")
    )
    return _select_line_columns(spark, location, timing.alias("timing"))


def backdating_limits(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's midnight cutoff, before which an effective date counts as backdated."""
    return _select_line_columns(
        spark, location, "created", start_of_day("created").alias("day_start")
    )


def unit_deadlines(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest unit timestamp eligible for pricing each line."""
    deadline = corrected_time() + seconds_interval(RULES.unit_grace_seconds)
    return _select_line_columns(spark, location, deadline.alias("unit_deadline"))


def earliest_subscription_times(spark: SparkSession, location: str) -> DataFrame:
    """Return the earliest creation time of a subscription that each line could have opened."""
    earliest = col("created") - seconds_interval(RULES.subscription_tolerance_seconds)
    return _select_line_columns(
        spark, location, earliest.alias("earliest_subscription")
    )


def account_opening_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return each account's creation date."""
    accounts = Sources(spark, location)["billing_account"]
    return accounts.select(
        "billing_account_id", date_of("created").alias("account_created_date")
    )


def corrected_line_times(spark: SparkSession, location: str) -> DataFrame:
    """Return each line's creation time, corrected sale time and a flag for whether they differ."""
    return _select_line_columns(
        spark,
        location,
        "created",
        corrected_time().alias("olp_created_dt"),
        flag(is_backdated()).alias("systemfix_flag"),
    )


def unit_catalogue_ids(spark: SparkSession, location: str) -> DataFrame:
    """Derive each price unit's catalogue ID from its ``reference_id``."""
    catalogue_id = prefix_code("reference_id", RULES.catalogue_id_length)
    units = Sources(spark, location)["price_unit"]
    return units.select(
        "price_unit_id", "reference_id", catalogue_id.alias("cat_prod_id")
    )


def priced_product_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return each sales line's product key before and after the price unit correction."""
    plan = MartPlan.over(spark, location)
    lines = enrichment.with_priced_product(
        plan.priced(plan.valid_lines()), plan.sources, RULES
    )
    return lines.select("order_line_id", "held_product_sk", "product_sk").distinct()


def subscription_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return each sales line's subscription and whether the line is inferred to have opened it."""
    plan = MartPlan.over(spark, location)
    lines = enrichment.with_subscription(plan.valid_lines(), plan.sources, RULES)
    return lines.select(
        "order_line_id", "subscription_id", "bol_add_sub_flag"
    ).distinct()


def repaired_account_numbers(spark: SparkSession, location: str) -> DataFrame:
    """Return each sales line's account number before and after account repair."""
    plan = MartPlan.over(spark, location)
    lines = plan.repaired(
        plan.line_accounts().withColumn("billed_number", col("account_number"))
    )
    return lines.select("order_line_id", "billed_number", "account_number").distinct()
