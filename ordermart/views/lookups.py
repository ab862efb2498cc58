"""Views of the individual joins between source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.joins import balanced_join, left_lookup, semi_join
from ordermart.operators.lookups import (
    bridge_join,
    get_domain_codes,
    decode,
    join_top_row,
    lookup_by_first_key,
)
from ordermart.operators.temporal import asof_join, tolerance_join
from ordermart.plans import billing, enrichment, pricing, repair, selection
from ordermart.plans.layouts import ACCOUNT_COLUMNS
from ordermart.rules import DEFAULT_RULES as RULES
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize


def lines_with_live_holding(spark: SparkSession, location: str) -> DataFrame:
    """Return active lines that match an active holding, with its portfolio and catalogue IDs."""
    lines = selection.held_lines(Sources(spark, location))
    return lines.select(
        "order_line_id", "portfolio_product_id", "portfolio_id", "catalogue_id"
    )


def classified_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return lines whose action is mapped and not ignored, with its classification and priority."""
    sources = Sources(spark, location)
    lines = selection.classify_lines(sources["order_line"], sources, RULES)
    return lines.select("order_line_id", "action_type", "action_sale_type", "priority")


def residential_account_list(spark: SparkSession, location: str) -> DataFrame:
    """Return active accounts identified as residential from front- and back-office records."""
    accounts = repair.get_residential_accounts(Sources(spark, location), RULES)
    return accounts.select("billing_account_id", "account_number", "portfolio_id")


def holding_units(spark: SparkSession, location: str) -> DataFrame:
    """Join active holdings to their dated price units through the bridge table."""
    sources = Sources(spark, location)
    return bridge_join(
        selection.get_active_holdings(sources),
        sources["price_unit_link"],
        pricing.get_dated_units(sources, RULES),
        left_key="portfolio_product_id",
        right_key="price_unit_id",
    ).select("portfolio_product_id", "catalogue_id", "price_unit_id", "cat_prod_id")


def units_known_at_entry(spark: SparkSession, location: str) -> DataFrame:
    """Join each raw line to its units dated up to the line's creation plus the grace period."""
    sources = Sources(spark, location)
    return tolerance_join(
        sources["order_line"],
        pricing.held_units(sources, RULES),
        on="portfolio_product_id",
        event_time="created",
        version_time="unit_created",
        grace_seconds=RULES.unit_grace_seconds,
        census=sources["order_line"],
    ).select("order_line_id", "price_unit_id", "unit_created")


def newest_account_at_entry(spark: SparkSession, location: str) -> DataFrame:
    """Join active lines to their portfolio's newest active account as of line creation, if any."""
    sources = Sources(spark, location)
    lines = selection.with_portfolio(sources.live("order_line"), sources)
    accounts = sources.live("billing_account").selectExpr(
        "portfolio_id", "billing_account_id", "created AS account_created"
    )
    return asof_join(
        materialize(lines.select("order_line_id", "portfolio_id", "created"), "lines"),
        accounts,
        on="portfolio_id",
        event_time="created",
        version_time="account_created",
        tie_break="billing_account_id",
    )


def lines_with_any_holding(spark: SparkSession, location: str) -> DataFrame:
    """Add the holding's portfolio and delete flag to each raw line, or nulls if unmatched."""
    sources = Sources(spark, location)
    lines = sources["order_line"].select("portfolio_product_id", "order_line_id")
    holdings = sources["portfolio_product"].selectExpr(
        "portfolio_product_id", "portfolio_id", "logically_deleted AS holding_deleted"
    )
    return left_lookup(
        lines, holdings, "portfolio_product_id", "order_line_id", census=lines
    )


def holdings_with_technology(spark: SparkSession, location: str) -> DataFrame:
    """Look up each active holding's technology; null if its subscription is missing or deleted."""
    sources = Sources(spark, location)
    return left_lookup(
        selection.get_active_holdings(sources),
        enrichment.get_active_subscriptions(sources),
        "subscription_id",
        scatter_by="portfolio_product_id",
    ).select("portfolio_product_id", "subscription_id", "technology_code")


def holding_slots(spark: SparkSession, location: str) -> DataFrame:
    """Map active holdings of known products to mart slots by product type (case-insensitive)."""
    sources = Sources(spark, location)
    holdings = selection.get_active_holdings(sources).join(
        sources["product_dim"], "catalogue_id"
    )
    holdings_with_slots = enrichment.with_slot(holdings, "product_type", sources, RULES)
    return holdings_with_slots.select("portfolio_product_id", "product_type", "slot")


def line_billing_services(spark: SparkSession, location: str) -> DataFrame:
    """Return each raw line with the billing service used for its account lookup."""
    sources = Sources(spark, location)
    lines = billing.with_billing_service(
        sources["order_line"], sources, RULES, "order_line_id"
    )
    return lines.select(
        "order_line_id", "service_instance_id", "billing_service_id", "hops"
    )


def parent_or_own_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Join each active service to its parent's accounts, or to its own if it has no parent."""
    sources = Sources(spark, location)
    return lookup_by_first_key(
        sources.live("service_instance").select("service_instance_id", "parent_id"),
        ["parent_id", "service_instance_id"],
        billing.service_accounts(sources).select(
            "billing_service_id", "billing_account_id"
        ),
        key="billing_service_id",
    )


def holdings_with_latest_account(spark: SparkSession, location: str) -> DataFrame:
    """Left join each active holding to its portfolio's most recently updated active account."""
    sources = Sources(spark, location)
    accounts = sources.live("billing_account")
    return join_top_row(
        selection.get_active_holdings(sources).select(
            "portfolio_id", "portfolio_product_id"
        ),
        accounts.select("portfolio_id", *billing.UPDATE_ORDER, "account_number"),
        "portfolio_id",
        billing.UPDATE_ORDER,
        scatter_by="portfolio_product_id",
    ).drop("last_update")


def account_currencies(spark: SparkSession, location: str) -> DataFrame:
    """Decode currencies for active accounts in a portfolio and that portfolio's latest account."""
    sources = Sources(spark, location)
    latest_accounts = billing.portfolio_accounts(sources, "currency_code").selectExpr(
        "portfolio_id", "currency_code AS portfolio_currency_code"
    )
    accounts = balanced_join(
        sources.live("billing_account"), latest_accounts, ["portfolio_id"]
    )
    currencies = get_domain_codes(sources["code_lookup"], RULES.currency_domain)
    for name in ("currency", "portfolio_currency"):
        accounts = decode(accounts, f"{name}_code", currencies, into=name)
    return accounts.select("billing_account_id", "currency", "portfolio_currency")


def ordered_holdings(spark: SparkSession, location: str) -> DataFrame:
    """Return active holdings referenced by at least one active line."""
    sources = Sources(spark, location)
    holdings = selection.get_active_holdings(sources)
    return semi_join(holdings, sources.live("order_line"), ["portfolio_product_id"])


def line_account_details(spark: SparkSession, location: str) -> DataFrame:
    """Return every active line, staged or not, with the account columns that staging would add."""
    sources = Sources(spark, location)
    lines = selection.with_portfolio(sources.live("order_line"), sources)
    return billing.with_account(lines, sources, RULES).select(
        "order_line_id", *ACCOUNT_COLUMNS
    )
