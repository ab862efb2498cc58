"""Order line enrichment with subscription, retailer, telephony and priced product details."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, struct, transform

from ordermart.functions.columns import ColumnOrName, flag
from ordermart.functions.corrections import flag_within_tolerance, override_key
from ordermart.operators.gathering import Lookup, explode_matches, with_matches
from ordermart.operators.joins import inner_lookup, left_lookup
from ordermart.operators.lookups import get_domain_codes, lookup_ignoring_case
from ordermart.plans.selection import get_saleable_products
from ordermart.rules import Rules
from ordermart.sources.catalog import Sources

TABLES = ("subscriptions", "line_detail", "code_lookup")


def get_active_subscriptions(sources: Sources) -> DataFrame:
    """Return the ID, technology code and creation time of each active subscription."""
    return sources.live("subscriptions").selectExpr(
        "subscription_id", "technology_code", "created AS subscription_created"
    )


def is_exempt_action(column: str, rules: Rules) -> Column:
    """Return a predicate for actions that never open a subscription, regardless of timing."""
    return col(column).isin(*rules.exempt_actions)


def _opened(
    subscribed_at: ColumnOrName, created_at: str, is_exempt: Column, rules: Rules
) -> Column:
    return flag_within_tolerance(
        subscribed_at, created_at, rules.subscription_tolerance_seconds, is_exempt
    )


def with_subscription(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Add ``technology_code`` and set ``bol_add_sub_flag`` on lines that opened their subscription.

    The source data does not record which line did, so it is inferred from the two creation times
    being within a tolerance of each other.
    """
    is_exempt = is_exempt_action("ol_action", rules)
    opened_flag = _opened("subscription_created", "ol_created", is_exempt, rules)
    joined_df = left_lookup(
        lines, get_active_subscriptions(sources), "subscription_id", "order_line_id"
    )
    return joined_df.withColumn("bol_add_sub_flag", opened_flag)


def with_subscription_matches(holdings: DataFrame, sources: Sources) -> DataFrame:
    """Add a ``subscriptions`` array to holdings, so that lines get it from the holdings join."""
    key = "subscription_id"
    match_struct = struct("technology_code", "subscription_created")
    matches = (
        get_active_subscriptions(sources).groupBy(key).agg(collect_list(match_struct))
    )
    matches = matches.toDF(key, "subscriptions")
    return left_lookup(
        holdings, matches, key, "portfolio_product_id", sources["portfolio_product"]
    )


def flag_subscription_matches(
    lines: DataFrame, created_at: str, is_exempt: Column, rules: Rules
) -> DataFrame:
    """Replace each creation time in ``subscriptions`` with the derived ``bol_add_sub_flag``."""

    def add_flag(match: Column) -> Column:
        opened_flag = _opened(match.subscription_created, created_at, is_exempt, rules)
        return match.withField("bol_add_sub_flag", opened_flag).dropFields(
            "subscription_created"
        )

    return lines.withColumn("subscriptions", transform("subscriptions", add_flag))


def get_active_details(sources: Sources, kind: str) -> DataFrame:
    """Return the active ``line_detail`` rows of the given kind: RECEIPT or TELEPHONY."""
    return sources.live("line_detail").filter(col("detail_kind") == kind)


def _get_receipts(sources: Sources) -> DataFrame:
    return get_active_details(sources, "RECEIPT").selectExpr(
        "detail_id AS retailproofofpurchaseid", "retailer_id AS rpop_retailer_id"
    )


def _get_telephony_requirements(sources: Sources) -> DataFrame:
    return get_active_details(sources, "TELEPHONY").selectExpr(
        "fulfilmentitemid", "order_type AS telephony_order_type"
    )


def with_retailer(lines: DataFrame, sources: Sources) -> DataFrame:
    """Add ``rpop_retailer_id``, the retailer on the line's proof of purchase."""
    return left_lookup(
        lines, _get_receipts(sources), "retailproofofpurchaseid", "order_line_id"
    )


def with_telephony(lines: DataFrame, sources: Sources) -> DataFrame:
    """Add ``telephony_order_type``, with one row per active requirement of the fulfilment item."""
    return left_lookup(
        lines, _get_telephony_requirements(sources), "fulfilmentitemid", "order_line_id"
    )


def build_detail_lookups(
    stored_lines: DataFrame, sources: Sources, order_keys: Sequence[str]
) -> dict[str, Lookup]:
    """Build lookups of the ``receipts`` and telephony ``requirements`` referenced by each order."""
    receipt_key, item_key = keys = ("retailproofofpurchaseid", "fulfilmentitemid")

    def build_lookup(details: DataFrame, key: str) -> Lookup:
        keys_df = (
            stored_lines.filter(col(key).isNotNull())
            .select(*order_keys, *keys)
            .distinct()
        )
        return Lookup(
            inner_lookup(keys_df, details, key, "order_id", census=stored_lines), keys
        )

    return {
        "receipts": build_lookup(_get_receipts(sources), receipt_key),
        "requirements": build_lookup(_get_telephony_requirements(sources), item_key),
    }


def with_slot(
    df: DataFrame, product_type: str, sources: Sources, rules: Rules
) -> DataFrame:
    """Add the mart ``slot`` for the product type, with one row per matching slot."""
    slots = get_domain_codes(sources["code_lookup"], rules.slot_domain).toDF(
        "code_value", "slot"
    )
    return lookup_ignoring_case(df, product_type, slots, "code_value")


def with_priced_product(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """For override slots, set ``product_sk`` to the product matching the unit's ``cat_prod_id``.

    Holdings in these slots are regraded in place, so only the unit records what was sold at the
    time. The description, type and ranks still describe the holding, whose product key is kept as
    ``held_product_sk``.
    """
    priced_products = get_saleable_products(sources, rules).selectExpr(
        "catalogue_id AS cat_prod_id", "product_sk AS priced_product_sk"
    )
    can_override = col("slot").isin(*rules.override_slots)
    return (
        with_slot(lines, "cat_prod_type_desc", sources, rules)
        .join(priced_products, "cat_prod_id", "left")
        .withColumnRenamed("product_sk", "held_product_sk")
        .withColumn(
            "product_sk",
            override_key("held_product_sk", "priced_product_sk", can_override),
        )
    )


def with_details(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Join the three large lookup tables: subscription, retailer and telephony."""
    return with_telephony(
        with_retailer(with_subscription(lines, sources, rules), sources), sources
    )


def enrich(
    base_df: DataFrame,
    units: DataFrame,
    sources: Sources,
    rules: Rules,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add details to materialized base lines and correct the product key from their ``units``.

    The lookups run on narrow rows, which are joined back to the wide lines in one shuffle by order.
    Lines already bucketed by order into ``num_buckets`` are not shuffled.
    """
    order_keys = ["order_id"]

    def build_lookup(table: DataFrame, key: str) -> Lookup:
        keys_df = base_df.select(*order_keys, key).distinct()
        return Lookup(
            inner_lookup(keys_df, table, key, "order_id", census=base_df), [key]
        )

    lookups = build_detail_lookups(base_df, sources, order_keys) | {
        "units": build_lookup(units, "order_line_id"),
        "subscriptions": build_lookup(
            get_active_subscriptions(sources), "subscription_id"
        ),
    }
    matched_df = with_matches(
        base_df, order_keys, lookups, num_buckets, bucketed=bool(num_buckets)
    )
    priced_df = explode_matches(matched_df, "units")
    is_exempt = is_exempt_action("ol_action", rules)
    flagged_df = flag_subscription_matches(priced_df, "ol_created", is_exempt, rules)
    return enrich_from_matches(flagged_df, sources, rules)


def enrich_from_matches(
    base_df: DataFrame, sources: Sources, rules: Rules
) -> DataFrame:
    """Like ``enrich``, but for priced base lines that hold the three lookups' matches as arrays."""
    lines = explode_matches(base_df, "subscriptions", "receipts", "requirements")
    lines = lines.withColumn("bol_add_sub_flag", flag(col("bol_add_sub_flag") == 1))
    return with_priced_product(lines, sources, rules).withColumnRenamed(
        "ol_bundle_id", "bundle_id"
    )
