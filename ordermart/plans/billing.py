"""Billing account resolution for order lines: by service, falling back to portfolio."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode_outer, lit

from ordermart.functions.predicates import is_valid_service_id
from ordermart.operators.gathering import Lookup, with_matches
from ordermart.operators.hierarchy import find_ancestor_within_hops
from ordermart.operators.joins import inner_lookup, left_lookup, null_safe_join
from ordermart.operators.lookups import (
    get_domain_codes,
    decode,
    fallback_lookup,
    coalesce_with_defaults,
)
from ordermart.operators.picks import last_per_key
from ordermart.operators.skew import salt_hot_keys
from ordermart.plans.layouts import ACCOUNT_COLUMNS
from ordermart.rules import UNKNOWN, Rules
from ordermart.sources.catalog import Sources

TABLES = ("service_instance", "billing_account", "code_lookup")

# Sorts accounts from least to most recently updated; a null last_update sorts first.
UPDATE_ORDER = ("last_update", "billing_account_id")

# The order line columns that determine the billing account.
ACCOUNT_LOOKUP_KEYS = ("portfolio_id", "service_instance_id")

ACCOUNT_DETAIL_COLUMNS = (
    "account_number",
    "created",
    "currency_code",
    "customer_type_code",
    "customer_sub_type_code",
)
_CODE_COLUMNS = ("account_currency_code", "account_type_code", "account_sub_type_code")


def service_ancestors(sources: Sources, rules: Rules) -> DataFrame:
    """Return the billed ``ancestor`` and ``hops`` to it for each active service with a parent."""
    nodes = sources.live("service_instance").selectExpr(
        "service_instance_id AS node", "parent_id AS parent"
    )
    ancestors = find_ancestor_within_hops(nodes, rules.ancestor_hops)
    return ancestors.withColumnRenamed("node", "service_instance_id")


def with_billing_service(
    df: DataFrame,
    sources: Sources,
    rules: Rules,
    scatter_by: str | None = None,
    census: DataFrame | None = None,
    ancestors: DataFrame | None = None,
) -> DataFrame:
    """Add ``billing_service_id`` and ``hops``; a service with no active parent link maps to itself.

    The hierarchy is traversed on the narrow service table, so the wide rows are shuffled only once.
    ``ancestors`` may be a materialized ``service_ancestors``. See ``left_lookup`` for ``census``.
    """
    ancestors = service_ancestors(sources, rules) if ancestors is None else ancestors
    return (
        left_lookup(df, ancestors, "service_instance_id", scatter_by, census)
        .withColumns(
            {
                "billing_service_id": coalesce("ancestor", "service_instance_id"),
                "hops": coalesce("hops", lit(0)),
            }
        )
        .drop("ancestor")
    )


def service_accounts(sources: Sources) -> DataFrame:
    """Return the active accounts with a valid service ID, renamed to ``billing_service_id``."""
    return (
        sources.live("billing_account")
        .filter(is_valid_service_id("service_instance_id"))
        .withColumnRenamed("service_instance_id", "billing_service_id")
    )


def summarize_service_accounts(sources: Sources) -> DataFrame:
    """Return the account count and the lowest account ID for each ``billing_service_id``."""
    return (
        service_accounts(sources)
        .groupBy("billing_service_id")
        .agg(
            count("*").alias("service_accounts"),
            F.min("billing_account_id").alias("service_account_id"),
        )
    )


def get_latest_portfolio_accounts(accounts: DataFrame) -> DataFrame:
    """Return the most recently updated account for each portfolio."""
    accounts_with_portfolio = accounts.filter(col("portfolio_id").isNotNull())
    return last_per_key(accounts_with_portfolio, ["portfolio_id"], UPDATE_ORDER)


def portfolio_accounts(sources: Sources, *columns: str) -> DataFrame:
    """Return each portfolio's most recently updated active account, with the extra ``columns``."""
    accounts = sources.live("billing_account").select(
        "portfolio_id", *UPDATE_ORDER, *columns
    )
    return get_latest_portfolio_accounts(accounts).drop("last_update")


def build_account_lookups(sources: Sources) -> dict[str, DataFrame]:
    """Return the account lookup tables by join key, highest priority first."""
    return {
        "billing_service_id": service_accounts(sources),
        "portfolio_id": portfolio_accounts(sources, *ACCOUNT_DETAIL_COLUMNS),
    }


def build_staged_account_lookups(
    sources: Sources, rules: Rules
) -> dict[str, DataFrame]:
    """Return both account lookups, each with its join key and the mart's six account columns."""
    currencies = get_domain_codes(
        sources.require(*TABLES)["code_lookup"], rules.currency_domain
    )
    return {
        key: decode(
            accounts, "currency_code", currencies, "account_currency_code"
        ).selectExpr(
            key,
            "billing_account_id",
            "account_number",
            "CAST(created AS date) AS account_created_date",
            "account_currency_code",
            "customer_type_code AS account_type_code",
            "customer_sub_type_code AS account_sub_type_code",
        )
        for key, accounts in build_account_lookups(sources).items()
    }


def with_account(
    lines: DataFrame, sources: Sources, rules: Rules, scatter_by: str = "order_line_id"
) -> DataFrame:
    """Add the six account columns, each from the service account or else the portfolio account.

    Currencies are decoded before the fallback, so a code with no description also falls back. A
    line appears once per service account and per description of either account's currency.
    """
    lookups = build_staged_account_lookups(sources, rules)
    lines = with_billing_service(lines, sources, rules, scatter_by)
    return fallback_lookup(
        lines, lookups, dict.fromkeys(_CODE_COLUMNS, UNKNOWN), scatter_by
    )


def with_account_by_lookup_keys(
    lines: DataFrame,
    sources: Sources,
    rules: Rules,
    stored_lines: DataFrame | None = None,
    salt_by: Sequence[str] = ("order_line_id", "rownum"),
) -> DataFrame:
    """Add the same columns as ``with_account``, shuffling wide lines once instead of three times.

    The account depends only on a line's portfolio and service, so it is resolved once per distinct
    key pair. A skewed customer is then a single row in those joins, and is salted by ``salt_by``
    in the final join. The keys are read from ``stored_lines``, which defaults to ``lines``.
    """
    join_keys = list(ACCOUNT_LOOKUP_KEYS)
    keys_df = (lines if stored_lines is None else stored_lines).select(join_keys)
    distinct_keys_df = keys_df.distinct().withColumn("route_hash", F.hash(*join_keys))
    accounts = with_account(distinct_keys_df, sources, rules, scatter_by="route_hash")
    accounts = accounts.select(*join_keys, *ACCOUNT_COLUMNS)
    lines, accounts, salt_keys = salt_hot_keys(lines, accounts, keys_df, salt_by)
    return null_safe_join(lines, accounts, [*join_keys, *salt_keys], "left").drop(
        *salt_keys
    )


def build_service_lookup(
    stored_lines: DataFrame,
    sources: Sources,
    rules: Rules,
    order_keys: Sequence[str],
    ancestors: DataFrame | None = None,
) -> Lookup:
    """Build a lookup of billing accounts for the services referenced by each order's lines."""
    service_key = "service_instance_id"
    billing_key = "billing_service_id"
    services = (
        stored_lines.filter(col(service_key).isNotNull())
        .select(*order_keys, service_key)
        .distinct()
    )
    resolved_df = with_billing_service(
        services, sources, rules, "order_id", stored_lines, ancestors
    )
    keys_df = stored_lines.select(service_key).union(
        sources["service_instance"].select("parent_id")
    )
    accounts = build_staged_account_lookups(sources, rules)[billing_key]
    joined_df = left_lookup(
        resolved_df, accounts, billing_key, "order_id", keys_df.toDF(billing_key)
    )
    return Lookup(
        joined_df.select(*order_keys, service_key, *ACCOUNT_COLUMNS), [service_key]
    )


def with_account_from_matches(lines: DataFrame) -> DataFrame:
    """Like ``with_account``, but from the ``service_accounts`` and ``portfolio_accounts`` arrays."""
    array_columns = ("service_accounts", "portfolio_accounts")
    for column in array_columns:
        lines = lines.withColumn(column, explode_outer(column))
    candidates = {
        name: [f"{column}.{name}" for column in array_columns]
        for name in ACCOUNT_COLUMNS
    }
    return lines.withColumns(
        coalesce_with_defaults(candidates, dict.fromkeys(_CODE_COLUMNS, UNKNOWN))
    ).drop(*array_columns)


def with_account_bucketed(
    lines: DataFrame, sources: Sources, rules: Rules, num_buckets: int
) -> DataFrame:
    """Like ``with_account``, but for wide lines bucketed by order, which are not shuffled."""
    order_keys = ["order_id"]
    portfolio_key = "portfolio_id"
    portfolios = lines.select(*order_keys, portfolio_key).distinct()
    accounts = build_staged_account_lookups(sources, rules)[portfolio_key]
    joined_df = inner_lookup(
        portfolios, accounts, portfolio_key, "order_id", census=lines
    )
    lookups = {
        "service_accounts": build_service_lookup(lines, sources, rules, order_keys),
        "portfolio_accounts": Lookup(joined_df, [portfolio_key]),
    }
    return with_account_from_matches(
        with_matches(lines, order_keys, lookups, num_buckets, bucketed=True)
    )


def with_account_number(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Add only ``account_number``, resolved as in ``with_account``, once per service account."""
    lookups = {
        key: accounts.select(key, "account_number")
        for key, accounts in build_account_lookups(sources).items()
    }
    lines = with_billing_service(lines, sources, rules, scatter_by="order_line_id")
    return fallback_lookup(lines, lookups, defaults={}, scatter_by="order_line_id")
