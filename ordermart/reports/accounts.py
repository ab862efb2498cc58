"""Reports on candidate billing accounts and how staging resolves them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, coalesce, col, count, lit, when

from ordermart.functions.columns import coalesce_unknown
from ordermart.operators.joins import left_lookup
from ordermart.operators.lookups import get_domain_codes, decode
from ordermart.operators.picks import last_per_key
from ordermart.plans import billing
from ordermart.plans.repair import get_household_accounts
from ordermart.plans.selection import deduplicate_lines, with_portfolio
from ordermart.rules import DEFAULT_RULES, Rules
from ordermart.sources.catalog import Sources


def service_billing_ancestor(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each known or ordered service's billing ancestor and its non-deleted account count."""
    sources = Sources(spark, location).require(
        "order_line", "service_instance", "billing_account"
    )
    key = "service_instance_id"
    services = (
        sources["order_line"].select(key).union(sources["service_instance"].select(key))
    )
    resolved_services = billing.with_billing_service(
        services.dropna().distinct(), sources, rules
    )
    return left_lookup(
        resolved_services,
        billing.summarize_service_accounts(sources),
        "billing_service_id",
    ).selectExpr(
        key,
        "billing_service_id",
        "hops",
        "coalesce(service_accounts, 0) AS account_count",
    )


def portfolio_account_choice(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each portfolio's fallback billing account and the account preferred for repairs."""
    sources = Sources(spark, location)
    households = get_household_accounts(sources, rules).drop("last_update")
    accounts = sources.live("billing_account").select(
        "portfolio_id", *billing.UPDATE_ORDER
    )
    latest_accounts = last_per_key(
        accounts.filter(col("portfolio_id").isNotNull()),
        ["portfolio_id"],
        billing.UPDATE_ORDER,
        account_count=count("*"),
    ).withColumnRenamed("billing_account_id", "latest_account_id")
    return latest_accounts.join(households, "portfolio_id", "left").selectExpr(
        "portfolio_id",
        "account_count",
        "coalesce(residential_count, 0) AS residential_count",
        "latest_account_id",
        "billing_account_id AS residential_account_id",
        "account_number AS residential_account_number",
    )


def line_account_paths(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare the accounts resolved via the service and the portfolio for each non-deleted line."""
    sources = Sources(spark, location).require(
        "order_line", "portfolio_product", "service_instance", "billing_account"
    )
    # Keep the portfolio account's service ID to avoid collecting every account of a service.
    by_portfolio = billing.portfolio_accounts(
        sources, "service_instance_id"
    ).withColumnsRenamed(
        {
            "billing_account_id": "portfolio_account_id",
            "service_instance_id": "its_service_id",
        }
    )
    by_service = billing.summarize_service_accounts(sources)
    lines = sources.live("order_line")
    lines = deduplicate_lines(lines, "portfolio_product_id", "service_instance_id")
    lines = with_portfolio(lines, sources)
    lines = left_lookup(lines, by_portfolio, "portfolio_id", scatter_by="order_line_id")
    lines = billing.with_billing_service(
        lines, sources, rules, scatter_by="order_line_id"
    )
    lines = left_lookup(
        lines, by_service, "billing_service_id", scatter_by="order_line_id"
    )

    has_service_account = col("service_account_id").isNotNull()
    has_portfolio_account = col("portfolio_account_id").isNotNull()
    outcome = (
        when(
            has_service_account & (col("its_service_id") == col("billing_service_id")),
            "agree",
        )
        .when(has_service_account & has_portfolio_account, "differ")
        .when(has_service_account, "service_only")
        .when(has_portfolio_account, "portfolio_only")
        .otherwise("none")
    )
    return lines.select(
        "order_line_id",
        coalesce("service_accounts", lit(0)).alias("service_accounts"),
        "service_account_id",
        "portfolio_account_id",
        outcome.alias("outcome"),
    )


def decoded_accounts(
    spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Decode the three code columns of non-deleted accounts, listing any with no lookup match."""
    sources = Sources(spark, location).require("billing_account", "code_lookup")
    domains = {
        "currency": rules.currency_domain,
        "customer_type": rules.customer_type_domain,
        "customer_sub_type": rules.customer_sub_type_domain,
    }
    accounts = sources.live("billing_account")
    unknown_codes = []
    for name, domain in domains.items():
        code_col = f"{name}_code"
        found_col = f"{name}_found"
        accounts = decode(
            accounts,
            code_col,
            get_domain_codes(sources["code_lookup"], domain),
            name,
            found_col,
        )
        unknown_codes.append(
            when(col(code_col).isNotNull() & col(found_col).isNull(), code_col)
        )
    return accounts.select(
        "billing_account_id",
        "account_number",
        *(coalesce_unknown(name).alias(name) for name in domains),
        array_compact(array(unknown_codes)).alias("unknown_codes"),
    )
