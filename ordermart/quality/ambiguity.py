"""Report lookups with multiple matches for source data owners to fix."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    upper,
    when,
)

from ordermart.operators.joins import balanced_join, left_lookup, semi_join
from ordermart.operators.lookups import get_domain_codes
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import billing, enrichment, selection
from ordermart.plans.layouts import ACCOUNT_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.storage.scratch import materialize


def _lines_with_lookup_keys(plan: MartPlan) -> DataFrame:
    sources, rules = plan.sources, plan.rules
    lines = plan.priced(selection.valid_lines(sources, plan.period, rules))
    lines = billing.with_billing_service(
        lines, sources, rules, scatter_by="order_line_id"
    )
    for key, accounts in billing.build_account_lookups(sources).items():
        currency_lookup = accounts.select(
            key, col("currency_code").alias(f"currency_by_{key}")
        )
        lines = left_lookup(lines, currency_lookup, key, scatter_by="order_line_id")
    return lines


def lookup_fanout_causes(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each duplicate lookup key with its number of ``matches`` and affected sales lines, if any."""
    plan = MartPlan.over(spark, location, period)
    sources = plan.sources.require()
    rules = plan.rules
    codes = sources["code_lookup"]
    # Lookup name -> (the key of each lookup row, the line columns that join to it).
    lookups = {
        "product": (
            selection.get_saleable_products(sources, rules).select("catalogue_id"),
            ["catalogue_id", "cat_prod_id"],
        ),
        "slot": (
            get_domain_codes(codes, rules.slot_domain).select(upper("code_value")),
            ["upper(cat_prod_type_desc)"],
        ),
        "telephony": (
            enrichment.get_active_details(sources, "TELEPHONY").select(
                "fulfilmentitemid"
            ),
            ["fulfilmentitemid"],
        ),
        "service_account": (
            billing.service_accounts(sources).select("billing_service_id"),
            ["billing_service_id"],
        ),
        "currency": (
            get_domain_codes(codes, rules.currency_domain).select("code_value"),
            ["currency_by_billing_service_id", "currency_by_portfolio_id"],
        ),
    }

    duplicates_per_lookup = [
        keys.toDF("key")
        .groupBy("key")
        .agg(count("key").alias("matches"))
        .filter("matches > 1")
        .selectExpr(
            f"'{name}' AS lookup", "CAST(key AS string) AS key_value", "matches"
        )
        for name, (keys, _) in lookups.items()
    ]
    key_structs = [
        struct(
            lit(name).alias("lookup"), expr(column).cast("string").alias("key_value")
        )
        for name, (_, columns) in lookups.items()
        for column in columns
    ]
    line_keys = _lines_with_lookup_keys(plan).select(
        "order_line_id", inline(array(key_structs))
    )
    duplicates = reduce(DataFrame.unionByName, duplicates_per_lookup)
    join_keys = ["lookup", "key_value"]
    duplicates = materialize(duplicates, "duplicates")
    line_counts = (
        semi_join(line_keys, duplicates, join_keys)
        .groupBy(join_keys)
        .agg(count_distinct("order_line_id").alias("line_count"))
    )
    return duplicates.join(line_counts, join_keys, "left").fillna({"line_count": 0})


def mixed_account_lines(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return sales lines that mix columns from two accounts, listing those taken from the fallback.

    Nulls in the service account fall back to the portfolio account, which may have another owner.
    """
    plan = MartPlan.over(spark, location, period)
    account_lookups = billing.build_staged_account_lookups(plan.sources, plan.rules)
    lines = billing.with_billing_service(
        plan.valid_lines(), plan.sources, plan.rules, scatter_by="order_line_id"
    )
    for (key, accounts), role in zip(account_lookups.items(), ("own", "lender")):
        lines = balanced_join(
            lines, accounts.select(key, struct(*ACCOUNT_COLUMNS).alias(role)), [key]
        )

    primary, fallback = col("own"), col("lender")
    filled_columns = [
        when(primary[name].isNull() & fallback[name].isNotNull(), name)
        for name in ACCOUNT_COLUMNS
    ]
    return (
        lines.select(
            "order_line_id",
            primary["billing_account_id"].alias("billing_account_id"),
            fallback["billing_account_id"].alias("lending_account_id"),
            array_compact(array(filled_columns)).alias("borrowed_columns"),
        )
        .filter(
            "billing_account_id != lending_account_id AND size(borrowed_columns) > 0"
        )
        .distinct()
    )
