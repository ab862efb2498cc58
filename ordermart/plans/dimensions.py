"""Dimensions built by pre-joining the large lookup tables, independently of any order lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from ordermart.operators.skew import hot_groups, estimate_num_partitions
from ordermart.plans import billing, enrichment, pricing, repair, selection
from ordermart.plans.layouts import ACCOUNT_COLUMNS
from ordermart.rules import Rules
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize, new_scratch_path
from ordermart.storage.tables import overwrite_bucketed_table

_HOLDING_KEY = "portfolio_product_id"


@dataclass(frozen=True)
class Dimension:
    """A dimension's ``build`` function and the source ``tables`` it depends on.

    If ``by_holding`` is set, it is bucketed by the holding key so that no run has to shuffle it.
    """

    build: Callable[[Sources, Rules], DataFrame]
    tables: tuple[str, ...]
    by_holding: bool = False


@dataclass(frozen=True)
class StoredDimension:
    """A materialized dimension, with the inputs it was built from and its bucket count."""

    dimension: Dimension
    sources: Sources
    rules: Rules
    rows: DataFrame
    buckets: int | None = None

    def serves(self, dimension: Dimension, sources: Sources, rules: Rules) -> bool:
        """Return whether these rows can be reused for the given dimension, sources and rules."""
        return (dimension, rules) == (self.dimension, self.rules) and all(
            sources[table] is self.sources[table] for table in dimension.tables
        )


def materialize_dimension(
    dimension: Dimension, sources: Sources, rules: Rules
) -> StoredDimension:
    """Build a dimension and write it to a scratch table."""
    df = dimension.build(sources, rules)
    holding_keys = pricing.get_holding_keys(sources)
    if not dimension.by_holding or hot_groups(holding_keys.dropna()) is not None:
        return StoredDimension(dimension, sources, rules, materialize(df, "dimension"))
    num_buckets = estimate_num_partitions(holding_keys)
    df = overwrite_bucketed_table(
        df, new_scratch_path(sources.spark, "dimension"), _HOLDING_KEY, num_buckets
    )
    return StoredDimension(dimension, sources, rules, df, num_buckets)


def _build_holdings(sources: Sources, rules: Rules) -> DataFrame:
    holdings = selection.get_saleable_holdings(sources, rules)
    return enrichment.with_subscription_matches(holdings, sources)


def _build_portfolios(sources: Sources, rules: Rules) -> DataFrame:
    accounts = billing.build_staged_account_lookups(sources, rules)["portfolio_id"]
    accounts_array = collect_list(struct(*ACCOUNT_COLUMNS)).alias("portfolio_accounts")
    return accounts.groupBy("portfolio_id").agg(accounts_array)


def _build_households(sources: Sources, rules: Rules) -> DataFrame:
    household_numbers = repair.get_household_accounts(sources, rules).selectExpr(
        "portfolio_id", "account_number AS household_number"
    )
    return _build_portfolios(sources, rules).join(
        household_numbers, "portfolio_id", "left"
    )


UNITS = Dimension(pricing.held_units, pricing.TABLES, by_holding=True)
HOLDINGS = Dimension(
    _build_holdings,
    ("portfolio_product", "product_dim", "subscriptions"),
    by_holding=True,
)
ANCESTORS = Dimension(billing.service_ancestors, ("service_instance",))
PORTFOLIOS = Dimension(_build_portfolios, ("billing_account", "code_lookup"))
HOUSEHOLDS = Dimension(_build_households, (*PORTFOLIOS.tables, "customer_account"))

# The dimensions used to stage the final mart.
MART_DIMENSIONS = (UNITS, HOLDINGS, ANCESTORS, HOUSEHOLDS)
