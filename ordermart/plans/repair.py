"""Resolve conflicting account numbers within an order.

An order is paid from one account. When its lines disagree, they are assigned the household
account: the portfolio's least recently updated residential account.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ordermart.functions.predicates import is_code
from ordermart.operators.conflicts import repair_conflicts
from ordermart.operators.lookups import semi_join_chain
from ordermart.operators.picks import first_per_key
from ordermart.plans.billing import UPDATE_ORDER
from ordermart.rules import Rules
from ordermart.sources.catalog import Sources


def get_front_office_records(sources: Sources) -> DataFrame:
    """Return the ``account_number`` for each front-office ``record_id``."""
    records = sources["customer_account"].filter(col("office") == "FRONT")
    return records.selectExpr("src_system_id AS record_id", "account_number")


def get_back_office_records(sources: Sources) -> DataFrame:
    """Return the back-office ``account_category`` values, keyed by front-office ``record_id``."""
    records = sources["customer_account"].filter(col("office") == "BACK")
    return records.selectExpr("front_src_system_id AS record_id", "account_category")


def get_residential_accounts(sources: Sources, rules: Rules) -> DataFrame:
    """Return active accounts with at least one residential back-office record, without fan-out."""
    sources.require("billing_account", "customer_account")
    residential = get_back_office_records(sources).filter(
        is_code("account_category", rules.preferred_category)
    )
    join_chain = [
        ("account_number", get_front_office_records(sources)),
        ("record_id", residential),
    ]
    return semi_join_chain(sources.live("billing_account"), join_chain)


def get_household_accounts(sources: Sources, rules: Rules) -> DataFrame:
    """Return each portfolio's least recently updated residential account and ``residential_count``."""
    accounts = (
        get_residential_accounts(sources, rules)
        .filter(col("portfolio_id").isNotNull())
        .select("portfolio_id", *UPDATE_ORDER, "account_number")
    )
    return first_per_key(
        accounts, ["portfolio_id"], UPDATE_ORDER, residential_count=count("*")
    )


def repair_accounts(
    billed_lines: DataFrame,
    sources: Sources,
    rules: Rules,
    order_keys: Sequence[str] = ("order_id",),
    summary: DataFrame | None = None,
) -> DataFrame:
    """Overwrite only ``account_number`` on the materialized lines of orders with conflicting accounts.

    An order that spans portfolios with different household accounts appears once per account.
    ``summary`` is passed to ``repair_conflicts``.
    """
    household_accounts = get_household_accounts(sources, rules)
    return repair_conflicts(
        billed_lines,
        order_keys,
        "account_number",
        household_accounts,
        "portfolio_id",
        summary,
    )
