"""Filter order lines to sales, classify them and rank them within each order."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ordermart.functions.columns import ColumnOrName, flag
from ordermart.functions.corrections import corrected_time
from ordermart.functions.predicates import (
    is_backdated,
    is_live,
    is_none_of,
    is_null_or_not,
    not_cancelled_at_creation,
)
from ordermart.operators.joins import inner_lookup, left_lookup
from ordermart.operators.lookups import classify_by_mapping
from ordermart.operators.running import WindowDefinition, RowNumber
from ordermart.period import Period
from ordermart.rules import Rules
from ordermart.sources.catalog import Sources

TABLES = ("order_line", "portfolio_product", "product_dim", "action_map")

# Maps source column names to their names in the staging tables.
STAGING_RENAMES = {
    "created": "ol_created",
    "action_code": "ol_action",
    "bundle_id": "ol_bundle_id",
    "product_type": "cat_prod_type_desc",
    "action_type": "bol_action_type",
    "action_sale_type": "bol_action_sale_type",
    "priority": "saletyperanking",
}


def build_line_filters(period: Period, rules: Rules) -> dict[str, Column]:
    """Build the row-level filters a line must pass to be staged, keyed by rejection reason."""
    return {
        "window": period.contains("created"),
        "deleted": is_live(),
        "line_type": is_none_of("line_type", rules.excluded_line_types),
        "cancelled": not_cancelled_at_creation(),
        "action": is_none_of("action_code", rules.excluded_actions),
    }


def is_stageable(period: Period, rules: Rules) -> Column:
    """Check that a line passes every filter from ``build_line_filters``."""
    return reduce(and_, build_line_filters(period, rules).values())


def is_saleable_product(rules: Rules) -> Column:
    """Check that a product is not of an excluded type, such as a bonus or metered usage."""
    return is_none_of("product_type", rules.excluded_product_types)


def is_counted_action(rules: Rules) -> Column:
    """Check that the business rules do not ignore the action type. Null action types pass."""
    return is_null_or_not("action_type", rules.ignored_action_type)


def deduplicate_lines(lines: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``order_line_id`` and the given columns, dropping duplicates from redelivered lines."""
    return lines.select("order_line_id", *columns).distinct()


def classify_lines(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    """Add each line's business class and priority, dropping unmapped and ignored actions."""
    join_keys = ["action_code", "sale_type"]
    return classify_by_mapping(
        lines, sources["action_map"], join_keys, is_counted_action(rules)
    )


def get_saleable_products(sources: Sources, rules: Rules) -> DataFrame:
    """Return the catalogue products whose lines count as sales."""
    return sources["product_dim"].filter(is_saleable_product(rules))


def get_active_holdings(sources: Sources) -> DataFrame:
    """Return non-deleted portfolio products with their portfolio, subscription and catalogue id."""
    return sources.live("portfolio_product").drop("logically_deleted")


def _with_holding(lines: DataFrame, sources: Sources, census: DataFrame) -> DataFrame:
    holdings = get_active_holdings(sources)
    return inner_lookup(
        lines, holdings, "portfolio_product_id", "order_line_id", census
    )


def held_lines(sources: Sources) -> DataFrame:
    """Join all active lines, regardless of date or type, to their active holdings."""
    lines = sources.live("order_line")
    return _with_holding(lines, sources, census=lines)


def with_portfolio(lines: DataFrame, sources: Sources) -> DataFrame:
    """Add the ``portfolio_id`` of each line's active holding, or null if it has none."""
    portfolios = get_active_holdings(sources).select(
        "portfolio_product_id", "portfolio_id"
    )
    return left_lookup(
        lines, portfolios, "portfolio_product_id", "order_line_id", census=lines
    )


def _correct_line_dates(lines: DataFrame) -> DataFrame:
    corrections = {
        "olp_created_dt": corrected_time(),
        "systemfix_flag": flag(is_backdated()),
    }
    return lines.withColumns(corrections)


def _with_product(lines: DataFrame, sources: Sources, rules: Rules) -> DataFrame:
    products = get_saleable_products(sources, rules)
    return lines.join(products, "catalogue_id").withColumnsRenamed(STAGING_RENAMES)


def valid_lines(
    sources: Sources, period: Period, rules: Rules, census: DataFrame | None = None
) -> DataFrame:
    """Return the period's sales lines, classified and date-corrected but not yet ranked.

    Source duplicates are kept, and a line fans out to every product with its catalogue id. If the
    order lines are expensive to compute, pass a cheaper ``census`` for detecting skewed holdings.
    """
    sources.require(*TABLES)
    lines = sources.lines_created(period).filter(is_stageable(period, rules))
    census = lines if census is None else census
    joined = _with_holding(classify_lines(lines, sources, rules), sources, census)
    return _with_product(_correct_line_dates(joined), sources, rules)


def counted_lines(sources: Sources, period: Period, rules: Rules) -> DataFrame:
    """Return date-corrected candidate lines, which are sales if they match ``get_saleable_holdings``."""
    lines = sources.lines_created(period).filter(is_stageable(period, rules))
    actions = sources["action_map"].filter(is_counted_action(rules))
    candidates = lines.join(actions, ["action_code", "sale_type"], "left_semi")
    return _correct_line_dates(
        candidates.filter(col("portfolio_product_id").isNotNull())
    )


def get_saleable_holdings(sources: Sources, rules: Rules) -> DataFrame:
    """Return the active holdings of products whose lines count as sales."""
    products = get_saleable_products(sources, rules)
    return get_active_holdings(sources).join(products, "catalogue_id", "left_semi")


def with_class_and_product(
    lines: DataFrame, sources: Sources, rules: Rules
) -> DataFrame:
    """Build valid lines by adding class and product to ``counted_lines`` joined to their holdings.

    Both are long strings from small lookup tables, so they are best joined after the last shuffle.
    """
    return _with_product(classify_lines(lines, sources, rules), sources, rules)


def order_by_priority(order_keys: Sequence[str]) -> WindowDefinition:
    """Define the ``rownum`` window, where 1 is the top-priority sale type per order and product."""
    return WindowDefinition(
        keys=[*order_keys, "cat_prod_type_desc", "prod_desc"],
        order=["saletyperanking", "order_line_id", "product_sk"],
        columns={"rownum": RowNumber()},
    )


def order_by_entry_time(
    order_keys: Sequence[str], *tie_breakers: str
) -> WindowDefinition:
    """Define the ``rownum2`` window, where 1 is the earliest line per order and action type."""
    return WindowDefinition(
        keys=[*order_keys, "bol_action_type"],
        order=["ol_created", "order_line_id", "product_sk", *tie_breakers],
        columns={"rownum2": RowNumber()},
    )
