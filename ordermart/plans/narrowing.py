"""Prune the large lookup tables to the rows that a small run can join to.

A nightly run or a delivery covers a small fraction of all orders, yet every join would shuffle a
full source table. When the run's keys are small enough to broadcast, each table is instead scanned
once and filtered to the matching rows. Pruning does not change the results.

Runs with more keys can use ``sifted``, an approximate filter that also keeps some unmatched rows.
"""

from collections.abc import Callable, Collection, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, octet_length

from ordermart.operators.joins import split_by_key_bitmap
from ordermart.rules import Rules
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize

MAX_BROADCAST_KEYS_CONF = "spark.ordermart.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 5_000_000
MAX_KEY_BYTES = 128 << 20

# Pruning costs a few jobs per table, so it needs this many holdings, in total and per line, to pay off.
MIN_HOLDINGS = 10_000_000
MIN_HOLDINGS_PER_LINE = 8

# Approximate pruning pays off as long as most holdings are not referenced by the run.
PREFILTER_MIN_HOLDINGS_PER_LINE = 2

# Tables that grow with business volume, in dependency order: each follows those that supply its keys.
GROWING_TABLES = (
    "portfolio_product",
    "price_unit_link",
    "price_unit",
    "subscriptions",
    "line_detail",
    "service_instance",
    "billing_account",
    "customer_account",
)

_KeyFilter = Callable[[DataFrame, Mapping[str, DataFrame]], DataFrame]


def _get_max_broadcast_keys(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            MAX_BROADCAST_KEYS_CONF, str(DEFAULT_MAX_BROADCAST_KEYS)
        )
    )


def _fits_broadcast(values: DataFrame) -> bool:
    key_bytes = octet_length(values[0].cast("string"))
    key_count, total_bytes = values.agg(count("*"), F.sum(key_bytes)).first()
    return (
        key_count <= _get_max_broadcast_keys(values)
        and (total_bytes or 0) <= MAX_KEY_BYTES
    )


def _filter_by_keys(table: DataFrame, keys: Mapping[str, DataFrame]) -> DataFrame:
    """Keep rows that match on any key column, or all rows if the keys are too large to broadcast."""
    keys = {column: values.dropna().distinct() for column, values in keys.items()}
    if not all(map(_fits_broadcast, keys.values())):
        return table
    conditions = [
        col(column).isin(broadcast(values)) for column, values in keys.items()
    ]
    return materialize(table.filter(reduce(or_, conditions)), "reachable")


def _approx_filter_by_keys(
    table: DataFrame, keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Keep rows that match on any key column, using a bitmap filter that allows false positives."""
    parts = []
    for column, values in keys.items():
        candidates, table = split_by_key_bitmap(
            table, values.toDF(column).dropna(), [column]
        )
        parts.append(candidates)
    return materialize(reduce(DataFrame.unionByName, parts), "reachable")


def _get_join_keys(
    table: str, sources: Sources, rules: Rules, key_filter: _KeyFilter
) -> dict[str, DataFrame]:
    """Map each join column of ``table`` to the key values that staging may look up."""

    def select_keys(source_table: str, column: str) -> DataFrame:
        return sources[source_table].select(column)

    match table:
        case "portfolio_product" | "price_unit_link":
            return {
                "portfolio_product_id": select_keys(
                    "order_line", "portfolio_product_id"
                )
            }
        case "price_unit":
            return {"price_unit_id": select_keys("price_unit_link", "price_unit_id")}
        case "subscriptions":
            return {
                "subscription_id": select_keys("portfolio_product", "subscription_id")
            }
        case "line_detail":
            return {
                "detail_id": select_keys("order_line", "retailproofofpurchaseid"),
                "fulfilmentitemid": select_keys("order_line", "fulfilmentitemid"),
            }
        case "service_instance":
            service_ids = select_keys("order_line", "service_instance_id")
            for _ in range(rules.ancestor_hops - 1):
                matched_services = key_filter(
                    sources[table], {"service_instance_id": service_ids}
                )
                service_ids = service_ids.union(matched_services.select("parent_id"))
            return {"service_instance_id": service_ids}
        case "billing_account":
            line_service_ids = select_keys("order_line", "service_instance_id")
            return {
                "service_instance_id": line_service_ids.union(
                    select_keys("service_instance", "parent_id")
                ),
                "portfolio_id": select_keys("portfolio_product", "portfolio_id"),
            }
        case "customer_account":
            account_keys = {
                "account_number": select_keys("billing_account", "account_number")
            }
            front_record_ids = key_filter(sources[table], account_keys).select(
                "src_system_id"
            )
            return {**account_keys, "front_src_system_id": front_record_ids}
    raise KeyError(table)


def narrowed(
    sources: Sources,
    lines: DataFrame,
    rules: Rules,
    tables: Collection[str] = GROWING_TABLES,
) -> Sources:
    """Return sources with ``lines`` as the order lines, and ``tables`` pruned if worthwhile."""
    sources = sources.replacing(order_line=lines)
    holding_count = sources["portfolio_product"].count()
    max_lines = min(
        _get_max_broadcast_keys(lines), holding_count / MIN_HOLDINGS_PER_LINE
    )
    if holding_count < MIN_HOLDINGS or lines.count() > max_lines:
        return sources

    sources = sources.replacing(order_line=materialize(lines, "lines"))
    return _prune_sources(sources, rules, tables, _filter_by_keys)


def sifted(
    sources: Sources, rules: Rules, tables: Collection[str] = GROWING_TABLES
) -> Sources:
    """Approximately prune ``tables`` to the rows the materialized order lines need, if worthwhile."""
    max_lines = sources["portfolio_product"].count() / PREFILTER_MIN_HOLDINGS_PER_LINE
    if sources["order_line"].count() > max_lines:
        return sources
    return _prune_sources(sources, rules, tables, _approx_filter_by_keys)


def _prune_sources(
    sources: Sources, rules: Rules, tables: Collection[str], key_filter: _KeyFilter
) -> Sources:
    for table in GROWING_TABLES:
        if table in tables:
            pruned = key_filter(
                sources[table], _get_join_keys(table, sources, rules, key_filter)
            )
            sources = sources.replacing(**{table: pruned})
    return sources
