"""Look up price units, which record the catalogue product a holding was priced as over time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermart.functions.columns import ColumnOrName
from ordermart.functions.corrections import prefix_code
from ordermart.operators.joins import inner_lookup
from ordermart.operators.picks import last_per_key
from ordermart.operators.skew import repartition_unless_skewed, estimate_num_partitions
from ordermart.operators.temporal import asof_join, tolerance_join
from ordermart.rules import Rules
from ordermart.sources.catalog import Sources

TABLES = ("price_unit_link", "price_unit")

# The latest unit sorts last. Ids only break ties; they are not chronological.
UNIT_ORDER = ("unit_created", "price_unit_id")


def get_dated_units(sources: Sources, rules: Rules) -> DataFrame:
    """Return ``price_unit_id``, ``unit_created`` and ``cat_prod_id`` for units with a creation time."""
    return (
        sources["price_unit"]
        .filter(col("created").isNotNull())
        .select(
            "price_unit_id",
            col("created").alias("unit_created"),
            prefix_code("reference_id", rules.catalogue_id_length).alias("cat_prod_id"),
        )
    )


def held_units(sources: Sources, rules: Rules) -> DataFrame:
    """Return dated units with their linked ``portfolio_product_id``, one row per link row."""
    sources.require(*TABLES)
    links = sources["price_unit_link"].dropna()
    units = get_dated_units(sources, rules)
    partitioned = repartition_unless_skewed(
        links, links.select("price_unit_id"), estimate_num_partitions(links)
    )
    return inner_lookup(
        partitioned, units, "price_unit_id", "portfolio_product_id", census=links
    )


def unit_candidates(
    lines: DataFrame,
    sources: Sources,
    rules: Rules,
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Return all candidate units for each staged line, in the ``unit_candidates`` schema.

    Units are joined to their links first, so lines of a skewed holding need only one salted join.
    Unless ``lines`` is materialized, pass the raw lines as ``skew_source`` to detect such holdings.
    """
    return tolerance_join(
        lines.select("order_line_id", "portfolio_product_id", "olp_created_dt"),
        held_units(sources, rules),
        on="portfolio_product_id",
        event_time="olp_created_dt",
        version_time="unit_created",
        grace_seconds=rules.unit_grace_seconds,
        census=lines if skew_source is None else skew_source,
    ).selectExpr(
        "order_line_id", "price_unit_id AS id", "unit_created AS created", "cat_prod_id"
    )


def get_latest_candidates(candidates: DataFrame) -> DataFrame:
    """Return each line's latest candidate, for runs that have already materialized the candidates."""
    return last_per_key(candidates, ["order_line_id"], ["created", "id"])


def get_holding_keys(sources: Sources) -> DataFrame:
    """Return the holding key of every order line and link, the rows ``with_effective_unit`` sorts."""
    key = "portfolio_product_id"
    return (
        sources["order_line"].select(key).union(sources["price_unit_link"].select(key))
    )


def with_effective_unit(
    lines: DataFrame,
    event_time: ColumnOrName,
    sources: Sources,
    rules: Rules,
    count_as: str | None = None,
    count_repeats: bool = True,
    rows_per_line: int = 1,
    units: DataFrame | None = None,
    buckets: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the unit effective at ``event_time`` with an as-of join, without enumerating candidates.

    ``count_as`` names an optional candidate count column. Duplicate links to a unit are each
    counted unless ``count_repeats`` is false. ``rows_per_line`` is the number of rows ``lines``
    may have per source line, and is used to size the partitions for sorting.
    ``units`` may be materialized ``held_units``; if bucketed by holding, pass the bucket count as
    ``buckets`` to avoid shuffling them. ``keep`` is passed to ``asof_join``.
    """
    units = held_units(sources, rules) if units is None else units
    holding_keys = get_holding_keys(sources)
    return asof_join(
        repartition_unless_skewed(lines, holding_keys, buckets) if buckets else lines,
        units if count_repeats else units.distinct(),
        on="portfolio_product_id",
        event_time=event_time,
        version_time="unit_created",
        tie_break="price_unit_id",
        grace_seconds=rules.unit_grace_seconds,
        count_as=count_as,
        census=holding_keys,
        tasks=buckets or estimate_num_partitions(holding_keys, rows_per_line),
        keep=keep,
    )
