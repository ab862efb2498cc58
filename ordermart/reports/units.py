"""Price history reports for portfolio products (holdings)."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, when

from ordermart.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, micros_between
from ordermart.operators.picks import last_per_key
from ordermart.operators.running import (
    LastNonNull,
    Lead,
    WindowDefinition,
    Lag,
    RowNumber,
    with_running_columns,
)
from ordermart.operators.skew import repartition_unless_skewed, estimate_num_partitions
from ordermart.plans import pricing
from ordermart.plans.selection import deduplicate_lines
from ordermart.rules import DEFAULT_RULES, Rules
from ordermart.sources.catalog import Sources

_HOLDING = ["portfolio_product_id"]


def line_unit_asof(
    spark: SparkSession,
    location: str,
    grace_seconds: int = DEFAULT_RULES.unit_grace_seconds,
) -> DataFrame:
    """Left as-of join every raw line, staged or not, to the price unit in effect at creation."""
    sources = Sources(spark, location).require("order_line", *pricing.TABLES)
    raw = sources["order_line"]
    partitioned = repartition_unless_skewed(
        raw, raw.select("order_line_id"), estimate_num_partitions(raw)
    )
    lines = deduplicate_lines(partitioned, *_HOLDING, "created")
    rules = Rules(unit_grace_seconds=grace_seconds)
    return pricing.with_effective_unit(
        lines,
        "created",
        sources,
        rules,
        count_as="candidate_count",
        count_repeats=False,
    ).select(
        "order_line_id",
        "price_unit_id",
        "unit_created",
        "cat_prod_id",
        "candidate_count",
    )


def _build_unit_history(sources: Sources, *column_groups: dict) -> DataFrame:
    """Keep the highest unit id per holding and ``valid_from``; add time-ordered window columns."""
    units = pricing.held_units(sources, DEFAULT_RULES)
    units = units.withColumnRenamed("unit_created", "valid_from")
    return with_running_columns(
        last_per_key(units, [*_HOLDING, "valid_from"], ["price_unit_id"]),
        *(
            WindowDefinition(_HOLDING, ["valid_from"], columns)
            for columns in column_groups
        ),
        census=sources["price_unit_link"].select(_HOLDING).dropna(),
    )


def unit_validity_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return contiguous validity periods for each holding's price units.

    ``valid_to`` is exclusive, and null for the latest unit.
    """
    columns = {"version_no": RowNumber(), "valid_to": Lead("valid_from")}
    return _build_unit_history(Sources(spark, location), columns).select(
        *_HOLDING,
        "price_unit_id",
        "version_no",
        "valid_from",
        "valid_to",
        "cat_prod_id",
    )


def regrade_paths(spark: SparkSession, location: str) -> DataFrame:
    """Count transitions between catalogue products, with the mean days on the previous product.

    Repricing without a product change does not reset the duration.
    """
    is_product_change = expr("previous_product IS DISTINCT FROM cat_prod_id")
    history = _build_unit_history(
        Sources(spark, location),
        {
            "previous_product": Lag("cat_prod_id"),
            "to_product": Lead("cat_prod_id"),
            "valid_to": Lead("valid_from"),
        },
        {"stay_start": LastNonNull(when(is_product_change, col("valid_from")))},
    )
    duration_days = micros_between("stay_start", "valid_to") / (
        SECONDS_PER_DAY * MICROS_PER_SECOND
    )
    transitions = (
        history.filter("to_product != cat_prod_id")
        .groupBy(col("cat_prod_id").alias("from_product"), "to_product")
        .agg(
            count("*").alias("move_count"),
            count_distinct(*_HOLDING).alias("holding_count"),
            avg(duration_days).alias("mean_stay_days"),
        )
    )
    outgoing_total = F.sum("move_count").over(Window.partitionBy("from_product"))
    return transitions.select(
        "from_product",
        "to_product",
        "move_count",
        "holding_count",
        (col("move_count") / outgoing_total).alias("move_share"),
        "mean_stay_days",
    )
