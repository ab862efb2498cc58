"""Order reports based on the two line rankings: sale type priority and entry time.

Only the first row per group is needed, so these reports aggregate instead of ranking every row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from ordermart.operators.picks import first_per_key
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.enrichment import with_slot
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import order_by_entry_time, order_by_priority


def top_priority_sales(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top-priority line per order and product, with a summary of the candidate lines."""
    plan = MartPlan.over(spark, location, period)
    rank_spec = order_by_priority(plan.order_keys)
    sale_class_cols = ["saletyperanking", "bol_action_type", "bol_action_sale_type"]
    line_cols = ["order_line_id", "product_sk"]

    # One candidate per product and sale class, so the action map's size bounds the collected lists.
    candidates = first_per_key(
        plan.valid_lines_by_order().select(
            *rank_spec.keys, *sale_class_cols, *line_cols
        ),
        [*rank_spec.keys, *sale_class_cols],
        line_cols,
        lines=count_distinct("order_line_id"),
    )
    top_lines = first_per_key(
        candidates,
        rank_spec.keys,
        rank_spec.order,
        competing_lines=F.sum("lines"),
        standings=collect_list(struct("saletyperanking", "lines")),
        sale_types=collect_set("bol_action_sale_type"),
    )
    top_rank = col("saletyperanking")
    ties = F.filter(
        "standings", lambda candidate: candidate["saletyperanking"].eqNullSafe(top_rank)
    )
    other_sale_types = array_except("sale_types", array("bol_action_sale_type"))
    return top_lines.select(
        *line_cols,
        *rank_spec.keys,
        "bol_action_type",
        "bol_action_sale_type",
        "saletyperanking",
        "competing_lines",
        aggregate(ties, lit(0).cast("bigint"), lambda acc, x: acc + x["lines"]).alias(
            "tied_lines"
        ),
        sort_array(other_sale_types).alias("beaten_sale_types"),
    )


def first_action_lines(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the first line and its agent per order and action type, with the action's time span."""
    plan = MartPlan.over(spark, location, period)
    rank_spec = order_by_entry_time(plan.order_keys)
    output_cols = [
        "order_line_id",
        *rank_spec.keys,
        "agent_id",
        "product_sk",
        "ol_created",
    ]
    per_agent = first_per_key(
        plan.valid_lines_by_order().select(output_cols),
        [*rank_spec.keys, "agent_id"],
        rank_spec.order,
        last_created=F.max("ol_created"),
        line_count=count_distinct("order_line_id"),
    )
    aggregations = {
        "last_created": F.max("last_created"),
        "line_count": F.sum("line_count"),
        "agent_count": count("agent_id"),
    }
    return first_per_key(
        per_agent, rank_spec.keys, rank_spec.order, **aggregations
    ).select(*output_cols, *aggregations)


def order_product_slots(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    slots: Sequence[str] = (
        "type_73",
        "type_74",
        "type_21",
        "type_31",
        "type_41",
        "type_51",
    ),
) -> DataFrame:
    """Pivot to one row per order, with a column for each product slot's top-priority sale type."""
    plan = MartPlan.over(spark, location, period)
    priority_cols = ["saletyperanking", "order_line_id", "bol_action_sale_type"]
    lines = (
        with_slot(
            plan.valid_lines_by_order(), "cat_prod_type_desc", plan.sources, plan.rules
        )
        .filter(col("order_id").isNotNull())
        .groupBy("order_id", *priority_cols)
        .agg(
            bool_or(col("slot").isin(*slots)).alias("is_shown"),
            *(bool_or(col("slot") == slot).alias(slot) for slot in slots),
        )
    )
    top_lines = [F.min(when(col(slot), struct(priority_cols))) for slot in slots]
    return lines.groupBy("order_id").agg(
        *(
            top_line["bol_action_sale_type"].alias(slot)
            for slot, top_line in zip(slots, top_lines)
        ),
        count("*").alias("line_count"),
        (count("*") - count_if("is_shown")).alias("other_lines"),
    )
