"""The published sales fact table: one row per order line, with additive measures.

Duplicate lookup keys fan out lines during staging, which would inflate any sum. Publishing
deduplicates those rows and converts the two ranks into counters:

- ``sale_count`` is 1 on the line that determines its product's sale type within the order;
- ``action_count`` is 1 on the first line of each action type in the order, and that line's
  agent is the ``credited_agent_id`` of all lines of the action.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, struct, when

from ordermart.functions.columns import flag
from ordermart.functions.times import date_of
from ordermart.operators.joins import null_safe_join, semi_join
from ordermart.operators.picks import first_per_key
from ordermart.operators.skew import aggregate_high_cardinality
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.layouts import RANK_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.storage.batches import UpsertTable, bucket_by_id_range
from ordermart.storage.scratch import materialize, new_scratch_path, scratch_scope

# Maps fact columns to staging columns. Values come from each line's top-ranked staged row.
_ATTRIBUTES = {
    "order_id": "order_id",
    "portfolio_id": "portfolio_id",
    "account_number": "account_number",
    "product_sk": "product_sk",
    "product_type": "cat_prod_type_desc",
    "action_type": "bol_action_type",
    "sale_type": "bol_action_sale_type",
    "retailer_id": "rpop_retailer_id",
    "bundle_id": "bundle_id",
    "agent_id": "agent_id",
    "subscription_adds": "bol_add_sub_flag",
    "backdated_count": "systemfix_flag",
}
FACT_COLUMNS = (
    "order_line_id",
    "sale_date",
    *_ATTRIBUTES,
    "credited_agent_id",
    "sale_count",
    "action_count",
    "staged_rows",
)


def _aggregate_lines(lines_df: DataFrame, *keys: str) -> DataFrame:
    return first_per_key(
        lines_df,
        keys,
        [*RANK_COLUMNS, "account_number", "product_sk"],
        sale_count=flag(F.min("rownum") == 1),
        action_count=flag(F.min("rownum2") == 1),
        staged_rows=count("*"),
    )


def sales_facts(staged_df: DataFrame, by_order: bool = False) -> DataFrame:
    """Build fact rows from a materialized table of repaired lines.

    Set ``by_order`` only if ``order_id`` has no hot keys and no line belongs to multiple orders.
    The input then need not be materialized, and is not shuffled if it retains its staging
    partitioning.
    """
    lines_df = staged_df.select(
        "order_line_id",
        *RANK_COLUMNS,
        date_of("olp_created_dt").alias("sale_date"),
        *(col(source).alias(name) for name, source in _ATTRIBUTES.items()),
    )
    action_keys = ["order_id", "action_type"]
    is_first_line = expr("rownum2 = 1 AND order_id IS NOT NULL")
    if by_order:
        first_agent = F.max(when(is_first_line, col("agent_id"))).over(
            Window.partitionBy(action_keys)
        )
        facts_df = _aggregate_lines(
            lines_df.withColumn("opened_by", first_agent), "order_line_id", "order_id"
        )
    else:
        first_agents_df = (
            lines_df.filter(is_first_line)
            .selectExpr(*action_keys, "agent_id AS opened_by")
            .distinct()
        )
        facts_df = null_safe_join(
            _aggregate_lines(lines_df, "order_line_id"),
            first_agents_df,
            action_keys,
            "left",
        )
    credited_agent = coalesce("opened_by", "agent_id")
    return facts_df.withColumn("credited_agent_id", credited_agent).select(
        *FACT_COLUMNS
    )


def _has_line_in_multiple_orders(lines_df: DataFrame) -> bool:
    order_key = struct("order_id")
    has_multiple_orders = (F.min(order_key) != F.max(order_key)).alias("is_split")
    ids_df = lines_df.select("order_line_id", "order_id")
    return (
        aggregate_high_cardinality(ids_df, "order_line_id", has_multiple_orders)
        .filter("is_split")
        .count()
        > 0
    )


def publish_facts(
    staged_df: DataFrame, source_lines_df: DataFrame, path: str, by_order: bool = False
) -> DataFrame:
    """Upsert one run's repaired lines into the fact table at ``path`` and return the table.

    ``source_lines_df`` holds the ``order_line_id`` of every source line in the run's period. Those
    that were published but are no longer staged are deleted. Only new and changed facts are
    written, other periods are unaffected, and each load is atomic. See ``sales_facts`` for
    ``by_order``.
    """
    spark = staged_df.sparkSession
    table = UpsertTable(
        spark,
        path,
        ["order_line_id"],
        bucket_by=bucket_by_id_range(spark, "order_line_id"),
    )
    with scratch_scope(spark):
        facts_df, deletes_df = sales_facts(staged_df, by_order), None
        if table.batches():
            facts_df = materialize(facts_df, "facts")
            candidates_df = table.read(near=source_lines_df)
            published_df = semi_join(
                candidates_df, source_lines_df, ["order_line_id"]
            ).select(*FACT_COLUMNS)
            deletes_df = published_df.join(facts_df, "order_line_id", "left_anti")
            facts_df = facts_df.subtract(published_df)
        table.upsert(table.next_batch(), facts_df, retire=deletes_df)
    return table.read().select(*FACT_COLUMNS)


def published_fact_load(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    path: str | None = None,
) -> DataFrame:
    """Stage a period, merge it into the sales fact table and return that table."""
    plan = MartPlan.over(spark, location, period)
    path = path or new_scratch_path(spark, "sales_facts")
    with scratch_scope(spark):
        lines_df = plan.source_lines()
        staged_df = plan.repaired_lines()
        if not plan.has_hot_orders(lines_df) and not _has_line_in_multiple_orders(
            lines_df
        ):
            return publish_facts(staged_df, lines_df, path, by_order=True)
        required_cols = [
            "order_line_id",
            "olp_created_dt",
            *RANK_COLUMNS,
            *_ATTRIBUTES.values(),
        ]
        return publish_facts(
            materialize(staged_df.select(required_cols), "staged"), lines_df, path
        )
