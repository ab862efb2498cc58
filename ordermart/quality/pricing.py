"""Product key overrides and tolerance sensitivity when matching lines to priceable units."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    expr,
    lit,
    make_dt_interval,
    upper,
    when,
)

from ordermart.operators.skew import repartition_unless_skewed, estimate_num_partitions
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.enrichment import with_priced_product
from ordermart.plans.mart import MartPlan
from ordermart.plans.pricing import with_effective_unit


def product_key_overrides(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Summarize product keys overridden by the priceable unit and flag product type changes."""
    plan = MartPlan.over(spark, location, period)
    lines = with_priced_product(
        plan.priced(plan.valid_lines()), plan.sources, plan.rules
    )
    overrides = (
        lines.withColumnRenamed("held_product_sk", "old_product_sk")
        .withColumnRenamed("product_sk", "new_product_sk")
        .filter("old_product_sk != new_product_sk")
        .groupBy(
            "old_product_sk",
            "new_product_sk",
            col("cat_prod_type_desc").alias("old_type"),
        )
        .agg(
            count_distinct("order_line_id").alias("line_count"),
            count_distinct("order_id").alias("order_count"),
        )
    )
    new_types = plan.sources["product_dim"].selectExpr(
        "product_sk AS new_product_sk", "product_type AS new_type"
    )
    return overrides.join(new_types, "new_product_sk").select(
        "old_product_sk",
        "new_product_sk",
        "old_type",
        "new_type",
        (upper("old_type") != upper("new_type")).alias("type_changed"),
        "line_count",
        "order_count",
    )


def unit_tolerance_sweep(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    tolerances: Sequence[int] = (0, 1, 3, 10, 60, 3600),
) -> DataFrame:
    """Count unit matches per tolerance (in seconds), and changes from the configured tolerance."""
    plan = MartPlan.over(spark, location, period)
    baseline_tolerance = plan.rules.unit_grace_seconds
    tolerance = col("tolerance_seconds")

    # Lines with the same holding and timestamp always get the same unit, so match once per group.
    match_keys = ["portfolio_product_id", "olp_created_dt"]
    all_tolerances = sorted({*tolerances, baseline_tolerance})
    lines = plan.source_lines().filter(col("portfolio_product_id").isNotNull())
    partitioned_lines = repartition_unless_skewed(
        lines, lines.select("portfolio_product_id"), estimate_num_partitions(lines)
    )
    scenarios = (
        plan.for_lines(partitioned_lines)
        .valid_lines(census=lines)
        .groupBy(match_keys)
        .agg(count_distinct("order_line_id").alias("lines"))
        .withColumn("tolerance_seconds", explode(lit(all_tolerances)))
    )
    cutoff = col("olp_created_dt") + make_dt_interval(secs=tolerance)
    zero_grace_rules = replace(plan.rules, unit_grace_seconds=0)
    matches = with_effective_unit(
        scenarios,
        cutoff,
        plan.sources,
        zero_grace_rules,
        rows_per_line=len(all_tolerances),
    ).withColumns(
        {
            f"usual_{name}": F.max(
                when(tolerance == baseline_tolerance, col(name))
            ).over(Window.partitionBy(match_keys))
            for name in ("price_unit_id", "cat_prod_id")
        }
    )

    conditions = {
        "matched_lines": "price_unit_id IS NOT NULL",
        "unmatched_lines": "price_unit_id IS NULL",
        "changed_units": "price_unit_id IS DISTINCT FROM usual_price_unit_id",
        "changed_products": "cat_prod_id IS DISTINCT FROM usual_cat_prod_id",
    }
    counts = matches.groupBy(tolerance).agg(
        *(
            expr(f"sum(lines) FILTER (WHERE {condition}) AS {name}")
            for name, condition in conditions.items()
        )
    )
    requested_tolerances = spark.range(1, numPartitions=1).select(
        explode(lit(list(tolerances)).cast("array<bigint>")).alias("tolerance_seconds")
    )
    return requested_tolerances.join(counts, "tolerance_seconds", "left").fillna(0)
