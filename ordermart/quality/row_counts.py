"""Row count audits across the source and the six pipeline stages."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import enrichment, repair
from ordermart.plans.mart import MartPlan
from ordermart.storage.scratch import materialize

# Maps each staging table to its row count column.
STAGE_COUNT_COLUMNS = {
    "base_lines": "base_rows",
    "unit_candidates": "candidate_rows",
    "latest_unit": "unit_rows",
    "enriched_lines": "enriched_rows",
    "billed_lines": "billed_rows",
    "repaired_lines": "repaired_rows",
}
# Steps where a line can fan out into multiple rows, in pipeline order.
FANOUT_STEPS = ("source", "base", "enriched", "billed", "repaired")

_DESCRIPTIVE_COLUMNS = (
    "agent_id",
    "salespeed",
    "interest_source",
    "prod_desc",
    "bol_action_sale_type",
)


def _to_row_counts(df: DataFrame) -> DataFrame:
    return df.selectExpr("order_line_id", "1L AS rows")


def _dry_run_row_counts(plan: MartPlan) -> dict[str, DataFrame]:
    """Count rows in all six stages, skipping ranks, descriptions and unit candidate expansion."""
    sources = plan.sources.require()
    rules = plan.rules
    id_cols = ["order_line_id", "order_id", "portfolio_id"]
    base = materialize(
        plan.priced(plan.valid_lines().drop(*_DESCRIPTIVE_COLUMNS), "candidates"),
        "base",
    )
    enriched = enrichment.with_details(base, sources, rules)
    enriched = enrichment.with_priced_product(enriched, sources, rules)
    enriched = materialize(enriched.select(*id_cols, "service_instance_id"), "enriched")
    billed = materialize(
        plan.billed(enriched).select(*id_cols, "account_number"), "billed"
    )
    return {
        "base_lines": _to_row_counts(base),
        "unit_candidates": base.selectExpr("order_line_id", "candidates AS rows"),
        "latest_unit": _to_row_counts(base.filter("candidates > 0")).distinct(),
        "enriched_lines": _to_row_counts(enriched),
        "billed_lines": _to_row_counts(billed),
        "repaired_lines": _to_row_counts(
            repair.repair_accounts(billed, sources, rules)
        ),
    }


def _get_stage_row_counts(
    plan: MartPlan, staging_path: str | None
) -> dict[str, DataFrame]:
    """Return ``(order_line_id, rows)`` per stage, where ``rows`` sums to the stage's row count."""
    if staging_path is None:
        return _dry_run_row_counts(plan)
    return {
        stage: _to_row_counts(
            plan.sources.spark.read.parquet(f"{staging_path}/{stage}")
        )
        for stage in STAGE_COUNT_COLUMNS
    }


def _count_rows_per_line(
    plan: MartPlan, stage_counts: Mapping[str, DataFrame]
) -> DataFrame:
    """Return ``created_date`` and the source and stage row counts for each line in the period."""
    source = plan.source_lines().selectExpr(
        "order_line_id", "CAST(created AS date) AS created_date", "1L AS source_rows"
    )
    count_cols = [STAGE_COUNT_COLUMNS[stage] for stage in stage_counts]
    stage_dfs = [
        df.toDF("order_line_id", name)
        for df, name in zip(stage_counts.values(), count_cols)
    ]
    return (
        reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), stage_dfs, source
        )
        .groupBy("order_line_id")
        .agg(
            F.max("created_date").alias("created_date"),
            *(F.sum(name).alias(name) for name in ("source_rows", *count_cols)),
        )
    )


def daily_control_totals(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    staging_path: str | None = None,
) -> DataFrame:
    """Return source and stage row counts for each day of the period, for run sign-off.

    ``staging_path`` is the directory of a completed run. If omitted, counts come from a dry run.
    """
    plan = MartPlan.over(spark, location, period)
    totals = (
        _count_rows_per_line(plan, _get_stage_row_counts(plan, staging_path))
        .groupBy("created_date")
        .agg(
            F.sum("source_rows").alias("source_rows"),
            count("*").alias("source_lines"),
            *(F.sum(name).alias(name) for name in STAGE_COUNT_COLUMNS.values()),
            count_if(col("repaired_rows") > 0).alias("mart_lines"),
        )
    )
    return (
        period.calendar(spark, "created_date")
        .join(totals, "created_date", "left")
        .fillna(0)
    )


def line_fanout_audit(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    staging_path: str | None = None,
) -> DataFrame:
    """Return the lines duplicated in the mart, with the step where each first fanned out.

    See ``daily_control_totals`` for ``staging_path``.
    """
    plan = MartPlan.over(spark, location, period)
    stage_counts = _get_stage_row_counts(plan, staging_path)
    line_stage_counts = {
        stage: df for stage, df in stage_counts.items() if stage.endswith("_lines")
    }
    first_stage = coalesce(
        *(when(col(f"{step}_rows") > 1, step) for step in FANOUT_STEPS)
    )
    return (
        _count_rows_per_line(plan, line_stage_counts)
        .filter(col("repaired_rows") > 1)
        .drop("created_date")
        .withColumn("first_stage", first_stage)
    )
