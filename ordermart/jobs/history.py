"""The mart's daily history: the staging output of each nightly run, partitioned by ``run_date``."""

import math
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit, pmod, try_element_at

from ordermart.functions.times import date_of, moment
from ordermart.operators.skew import estimate_num_partitions
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.mart import ROWS_PER_LINE, MartPlan
from ordermart.rules import DEFAULT_RULES, Rules
from ordermart.storage.scratch import materialize, new_scratch_path, scratch_scope
from ordermart.storage.tables import overwrite_day_partitions

# Buckets are hash-partitioned across tasks; several per task keeps the load roughly balanced.
_BUCKETS_PER_TASK = 4


def _daily_bucket_id(lines_df: DataFrame) -> Column:
    """Assign each day's orders to hash buckets, using more buckets for days with more rows."""
    daily_counts = dict(lines_df.groupBy("run_date").count().collect())
    bucket_size = sum(daily_counts.values()) / (
        estimate_num_partitions(lines_df, ROWS_PER_LINE) * _BUCKETS_PER_TASK
    )
    map_args = [
        lit(item)
        for day, n in daily_counts.items()
        for item in (day, math.ceil(n / bucket_size))
    ]
    num_buckets = (
        try_element_at(create_map(*map_args), col("run_date"))
        if daily_counts
        else lit(1)
    )
    return F.hash("run_date", pmod(F.hash("order_id"), num_buckets))


def build_daily_rows(plan: MartPlan, days: Sequence[date]) -> DataFrame:
    """Build the repaired lines for the given days, each with its ``run_date``.

    Days are ranked and repaired independently but computed in one pass, with partition pruning if
    the source is partitioned by date. Each output partition holds only a few days.
    """
    if not days:
        raise ValueError("there is no day to rebuild")
    period = Period.of_days(min(days), max(days))
    lines_df = plan.sources.require().lines_created(period, days)
    lines_df = lines_df.withColumn("run_date", date_of("created"))
    daily_plan = plan.for_lines(lines_df, "run_date")
    return replace(
        daily_plan, period=period, lot=_daily_bucket_id(lines_df)
    ).repaired_lines()


def rebuild_days(plan: MartPlan, days: Sequence[date], path: str) -> DataFrame:
    """Overwrite the given days' partitions at ``path`` and return the full history table."""
    with scratch_scope(plan.sources.spark):
        return overwrite_day_partitions(
            build_daily_rows(plan, days), path, "run_date", days, arranged=True
        )


def restate(plan: MartPlan, late_lines_df: DataFrame, path: str) -> list[date]:
    """Rebuild only the days in the plan's period on which late-arriving lines were created.

    The plan's sources must already include those lines. Returns the days, for downstream reloads.
    """
    affected_days_df = (
        late_lines_df.filter(plan.period.contains("created"))
        .select(date_of("created"))
        .distinct()
    )
    days = sorted(day for (day,) in affected_days_df.collect())
    if days:
        rebuild_days(plan, days, path)
    return days


def mart_backfill(
    spark: SparkSession,
    location: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 3, 31),
    path: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backfill a date range as the nightly job would have staged it, and return the history."""
    plan = MartPlan.over(spark, location, Period.of_days(first_day, last_day), rules)
    return rebuild_days(
        plan, plan.period.days(), path or new_scratch_path(spark, "history")
    )


def late_line_restatement(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    as_of: datetime = datetime(2024, 3, 15),
) -> DataFrame:
    """Build the history at ``as_of``, restate it, and return daily row counts before and after."""
    plan = MartPlan.over(spark, location, period).prepared()
    lines_df = plan.source_lines()
    was_loaded = col("loaded_at") < moment(as_of)
    path = new_scratch_path(spark, "history")

    history_df = rebuild_days(
        plan.for_lines(lines_df.filter(was_loaded)), period.days(), path
    )
    before_df = materialize(
        history_df.groupBy("run_date").agg(count("*").alias("rows_before")), "days"
    )
    restated_days = restate(plan, lines_df.filter(~was_loaded), path)
    history_df = spark.read.schema(history_df.schema).parquet(path)
    after_df = history_df.groupBy("run_date").agg(count("*").alias("rows_after"))

    return (
        period.calendar(spark, "run_date")
        .withColumn("restated", col("run_date").isin(restated_days))
        .join(before_df, "run_date", "left")
        .join(after_df, "run_date", "left")
        .fillna(0)
    )
