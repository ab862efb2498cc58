"""Recovery drill that verifies a staging run can resume after a mid-run failure."""

import logging
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from ordermart.jobs.staging import StagingFailed, StagingRun, run_staging
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.mart import MartPlan
from ordermart.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

EARLIER_PERIOD = Period.of_days(date(2024, 1, 1), date(2024, 1, 31))


class _InjectedFailure(Exception):
    """Raised to simulate a failure during the drill."""


def describe_run(run: StagingRun) -> DataFrame:
    """Return each staging table's row count, distinct line count and whether it was reused."""
    summaries = [
        table.agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            count_distinct("order_line_id").alias("line_count"),
            lit(stage in run.reused).alias("reused"),
        )
        for stage, table in run.tables.items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def mart_restart(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    earlier_period: Period = EARLIER_PERIOD,
    stop_after: str = "latest_unit",
) -> DataFrame:
    """Interrupt a run that overwrites an earlier period's tables, then resume and summarize it."""
    plan = MartPlan.over(spark, location, period)
    target = new_scratch_path(spark, "drill")
    run_staging(replace(plan, period=earlier_period), target)

    def inject_failure(stage: str) -> None:
        if stage == stop_after:
            raise _InjectedFailure(stage)

    try:
        run_staging(plan, target, on_stored=inject_failure)
    except StagingFailed as error:
        if not isinstance(error.__cause__, _InjectedFailure):
            raise
        log.warning("%s; resuming", error)
    return describe_run(run_staging(plan, target, resume=True))
