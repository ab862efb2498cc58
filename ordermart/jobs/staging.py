"""Resumable staging job that overwrites the six staging tables for one period.

Each stage reads the persisted upstream tables. Once a table is complete, a completion marker with
the run ID and plan metadata is written to its directory. Overwriting the table also removes the
marker, so a partially written table or one from another run is never treated as complete.

Unless an order is too large for one task, the wide tables are bucketed by order. Downstream stages
then shuffle only their lookups, avoiding another shuffle of the lines.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.skew import estimate_num_partitions
from ordermart.period import Period
from ordermart.plans import billing, enrichment, pricing, repair
from ordermart.plans.layouts import STAGE_COLUMNS
from ordermart.plans.mart import ROWS_PER_LINE, MartPlan
from ordermart.rules import DEFAULT_RULES, Rules
from ordermart.storage import files
from ordermart.storage.scratch import new_scratch_path, scratch_scope
from ordermart.storage.tables import overwrite_bucketed_table, overwrite_table

log = logging.getLogger(__name__)

RECEIPT = "_finished.json"

_BUCKETED_STAGES = ("base_lines", "enriched_lines", "billed_lines")


class StagingFailed(RuntimeError):
    """Raised when a run fails before writing all tables. Rerun with ``resume=True``."""

    def __init__(self, finished: list[str]):
        super().__init__(
            f"staging failed after {len(finished)} of {len(STAGE_COLUMNS)} tables"
        )
        self.finished = finished


@dataclass
class StagingRun:
    """A run's output ``tables`` by stage, and the stages ``reused`` from a previous attempt."""

    run_id: str = field(default_factory=lambda: uuid4().hex)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    reused: list[str] = field(default_factory=list)


def _order_bucket_count(plan: MartPlan) -> int | None:
    lines = plan.source_lines()
    return (
        None
        if plan.has_hot_orders(lines)
        else estimate_num_partitions(lines, ROWS_PER_LINE)
    )


def _build_stage(
    stage: str, plan: MartPlan, tables: dict[str, DataFrame], num_buckets: int | None
) -> DataFrame:
    sources, rules = plan.sources, plan.rules
    match stage:
        case "base_lines":
            return plan.base_lines(num_buckets)
        case "unit_candidates":
            return pricing.unit_candidates(tables["base_lines"], sources, rules)
        case "latest_unit":
            return pricing.get_latest_candidates(tables["unit_candidates"])
        case "enriched_lines":
            base = tables["base_lines"]
            units = tables["latest_unit"]
            return enrichment.enrich(base, units, sources, rules, num_buckets)
        case "billed_lines":
            enriched = tables["enriched_lines"]
            if num_buckets:
                return billing.with_account_bucketed(
                    enriched, sources, rules, num_buckets
                )
            return billing.with_account_by_lookup_keys(enriched, sources, rules)
        case "repaired_lines":
            billed = tables["billed_lines"]
            summary = billed if num_buckets else None
            return repair.repair_accounts(billed, sources, rules, summary=summary)
    raise KeyError(stage)


def _run_metadata(plan: MartPlan) -> dict[str, str]:
    return {
        "sources": plan.sources.location,
        "lower": plan.period.lower.isoformat(),
        "upper": plan.period.upper.isoformat(),
        "rules": repr(plan.rules),
    }


def _load_interrupted_run(plan: MartPlan, target: str) -> StagingRun:
    """Load the leading stages completed by a single previous run of the same plan."""
    spark = plan.sources.spark
    run = StagingRun()
    for stage in STAGE_COLUMNS:
        path = f"{target}/{stage}"
        marker = files.read_metadata(spark, f"{path}/{RECEIPT}")
        if (
            marker is None
            or marker["subject"] != _run_metadata(plan)
            or (run.reused and marker["run_id"] != run.run_id)
            or marker["files"] != files.count_files(spark, path)
        ):
            break
        run.run_id = marker["run_id"]
        run.tables[stage] = spark.read.parquet(path)
        run.reused.append(stage)
    return run


def _write_stage(
    stage: str, plan: MartPlan, run: StagingRun, path: str, num_buckets: int | None
) -> DataFrame:
    spark = plan.sources.spark
    df = _build_stage(stage, plan, run.tables, num_buckets).select(
        *STAGE_COLUMNS[stage]
    )
    if num_buckets and stage in _BUCKETED_STAGES:
        table = overwrite_bucketed_table(df, path, "order_id", num_buckets)
    else:
        table = overwrite_table(df, path)
    num_files_with_marker = files.count_files(spark, path) + 1
    marker = {
        "run_id": run.run_id,
        "subject": _run_metadata(plan),
        "files": num_files_with_marker,
    }
    files.write_note(spark, f"{path}/{RECEIPT}", marker)
    return table


def run_staging(
    plan: MartPlan,
    target: str,
    resume: bool = False,
    on_stored: Callable[[str], None] | None = None,
) -> StagingRun:
    """Overwrite the six staging tables in the ``target`` directory.

    Sources are validated before any table is modified; later failures raise ``StagingFailed``.
    With ``resume``, stages completed by the last run of the same plan are reused, which is only
    correct if the sources are unchanged. ``on_stored`` is called with each stage name after its
    table is written, and may raise to abort the run.
    """
    plan.sources.require()
    run = _load_interrupted_run(plan, target) if resume else StagingRun()
    pending_stages = [stage for stage in STAGE_COLUMNS if stage not in run.reused]
    if not pending_stages:
        return run
    try:
        with scratch_scope(plan.sources.spark):
            plan = plan.narrowed()
            num_buckets = _order_bucket_count(plan)
            for stage in pending_stages:
                run.tables[stage] = _write_stage(
                    stage, plan, run, f"{target}/{stage}", num_buckets
                )
                log.info("stored %s in %s", stage, target)
                if on_stored:
                    on_stored(stage)
    except Exception as error:
        raise StagingFailed(list(run.tables)) from error
    return run


def stage_day(plan: MartPlan, day: date, target: str) -> StagingRun:
    """Run nightly staging for the lines entered on ``day``, using the full source tables."""
    return run_staging(replace(plan, period=Period.of_days(day)), target)


def build_sales_mart(
    spark: SparkSession,
    location: str,
    lower: str = "01-Jan-2024 00:00:00",
    upper: str = "31-MAR-2024 23:59:59.999999",
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild all six staging tables between two timestamp strings and return the final table."""
    plan = MartPlan.over(spark, location, Period.parse(lower, upper), rules)
    return run_staging(plan, target or new_scratch_path(spark, "staging")).tables[
        "repaired_lines"
    ]


def daily_mart_run(
    spark: SparkSession,
    location: str,
    days: tuple[date, ...] = (date(2024, 2, 28), date(2024, 2, 29)),
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Stage each day sequentially into the same target and return the last day's lines."""
    plan = MartPlan.over(spark, location, rules=rules)
    target = target or new_scratch_path(spark, "staging")
    runs = [stage_day(plan, day, target) for day in days]
    return runs[-1].tables["repaired_lines"]
