"""Operational tests for the staging job: invalid input, reruns, failures and catalog sources."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordermart import MartPlan, Period, Rules, SourceError, Sources
from ordermart.jobs.staging import StagingFailed, build_sales_mart, run_staging
from ordermart.plans.layouts import STAGE_COLUMNS
from ordermart.quality.row_counts import daily_control_totals
from tests.sql_check import assert_matches_sql

STAGES = list(STAGE_COLUMNS)


def snapshot(directory):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def stop_at_first_table(stage):
    raise OSError(f"lost the cluster after {stage}")


def get_first_rerun_stage(plan, target):
    with pytest.raises(StagingFailed) as exc_info:
        run_staging(plan, target, resume=True, on_stored=stop_at_first_table)
    return exc_info.value.finished[-1]


@pytest.fixture(scope="module")
def plan(spark, rough):
    return MartPlan.over(spark, rough)


@pytest.fixture(scope="module")
def finished_run(plan, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("finished")
    run_staging(plan, str(output_dir))
    return output_dir


@pytest.fixture
def target(finished_run, tmp_path):
    return str(shutil.copytree(finished_run, tmp_path / "staging"))


def test_invalid_input_fails_before_any_table_changes(spark, rough, target, tmp_path):
    mtimes_before = snapshot(target)
    with pytest.raises(ValueError, match="31-Feb-2024"):
        build_sales_mart(
            spark, rough, upper="31-Feb-2024 23:59:59.999999", target=target
        )

    ignore = shutil.ignore_patterns("customer_account*")
    invalid_dir = shutil.copytree(rough, tmp_path / "broken", ignore=ignore)
    with pytest.raises(SourceError, match="customer_account cannot be read"):
        build_sales_mart(spark, str(invalid_dir), target=target)

    accounts = pq.read_table(f"{rough}/customer_account.parquet")
    pq.write_table(
        accounts.drop_columns("office"), invalid_dir / "customer_account.parquet"
    )
    with pytest.raises(SourceError, match="customer_account has no column office"):
        build_sales_mart(spark, str(invalid_dir), target=target)
    assert snapshot(target) == mtimes_before


def test_empty_period_writes_six_empty_tables(spark, rough, target):
    build_sales_mart(
        spark, rough, "01-Jan-1980 00:00:00", "01-Jan-1980 23:59:59.9", target
    )
    for stage, columns in STAGE_COLUMNS.items():
        table = pq.read_table(f"{target}/{stage}")
        assert (table.num_rows, table.column_names) == (0, list(columns))


def test_resuming_a_finished_run_writes_nothing(plan, target):
    mtimes_before = snapshot(target)
    assert run_staging(plan, target, resume=True).reused == STAGES
    assert snapshot(target) == mtimes_before


def test_resume_does_not_reuse_stale_stages_from_earlier_run(plan, target):
    with pytest.raises(StagingFailed, match="after 1 of 6"):
        run_staging(plan, target, on_stored=stop_at_first_table)
    assert get_first_rerun_stage(plan, target) == "unit_candidates"


@pytest.mark.parametrize("lost", ["part-*", "_finished.json"])
def test_resume_rebuilds_incomplete_table(plan, target, lost):
    next(Path(target, "latest_unit").glob(lost)).unlink()
    assert get_first_rerun_stage(plan, target) == "latest_unit"


@pytest.mark.parametrize(
    "change",
    [
        {"period": Period.of_days(date(2024, 2, 1))},
        {"rules": Rules(unit_grace_seconds=9)},
    ],
)
def test_resume_restarts_when_period_or_rules_change(plan, target, change):
    assert get_first_rerun_stage(replace(plan, **change), target) == "base_lines"


def test_reads_sources_from_catalog_database(spark, rough):
    actions_df = Sources(spark, rough)["action_map"]
    spark.sql("CREATE DATABASE raw")
    actions_df.selectExpr("1 AS extra", "*").write.saveAsTable("raw.action_map")
    assert_matches_sql(
        Sources(spark, "database:raw")["action_map"], "FROM action_map", rough
    )
