"""Restatement, merge and publish jobs are incremental and idempotent."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, when

from ordermart import MartPlan, Period
from ordermart.definitions import definition, expand_sql_references
from ordermart.jobs.deliveries import PortfolioAccounts, split_by_cutoffs
from ordermart.jobs.facts import publish_facts, sales_facts
from ordermart.jobs.history import rebuild_days, restate
from ordermart.storage.scratch import materialize
from tests.sql_check import assert_matches_sql
from tests.tables import to_multiset


@pytest.fixture(scope="module")
def plan(spark, rough):
    return MartPlan.over(spark, rough)


def test_restate_rewrites_only_partitions_with_late_lines(spark, plan, rough, tmp_path):
    week_plan = replace(
        plan, period=Period.of_days(date(2024, 2, 5), date(2024, 2, 11))
    )
    lines = plan.sources["order_line"]
    path = str(tmp_path)
    is_late = expr(
        "CAST(created AS date) <=> DATE '2024-02-06' AND order_line_id % 2 = 0"
    )
    rebuild_days(
        week_plan.for_lines(lines.filter(~is_late)), week_plan.period.days(), path
    )
    files_before = set(tmp_path.glob("*/*.parquet"))

    assert restate(week_plan, lines.filter("created < '2024-02-01'"), path) == []
    assert restate(week_plan, lines.filter(is_late), path) == [date(2024, 2, 6)]
    changed_files = files_before ^ set(tmp_path.glob("*/*.parquet"))
    assert {file.parent.name for file in changed_files} == {"run_date=2024-02-06"}
    history_sql = """SELECT * EXCLUDE (run_date), run_date FROM $mart_backfill
                 WHERE run_date BETWEEN '2024-02-05' AND '2024-02-11'"""
    assert_matches_sql(
        spark.read.parquet(path), expand_sql_references(history_sql), rough
    )


def test_account_upsert_handles_out_of_order_and_duplicate_batches(
    spark, plan, rough, tmp_path
):
    cutoffs = [datetime(2020, 1, 1), datetime(2023, 1, 1)]
    old, middle, new = split_by_cutoffs(
        plan.sources["billing_account"], "created", cutoffs
    )
    accounts = PortfolioAccounts(spark, str(tmp_path))
    for batch in (new, old, middle, old):
        accounts.merge(batch)
    assert_matches_sql(accounts.read(), definition("portfolio_account_upsert"), rough)


def test_publish_facts_writes_only_inserts_updates_and_deletes(spark, plan, tmp_path):
    staged = materialize(plan.repaired_lines(), "staged")
    path = str(tmp_path)
    ids = sorted(
        {row.order_line_id for row in staged.select("order_line_id").collect()}
    )
    inserted_id, updated_id, deleted_id, unchanged_id = ids[:4]
    line_id = col("order_line_id")
    publish_facts(staged.filter(line_id != inserted_id), staged, path)

    revised = staged.filter(line_id != deleted_id).withColumn(
        "account_number",
        when(line_id == updated_id, "corrected").otherwise(col("account_number")),
    )
    in_run = line_id <= unchanged_id
    for batch_id, expected_count in ((2, 3), (3, 0)):
        facts = publish_facts(revised.filter(in_run), staged.filter(in_run), path)
        written = spark.read.schema(facts.schema).parquet(
            str(Path(path, f"batch-{batch_id:012d}"))
        )
        assert written.count() == expected_count
    assert to_multiset(facts.filter(in_run)) == to_multiset(
        sales_facts(revised.filter(in_run))
    )
    assert to_multiset(facts.select("order_line_id")) == to_multiset(
        (n,) for n in ids if n != deleted_id
    )
