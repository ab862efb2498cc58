"""Tests for physical plan properties that affect performance on large tables."""

import re
from datetime import date
from statistics import mode

import pytest
from pyspark.sql import DataFrameWriter

from ordermart import MartPlan, Period
from ordermart.operators import skew
from ordermart.operators.hierarchy import ancestor_closure
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF
from ordermart.reports.sales import sales_rollup
from ordermart.sources.extracts import load_extracts
from ordermart.sources.schemas import COLUMNS
from ordermart.streaming import alerts
from ordermart.streaming.mart import ValidLineStream
from ordermart.views import lookups
from ordermart.views.selections import period_lines
from tests.tables import to_multiset, read_rows, write_sources


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_table_scans(table, df):
    scans = [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table}.parquet" in line
    ]
    assert scans
    return scans


def unit_candidates(spark, location):
    return MartPlan.over(spark, location).unit_candidates()


@pytest.fixture
def plan(spark, configure, rough):
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    return MartPlan.over(spark, rough)


@pytest.fixture(scope="module")
def lopsided(rough, tmp_path_factory):
    """Write skewed sources: a third of lines share a holding, a third of services share a parent."""
    tables = {name: read_rows(rough, name) for name in COLUMNS}
    for table, column in ("order_line", "portfolio_product_id"), (
        "service_instance",
        "parent_id",
    ):
        hot_key = mode(row[column] for row in tables[table] if row[column] is not None)
        for row in tables[table][::3]:
            row[column] = hot_key
    return write_sources(tmp_path_factory.mktemp("lopsided"), **tables)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of each DataFrame written to Parquet during a test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


def test_stages_need_no_broadcasts_nested_loops_or_python_udfs(
    plan, configure, written_plans
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for df in (plan.unit_candidates(), plan.billed_lines(), plan.repaired_lines()):
        unscalable_pattern = "Broadcast|Cartesian|NestedLoop|Python|SinglePartition"
        assert not re.search(
            unscalable_pattern, "".join([get_physical_plan(df), *written_plans])
        )


def test_period_and_soft_delete_filters_are_pushed_down(plan):
    for scan in find_table_scans("order_line", plan.valid_lines()):
        pushed_filters = scan.split("PushedFilters")[1]
        assert "GreaterThanOrEqual(created,2024-01-01T00:00)" in pushed_filters
        assert "LessThanOrEqual(created,2024-03-31T23:59:59.999999)" in pushed_filters
        assert "EqualTo(logically_deleted,0)" in pushed_filters


def test_period_filter_prunes_partitions_of_loaded_extracts(spark, plan, tmp_path):
    columns = list(COLUMNS["order_line"])
    records = (
        f"{n},1,,,0{n}-Mar-2024 10:00:00{',' * (len(columns) - 5)}" for n in (1, 2, 3)
    )
    (tmp_path / "extract.csv").write_text("\n".join([",".join(columns), *records, ""]))
    load_extracts(spark, str(tmp_path / "extract.csv"), str(tmp_path))

    lines = period_lines(spark, str(tmp_path), Period.of_days(date(2024, 3, 2)))
    [scan] = find_table_scans("order_line", lines)
    assert re.search(r"PartitionFilters: \[[^]]*>= 2024-03-02[^]]*<= 2024-03-02", scan)
    assert lines.columns == columns and [
        line.order_line_id for line in lines.collect()
    ] == [2]


@pytest.mark.parametrize("hot_group_rows", ["250000", "3"])
def test_lines_and_holdings_are_scanned_once_per_stage(
    plan, configure, written_plans, hot_group_rows
):
    configure(
        {HOT_KEY_THRESHOLD_CONF: hot_group_rows, "spark.sql.shuffle.partitions": "32"}
    )
    for stage in (plan.enriched_lines, plan.billed_lines, plan.repaired_lines):
        written_plans.clear()
        plan_text = "".join([get_physical_plan(stage()), *written_plans])
        assert (
            plan_text.count("/order_line.parquet")
            == plan_text.count("/portfolio_product.parquet")
            == 1
        )
    assert ("_hot_slice" in plan_text) == (hot_group_rows == "3")


@pytest.mark.parametrize(
    "query",
    [
        unit_candidates,
        lookups.lines_with_live_holding,
        lookups.lines_with_any_holding,
        lookups.units_known_at_entry,
        lookups.line_billing_services,
    ],
)
def test_hot_holding_and_parent_keys_are_salted_without_changing_results(
    spark, configure, lopsided, query
):
    expected = to_multiset(query(spark, lopsided))
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_THRESHOLD_CONF: "50"}
    )
    salted = query(spark, lopsided)
    assert "_hot_slice" in get_physical_plan(salted)
    assert expected and to_multiset(salted) == expected


def test_rollup_has_one_expand_per_scan(spark, plan):
    plan_text = get_physical_plan(sales_rollup(spark, plan.sources.location))
    assert re.findall(r"- (Expand|FileScan)", plan_text) == ["Expand", "FileScan"] * 3


def test_unused_columns_are_pruned(plan):
    [scan] = find_table_scans("order_line", plan.latest_unit())
    read_schema = scan.split("ReadSchema")[1]
    assert "interest_source" not in read_schema and "agent_id" not in read_schema


def test_both_ranks_share_one_shuffle(plan):
    assert get_physical_plan(plan.base_lines()).count("Exchange hashpartitioning") == 1


def count_shuffles_with_column(column, node):
    """Count the shuffles at or below a physical plan node whose schema includes the column."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffles_with_column(column, node.executedPlan())
    children = node.children()
    child_shuffles = sum(
        count_shuffles_with_column(column, children.apply(n))
        for n in range(children.size())
    )
    return child_shuffles + (
        node.nodeName() == "Exchange" and column in list(node.schema().fieldNames())
    )


@pytest.mark.parametrize("stage", ["enriched_lines", "billed_lines", "repaired_lines"])
def test_materialized_lines_are_shuffled_once_for_ranks_lookups_and_repair(
    plan, configure, written_plans, stage
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_tables = ("action_map", "product_dim", "code_lookup")
    broadcast_tables = {
        table: plan.sources[table].hint("broadcast") for table in small_tables
    }
    df = getattr(MartPlan(plan.sources.replacing(**broadcast_tables)), stage)()
    assert (
        count_shuffles_with_column("agent_id", df._jdf.queryExecution().executedPlan())
        == 1
    )
    assert sum("agent_id" in plan_text for plan_text in written_plans) == 1


def test_ancestor_closure_uses_one_join_per_iteration(spark, configure, written_plans):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    chain = spark.range(12).selectExpr("id AS node", "nullif(id - 1, -1) AS parent")
    expected = [
        (node, ancestor, node - ancestor)
        for node in range(12)
        for ancestor in range(node + 1)
    ]
    assert to_multiset(ancestor_closure(chain)) == to_multiset(expected)
    assert max(plan_text.count("Join ") for plan_text in written_plans) == 1


def test_hot_key_sampling_does_not_shuffle_batch(
    plan, configure, monkeypatch, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    sampled_plans = []
    monkeypatch.setattr(
        skew, "hot_groups", lambda keys: sampled_plans.append(get_physical_plan(keys))
    )
    job = ValidLineStream(plan, str(tmp_path))
    lines = plan.source_lines()
    job.merge(lines.filter("order_line_id % 2 = 0"), 0)
    job.merge(lines, 1)
    assert sampled_plans and "Exchange" not in "".join(sampled_plans)
    assert to_multiset(job.read()) == to_multiset(plan.valid_lines().distinct())


@pytest.mark.parametrize("days, shuffles", [((1, 1, 2), 1), ((1, 3, 2), 2)])
def test_load_extracts_shuffles_once_unless_a_line_has_two_dates(
    spark, tmp_path, written_plans, days, shuffles
):
    columns = list(COLUMNS["order_line"])
    empty_fields = "," * (len(columns) - 5)
    records = (
        f"{n},1,,,0{day}-Mar-2024 10:00:00{empty_fields}"
        for n, day in zip((7, 7, 8), days)
    )
    (tmp_path / "extract.csv").write_text("\n".join([",".join(columns), *records, ""]))
    result = load_extracts(spark, str(tmp_path / "extract.csv"), str(tmp_path))
    assert to_multiset(result.lines.select("order_line_id")) == to_multiset(
        [(7,), (8,)]
    )
    [write_plan] = [
        plan_text for plan_text in written_plans if "created_date" in plan_text
    ]
    assert write_plan.count("Exchange") == shuffles


def test_alerts_deduplicate_account_lookup_keys_per_order(
    spark, shop, monkeypatch, tmp_path
):
    for n in range(4):
        shop.line(n, order=1, portfolio=1, service_instance_id="s")
    row_counts = []
    original_lookup = alerts.with_account_number

    def count_and_look_up(lines, *args, **kwargs):
        row_counts.append(lines.count())
        return original_lookup(lines, *args, **kwargs)

    monkeypatch.setattr(alerts, "with_account_number", count_and_look_up)
    job = alerts.AccountConflictStream(
        MartPlan.over(spark, shop.written()), str(tmp_path / "job")
    )
    job.merge(job.prepare(job.plan.source_lines()), 0)
    assert row_counts == [1]
