"""Tests that jobs minimize shuffles of wide rows without changing their results."""

import pytest
from pyspark.sql import DataFrameWriter

from ordermart import MartPlan, Rules, Sources
from ordermart.jobs.facts import published_fact_load, sales_facts
from ordermart.jobs.history import late_line_restatement, mart_backfill
from ordermart.jobs.snapshots import find_affected_orders
from ordermart.jobs.staging import build_sales_mart
from ordermart.operators import joins
from ordermart.operators.conflicts import repair_conflicts, repair_conflicts_in_place
from ordermart.operators.joins import (
    balanced_join,
    split_by_key_bitmap,
    prefiltered_semi_join,
)
from ordermart.plans.dimensions import ANCESTORS
from ordermart.storage.batches import UpsertTable
from ordermart.storage.scratch import materialize
from tests.shop import DAY, T, collect_sorted_rows
from tests.tables import to_multiset

SMALL_TABLES = ("action_map", "product_dim", "code_lookup")


@pytest.fixture(autouse=True)
def planned_like_large_tables(configure, monkeypatch):
    """Broadcast only the lookup tables that don't grow with business volume."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.maxMetadataStringLength": "5000"})
    original_open = Sources._open

    def open_with_broadcast_hint(sources, table):
        df = original_open(sources, table)
        return df.hint("broadcast") if table in SMALL_TABLES else df

    monkeypatch.setattr(Sources, "_open", open_with_broadcast_hint)


@pytest.fixture
def written(monkeypatch):
    """Capture the physical plan of each table written during a test."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_executed_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
        )
    return plans


@pytest.fixture
def small_shop(shop):
    """Order 1 has two lines on different accounts, the second loaded late; order 3 has one line."""
    shop.line(1, agent_id="first")
    shop.line(2, order=1, agent_id="second", loaded_at=T + 30 * DAY)
    shop.line(3)
    shop.account(1, "RESIDENTIAL", portfolio_id=1)
    shop.account(2, portfolio_id=2)
    shop.unit(1, 1, T, "00001")
    return shop


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan()


def find_shuffles(column, *nodes):
    """Return the Exchange nodes in the given physical plans that shuffle the column or field."""
    shuffles = []
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            children = [node.executedPlan()]
        elif node.nodeName().endswith("QueryStage"):
            children = [node.plan()]
        else:
            children = [node.children().apply(n) for n in range(node.children().size())]
        if (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        ):
            shuffles.append(node)
        shuffles += find_shuffles(column, *children)
    return shuffles


def test_shuffles_lines_once_without_shuffling_prepared_units(
    spark, small_shop, written
):
    plan = MartPlan.over(spark, small_shop.written()).prepared()
    written.clear()
    mart_df = plan.repaired_lines()
    assert len(find_shuffles("agent_id", get_executed_plan(mart_df), *written)) == 1
    assert not find_shuffles("_version", get_executed_plan(mart_df), *written)
    assert collect_sorted_rows(mart_df, "order_line_id", "account_number") == [
        (1, "AC1"),
        (2, "AC1"),
        (3, None),
    ]


def test_restatement_scans_lookup_tables_once(spark, small_shop, written):
    restatement_df = late_line_restatement(spark, small_shop.written())
    assert collect_sorted_rows(restatement_df.filter("rows_after > 0")) == [
        (T.date(), True, 2, 3)
    ]
    plan_text = "".join(plan.toString() for plan in written)
    assert (
        plan_text.count("/price_unit.parquet")
        == plan_text.count("/subscriptions.parquet")
        == 1
    )


def test_stored_dimension_is_reused_only_for_same_sources_and_rules(spark, small_shop):
    plan = MartPlan.over(spark, small_shop.written())
    [dimension] = plan.prepared(ANCESTORS).stored_dimensions
    changed_sources = plan.sources.replacing(
        service_instance=plan.sources.live("service_instance")
    )
    assert dimension.serves(
        ANCESTORS, plan.for_lines(plan.source_lines()).sources, plan.rules
    )
    assert not dimension.serves(ANCESTORS, changed_sources, plan.rules)
    assert not dimension.serves(ANCESTORS, plan.sources, Rules(ancestor_hops=3))


def test_in_place_repair_matches_join_based_repair(spark):
    value_expr = "nullif(IF(id % 7 < 5, id % 3, 1), 0) AS value"
    df = spark.range(40).selectExpr(
        "id", "nullif(id % 7, 0) AS k", "id % 14 AS via", value_expr
    )
    preferred_df = spark.range(3, 11).selectExpr("id AS via", "100 + id % 4 AS value")
    joined_df = df.join(preferred_df.toDF("via", "wanted"), "via", "left")
    repaired_df = repair_conflicts_in_place(joined_df, ["k"], "value", "wanted").select(
        df.columns
    )
    assert to_multiset(repaired_df) == to_multiset(
        repair_conflicts(df, ["k"], "value", preferred_df, "via")
    )


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_balanced_join_shuffles_no_extra_columns(spark, how):
    left_df = spark.range(9).selectExpr("id", "nullif(id % 4, 0) AS k")
    right_df = spark.range(2, 6).selectExpr("-id AS other", "nullif(id, 5) AS k")
    joined_df = balanced_join(left_df, right_df, ["k"], how, scatter_by="id")
    assert (
        max(
            node.schema().size()
            for node in find_shuffles("k", get_executed_plan(joined_df))
        )
        == 2
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "k", how))


def count_shuffled_rows(column, df):
    """Execute `df` and count the records written by shuffles that include `column`."""
    df.collect()
    shuffle_metrics = (
        node.metrics() for node in find_shuffles(column, get_executed_plan(df))
    )
    return sum(
        metrics.apply("shuffleRecordsWritten").value() for metrics in shuffle_metrics
    )


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_bitmap_prefilter_loses_no_rows_regardless_of_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    df = spark.range(400).selectExpr("nullif(id % 200, 0) AS k", "id")
    keys_df = spark.range(40).selectExpr("CAST(nullif(id, 0) AS int) AS k")
    candidates_df, unmatched_df = split_by_key_bitmap(df, keys_df, ["k"])
    assert to_multiset(candidates_df.union(unmatched_df)) == to_multiset(df)
    assert to_multiset(prefiltered_semi_join(df, keys_df, ["k"])) == to_multiset(
        df.filter("id % 200 < 40")
    )


def test_upsert_table_read_shuffles_only_updated_rows(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for batch, id_range in enumerate([(0, 100), (98, 200), (199, 300)], start=1):
        table.upsert(
            batch, spark.range(*id_range).selectExpr("id", f"{batch} AS payload")
        )
    assert to_multiset(table.read()) == to_multiset(
        (n, 1 + (n >= 98) + (n >= 199)) for n in range(300)
    )
    assert count_shuffled_rows("payload", table.read()) == 5


def test_find_affected_orders_shuffles_only_affected_lines(spark, shop):
    for n in range(50):
        shop.line(n, service_instance_id=f"s{n}")
    plan = MartPlan.over(spark, shop.written())
    holdings_df = plan.sources["portfolio_product"].filter("portfolio_product_id != 7")
    affected_df = find_affected_orders(
        plan, plan.sources.replacing(portfolio_product=holdings_df)
    )
    assert count_shuffled_rows("order_id", affected_df) <= 2
    assert collect_sorted_rows(affected_df) == [(7,)]


def test_prefiltering_shrinks_lookup_tables_without_changing_mart(spark, rough):
    plan = MartPlan.over(spark, rough)
    subset_plan = plan.for_lines(plan.source_lines().filter("order_id % 10 = 3"))
    prefiltered_plan = subset_plan.sifted()
    for table in (
        "portfolio_product",
        "service_instance",
        "billing_account",
        "customer_account",
    ):
        assert 0 < prefiltered_plan.sources[table].count() < plan.sources[table].count()
    assert to_multiset(prefiltered_plan.repaired_lines()) == to_multiset(
        subset_plan.repaired_lines()
    )


def test_staged_lines_are_not_shuffled_after_the_first_stage(
    spark, small_shop, written
):
    tables_before = spark.catalog.listTables()
    mart_df = build_sales_mart(spark, small_shop.written())
    assert len(written) == 6 and not find_shuffles("agent_id", *written[1:])
    assert collect_sorted_rows(mart_df, "order_line_id", "account_number") == [
        (1, "AC1"),
        (2, "AC1"),
        (3, None),
    ]
    assert spark.catalog.listTables() == tables_before


def test_backfill_writes_daily_partitions_with_one_shuffle(spark, shop, written):
    for n in range(360):
        shop.line(n, created=T - (n % 60) * DAY)
    history_df = mart_backfill(spark, shop.written())
    assert len(find_shuffles("agent_id", *written)) == 1
    expected = to_multiset((n, (T - (n % 60) * DAY).date()) for n in range(360))
    assert to_multiset(history_df.select("order_line_id", "run_date")) == expected
    assert (
        len(history_df.inputFiles()) <= 60 + 4 * spark.sparkContext.defaultParallelism
    )


def test_fact_aggregation_reuses_staging_partitioning(spark, rough, written):
    facts_df = published_fact_load(spark, rough)
    assert len(find_shuffles("agent_id", *written)) == 1
    staged_df = materialize(MartPlan.over(spark, rough).repaired_lines(), "staged")
    assert to_multiset(facts_df) == to_multiset(sales_facts(staged_df))


def test_line_in_two_orders_produces_one_fact(spark, shop):
    shop.line(1)
    shop.line(2, order=None, order_line_id=1)
    facts_df = published_fact_load(spark, shop.written())
    assert collect_sorted_rows(facts_df, "order_line_id", "staged_rows") == [(1, 2)]


def test_timeline_shuffle_prunes_unit_fields_to_catalogue_id(spark, small_shop):
    enriched_df = MartPlan.over(spark, small_shop.written()).enriched_lines()
    [timeline_shuffle] = find_shuffles("_version", get_executed_plan(enriched_df))
    assert (
        "_version:struct<cat_prod_id:string>"
        in timeline_shuffle.schema().catalogString()
    )
