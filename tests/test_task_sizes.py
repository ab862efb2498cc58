"""Test that in-memory steps scale their partition count with row count without changing results."""

import re

import pytest

from ordermart import MartPlan
from ordermart.catalogue import find_queries
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF, ROWS_PER_TASK_CONF
from tests.tables import to_multiset


def get_max_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)), default=0)


@pytest.mark.parametrize(
    "name",
    [
        "source_orphan_check",
        "unit_tolerance_sweep",
        "line_unit_asof",
    ],
)
def test_partition_count_scales_with_row_count(spark, configure, rough, name):
    query = find_queries()[name]
    expected = to_multiset(query(spark, rough))
    configure({HOT_KEY_THRESHOLD_CONF: "3", "spark.sql.shuffle.partitions": "32"})
    assert expected and to_multiset(query(spark, rough)) == expected

    configure({ROWS_PER_TASK_CONF: "2", HOT_KEY_THRESHOLD_CONF: "250000"})
    line_count = spark.read.parquet(f"{rough}/order_line.parquet").count()
    assert get_max_partitions(query(spark, rough)) >= line_count / 2


def test_order_ranking_and_repair_partitions_scale_with_row_count(
    spark, configure, rough
):
    configure({ROWS_PER_TASK_CONF: "200"})
    plan = MartPlan.over(spark, rough)
    assert (
        get_max_partitions(plan.repaired_lines())
        >= plan.valid_lines().count() / 200
        > 0
    )
