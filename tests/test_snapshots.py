"""Snapshot tests for SCD Type 2 account history and order restaging, with hand-computed results."""

from copy import deepcopy
from datetime import date

import pytest

from ordermart import MartPlan, Sources
from ordermart.jobs.snapshots import AccountHistory, SnapshotMart
from tests.shop import DELETED, collect_sorted_rows
from tests.tables import write_rows

FIRST = date(2024, 4, 1)
SECOND = date(2024, 4, 2)
THIRD = date(2024, 4, 4)


def test_account_versions(spark, tmp_path):
    history = AccountHistory(spark, str(tmp_path / "history"))

    def merge_snapshot(snapshot_date, *accounts):
        columns = ("billing_account_id", "currency_code", "logically_deleted")
        path = tmp_path / f"{snapshot_date}.parquet"
        write_rows(
            path, "billing_account", [dict(zip(columns, row)) for row in accounts]
        )
        history.merge(spark.read.parquet(str(path)), snapshot_date)

    merge_snapshot(
        FIRST, (1, None, 0), (2, "eur", 0), (3, "X", 0), (4, "X", 0), (5, "X", 1)
    )
    for _ in range(2):
        merge_snapshot(SECOND, (1, None, 0), (2, "EUR", 0), (3, "X", None), (5, "X", 0))
    merge_snapshot(THIRD, (1, None, 0), (2, "EUR", 0), (3, "X", 0), (5, None, 0))
    version_columns = ("billing_account_id", "valid_from", "valid_to", "end_reason")
    assert collect_sorted_rows(history.read(), *version_columns) == [
        (1, FIRST, None, None),
        (2, FIRST, SECOND, "changed"),
        (2, SECOND, None, None),
        (3, FIRST, SECOND, "deleted"),
        (3, THIRD, None, None),
        (4, FIRST, SECOND, "missing"),
        (5, SECOND, THIRD, "changed"),
        (5, THIRD, None, None),
    ]
    as_of_rows = collect_sorted_rows(
        history.as_of(SECOND), "billing_account_id", "currency_code"
    )
    assert as_of_rows == [(1, None), (2, "EUR"), (5, "X")]
    with pytest.raises(ValueError, match="older than"):
        merge_snapshot(date(2024, 4, 3))


def test_restages_only_orders_affected_by_changed_rows(spark, shop, tmp_path):
    shop.line(1, copies=2, service_instance_id="NULL")
    shop.line(2)
    shop.line(3, order=None)
    shop.line(4, order=None, **DELETED)
    shop.line(5, service_instance_id="device")
    shop.line(6, service_instance_id="unlisted")
    shop.line(7, portfolio_product_id=70)
    shop.line(8)
    shop.service("device", "line")
    shop.service("line", "old root")
    for n, service in enumerate(("old root", "new root", "unlisted", "NULL"), start=1):
        shop.account(n, service_instance_id=service)
    plan = MartPlan.over(spark, shop.written())

    updated_shop = deepcopy(shop)
    updated_shop.folder = tmp_path / "later"
    portfolio_products = updated_shop.tables["portfolio_product"]
    portfolio_products[3]["subscription_id"] = None
    portfolio_products[1] = {**portfolio_products[0], "portfolio_product_id": 70}
    updated_shop.tables["service_instance"][1]["parent_id"] = "new root"
    updated_shop.tables["billing_account"][2]["account_number"] = "ac3"
    updated_shop.tables["billing_account"][3]["portfolio_id"] = 8

    mart = SnapshotMart(spark, str(tmp_path / "mart"))
    mart.build(plan, snapshot=1)
    for _ in range(2):
        mart.restate(plan, Sources(spark, updated_shop.written()), snapshot=2)
    assert collect_sorted_rows(
        mart.read(), "order_line_id", "account_number", "snapshot"
    ) == [
        *[(1, None, 1)] * 2,
        (3, None, 2),
        (5, "AC2", 2),
        (6, "ac3", 2),
        (7, None, 2),
        (8, "AC4", 2),
    ]
