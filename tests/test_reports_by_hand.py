"""Report tests with hand-computed results covering ties, nulls, duplicates and inclusive bounds."""

from datetime import date

from ordermart.reports import baskets, customers, orders, sales, units
from ordermart.views.selections import lines_with_order_size
from tests.shop import DAY, DELETED, MICROSECOND, SECOND, T, collect_sorted_rows

MONDAY = date(2024, 3, 4)


def test_order_size_groups_null_order_ids_together(spark, shop):
    shop.line(1, copies=2)
    for n in (2, 3, 4):
        shop.line(n, order=None)
    result_df = lines_with_order_size(spark, shop.written())
    assert collect_sorted_rows(result_df) == [
        (None, 2, 3),
        (None, 3, 3),
        (None, 4, 3),
        (1, 1, 2),
        (1, 1, 2),
    ]


def test_top_priority_sales(spark, shop):
    shop.line(1, order=1, copies=2)
    shop.line(3, order=1, sale_type="CROSS")
    shop.line(2, order=1, sale_type="CROSS", copies=2)
    shop.line(4, order=1, product=2)
    for n, sale_type in ((5, "NEW"), (6, "CROSS"), (7, "TRIAL")):
        shop.line(n, order=None, sale_type=sale_type)
    top_sales_df = orders.top_priority_sales(spark, shop.written())
    ranking_columns = (
        "saletyperanking",
        "competing_lines",
        "tied_lines",
        "beaten_sale_types",
    )
    assert collect_sorted_rows(
        top_sales_df, "order_line_id", "order_id", *ranking_columns
    ) == [
        (2, 1, 1, 3, 2, ["ADD NEW"]),
        (4, 1, 2, 1, 1, []),
        (7, None, None, 3, 1, ["ADD CROSS", "ADD NEW"]),
    ]


def test_first_action_lines_use_raw_timestamp(spark, shop):
    shop.line(
        1, order=1, agent_id="late", created=T + SECOND, effective_date=T - 9 * DAY
    )
    shop.line(3, order=1, agent_id=None)
    shop.line(2, order=1, agent_id="first", copies=2)
    shop.line(4, order=1, agent_id="late", action_code="REMOVE", created=T + DAY)
    assert collect_sorted_rows(orders.first_action_lines(spark, shop.written())) == [
        (2, 1, "SALE", "first", 1, T, T + SECOND, 3, 2),
        (4, 1, "churn", "late", 1, T + DAY, T + DAY, 1, 1),
    ]


def test_rollup_subtotals_count_distinct_orders_and_accounts(spark, shop):
    shop.line(1, order=1, portfolio=1, copies=2)
    shop.line(2, order=1, portfolio=1, product=2)
    shop.line(3, order=1, portfolio=1)
    shop.line(4, order=None, effective_date=T - DAY)
    shop.account(1, portfolio_id=1)
    day = T.date()
    assert collect_sorted_rows(sales.sales_rollup(spark, shop.written())) == [
        (0, None, None, None, 3, 1, 1, 1),
        (1, MONDAY, None, None, 1, 0, 0, 1),
        (1, day, None, None, 2, 1, 1, 0),
        (2, MONDAY, "TV", None, 1, 0, 0, 1),
        (2, day, "BROADBAND", None, 1, 1, 1, 0),
        (2, day, "TV", None, 1, 1, 1, 0),
        (3, MONDAY, "TV", "SALE", 1, 0, 0, 1),
        (3, day, "BROADBAND", "SALE", 1, 1, 1, 0),
        (3, day, "TV", "SALE", 1, 1, 1, 0),
    ]


def test_net_adds_moving_average_uses_seven_day_window(spark, shop):
    for n in range(8):
        shop.line(n, copies=2)
    shop.line(8, action_code="REMOVE")
    metrics_by_day = {
        row[1]: row[2:]
        for row in collect_sorted_rows(sales.daily_net_adds(spark, shop.written()))
    }
    assert len(metrics_by_day) == 91
    assert metrics_by_day[MONDAY] == (0, 0, 0, 0, 0.0)
    assert metrics_by_day[date(2024, 3, 5)] == (8, 1, 7, 7, 1.0)
    assert metrics_by_day[date(2024, 3, 11)] == (0, 0, 0, 7, 1.0)
    assert metrics_by_day[date(2024, 3, 12)] == (0, 0, 0, 7, 0.0)


def test_leaderboard_breaks_ties_by_code_point_and_computes_share_over_all_agents(
    spark, shop
):
    for n, agent in enumerate(["zed", "zed", "amy", "Bob", None]):
        shop.line(n, agent_id=agent, copies=2)
    shop.line(5, order=0, agent_id="amy", created=T + SECOND)
    shop.line(6, order=None, agent_id="amy")
    assert collect_sorted_rows(
        sales.agent_leaderboard(spark, shop.written(), places=2)
    ) == [
        (MONDAY, "SALE", 1, "zed", 2, 0.5),
        (MONDAY, "SALE", 2, "Bob", 1, 0.25),
    ]


def test_portfolio_order_history(spark, shop):
    shop.line(1, order=20, portfolio=1, copies=2)
    shop.line(2, order=20, portfolio=1, created=T + 40 * DAY)
    shop.line(3, order=10, portfolio=1)
    shop.line(4, order=30, portfolio=1, created=T + 30 * DAY)
    shop.line(5, order=5, portfolio=1, created=T + 30 * DAY + MICROSECOND)
    shop.line(6, order=20, portfolio=2, created=T + DAY)
    shop.line(7, order=None, portfolio=1)
    shop.line(8, portfolio=None)
    shop.line(9, portfolio=1, created=None)
    shop.line(11, portfolio=1, **DELETED)
    assert collect_sorted_rows(
        customers.portfolio_order_history(spark, shop.written())
    ) == [
        (1, 5, T + 30 * DAY + MICROSECOND, 1, 4, 30, 1),
        (1, 10, T, 1, 1, None, 0),
        (1, 20, T, 2, 2, 10, 0),
        (1, 30, T + 30 * DAY, 1, 3, 20, 2),
        (2, 20, T + DAY, 1, 1, None, 0),
    ]


def test_interest_source_attribution(spark, shop):
    shop.line(1, portfolio=1, interest_source="", copies=2)
    shop.line(2, portfolio=1, interest_source="radio")
    shop.line(3, portfolio=1, interest_source=" ")
    shop.line(4, portfolio=1, created=T + 30 * DAY)
    shop.line(5, portfolio=1, created=T + 30 * DAY + MICROSECOND)
    shop.line(6, portfolio=1, created=T - MICROSECOND)
    shop.line(7, portfolio=1, created=None)
    shop.line(8, portfolio=1, created=None, interest_source="undated")
    shop.line(9, portfolio=1, created=T + DAY, interest_source="deleted", **DELETED)
    shop.line(10, portfolio=None, interest_source="stray")
    shop.line(11, portfolio=None)
    assert collect_sorted_rows(
        customers.interest_source_attribution(spark, shop.written())
    ) == [
        (1, 3, " ", "carried"),
        (2, 2, "radio", "own"),
        (3, 3, " ", "own"),
        (4, 3, " ", "carried"),
        (5, None, None, "none"),
        (6, None, None, "none"),
        (7, None, None, "none"),
        (8, 8, "undated", "own"),
        (10, 10, "stray", "own"),
        (11, None, None, "none"),
    ]


def test_cancellation_cohort_bounds_are_inclusive(spark, shop):
    timestamps = [
        None,
        T,
        T + DAY,
        T + DAY + MICROSECOND,
        T + 30 * DAY,
        T + 30 * DAY + MICROSECOND,
    ]
    for n, changed_at in enumerate(timestamps):
        shop.line(n, status_code="Cncled", status_changed=changed_at, copies=2)
    shop.line(6, status_code="CNCLED ", status_changed=T + SECOND)
    shop.line(7, status_code=None, salespeed="?")
    cohorts_df = customers.cancellation_cohorts(spark, shop.written())
    assert collect_sorted_rows(cohorts_df) == [(MONDAY, "?", 8, 6, 1, 1, 1, 2, 3, 0.75)]


def test_unit_validity_periods_and_regrade_paths(spark, shop):
    shop.unit(8, 1, T, "00009-loses-the-tie")
    shop.unit(9, 1, T, "00001-a")
    shop.unit(3, 1, T + DAY, "00001-b")
    shop.unit(2, 1, T + 2.5 * DAY, None)
    shop.unit(1, 1, None, "00007")
    shop.add("price_unit_link", portfolio_product_id=1, price_unit_id=3)
    location = shop.written()
    assert collect_sorted_rows(units.unit_validity_periods(spark, location)) == [
        (1, 2, 3, T + 2.5 * DAY, None, "?"),
        (1, 3, 2, T + DAY, T + 2.5 * DAY, "00001"),
        (1, 9, 1, T, T + DAY, "00001"),
    ]
    assert collect_sorted_rows(units.regrade_paths(spark, location)) == [
        ("00001", "?", 1, 1, 1.0, 2.5)
    ]


def test_bundle_mixes(spark, shop):
    shop.line(1, bundle_id=1, product=2, status_code="cncled", copies=2)
    shop.line(2, bundle_id=1, status_code=None)
    for n, product in ((3, 1), (4, 1), (5, 2)):
        shop.line(n, bundle_id=2, product=product, status_code="CNCLED")
    shop.line(6, bundle_id=3)
    shop.line(7, bundle_id=3, product=2, **DELETED)
    shop.line(8)
    mixes_df = baskets.bundle_mixes(spark, shop.written())
    assert collect_sorted_rows(mixes_df) == [
        ("00001", 1, 1, 0, 0),
        ("00001+00002", 2, 5, 1, 1),
    ]
