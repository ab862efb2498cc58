"""Data quality and audit tests on small inputs with hand-computed results."""

from datetime import date, datetime
from ordermart.quality import ambiguity, lost_lines, reconciliation, repairs
from tests.shop import DAY, DELETED, SECOND, T, collect_sorted_rows


def test_conflicted_orders_and_repair_audit(spark, shop):
    for n, category in (
        (1, "Residential"),
        (2, "BUSINESS"),
        (3, None),
        (4, "RESIDENTIAL"),
    ):
        shop.account(n, category, portfolio_id=n)
    portfolios_by_order = {
        10: (1, 2, None),
        20: (2, 3),
        30: (1, 4),
        40: (1, 1, 99),
        None: (1, 2),
    }
    for order, portfolios in portfolios_by_order.items():
        for n, portfolio in enumerate(portfolios, start=order or 50):
            shop.line(n, order, portfolio, copies=2)
    location = shop.written()
    assert collect_sorted_rows(repairs.conflicted_orders(spark, location)) == [
        (10, ["AC1", "AC2"], 3, 2, ["AC1"], "repaired"),
        (20, ["AC2", "AC3"], 2, 2, [], "unresolved"),
        (30, ["AC1", "AC4"], 2, 2, ["AC1", "AC4"], "multiplied"),
    ]
    assert collect_sorted_rows(repairs.account_repair_audit(spark, location)) == [
        (11, 2, "AC2", "AC1", 10, 2, True),
        (12, None, None, "AC1", 10, None, True),
        (30, 1, "AC1", "AC4", 30, 1, True),
        (31, 4, "AC4", "AC1", 30, 4, True),
    ]


def test_window_split_drift(spark, shop):
    next_day = {"created": T + DAY}
    unrelated = {**next_day, "product": 2, "action_code": "REMOVE"}
    shop.line(10, order=1, copies=2)
    shop.line(11, order=1, sale_type="CROSS", **next_day)
    shop.line(20, order=2, portfolio=1)
    shop.line(21, order=2, portfolio=2, **unrelated)
    shop.line(30, order=3)
    shop.line(31, order=3, **unrelated)
    shop.line(40, order=None)
    shop.line(41, order=None, **next_day)
    for n in (1, 2):
        shop.account(n, "RESIDENTIAL", portfolio_id=n)
    drift = repairs.window_split_drift(spark, shop.written())
    assert collect_sorted_rows(drift) == [
        (1, 2, 3, 3, 2, 1, 2, 0),
        (2, 2, 2, 4, 2, 2, 0, 2),
    ]


def test_duplicate_lookup_keys_are_reported_even_if_unreferenced(spark, shop):
    for n, item in enumerate([7, 7, 8, 8, 8, 9, None, None]):
        shop.add(
            "line_detail", detail_id=n, detail_kind="TELEPHONY", fulfilmentitemid=item
        )
    shop.line(1, fulfilmentitemid=7, copies=2)
    shop.line(2, fulfilmentitemid=9)
    causes = ambiguity.lookup_fanout_causes(spark, shop.written())
    assert collect_sorted_rows(causes) == [
        ("telephony", "7", 2, 1),
        ("telephony", "8", 3, 0),
    ]


def test_backdated_add_reconciles_on_created_and_effective_dates(spark, shop):
    shop.line(1, effective_date=datetime(2023, 6, 1))
    shop.line(2, copies=2)
    shop.line(3, action_code="REMOVE", subscription_id=2)
    shop.line(4, action_code="REMOVE")
    shop.line(5, created=T + 4 * SECOND)
    for n in (1, 2, 4, 5):
        shop.add("subscriptions", subscription_id=n, technology_code="Fibre", created=T)
    day, next_day = T.date(), (T + DAY).date()
    report = [(1, day, "FIBRE ", 5), (1, day, "FIBRE ", 5), (2, day, "fibre", -1)]
    report += [
        (3, day, "FIBRE", None),
        (4, next_day, None, 2),
        (5, date(2023, 12, 31), "SIM", 9),
    ]
    for row in report:
        columns = ("report_row_id", "report_date", "technology_code", "sales")
        shop.add("legacy_sales_report", **dict(zip(columns, row)))
    assert collect_sorted_rows(
        reconciliation.legacy_mart_reconciliation(spark, shop.written())
    ) == [
        (date(2023, 6, 1), "FIBRE", 1, 0, 0, 1, 0, 0, 0, 0, 0, True),
        (day, "FIBRE", 2, 1, 1, 0, 1, 1, 4, 4, 0, True),
        (next_day, "?", 0, 0, 0, 0, 0, 0, 0, 2, 2, False),
    ]


def test_reject_reason_is_first_failed_rule(spark, shop):
    violations = {
        "window": {"created": None},
        "deleted": {"logically_deleted": None},
        "line_type": {"line_type": "Discount"},
        "cancelled": {"status_code": "CNCLED", "status_changed": T},
        "action": {"action_code": None},
        "portfolio_product": {"portfolio_product_id": 99},
        "unmapped": {"sale_type": "new"},
        "no_product": {"product": 9},
        "product_type": {"product": 3},
    }
    accumulated_violations = {}
    for n, violation in reversed(list(enumerate(violations.values()))):
        accumulated_violations |= violation
        shop.line(n, copies=2, **accumulated_violations)
    shop.line(50)
    rejects = lost_lines.line_rejects(spark, shop.written())
    assert collect_sorted_rows(rejects, "order_line_id", "reason") == list(
        enumerate(violations)
    )


def test_unmapped_actions(spark, shop):
    shop.line(1, order=1, action_code="add ", copies=2)
    shop.line(2, order=None, action_code="add ", created=T + DAY)
    shop.line(3, sale_type=None, created=None)
    shop.line(4, action_code="SWAP", **DELETED)
    shop.line(5)
    assert collect_sorted_rows(lost_lines.unmapped_actions(spark, shop.written())) == [
        ("ADD", None, 1, 1, None, None, False),
        ("add ", "NEW", 2, 1, T, T + DAY, True),
    ]


def test_line_is_late_when_loaded_at_least_two_calendar_days_after_creation(
    spark, shop
):
    late_cutoff = datetime(2024, 3, 7)
    for n, order in ((1, 1), (3, None)):
        shop.line(n, order, loaded_at=late_cutoff - SECOND, copies=2)
        shop.line(n + 1, order, loaded_at=late_cutoff, **DELETED)
    shop.line(5, created=None)
    report = lost_lines.late_line_report(spark, shop.written())
    assert collect_sorted_rows(report) == [(T.date(), 4, 2, 1, 2, late_cutoff)]
