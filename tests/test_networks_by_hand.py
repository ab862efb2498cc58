"""Service hierarchy and linked portfolio tests on small inputs with hand-computed results."""

import pytest

from ordermart.networks import portfolios, services
from tests.shop import DAY, DELETED, T, collect_sorted_rows


@pytest.fixture
def tree(shop):
    """Build a chain a-b-c-d, a service e with a deleted parent, and a cycle x-y with a child m."""
    parents = {
        "a": "NULL",
        "b": "a",
        "c": "b",
        "d": "c",
        "e": "gone",
        "x": "y",
        "y": "x",
        "m": "y",
    }
    for name, parent in parents.items():
        shop.service(name, parent)
    shop.service("gone", "a", **DELETED)
    return shop


def test_service_roots(spark, tree):
    assert collect_sorted_rows(services.service_roots(spark, tree.written())) == [
        *[(name, "a", hops, "root") for hops, name in enumerate("abcd")],
        ("e", "e", 0, "broken"),
        *[(name, "x", None, "cycle") for name in "mxy"],
    ]


def test_nearest_billed_service(spark, tree):
    tree.account(2, service_instance_id="a")
    tree.account(3, service_instance_id="a")
    tree.account(1, service_instance_id="c", **DELETED)
    tree.account(4, service_instance_id="gone")
    # For a and b, the two-level rule resolves to the string "NULL" instead of the billed service.
    assert collect_sorted_rows(
        services.nearest_billed_service(spark, tree.written())
    ) == [
        ("a", "a", 0, 2, False),
        ("b", "a", 1, 2, False),
        ("c", "a", 2, 2, True),
        ("d", "a", 3, 2, False),
        *[(name, None, None, None, False) for name in "emxy"],
    ]


def test_subtree_lines_are_not_double_counted_in_cycles(spark, tree):
    tree.line(1, service_instance_id="c", copies=2)
    tree.line(2, service_instance_id="a", created=T + DAY)
    tree.line(3, service_instance_id="m", created=None)
    tree.line(4, service_instance_id="d", **DELETED)
    assert collect_sorted_rows(
        services.service_subtree_lines(spark, tree.written())
    ) == [
        ("a", 4, 1, 2, T + DAY),
        ("b", 3, 0, 1, T),
        ("c", 2, 1, 1, T),
        ("d", 1, 0, 0, None),
        ("e", 1, 0, 0, None),
        ("m", 1, 1, 1, None),
        ("x", 3, 0, 1, None),
        ("y", 3, 0, 1, None),
    ]


def test_portfolios_link_by_non_null_orders_and_account_numbers(spark, shop):
    for n, (order, portfolio) in enumerate(
        [(1, 9), (1, 5), (None, 9), (None, 7), (2, 8)]
    ):
        shop.line(n, order, portfolio, copies=2)
    shop.line(5, order=2, portfolio=9, **DELETED)
    for n, (portfolio, number) in enumerate(
        [(5, "07"), (3, "07"), (2, "7"), (7, None), (8, None)]
    ):
        shop.account(n, portfolio_id=portfolio, account_number=number)
    groups = portfolios.linked_portfolios(spark, shop.written())
    assert collect_sorted_rows(groups) == [
        (2, 2, 1),
        (3, 3, 3),
        (5, 3, 3),
        (7, 7, 1),
        (8, 8, 1),
        (9, 3, 3),
    ]
