"""Business rule tests for the six stages, with hand-computed results.

All cases share one small synthetic dataset and one staging run. Unless a case overrides it,
line n references portfolio product n in portfolio n and is the only line in order n.
"""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from ordermart import MartPlan
from ordermart.jobs.staging import run_staging
from ordermart.plans.layouts import ACCOUNT_COLUMNS, STAGE_COLUMNS
from ordermart.rules import DEFAULT_RULES
from tests.tables import to_multiset, write_sources

T = datetime(2024, 3, 5, 10)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
LIVE = {"logically_deleted": 0}
DELETED = {"logically_deleted": 1}
TABLES = defaultdict(list)


def add(table, *header_and_rows):
    header, *rows = header_and_rows
    TABLES[table] += [{**LIVE, **dict(zip(header.split(), row))} for row in rows]


def line(n, product_overrides=None, **overrides):
    ids = {"order_line_id": n, "order_id": n, "portfolio_product_id": n}
    defaults = dict(
        line_type="ONEOFF", status_code="ACTIVE", action_code="ADD", sale_type="NEW"
    )
    TABLES["order_line"].append(
        {**ids, **defaults, **LIVE, "created": T, "loaded_at": T, **overrides}
    )
    product_defaults = dict(
        portfolio_product_id=n, portfolio_id=n, subscription_id=n, catalogue_id="00001"
    )
    TABLES["portfolio_product"].append(
        {**product_defaults, **LIVE, **(product_overrides or {})}
    )


def unit(portfolio_product_id, unit_id, created, catalogue_id):
    add(
        "price_unit_link",
        "portfolio_product_id price_unit_id",
        (portfolio_product_id, unit_id),
    )
    add(
        "price_unit",
        "price_unit_id created reference_id",
        (unit_id, created, catalogue_id),
    )


def account(n, category=None, **columns):
    ids = {"billing_account_id": n, "account_number": f"AC{n}"}
    TABLES["billing_account"].append(
        {**ids, **LIVE, "last_update": T + n * SECOND, **columns}
    )
    add(
        "customer_account",
        "src_system_id office account_number",
        (n, "FRONT", f"AC{n}"),
    )
    add(
        "customer_account",
        "src_system_id office front_src_system_id account_category",
        (-n, "BACK", n, category),
    )


add(
    "product_dim",
    "product_sk catalogue_id prod_desc product_type",
    (1, "00001", "Basic TV", "TV PACKAGE"),
    (2, "00002", "Family TV", "Tv Package"),
    (3, "00003", "Day pass", "STREAM PASS"),
    (4, "00004", "Minutes", "Talk Usage"),
    (5, "00005", "Untyped", None),
    (6, "?", "Unknown", "UNKNOWN"),
)
add(
    "action_map",
    "action_code sale_type action_type priority",
    ("ADD", "NEW", "SALE", 2),
    ("ADD", "CROSS", "SALE", 1),
    ("ADD", "TRIAL", "SALE", None),
    ("UK", "NEW", "SALE", 2),
    ("uk", "NEW", "SALE", 2),
    ("mo", "NEW", "SALE", 2),
    ("NOOP", "NEW", "Ignore", 2),
    ("MISC", "NEW", None, 2),
)
add(
    "code_lookup",
    "applies_to code_value code_desc",
    ("PRODUCT_SLOT", "tv package", "type_73"),
    ("PRODUCT_SLOT", "STREAM PASS", "TYPE_73"),
    (DEFAULT_RULES.currency_domain, "101", "VLM"),
    ("COUNTRY", "999", "Nowhere"),
)

# Line filtering.
line(1, created=datetime(2024, 1, 1))
line(2, created=datetime(2024, 4, 1) - MICROSECOND)
line(3, created=datetime(2024, 4, 1))
line(4, logically_deleted=None)
line(5, line_type="discount")
line(6, line_type=None)
line(7, status_code="cncled", status_changed=T)
line(8, status_code="cncled", status_changed=T + SECOND)
line(9, action_code="mo")
line(10, action_code="NOOP")
line(11, action_code="MISC")
line(12, action_code="add")
line(13, DELETED)
line(14, {"catalogue_id": "00004"})
line(15, {"catalogue_id": "00005"})

# Ranking.
line(20, order_id=20, created=T + SECOND, effective_date=datetime(2024, 2, 1))
line(21, order_id=20, sale_type="TRIAL")
line(22, order_id=20, sale_type="CROSS")

# Price units and the product override.
line(30)
unit(30, 303, T, "00001-a")
unit(30, 301, T + 3 * SECOND, "00003-a")
unit(30, 302, T + 3 * SECOND, "00002-a")
unit(30, 304, T + 3 * SECOND + MICROSECOND, "00003-b")
line(31, effective_date=datetime(2024, 3, 1))
unit(31, 311, datetime(2015, 2, 1), "00003-a")
unit(31, 312, T, "00002-a")
line(32)
unit(32, 321, T, None)
line(33)
unit(33, 331, T, "00004-a")
line(34, {"catalogue_id": "00003"})
unit(34, 341, T, "00002-a")

# Subscriptions and line details.
line(40)
line(41)
line(42, action_code="UK")
line(43, action_code="uk")
line(44, fulfilmentitemid=44, retailproofofpurchaseid=441)
line(45, retailproofofpurchaseid=451, effective_date=datetime(2024, 2, 1))
add(
    "subscriptions",
    "subscription_id technology_code created logically_deleted",
    (40, "FIBRE", T - 3 * SECOND, 0),
    (41, "FIBRE", T + 4 * SECOND, 0),
    (42, "FIBRE", T, 0),
    (43, "FIBRE", T, 0),
    (44, "FIBRE", T, 1),
    (45, "FIBRE", T, 0),
)
add(
    "line_detail",
    "detail_id detail_kind retailer_id fulfilmentitemid order_type",
    (441, "TELEPHONY", "not a receipt", 44, "NEW"),
    (442, "TELEPHONY", None, 44, "TRANSFER"),
    (451, "RECEIPT", "RT1", None, None),
)

# Billing account lookup.
add(
    "service_instance",
    "service_instance_id parent_id logically_deleted",
    ("root", None, 0),
    ("child", "root", 0),
    ("grandchild", "child", 0),
    ("too deep", "grandchild", 0),
    ("deleted", "root", 1),
    ("orphan", "deleted", 0),
)
account(
    1,
    service_instance_id="root",
    currency_code="999",
    created=datetime(2020, 1, 1, 23, 30),
)
account(2, service_instance_id="deleted")
account(3, service_instance_id="NULL")
account(4, portfolio_id=50)
account(5, portfolio_id=50, currency_code="101", customer_type_code="STD")
account(6, portfolio_id=50, last_update=None)
account(7, portfolio_id=50, **DELETED)
for number, service in enumerate(
    ["root", "grandchild", "too deep", "orphan", "NULL"], start=50
):
    line(number, {"portfolio_id": 50}, service_instance_id=service)

# Account conflict repair.
account(10, "BUSINESS", portfolio_id=60)
account(11, "Residential", portfolio_id=60)
account(12, "RESIDENTIAL", portfolio_id=60)
account(13, "RESIDENTIAL ", portfolio_id=62)
account(14, "RESIDENTIAL", portfolio_id=65)
line(60)
line(61, {"portfolio_id": 60}, order_id=60, service_instance_id="root")
line(62)
line(63, {"portfolio_id": 62}, order_id=62, service_instance_id="root")
line(64, {"portfolio_id": 60})
line(65, order_id=64)
line(66, {"portfolio_id": 60})
line(67, order_id=66)


@pytest.fixture(scope="module")
def plan(spark, tmp_path_factory):
    return MartPlan.over(
        spark, write_sources(tmp_path_factory.mktemp("cases"), **TABLES)
    )


@pytest.fixture(scope="module")
def stored(plan, tmp_path_factory):
    run = run_staging(plan, str(tmp_path_factory.mktemp("staging")))
    return {stage: df.collect() for stage, df in run.tables.items()}


@pytest.fixture
def values(stored):
    def get_column_values(stage, column, *line_ids):
        rows = stored[stage]
        return [
            value
            for line_id in line_ids
            for value in sorted(
                row[column] for row in rows if row.order_line_id == line_id
            )
        ]

    return get_column_values


def test_stages_only_valid_sales_in_period(values):
    assert values("base_lines", "order_line_id", *range(20)) == [1, 2, 8, 11]


def test_null_priority_ranks_first(values):
    assert values("base_lines", "rownum", 20, 21, 22) == [3, 1, 2]


def test_entry_order_uses_raw_not_corrected_timestamp(values):
    assert values("base_lines", "rownum2", 20, 21, 22) == [3, 1, 2]
    assert values("base_lines", "olp_created_dt", 20, 21) == [datetime(2024, 2, 1), T]
    assert values("base_lines", "systemfix_flag", 20, 21) == [1, 0]


def test_selects_latest_unit_in_grace_period_and_breaks_ties_by_highest_id(values):
    assert values("unit_candidates", "id", 30) == [301, 302, 303]
    assert values("latest_unit", "cat_prod_id", 30, 1) == ["00002"]


def test_backdated_line_is_priced_as_of_corrected_timestamp(values):
    assert values("latest_unit", "cat_prod_id", 31) == ["00003"]


def test_override_changes_only_product_key_in_eligible_slots(values):
    assert values("enriched_lines", "product_sk", 30, 32, 33, 34) == [2, 6, 1, 3]
    assert values("enriched_lines", "prod_desc", 30) == ["Basic TV"]


def test_subscription_flag_uses_raw_timestamp_and_case_sensitive_exemptions(values):
    assert values("enriched_lines", "bol_add_sub_flag", 40, 41, 42, 43, 45) == [
        1,
        0,
        0,
        1,
        1,
    ]


def test_deleted_subscription_does_not_set_flag(values):
    assert values("enriched_lines", "bol_add_sub_flag", 44) == [0, 0]


def test_lookup_joins_keep_unmatched_lines_and_fan_out_on_multiple_matches(stored):
    details = [
        (
            row.order_line_id,
            row.technology_code,
            row.rpop_retailer_id,
            row.telephony_order_type,
        )
        for row in stored["enriched_lines"]
        if row.order_line_id in (44, 45)
    ]
    assert to_multiset(details) == to_multiset(
        [
            (44, None, None, "NEW"),
            (44, None, None, "TRANSFER"),
            (45, "FIBRE", "RT1", None),
        ]
    )


def test_account_lookup_checks_two_ancestor_levels_then_falls_back_to_portfolio(values):
    assert values("billed_lines", "billing_account_id", *range(50, 55)) == [
        1,
        1,
        5,
        2,
        5,
    ]


def test_account_columns_are_coalesced_independently(values):
    coalesced, unmatched = zip(
        *(values("billed_lines", column, 50, 1) for column in ACCOUNT_COLUMNS)
    )
    assert coalesced == (1, "AC1", date(2020, 1, 1), "VLM", "STD", "?")
    assert unmatched == (None, None, None, "?", "?", "?")


def test_repair_copies_only_account_number_from_oldest_residential_account(values):
    assert values("repaired_lines", "account_number", 60, 61) == ["AC11", "AC11"]
    assert values("repaired_lines", "billing_account_id", 60, 61) == [12, 1]


def test_conflict_without_residential_account_is_not_repaired(values):
    assert values("repaired_lines", "account_number", 62, 63) == ["AC13", "AC1"]


def test_repair_fans_out_order_with_two_residential_portfolios(values):
    assert values("repaired_lines", "account_number", 64, 65) == ["AC11", "AC14"] * 2


def test_null_account_number_is_not_a_conflict(values):
    assert values("repaired_lines", "account_number", 66, 67) == ["AC12", None]


@pytest.mark.parametrize("stage", STAGE_COLUMNS)
def test_direct_plans_match_staged_tables(plan, stored, stage):
    direct_df = getattr(plan, stage)().select(*STAGE_COLUMNS[stage])
    assert to_multiset(direct_df) == to_multiset(stored[stage])
