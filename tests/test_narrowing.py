"""Prefiltering the lookup tables for a small run does not change its result."""

from datetime import date

import pytest

from ordermart import MartPlan, Period, Rules, Sources
from ordermart.definitions import definition
from ordermart.jobs.staging import stage_day
from ordermart.plans import narrowing
from tests.shop import T
from tests.sql_check import assert_matches_sql
from tests.tables import to_multiset

FEBRUARY = Period.of_days(date(2024, 2, 1), date(2024, 2, 29))


@pytest.fixture(autouse=True)
def narrow_small_tables_too(monkeypatch):
    monkeypatch.setattr(narrowing, "MIN_HOLDINGS", 0)
    monkeypatch.setattr(narrowing, "MIN_HOLDINGS_PER_LINE", 0.1)


@pytest.mark.parametrize("hops", [1, 3])
def test_prefiltering_reduces_lookup_tables_without_changing_mart(spark, rough, hops):
    full = MartPlan(Sources(spark, rough), FEBRUARY, Rules(ancestor_hops=hops))
    filtered = full.narrowed()
    for table in narrowing.GROWING_TABLES:
        assert 0 < filtered.sources[table].count() < full.sources[table].count()
    assert to_multiset(filtered.repaired(filtered.billed_lines())) == to_multiset(
        full.repaired(full.billed_lines())
    )


def test_daily_run_on_prefiltered_sources_matches_reference_sql(
    spark, data_dir, tmp_path
):
    location = f"{data_dir}/sf0.1"
    run = stage_day(MartPlan.over(spark, location), date(2024, 2, 29), str(tmp_path))
    assert_matches_sql(
        run.tables["repaired_lines"], definition("daily_mart_run"), location
    )


def test_prefiltering_skips_tables_exceeding_key_count_or_length_limit(
    spark, shop, configure, monkeypatch
):
    shop.line(1, service_instance_id="s" * 30, copies=3)
    for n in range(4):
        shop.unit(n, 1, T, "00001")
    plan = MartPlan.over(spark, shop.written())
    configure({narrowing.MAX_BROADCAST_KEYS_CONF: "3"})

    def get_unfiltered_tables():
        tables = ("price_unit_link", "price_unit", "service_instance")
        filtered = narrowing.narrowed(
            plan.sources, plan.source_lines(), plan.rules, tables
        )
        return [table for table in tables if filtered[table] is plan.sources[table]]

    monkeypatch.setattr(narrowing, "MAX_KEY_BYTES", 30)
    assert get_unfiltered_tables() == ["price_unit"]
    monkeypatch.setattr(narrowing, "MAX_KEY_BYTES", 29)
    assert get_unfiltered_tables() == ["price_unit", "service_instance"]
