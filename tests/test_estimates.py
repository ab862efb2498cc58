"""Tests that compare approximate aggregates and samples with exact results."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from ordermart.definitions import expand_sql_references
from ordermart.estimates.distributions import (
    JOIN_KEYS,
    approx_cancel_delay_quantiles,
    approx_dominant_keys,
)
from ordermart.estimates.reach import approx_portfolio_reach, approx_rolling_services
from ordermart.estimates.sampling import order_audit_sample
from tests.sql_check import connect
from tests.tables import to_multiset, read_rows, write_sources


@pytest.fixture(params=["rough", "sample"])
def location(request, rough, data_dir):
    return rough if request.param == "rough" else f"{data_dir}/sf0.1"


def run_reference_sql(location, sql):
    with connect(location) as connection:
        return connection.execute(expand_sql_references(sql)).fetchall()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(3, 0.03 * exact)


def test_reach_is_within_tolerance_at_every_grouping_level(spark, location):
    expected = run_reference_sql(
        location,
        """SELECT upper(cat_prod_type_desc) AS kind, date_trunc('month', ol_created)::DATE AS month,
                  count(*), count(DISTINCT portfolio_id), count(DISTINCT order_id)
           FROM $base_lines GROUP BY CUBE (kind, month)""",
    )
    result = {
        tuple(row[:2]): row for row in approx_portfolio_reach(spark, location).collect()
    }
    assert result.keys() == {row[:2] for row in expected}
    for product_type, month, row_count, portfolios, orders in expected:
        row = result[product_type, month]
        assert row.row_count == row_count
        assert is_close(row.portfolios, portfolios) and is_close(
            row.orders_reached, orders
        )


def test_rolling_services_are_within_tolerance_for_every_window(spark, location):
    services_by_day = {
        day: services
        for day, services in run_reference_sql(
            location,
            """SELECT created::DATE, list(service_instance_id) FROM order_line
               WHERE logically_deleted = 0 AND created IS NOT NULL AND service_instance_id <> 'NULL'
               GROUP BY 1""",
        )
    }
    result = approx_rolling_services(spark, location).collect()
    assert sorted(row.created_date for row in result) == sorted(services_by_day)
    for row in result:
        assert row.row_count == len(services_by_day[row.created_date])
        for window_days in (1, 7, 28):
            window_services = [
                services_by_day.get(row.created_date - timedelta(n), [])
                for n in range(window_days)
            ]
            assert is_close(
                row[f"services_{window_days}d"], len(set().union(*window_services))
            )


def test_rolling_windows_use_calendar_days_and_handle_edge_case_ids(spark, tmp_path):
    events = [
        (1, "a"),
        (1, ""),
        (1, "NULL"),
        (1, None),
        (7, "a"),
        (7, "A"),
        (8, "b"),
        (29, "c"),
    ]
    lines = [
        {
            "created": datetime(2024, 1, day),
            "service_instance_id": service,
            "logically_deleted": 0,
        }
        for day, service in events
    ]
    location = write_sources(tmp_path / "in", order_line=lines)
    result_df = approx_rolling_services(spark, location, target=str(tmp_path / "out"))
    by_day = {row.created_date.day: tuple(row[1:]) for row in result_df.collect()}
    assert by_day == {
        1: (2, 2, 2, 2),
        7: (2, 2, 3, 3),
        8: (1, 1, 3, 4),
        29: (1, 1, 1, 4),
    }
    assert (
        spark.read.parquet(str(tmp_path / "out" / "daily_service_summaries")).count()
        == 4
    )


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, location):
    delays = dict(
        run_reference_sql(
            location,
            """SELECT coalesce(salespeed, '?'), list(epoch_us(status_changed) - epoch_us(created))
               FROM $live_lines WHERE upper(status_code) = 'CNCLED' AND status_changed > created
               GROUP BY 1""",
        )
    )
    result = approx_cancel_delay_quantiles(spark, location).collect()
    assert sorted(row.salespeed for row in result) == sorted(delays)
    for row in result:
        group = delays[row.salespeed]
        assert row.line_count == len(group)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            assert estimate in group
            assert (
                sum(delay <= estimate for delay in group)
                >= (quantile - 0.001) * len(group) - 1
            )
            assert (
                sum(delay < estimate for delay in group)
                <= (quantile + 0.001) * len(group) + 1
            )


def test_dominant_keys_include_all_heavy_hitters_and_no_rare_keys(spark, location):
    [(total,)] = run_reference_sql(location, "SELECT count(*) FROM order_line")
    exact_counts = {
        (column, value): count
        for column in JOIN_KEYS
        for value, count in run_reference_sql(
            location,
            f"SELECT {column}::VARCHAR, count({column}) FROM order_line GROUP BY 1",
        )
    }
    result = {
        tuple(row[:2]): row[2]
        for row in approx_dominant_keys(spark, location).collect()
    }
    assert result.keys() >= {
        key for key, count in exact_counts.items() if count >= 0.02 * total
    }
    for key, estimate in result.items():
        assert exact_counts[key] >= 0.01 * total
        assert abs(estimate - exact_counts[key]) <= 0.002 * total


def test_audit_sample_selects_whole_orders_at_their_stratum_rate(spark, location):
    orders = run_reference_sql(
        location,
        """SELECT order_id, if(bool_or(effective_date::DATE < created::DATE), 'backdated', 'plain'),
                  list(order_line_id)
           FROM $live_lines WHERE order_id IS NOT NULL GROUP BY 1""",
    )
    rates = {"backdated": 0.25, "plain": 0.05}
    sampled = defaultdict(list)
    for row in order_audit_sample(spark, location).collect():
        sampled[row.order_id].append(
            (row.order_line_id, row.stratum, row.sample_weight)
        )

    stratum_sizes, sample_sizes = Counter(), Counter()
    for order_id, stratum, line_ids in orders:
        stratum_sizes[stratum] += 1
        if lines := sampled.pop(order_id, None):
            sample_sizes[stratum] += 1
            assert to_multiset(lines) == to_multiset(
                (line_id, stratum, 1 / rates[stratum]) for line_id in line_ids
            )
    assert not sampled
    for stratum, rate in rates.items():
        stddev = math.sqrt(stratum_sizes[stratum] * rate * (1 - rate))
        assert (
            abs(sample_sizes[stratum] - stratum_sizes[stratum] * rate) <= 1 + 4 * stddev
        )


def test_audit_sample_depends_on_the_seed_but_not_on_row_order(spark, rough, tmp_path):
    reversed_copy = write_sources(
        tmp_path, order_line=read_rows(rough, "order_line")[::-1]
    )
    sample = to_multiset(order_audit_sample(spark, rough))
    assert sample == to_multiset(order_audit_sample(spark, reversed_copy))
    assert sample != to_multiset(order_audit_sample(spark, rough, seed=1))
