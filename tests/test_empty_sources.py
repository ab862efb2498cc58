"""Tests that iterative, model-fitting and sketch-based queries handle empty source tables."""

import pytest

from ordermart.catalogue import find_queries
from tests.tables import write_sources

QUERIES = find_queries()

EXPECTED_ROWS = {
    "source_key_check": 10,
    "unit_tolerance_sweep": 6,
    "daily_control_totals": 91,
    "late_line_restatement": 91,
    "frequent_product_sets": 0,
    **{
        name: 0
        for name, query in QUERIES.items()
        if query.__module__.split(".")[1] in ("networks", "estimates", "models")
    },
}


@pytest.mark.parametrize("name", EXPECTED_ROWS)
def test_empty_sources(spark, tmp_path, side_by_side, name):
    location = write_sources(tmp_path)

    def check_row_count(name):
        assert len(QUERIES[name](spark, location).collect()) == EXPECTED_ROWS[name]

    side_by_side(check_row_count, name)
