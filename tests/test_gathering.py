"""Tests that lookups sharing a single shuffle return the same rows as separate left joins."""

import pytest

from ordermart.operators.gathering import Lookup, explode_matches, with_matches
from ordermart.operators.joins import null_safe_join
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF
from tests.tables import to_multiset


@pytest.mark.parametrize("hot_group_rows", ["250000", "3"])
def test_exploded_matches_equal_left_joins(spark, configure, hot_group_rows):
    configure({HOT_KEY_THRESHOLD_CONF: hot_group_rows})
    key_exprs = ["nullif(id % 3, 0) AS g", "nullif(id % 4, 0) AS a"]
    df = spark.range(60).selectExpr(*key_exprs, "id % 5 AS b", "id")
    lookup_a_df = spark.range(16).selectExpr(*key_exprs, "nullif(id % 2, 0) AS x")
    lookup_b_df = spark.range(7).selectExpr(key_exprs[0], "id % 5 AS b", "id AS y")

    matched_df = with_matches(
        df, ["g"], {"xs": Lookup(lookup_a_df, ["a"]), "ys": Lookup(lookup_b_df, ["b"])}
    )
    expected_df = null_safe_join(df, lookup_a_df, ["g", "a"], "left")
    expected_df = null_safe_join(expected_df, lookup_b_df, ["g", "b"], "left")
    assert matched_df.count() == 60
    assert to_multiset(explode_matches(matched_df, "xs", "ys")) == to_multiset(
        expected_df
    )
