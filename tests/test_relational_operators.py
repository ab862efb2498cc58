"""Edge-case tests for joins, lookups, deduplication, conflict repair and version comparison."""

import pytest
from pyspark.sql.functions import col, count, raise_error, spark_partition_id

from ordermart.operators import joins, lookups
from ordermart.operators.conflicts import conflicting_keys, repair_conflicts
from ordermart.operators.picks import first_per_key, last_per_key
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF, salt_hot_keys
from ordermart.operators.versions import compare_versions
from tests.tables import to_multiset


@pytest.fixture
def sides(spark):
    left = [(1, "a"), (1, "a"), (2, "b"), (None, "c"), (None, None), (4, "d")]
    right = [(1, "x"), (1, "y"), (None, "z"), (3, "w"), (4, None)]
    return (
        spark.createDataFrame(left, "k int, l string"),
        spark.createDataFrame(right, "k int, r string"),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_plain_join(sides, how):
    left, right = sides
    assert to_multiset(
        joins.balanced_join(left, right, ["k"], how, "l")
    ) == to_multiset(left.join(right, "k", how))


def test_balanced_join_matches_int_and_bigint_keys(sides):
    left, right = sides
    right = right.withColumn("k", col("k").cast("bigint"))
    assert to_multiset(joins.balanced_join(left, right, ["k"])) == to_multiset(
        left.join(right, "k")
    )


@pytest.mark.parametrize(
    "how, look_up", [("inner", joins.inner_lookup), ("left", joins.left_lookup)]
)
def test_salted_lookup_matches_plain_join(sides, configure, how, look_up):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", HOT_KEY_THRESHOLD_CONF: "1"}
    )
    left, right = sides
    right = right.withColumn("k", col("k").cast("bigint"))
    assert to_multiset(look_up(left, right, "k", "l", census=left)) == to_multiset(
        left.join(right, "k", how)
    )


@pytest.mark.parametrize("look_up", [joins.inner_lookup, joins.left_lookup])
def test_lookup_distributes_hot_key_across_partitions(spark, configure, look_up):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32", HOT_KEY_THRESHOLD_CONF: "1000"})
    df = spark.range(0, 30_000, 1, 4).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    joined = look_up(df, spark.range(0, 30_000, 1, 4).toDF("k"), "k", "id", census=df)
    partition_sizes = [
        size for _, size in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_broadcast_lookup_skips_hot_key_sampling(spark):
    df = spark.range(3).selectExpr("id AS k", "id")
    failing_df = df.filter(raise_error("sampled").isNull())
    assert (
        joins.inner_lookup(df, spark.range(2).toDF("k"), "k", "id", failing_df).count()
        == 2
    )


def test_classify_by_mapping_drops_rows_without_eligible_mapping(sides):
    classified = lookups.classify_by_mapping(
        *sides, ["k"], counts=~col("r").eqNullSafe("x")
    )
    assert to_multiset(classified) == to_multiset(
        [(1, "a", "y"), (1, "a", "y"), (4, "d", None)]
    )


def test_bridge_join_fans_out_but_semi_join_chain_does_not(spark, sides):
    left, bridge = sides
    right = spark.createDataFrame(
        [("x", 10), ("y", 20), ("z", 30), (None, 40)], "r string, v int"
    )
    pairs = lookups.bridge_join(left, bridge, right, "k", "r").select("k", "v")
    assert to_multiset(pairs) == to_multiset([(1, 10), (1, 20)] * 2)
    assert to_multiset(
        lookups.semi_join_chain(left, [("k", bridge), ("r", right)])
    ) == to_multiset([(1, "a")] * 2)


def test_join_top_row_selects_highest_or_lowest_per_key(sides):
    highest = lookups.join_top_row(*sides, "k", ["r"]).select("k", "r")
    assert to_multiset(highest) == to_multiset(
        [(1, "y"), (None, None)] * 2 + [(2, None), (4, None)]
    )
    lowest = lookups.join_top_row(*sides, "k", ["r"], "inner", highest=False).select(
        "k", "r"
    )
    assert to_multiset(lowest) == to_multiset([(1, "x"), (1, "x"), (4, None)])


def test_salting_splits_a_hot_key_without_adaptive_execution(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.shuffle.partitions": "32", HOT_KEY_THRESHOLD_CONF: "1000"})
    df = spark.range(0, 30_000, 1, 4).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    lookup = spark.range(0, 30_000, 1, 4).toDF("k")
    salted, replicated, salt_cols = salt_hot_keys(df, lookup, df.select("k"), ["id"])
    partition_counts = (
        salted.join(replicated, ["k", *salt_cols]).groupBy(spark_partition_id()).count()
    )
    partition_sizes = [size for _, size in partition_counts.collect()]
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 3_000


def test_null_safe_join_matches_null_keys(sides):
    matched = joins.null_safe_join(*sides, ["k"]).filter("k IS NULL")
    assert to_multiset(matched) == to_multiset([(None, "c", "z"), (None, None, "z")])


def test_range_prefilter_keeps_all_possible_matches(sides):
    left, right = sides
    filtered = joins.prefilter_by_id_ranges(left, right.filter("k >= 3"), "k").select(
        "k"
    )
    assert to_multiset(filtered) == to_multiset([(4,), (None,), (None,)])


def test_late_arriving_id_does_not_widen_recent_id_range(spark):
    existing = spark.range(0, 10_000_000, 1_000).withColumnRenamed("id", "k")
    batch = existing.filter("k IN (5000, 9990000, 9992000)")
    filtered = joins.prefilter_by_id_ranges(existing, batch, "k")
    assert to_multiset(filtered) == to_multiset(
        [(5_000,), (9_990_000,), (9_991_000,), (9_992_000,)]
    )


def test_aqe_skew_join_applies_when_lookup_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60_000, 1, 8).selectExpr("id", "IF(id % 3 = 0, 0, id) AS k")
    key_counts = spark.range(60_000).groupBy(col("id").alias("k")).count()
    joined = joins.left_lookup(df, key_counts, "k")
    assert len(joined.collect()) == 60_000
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_null_keys_are_distributed_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    df = spark.range(8000).selectExpr("id", "IF(id % 10 = 0, id, NULL) AS k")
    lookup = spark.range(8000).selectExpr("nullif(id, 5) AS k", "id AS found")
    joined = joins.left_lookup(df, lookup, "k", scatter_by="id")
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect()) < 1500
    )


def test_case_insensitive_lookup_handles_accented_characters(spark):
    df = spark.createDataFrame([("CINÉ PACK",), ("cine pack",), (None,)], "kind string")
    slots = spark.createDataFrame(
        [("Ciné Pack", 74), (None, 0)], "name string, slot int"
    )
    result = lookups.lookup_ignoring_case(df, "kind", slots, "name")
    assert to_multiset(result) == to_multiset(
        [("CINÉ PACK", 74), ("cine pack", None), (None, None)]
    )


def test_lookup_uses_only_first_non_null_key(spark, sides):
    df = spark.createDataFrame(
        [(3, 4), (None, 3), (9, 3), (None, None)], "a int, b int"
    )
    result = lookups.lookup_by_first_key(df, ["a", "b"], sides[1], "k")
    assert to_multiset(result) == to_multiset(
        [(3, 4, "w"), (None, 3, "w"), (9, 3, None), (None, None, None)]
    )


def test_fallback_is_per_column(spark):
    df = spark.createDataFrame([(1, 1), (2, 1), (2, None)], "p int, q int")
    lookups_by_key = {
        "p": spark.createDataFrame([(1, "first", None)], "p int, x string, y string"),
        "q": spark.createDataFrame(
            [(1, "second", "second")], "q int, x string, y string"
        ),
    }
    result = lookups.fallback_lookup(df, lookups_by_key, defaults={"y": "?"}).select(
        "x", "y"
    )
    assert to_multiset(result) == to_multiset(
        [("first", "second"), ("second", "second"), (None, "?")]
    )


def test_first_and_last_per_key_sort_nulls_first_and_break_ties(spark):
    rows = [("a", None, 1), ("a", 5, 2), ("a", 5, 3), ("a", None, 4), (None, None, 5)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    last = last_per_key(df, ["k"], ["t", "id"], n=count("*"))
    assert to_multiset(last) == to_multiset([("a", 5, 3, 4), (None, None, 5, 1)])
    assert to_multiset(first_per_key(df, ["k"], ["t", "id"])) == to_multiset(
        [("a", None, 1), (None, None, 5)]
    )


def test_repair_updates_only_groups_with_conflicting_non_null_values(spark):
    non_conflicting = [(1, 10, "A"), (1, 10, None), (None, 10, "A"), (None, 10, "B")]
    unresolvable = [(2, 30, "A"), (2, None, "B")]
    resolvable = [(3, 10, "A"), (3, 10, "B"), (4, 10, "A"), (4, 30, "B"), (4, 20, None)]
    rows = non_conflicting + unresolvable + resolvable
    df = spark.createDataFrame(rows, "g int, via int, v string")
    preferred = spark.createDataFrame(
        [(10, "X"), (20, "Y"), (None, "Z")], "via int, v string"
    )

    assert to_multiset(conflicting_keys(df, ["g"], "v")) == to_multiset(
        [(2,), (3,), (4,)]
    )
    fanned_out = [
        (4, lookup_key, value) for lookup_key in (10, 20, 30) for value in "XY"
    ]
    expected = non_conflicting + unresolvable + [(3, 10, "X")] * 2 + fanned_out
    assert to_multiset(
        repair_conflicts(df, ["g"], "v", preferred, "via")
    ) == to_multiset(expected)


def test_compare_versions_detects_value_and_row_count_changes(spark):
    before = [("same", None), ("copied", 1), ("changed", 1), ("gone", 1)]
    after = [
        ("same", None),
        ("copied", 1),
        ("copied", 1),
        ("changed", None),
        ("new", 1),
    ]
    rows = [(*row, False) for row in before] + [(*row, True) for row in after]
    df = spark.createDataFrame(rows, "k string, x int, later boolean")
    assert to_multiset(
        compare_versions(df, ["k"], col("later"), {"value": ["x"]})
    ) == to_multiset(
        [
            ("same", 1, 1, False, False),
            ("copied", 1, 2, False, True),
            ("changed", 1, 1, True, True),
            ("gone", 1, 0, True, True),
            ("new", 0, 1, True, True),
        ]
    )
