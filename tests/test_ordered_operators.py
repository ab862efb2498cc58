"""Check window functions, as-of joins and sessionization against brute-force results.

Window functions and as-of joins are tested with and without hot-key slicing.
"""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, when

from ordermart.operators.running import (
    LastNonNull,
    Lead,
    WindowDefinition,
    Lag,
    RowNumber,
    RunningSum,
    with_running_columns,
)
from ordermart.operators.sessions import activity_spans, with_sessions
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF, hot_groups
from ordermart.operators.temporal import asof_join, tolerance_join
from tests.tables import to_multiset

START = datetime(2024, 3, 10, 1, 59, 50)
FORCE_SLICING_CONF = {
    HOT_KEY_THRESHOLD_CONF: "10",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request, configure):
    if request.param == "sliced":
        configure(FORCE_SLICING_CONF)


def nulls_first_key(value):
    return (value is not None, value)


def test_hot_groups_exceed_threshold_and_average_partition_size(spark, configure):
    n = col("id")
    key = when(n < 30_000, 1).when(n < 60_000, None).when(n < 63_000, 2).otherwise(n)
    keys = spark.range(90_000).select(key.alias("key"))
    assert hot_groups(keys) is None
    configure({HOT_KEY_THRESHOLD_CONF: "1000"})
    assert to_multiset(keys.filter(hot_groups(keys)).distinct()) == to_multiset(
        [(1,), (None,)]
    )
    assert hot_groups(keys.limit(0)) is None


def test_window_functions_match_brute_force(spark, either_plan):
    rng = random.Random(1)
    positions = [None, *rng.sample(range(1000), 299)]
    rows = [
        (rng.choice([1, 1, None, None, 2, rng.randrange(3, 40)]), position, value)
        for position in positions
        for value in [rng.choice([None] * 12 + [rng.randrange(9)])]
    ]
    columns = {
        "number": RowNumber(),
        "total": RunningSum(coalesce("value", lit(1))),
        "seen": LastNonNull("value"),
        "before": Lag("value"),
        "after": Lead("value"),
        "place_before": Lag("place"),
        "place_after": Lead("place"),
    }
    df = spark.createDataFrame(rows, "key int, place int, value int")
    result = with_running_columns(df, WindowDefinition(["key"], ["place"], columns))

    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (nulls_first_key(row[0]), nulls_first_key(row[1]))
    )
    for _, group_rows in groupby(sorted_rows, key=lambda row: row[0]):
        padded = [(None,) * 3, *group_rows, (None,) * 3]
        total = 0
        last_non_null = None
        for n, (prev_row, row, next_row) in enumerate(
            zip(padded, padded[1:], padded[2:]), start=1
        ):
            total += 1 if row[2] is None else row[2]
            last_non_null = last_non_null if row[2] is None else row[2]
            expected.append(
                (
                    *row,
                    n,
                    total,
                    last_non_null,
                    prev_row[2],
                    next_row[2],
                    prev_row[1],
                    next_row[1],
                )
            )
    assert to_multiset(result) == to_multiset(expected)


def test_row_numbering_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(FORCE_SLICING_CONF)
    duplicates = spark.range(0, 4000, 1, 16).selectExpr("1 AS key", "7 AS place")
    numbered = with_running_columns(
        duplicates,
        WindowDefinition(["key"], ["place"], {"first": RowNumber()}),
        WindowDefinition(["key", "place"], ["first"], {"second": RowNumber()}),
    )
    assert to_multiset(numbered.select("first", "second")) == to_multiset(
        (n, n) for n in range(1, 4001)
    )
    partition_counts = numbered.groupBy(spark_partition_id()).agg(
        F.count("second").alias("rows")
    )
    assert max(row.rows for row in partition_counts.collect()) <= 2000


@pytest.fixture
def timelines(spark):
    rng = random.Random(2)

    def generate_rows(count):
        timestamps = [None] + [START + timedelta(seconds=n / 2) for n in range(40)]
        keys = [1, 1, 1, 2, 3, None]
        return [(rng.choice(keys), rng.choice(timestamps), n) for n in range(count)]

    events = generate_rows(120) + [(9, START, 0)] * 2
    versions = generate_rows(50)
    matches_by_event = {
        event: [
            version[1:]
            for version in versions
            if None not in event[:2] + version[:2]
            and version[0] == event[0]
            and version[1] <= event[1] + timedelta(seconds=3)
        ]
        for event in events
    }
    return (
        spark.createDataFrame(events, "key int, at timestamp_ntz, event int"),
        spark.createDataFrame(versions, "key int, since timestamp_ntz, version int"),
        [(event, matches_by_event[event]) for event in events],
    )


def test_asof_join_returns_latest_eligible_version(timelines, either_plan):
    events, versions, eligible = timelines
    result = asof_join(
        events, versions, "key", "at", "since", "version", 3, count_as="n"
    )
    assert to_multiset(
        result.select("key", "at", "event", "since", "version", "n")
    ) == to_multiset(
        (*event, *max(matches, default=(None, None)), len(matches))
        for event, matches in eligible
    )


def test_tolerance_join_returns_all_eligible_versions(timelines):
    events, versions, eligible = timelines
    assert to_multiset(
        tolerance_join(events, versions, "key", "at", "since", 3)
    ) == to_multiset(
        (*event, *version) for event, matches in eligible for version in matches
    )


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    rng, gap = random.Random(3), timedelta(seconds=60)
    intervals = [timedelta(0), gap / 3, gap, gap + timedelta(microseconds=1), gap * 5]
    events, expected = [], []
    for key in "ab":
        event_time = session_start = START
        events.append((key, event_time))
        for interval in [*rng.choices(intervals, k=150), gap * 9]:
            if interval > gap:
                expected.append((key, session_start, event_time))
                session_start = event_time + interval
            event_time += interval
            events.append((key, event_time))
        expected.append((key, session_start, event_time))

    spans = activity_spans(
        spark.createDataFrame(events, "k string, t timestamp_ntz"), "k", "t", 60
    )
    sessions = (
        with_sessions(spans, "k", 60)
        .select("k", "session_start", "session_end")
        .distinct()
    )
    assert to_multiset(sessions) == to_multiset(expected)
