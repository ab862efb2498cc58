"""Boundary-value tests for column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import DateTimeException
from pyspark.sql.functions import col, struct

from ordermart.functions import corrections, predicates, times
from ordermart.period import Period

T = datetime(2024, 3, 5, 10)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)
# This local time does not exist in the test session's time zone (DST gap).
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30, 15, 7)


@pytest.fixture
def evaluate(spark):
    def evaluate_column(column, schema, *rows):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            value
            for (value,) in spark.createDataFrame(rows, schema).select(column).collect()
        ]

    return evaluate_column


def test_is_live_requires_zero_deletion_flag(evaluate):
    result = evaluate(predicates.is_live(), "logically_deleted int", 0, 1, None)
    assert result == [True, False, None]


def test_exclusion_ignores_case_but_not_spaces_and_rejects_null(evaluate):
    predicate = predicates.is_none_of("x", ["DISCOUNT"])
    values = ["discount", "DISCOUNT ", None, ""]
    assert evaluate(predicate, "x string", *values) == [False, True, False, True]


def test_lenient_exclusion_keeps_null(evaluate):
    predicate = predicates.is_null_or_not("x", "IGNORE")
    assert evaluate(predicate, "x string", "Ignore", None, "SALE") == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize(
    ("status", "expected"),
    [
        ("cncled", [False, True, False]),
        (None, [False, True, False]),
        ("ACTIVE", [True] * 3),
    ],
)
def test_cancelled_or_null_status_requires_change_after_creation(
    evaluate, status, expected
):
    schema = "status_code string, created timestamp_ntz, status_changed timestamp_ntz"
    rows = [(status, T, changed_at) for changed_at in (T, T + MICROSECOND, None)]
    assert (
        list(map(bool, evaluate(predicates.not_cancelled_at_creation(), schema, *rows)))
        == expected
    )


def test_backdating_requires_effective_date_before_creation_day(evaluate):
    midnight = datetime(2024, 3, 5)
    rows = [(T, midnight - MICROSECOND), (T, midnight), (T, None), (None, midnight)]
    schema = "created timestamp_ntz, effective_date timestamp_ntz"
    assert evaluate(predicates.is_backdated(), schema, *rows) == [
        True,
        False,
        False,
        False,
    ]
    assert evaluate(corrections.corrected_time(), schema, *rows) == [
        rows[0][1],
        T,
        T,
        None,
    ]


def test_prefix_counts_characters_and_replaces_only_null(evaluate):
    values = ["12345-X", "12", "", None, "価格😀-7-M"]
    codes = evaluate(corrections.prefix_code("x", 5), "x string", *values)
    assert codes == ["12345", "12", "", "?", "価格😀-7"]


def test_override_key_requires_condition_and_replacement(evaluate):
    key = corrections.override_key("old", "new", col("applies"))
    rows = [(1, 2, True), (1, None, True), (1, 2, False), (1, 2, None)]
    assert evaluate(key, "old int, new int, applies boolean", *rows) == [2, 1, 1, 1]


def test_tolerance_flag_includes_both_bounds(evaluate):
    flag = corrections.flag_within_tolerance("a", "b", 3, exempt=col("exempt"))
    timestamps = [T - 3 * SECOND, T + 3 * SECOND, T + 3 * SECOND + MICROSECOND, None]
    rows = [(ts, T, False) for ts in timestamps] + [(T, T, True), (T, T, None)]
    schema = "a timestamp_ntz, b timestamp_ntz, exempt boolean"
    assert evaluate(flag, schema, *rows) == [1, 1, 0, 0, 0, 1]


def test_time_functions_ignore_session_time_zone(evaluate):
    time_exprs = struct(
        times.start_of_hour("t"),
        times.start_of_day("t"),
        times.start_of_week("t"),
        times.micros_between(times.moment(datetime(2024, 3, 10)), "t"),
        col("t") + times.days_interval(1),
    )
    assert tuple(evaluate(time_exprs, "t timestamp_ntz", DST_GAP_TIME)[0]) == (
        datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10),
        date(2024, 3, 4),
        9_015_000_007,
        DST_GAP_TIME + timedelta(days=1),
    )


def test_time_buckets_have_equal_width_around_epoch(evaluate):
    epoch = datetime(1970, 1, 1)
    timestamps = [epoch - 61 * SECOND, epoch - 60 * SECOND, epoch - MICROSECOND, epoch]
    buckets = evaluate(times.time_bucket("t", 60), "t timestamp_ntz", *timestamps)
    assert [bucket - buckets[-1] for bucket in buckets] == [-2, -1, -1, 0]


def test_timestamp_parsing_accepts_mixed_case_and_variable_precision(evaluate):
    values = [
        "05-Mar-2024 10:00:00",
        "5-MAR-2024 10:00:00.5",
        "10-mar-2024 02:30:15.000007",
        None,
    ]
    parsed = evaluate(times.parse_text_time("x"), "x string", *values)
    assert parsed == [T, T + SECOND / 2, DST_GAP_TIME, None]
    with pytest.raises(DateTimeException):
        evaluate(times.parse_text_time("x"), "x string", "31-Feb-2024 00:00:00")


def test_period_includes_both_bounds(evaluate):
    period = Period.parse("05-Mar-2024 10:00:00", "10-MAR-2024 02:30:15.000007")
    timestamps = [T - MICROSECOND, T, DST_GAP_TIME, DST_GAP_TIME + MICROSECOND]
    assert evaluate(period.contains("t"), "t timestamp_ntz", *timestamps) == [
        False,
        True,
        True,
        False,
    ]


@pytest.mark.parametrize(
    "text",
    [
        "30-Feb-2024 00:00:00",
        "01-Jan-2024 24:00:00",
        "2024-01-01",
        "",
        "1-Jan-2024 0:0:0.1234567",
    ],
)
def test_period_rejects_unparseable_bound(text):
    with pytest.raises(ValueError, match="is not a time"):
        Period.parse("01-Jan-2024 00:00:00", text)


def test_calendar_lists_the_days_of_a_period(spark):
    period = Period.of_days(date(2024, 2, 28), date(2024, 3, 1))
    assert [day for (day,) in period.calendar(spark, "day").collect()] == period.days()
    assert len(period.days()) == 3
    assert Period(period.upper, period.lower).calendar(spark, "day").count() == 0
