"""Tests for ingesting CSV extracts. All records, including malformed ones, are synthetic."""

from datetime import datetime

import pytest

from ordermart import Sources
from ordermart.sources.extracts import load_extracts
from ordermart.sources.schemas import COLUMNS
from tests.tables import to_multiset

COLUMN_NAMES = list(COLUMNS["order_line"])
CREATED = "10-Mar-2024 02:30:00.000001"
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    "NULL",
    "null",
    "\\N",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines\r",
    "\n",
    "#hash\ttab",
    "価格 😀 é",
]


def record(line_id, **fields):
    values = {"order_line_id": line_id, "order_id": 1, "created": CREATED, **fields}
    return ",".join(
        "" if values.get(name) is None else str(values[name]) for name in COLUMN_NAMES
    )


def quote_csv_field(text):
    return None if text is None else '"' + text.replace('"', '""') + '"'


@pytest.fixture
def load(spark, tmp_path):
    def write_and_load(filename, *records, header=",".join(COLUMN_NAMES)):
        (tmp_path / filename).write_bytes("\n".join([header, *records, ""]).encode())
        return load_extracts(spark, str(tmp_path / filename), str(tmp_path / "landed"))

    return write_and_load


def test_strings_and_timestamps_round_trip_exactly(load):
    records = [
        record(n, interest_source=quote_csv_field(text))
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    result = load("a.csv", *records)
    rows = sorted(result.lines.collect())
    assert [row.interest_source for row in rows] == EDGE_CASE_STRINGS
    assert {row.created for row in rows} == {datetime(2024, 3, 10, 2, 30, 0, 1)}
    assert result.quarantine.count() == 0


def test_bad_records_are_quarantined_with_a_reason(load):
    bad_date = record(2, created="31-Feb-2024 00:00:00.000000")
    bad_records = [
        record(3, bundle_id="12x"),
        "4,too,short",
        record(5, order_id=None),
        record(None),
    ]
    result = load("a.csv", record(1), bad_date, *bad_records, record(6, created=None))
    assert to_multiset(result.lines.select("order_line_id")) == to_multiset(
        [(1,), (6,)]
    )
    reasons = {text.strip(): reason for text, reason, _ in result.quarantine.collect()}
    assert to_multiset(result.quarantine.select("file").distinct()) == to_multiset(
        [("a.csv",)]
    )
    assert reasons[bad_date] == "unreadable value"
    expected = ["no order_id", "no order_line_id", *["unreadable value"] * 3]
    assert sorted(reasons.values()) == expected


def test_repeated_and_overlapping_loads_are_deduplicated(spark, load, tmp_path):
    first_batch = [record(1), record(1), record(2), record(9, order_id=None)]
    load("a.csv", *first_batch)
    load("a.csv", *first_batch)
    result = load("b.csv", record(2), record(3, created="11-Mar-2024 00:00:00"))
    assert result.quarantine.count() == 1

    lines_df = Sources(spark, str(tmp_path / "landed"))["order_line"]
    assert to_multiset(lines_df.select("order_line_id")) == to_multiset(
        [(1,), (2,), (3,)]
    )
    partitions = sorted(
        path.name for path in tmp_path.glob("landed/order_line.parquet/created_date=*")
    )
    assert partitions == ["created_date=2024-03-10", "created_date=2024-03-11"]


def test_rejects_file_with_mismatched_header(load):
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        load("a.csv", record(1), header=",".join(reversed(COLUMN_NAMES)))
