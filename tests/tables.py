"""Helpers for writing test source tables and comparing results."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ordermart.sources.schemas import ALL_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "date": pa.date32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_NON_NULL_COLUMNS = {"loaded_at", "detail_kind", "office"}
_TABLES_WITHOUT_ID = {"price_unit_link", "code_lookup"}
_TABLES_WITH_EXACT_DUPLICATES = {"order_line", "legacy_sales_report"}
_TABLES_ALLOWING_DUPLICATES = {
    *_TABLES_WITH_EXACT_DUPLICATES,
    "price_unit_link",
    "customer_account",
    "code_lookup",
}


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_rows(location: str, table: str) -> list[dict]:
    """Read a source table as a list of dictionaries."""
    return pq.read_table(f"{location}/{table}.parquet").to_pylist()


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the table's schema; omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in ALL_COLUMNS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write all source tables to `folder` and return its path; omitted tables are empty."""
    for table in ALL_COLUMNS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _inject_dirty_rows(table: str, rows: list[dict], rng: random.Random) -> list[dict]:
    columns = list(ALL_COLUMNS[table])
    num_key_columns = (
        0 if table in _TABLES_WITHOUT_ID else 2 if table == "action_map" else 1
    )
    if table in _TABLES_WITH_EXACT_DUPLICATES:
        rows = list({row[columns[0]]: row for row in rows}.values())
    if table == "order_line":
        for row in rng.sample(rows, len(rows) // 12):
            row["order_id"] = rows[0]["order_id"]
    for row in rows:
        for column in columns[num_key_columns:]:
            if column not in _NON_NULL_COLUMNS and rng.random() < 0.02:
                row[column] = None
    if table in _TABLES_ALLOWING_DUPLICATES:
        rows += rng.choices(rows, k=len(rows) // 15)
    rng.shuffle(rows)
    return rows


def make_dirty_sources(location: str, folder: Path) -> str:
    """Copy the sources with synthetic nulls, duplicates and skew, preserving each table's keys."""
    rng = random.Random(7)
    tables = {
        name: _inject_dirty_rows(name, read_rows(location, name), rng)
        for name in ALL_COLUMNS
    }
    return write_sources(folder, **tables)
