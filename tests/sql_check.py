"""Helpers for comparing a Spark result with a reference SQL query run on DuckDB."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ordermart.sources.schemas import ALL_COLUMNS


@contextmanager
def connect(location: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield an in-memory DuckDB connection loaded with the source tables at `location`."""
    with duckdb.connect() as connection:
        for path in (Path(location, f"{table}.parquet") for table in ALL_COLUMNS):
            if path.exists():
                # Use a table, not a view: DuckDB can fail on Parquet dictionaries in long plans.
                connection.read_parquet(str(path)).create(path.stem)
        yield connection


def assert_matches_sql(actual_df: DataFrame, sql: str, location: str) -> int:
    """Assert that the schema and rows (including duplicates) match `sql`; return the row count."""
    with connect(location) as connection:
        connection.register("actual", actual_df.toArrow())
        connection.execute(f"CREATE TEMP TABLE expected AS {sql}")

        def get_schema(table: str) -> list[tuple[str, str]]:
            return [
                row[:2] for row in connection.execute(f"DESCRIBE {table}").fetchall()
            ]

        assert get_schema("actual") == get_schema("expected"), (
            get_schema("actual"),
            get_schema("expected"),
        )
        columns = ", ".join(
            f'"{name}"::FLOAT' if dtype == "DOUBLE" else f'"{name}"'
            for name, dtype in get_schema("actual")
        )

        def diff_rows(left: str, right: str) -> list[tuple]:
            diff_sql = (
                f"SELECT {columns} FROM {left} EXCEPT ALL SELECT {columns} FROM {right}"
            )
            return connection.execute(
                f"FROM ({diff_sql}) ORDER BY ALL LIMIT 3"
            ).fetchall()

        surplus = diff_rows("actual", "expected")
        missing = diff_rows("expected", "actual")
        assert (
            not surplus and not missing
        ), f"surplus rows {surplus}, missing rows {missing}"
        return connection.execute("SELECT count(*) FROM actual").fetchone()[0]
