"""Load source tables by name and validate them against their declared schemas."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ordermart.functions.predicates import is_live
from ordermart.functions.times import date_of
from ordermart.period import Period
from ordermart.sources.schemas import ALL_COLUMNS, COLUMNS, CREATED_DATE

DATABASE_PREFIX = "database:"


class SourceError(Exception):
    """A source table or required column is missing, or a column has an incompatible type."""


class Sources:
    """Catalog of the source tables at one location: ``sources["order_line"]`` is a DataFrame.

    The location is a directory or URI containing ``<table>.parquet`` for each table, or
    ``database:<name>`` for a catalog database. Each table is loaded lazily, then projected
    and cast to its declared schema.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._opened: dict[str, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        df = self._stored(table)
        return df.drop(CREATED_DATE) if CREATED_DATE in df.columns else df

    def lines_created(
        self, period: Period, days: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the order lines created in the period, optionally restricted to ``days``.

        Uses partition pruning when the table is partitioned by ``created_date``.
        """
        lines = self._stored("order_line").filter(period.contains("created"))
        date_col = date_of("created")
        if CREATED_DATE in lines.columns:
            date_col = col(CREATED_DATE)
            lines = lines.filter(
                date_col.between(period.lower.date(), period.upper.date())
            )
        return (
            lines if days is None else lines.filter(date_col.isin(list(days)))
        ).drop(CREATED_DATE)

    def _stored(self, table: str) -> DataFrame:
        if table in self._replaced:
            return self._replaced[table]
        if table not in self._opened:
            self._opened[table] = self._open(table)
        return self._opened[table]

    def live(self, table: str) -> DataFrame:
        """Return the table without its soft-deleted rows."""
        return self[table].filter(is_live())

    def require(self, *tables: str) -> Sources:
        """Eagerly open and validate the tables (all by default), listing files in parallel."""
        loaded_tables = self._opened.keys() | self._replaced.keys()
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.__getitem__), table
                )
                for table in tables or COLUMNS
                if table not in loaded_tables
            ]
        for future in futures:
            future.result()
        return self

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with some tables overridden, e.g. one batch instead of all order lines."""
        sources = Sources(self.spark, self.location)
        sources._opened = self._opened
        sources._replaced = {**self._replaced, **overrides}
        return sources

    def _open(self, table: str) -> DataFrame:
        expected_types = ALL_COLUMNS[table]
        try:
            if self.location.startswith(DATABASE_PREFIX):
                df = self.spark.table(
                    f"{self.location.removeprefix(DATABASE_PREFIX)}.{table}"
                )
            else:
                df = self.spark.read.parquet(f"{self.location}/{table}.parquet")
        except AnalysisException as error:
            raise SourceError(
                f"source table {table} cannot be read at {self.location}"
            ) from error

        if table == "order_line" and CREATED_DATE in df.columns:
            expected_types = {
                **expected_types,
                CREATED_DATE: dict(df.dtypes)[CREATED_DATE],
            }
        if df.dtypes == list(expected_types.items()):
            return df
        if missing := [column for column in expected_types if column not in df.columns]:
            raise SourceError(
                f"source table {table} has no column {', '.join(missing)}"
            )
        try:
            return df.to(
                StructType.fromDDL(", ".join(map(" ".join, expected_types.items())))
            )
        except AnalysisException as error:
            raise SourceError(f"source table {table}: {error.getMessage()}") from error
