"""Nightly job that stages all pending days since the last completed day."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ordermart.functions.times import date_of
from ordermart.jobs.deliveries import split_by_cutoffs
from ordermart.jobs.history import build_daily_rows
from ordermart.period import Period
from ordermart.plans.mart import MartPlan
from ordermart.sources.schemas import CREATED_DATE, get_schema_ddl
from ordermart.storage import files
from ordermart.storage.scratch import COMPRESSION, new_scratch_path, scratch_scope
from ordermart.storage.tables import overwrite_day_partitions

_PROGRESS = "_progress"


class NightlyHistory:
    """Daily history table at ``path`` with checkpointed progress.

    Each run writes a checkpoint only after its days have been written. A failed run raises without
    a checkpoint, so its days stay invisible to readers until the next run reprocesses them.
    ``first_day`` is the start date for a new history.
    """

    def __init__(self, spark: SparkSession, path: str, first_day: date):
        self.spark = spark
        self.path = path
        self.first_day = first_day

    def _progress(self) -> dict | None:
        directory = f"{self.path}/{_PROGRESS}"
        names = reversed(files.list_names(self.spark, directory))
        checkpoints = (
            files.read_metadata(self.spark, f"{directory}/{name}") for name in names
        )
        return next(filter(None, checkpoints), None)

    def last_finished(self) -> date:
        """Return the last completed day. Days up to and including it are never restaged."""
        progress = self._progress()
        return (
            date.fromisoformat(progress["day"])
            if progress
            else self.first_day - timedelta(1)
        )

    def catch_up(self, plan: MartPlan, now: datetime) -> list[date]:
        """Stage all pending days before the date of ``now`` in one pass and return them."""
        days = Period.of_days(
            self.last_finished() + timedelta(1), now.date() - timedelta(1)
        ).days()
        if days:
            with scratch_scope(self.spark):
                df = build_daily_rows(plan, days).withColumn(
                    "staged_on", lit(now.date())
                )
                overwrite_day_partitions(df, self.path, "run_date", days, arranged=True)
            checkpoint = {"day": days[-1].isoformat(), "schema": df.schema.jsonValue()}
            files.write_note(
                self.spark, f"{self.path}/{_PROGRESS}/{days[-1]}.json", checkpoint
            )
        return days

    def read(self) -> DataFrame:
        """Return the mart lines for completed days, including their ``staged_on`` date."""
        if not (progress := self._progress()):
            raise FileNotFoundError(f"no day has been finished in {self.path}")
        schema = StructType.fromJson(progress["schema"])
        df = self.spark.read.schema(schema).parquet(self.path).select(schema.names)
        return df.filter(col("run_date") <= date.fromisoformat(progress["day"]))


def land_lines(lines: DataFrame, path: str) -> DataFrame:
    """Append order lines, duplicates included, to a table partitioned by creation date.

    Return the full table.
    """
    dated_df = lines.withColumn(CREATED_DATE, date_of("created")).hint(
        "rebalance", CREATED_DATE
    )
    dated_df.write.parquet(path, "append", CREATED_DATE, COMPRESSION)
    schema = f"{get_schema_ddl('order_line')}, {CREATED_DATE} date"
    return lines.sparkSession.read.schema(schema).parquet(path)


def nightly_catch_up(
    spark: SparkSession,
    location: str,
    run_times: Sequence[datetime] = (
        datetime(2024, 2, 29, 6),
        datetime(2024, 3, 1, 6),
        datetime(2024, 4, 1, 6),
    ),
    first_day: date = date(2024, 1, 1),
) -> DataFrame:
    """Ingest newly loaded lines and catch up at each of ``run_times``, then return the history."""
    plan = MartPlan.over(spark, location)
    target = new_scratch_path(spark, "nightly")
    history = NightlyHistory(spark, f"{target}/history", first_day)
    batches = split_by_cutoffs(
        plan.sources.require()["order_line"], "loaded_at", run_times
    )
    for now, lines in zip(run_times, batches):
        history.catch_up(
            plan.for_lines(land_lines(lines, f"{target}/order_line.parquet")), now
        )
    return history.read()
