"""Streaming jobs that load the mart tables from order lines."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from ordermart.jobs.deliveries import OrderMart
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.layouts import MART_LINE_COLUMNS, VALID_LINE_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import is_stageable
from ordermart.streaming.job import StreamJob


class ValidLineStream(StreamJob):
    """Appends classified, date-corrected sales lines once per product, ignoring redeliveries."""

    def __init__(self, plan: MartPlan, target: str | None = None):
        super().__init__(plan, target)
        self.lines = self.append_table("valid_lines", "order_line_id")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_stageable(self.plan.period, self.plan.rules))

    def merge(self, df: DataFrame, batch: int) -> None:
        new_lines = self.lines.unseen(batch, df, "order_line_id")
        plan = replace(self.plan, sources=self.sources_for(df, "portfolio_product"))
        self.lines.append(batch, plan.for_lines(new_lines).valid_lines(census=df))

    def read(self) -> DataFrame:
        return self.lines.read().select(*VALID_LINE_COLUMNS)


class SalesMartStream(StreamJob):
    """Incrementally updates the final mart, restaging an order when more of its lines arrive."""

    def __init__(self, plan: MartPlan, target: str | None = None):
        super().__init__(plan, target)
        self.mart = OrderMart(plan, self.target)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_stageable(self.plan.period, self.plan.rules))

    def merge(self, df: DataFrame, batch: int) -> None:
        self.mart.merge(df, batch)

    def read(self) -> DataFrame:
        return self.mart.read().select(*MART_LINE_COLUMNS)


def stream_valid_lines(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Stream all order lines through ``ValidLineStream`` and return the stored sales lines."""
    return ValidLineStream(MartPlan.over(spark, location, period)).replay_sources()


def stream_sales_mart(
    spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Stream all order lines through ``SalesMartStream`` and return the stored mart."""
    return SalesMartStream(MartPlan.over(spark, location, period)).replay_sources()
