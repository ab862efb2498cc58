"""Streaming jobs for customer holdings: current prices and newly opened subscriptions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordermart.functions.predicates import is_live, within_seconds
from ordermart.functions.times import micros_between
from ordermart.operators.joins import (
    balanced_join,
    inner_lookup,
    prefilter_by_id_ranges,
)
from ordermart.operators.picks import last_per_key
from ordermart.plans.enrichment import is_exempt_action, get_active_subscriptions
from ordermart.plans.mart import MartPlan
from ordermart.plans.pricing import UNIT_ORDER, get_dated_units
from ordermart.plans.selection import get_active_holdings
from ordermart.storage.scratch import materialize
from ordermart.streaming.job import StreamJob


class CurrentUnitStream(StreamJob):
    """Maintains the latest price unit for each holding, regardless of arrival order."""

    streamed_tables = ("price_unit",)

    def __init__(self, plan: MartPlan, target: str | None = None):
        super().__init__(plan, target)
        self.units = self.append_table("units", "price_unit_id")
        self.current = self.keyed_table("current", "portfolio_product_id")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return get_dated_units(
            self.plan.sources.replacing(price_unit=feed), self.plan.rules
        )

    def merge(self, df: DataFrame, batch: int) -> None:
        new_units = self.units.append_unseen(batch, df, "price_unit_id")
        links = self.plan.sources["price_unit_link"].dropna()
        links = prefilter_by_id_ranges(links, new_units, "price_unit_id")
        linked_df = balanced_join(links, new_units, ["price_unit_id"]).distinct()
        holdings = last_per_key(
            linked_df, self.current.keys, UNIT_ORDER, unit_count=count("*")
        )
        if self.current.batches():
            candidates = self.current.with_stored(materialize(holdings, "holdings"))
            total = F.sum("unit_count")
            holdings = last_per_key(
                candidates, self.current.keys, UNIT_ORDER, unit_count=total
            )
        self.current.upsert(batch, holdings)

    def read(self) -> DataFrame:
        return self.current.read().select(
            "portfolio_product_id",
            "price_unit_id",
            "unit_created",
            "cat_prod_id",
            "unit_count",
        )


class SubscriptionMatchStream(StreamJob):
    """Matches each order line to the subscription it opened as soon as both have arrived.

    Both sides of the join are stored. Each batch joins new lines to all subscriptions seen so far
    and new subscriptions to lines from earlier batches, so every pair is evaluated exactly once.
    """

    streamed_tables = ("order_line", "subscriptions")

    def __init__(self, plan: MartPlan, target: str | None = None):
        super().__init__(plan, target)
        self.lines = self.append_table("lines", "subscription_id")
        self.subscriptions = self.append_table("subscriptions", "subscription_id")
        self.matches = self.append_table("matches", "order_line_id")

    def prepare(self, lines: DataFrame, subscriptions: DataFrame) -> DataFrame:
        eligible_lines = lines.filter(
            is_live() & ~is_exempt_action("action_code", self.plan.rules)
        )
        return eligible_lines.selectExpr(
            "order_line_id", "portfolio_product_id", "created AS line_created"
        ).unionByName(
            get_active_subscriptions(
                self.plan.sources.replacing(subscriptions=subscriptions)
            ),
            allowMissingColumns=True,
        )

    def merge(self, df: DataFrame, batch: int) -> None:
        lines = df.select(
            "order_line_id", "portfolio_product_id", "line_created"
        ).dropna()
        holdings = get_active_holdings(self.sources_for(lines, "portfolio_product"))
        holdings = holdings.select("portfolio_product_id", "subscription_id").dropna()
        joined = inner_lookup(
            lines, holdings, "portfolio_product_id", "order_line_id", census=lines
        )
        lines = self.lines.append_unseen(
            batch, materialize(joined, "lines"), "order_line_id"
        )

        new_subs = df.filter(col("subscription_created").isNotNull())
        new_subs = new_subs.select(
            "subscription_id", "technology_code", "subscription_created"
        )
        new_subs = self.subscriptions.append_unseen(batch, new_subs, "subscription_id")

        matches = self._match(lines, self.subscriptions.read(near=lines))
        if (prior_lines := self.lines.read_before(batch, near=new_subs)) is not None:
            matches = matches.unionByName(self._match(prior_lines, new_subs))
        self.matches.append_unseen(batch, matches, "order_line_id")

    def read(self) -> DataFrame:
        return self.matches.read()

    def _match(self, lines: DataFrame, subscriptions: DataFrame) -> DataFrame:
        tolerance = self.plan.rules.subscription_tolerance_seconds
        return (
            inner_lookup(
                lines, subscriptions, "subscription_id", "order_line_id", census=lines
            )
            .filter(within_seconds("subscription_created", "line_created", tolerance))
            .select(
                "order_line_id",
                "subscription_id",
                "line_created",
                "technology_code",
                micros_between("line_created", "subscription_created").alias(
                    "gap_micros"
                ),
            )
        )


def stream_current_unit(spark: SparkSession, location: str) -> DataFrame:
    """Stream all price units through ``CurrentUnitStream`` and return the stored table."""
    return CurrentUnitStream(MartPlan.over(spark, location)).replay_sources()


def stream_subscription_match(spark: SparkSession, location: str) -> DataFrame:
    """Stream lines and subscriptions through ``SubscriptionMatchStream``; return the matches."""
    return SubscriptionMatchStream(MartPlan.over(spark, location)).replay_sources()
