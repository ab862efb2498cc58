"""Alert on orders that will need account repair, ahead of the nightly run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, get, size, sort_array, struct

from ordermart.functions.predicates import is_live
from ordermart.operators.joins import semi_join
from ordermart.plans.billing import ACCOUNT_LOOKUP_KEYS, with_account_number
from ordermart.plans.mart import MartPlan
from ordermart.plans.selection import with_portfolio
from ordermart.streaming.job import StreamJob


class AccountConflictStream(StreamJob):
    """Maintains one alert per order whose active lines resolve to multiple account numbers.

    ``conflict_at`` is the load time at which the second account number appeared. Later batches may
    add account numbers to an alert or move that timestamp earlier.
    """

    def __init__(self, plan: MartPlan, target: str | None = None):
        super().__init__(plan, target)
        self.sightings = self.append_table("order_accounts", "order_id")
        self.alerts = self.keyed_table("alerts", "order_id")

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.filter(is_live() & col("order_id").isNotNull()).select(
            "order_line_id",
            "order_id",
            "portfolio_product_id",
            "service_instance_id",
            "loaded_at",
        )

    def merge(self, df: DataFrame, batch: int) -> None:
        sources = self.sources_for(
            df, "portfolio_product", "service_instance", "billing_account"
        )
        lookup_keys = _deduplicate_account_lookup_keys(with_portfolio(df, sources))
        line_accounts = with_account_number(lookup_keys, sources, self.plan.rules)
        order_accounts = self.sightings.append(
            batch, _get_first_seen_accounts(line_accounts)
        )
        if (
            prior_accounts := self.sightings.read_before(batch, near=order_accounts)
        ) is not None:
            prior_accounts = semi_join(prior_accounts, order_accounts, ["order_id"])
            order_accounts = _get_first_seen_accounts(
                order_accounts.unionByName(prior_accounts)
            )

        accounts_by_time = sort_array(
            collect_list(struct("loaded_at", "account_number"))
        )
        alerts = order_accounts.groupBy("order_id").agg(
            sort_array(accounts_by_time["account_number"]).alias("account_numbers"),
            get(accounts_by_time["loaded_at"], 1).alias("conflict_at"),
        )
        self.alerts.upsert(batch, alerts.filter(size("account_numbers") > 1))

    def read(self) -> DataFrame:
        return self.alerts.read()


def _deduplicate_account_lookup_keys(lines: DataFrame) -> DataFrame:
    """Keep one row per order, portfolio and service, since those lines share the same accounts."""
    return lines.groupBy("order_id", *ACCOUNT_LOOKUP_KEYS).agg(
        F.min("order_line_id").alias("order_line_id"),
        F.min("loaded_at").alias("loaded_at"),
    )


def _get_first_seen_accounts(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(col("account_number").isNotNull())
        .groupBy("order_id", "account_number")
        .agg(F.min("loaded_at").alias("loaded_at"))
    )


def stream_account_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Stream all order lines through ``AccountConflictStream`` and return the stored alerts."""
    return AccountConflictStream(MartPlan.over(spark, location)).replay_sources()
