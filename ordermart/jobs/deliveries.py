"""Incremental table updates that recompute only the rows affected by each delivered batch."""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, explode, lit, when

from ordermart.functions.predicates import is_live
from ordermart.functions.times import moment
from ordermart.operators.joins import null_safe_join, prefiltered_semi_join
from ordermart.operators.versions import compare_versions
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.billing import get_latest_portfolio_accounts
from ordermart.plans.layouts import MART_LINE_COLUMNS, RANK_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.sources.catalog import Sources
from ordermart.storage.batches import AppendTable, UpsertTable, bucket_by_id_range
from ordermart.storage.scratch import materialize, new_scratch_path, scratch_scope

PORTFOLIO_ACCOUNT_COLUMNS = (
    "portfolio_id",
    "billing_account_id",
    "account_number",
    "created",
    "last_update",
    "currency_code",
    "customer_type_code",
    "customer_sub_type_code",
)


def split_by_cutoffs(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split rows into half-open time ranges at ascending cutoffs; nulls go in the first range."""
    column = col(time_col)
    bounds = [moment(cutoff) for cutoff in cutoffs]
    return [
        df.filter(column.isNull() | (column < bounds[0])),
        *(
            df.filter((column >= start) & (column < end))
            for start, end in pairwise(bounds)
        ),
        df.filter(column >= bounds[-1]),
    ]


class OrderMart:
    """Final mart lines stored under ``target``, updated incrementally from numbered batches.

    Ranks and the account repair depend on all lines of an order, but not on other orders. Each
    batch therefore restages only the affected orders, from an append-only copy of all input lines.
    """

    def __init__(self, plan: MartPlan, target: str):
        self.plan = plan
        spark = plan.sources.spark
        order_bucket = bucket_by_id_range(spark, "order_id")
        self.delivered = AppendTable(
            spark, f"{target}/delivered_lines", bucket_by=order_bucket
        )
        self.table = UpsertTable(
            spark, f"{target}/mart_lines", ["order_id"], bucket_by=order_bucket
        )

    def merge(self, lines_df: DataFrame, batch_id: int) -> None:
        """Merge a batch, skipping it if already applied. A failed batch must be retried first."""
        applied_ids = self.table.batches()
        if batch_id in applied_ids:
            return
        if failed_ids := set(self.delivered.batches()) - {*applied_ids, batch_id}:
            raise ValueError(
                f"delivery {min(failed_ids)} failed and must be applied again first"
            )

        batch_df = self.delivered.append(batch_id, lines_df)
        affected_orders_df = batch_df.select("order_id").distinct()
        with scratch_scope(self.plan.sources.spark):
            if (
                previous_df := self.delivered.read_before(batch_id, near=batch_df)
            ) is not None:
                existing_lines_df = prefiltered_semi_join(
                    previous_df, affected_orders_df, ["order_id"]
                )
                batch_df = batch_df.unionByName(
                    materialize(existing_lines_df, "siblings")
                )
            restaged_df = self.plan.for_lines(batch_df).repaired_lines()
            updates_df = restaged_df.withColumn(
                "delivery", lit(batch_id).cast("bigint")
            )
            self.table.upsert(batch_id, updates_df, retire=affected_orders_df)

    def read(self) -> DataFrame:
        """Return the mart lines; ``delivery`` is the id of the last batch to update the order."""
        return self.table.read().select(*MART_LINE_COLUMNS, "delivery")


def mart_order_upsert(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    cutoffs: Sequence[datetime] = (datetime(2024, 3, 1), datetime(2024, 4, 1)),
) -> DataFrame:
    """Upsert order lines into a new mart in batches split by load time, and return the mart."""
    plan = MartPlan.over(spark, location, period).prepared()
    mart = OrderMart(plan, new_scratch_path(spark, "mart"))
    batches = split_by_cutoffs(
        plan.sources.require()["order_line"], "loaded_at", cutoffs
    )
    for batch_id, lines_df in enumerate(batches, start=1):
        mart.merge(lines_df, batch_id)
    return mart.read()


def mart_change_feed(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    since: datetime = datetime(2024, 3, 15),
) -> DataFrame:
    """Return the mart lines inserted or updated relative to a run at ``since``.

    Only orders with newly loaded lines can change. Existing orders are staged twice, with and
    without the new lines, and the versions compared; all lines of new orders are inserts.
    """
    plan = MartPlan.over(spark, location, period)
    lines_df = plan.source_lines()
    is_new = col("loaded_at") >= moment(since)
    affected_orders_df = (
        lines_df.groupBy("order_id")
        .agg(bool_or(is_new).alias("has_news"), bool_or(~is_new).alias("was_known"))
        .filter("has_news")
    )
    versions_df = (
        materialize(
            null_safe_join(lines_df, affected_orders_df, ["order_id"]), "touched"
        )
        .withColumn("is_after", explode(lit([False, True])))
        .filter(col("is_after") | ~is_new)
    )
    staged_df = plan.for_lines(versions_df, "was_known", "is_after").repaired_lines()
    existing_order_changes_df = compare_versions(
        staged_df.filter("was_known"),
        keys=["order_line_id"],
        is_after=col("is_after"),
        aspects={
            "row": MART_LINE_COLUMNS,
            "ranks": RANK_COLUMNS,
            "account": ["account_number"],
        },
    ).filter("row_recounted")
    new_order_changes_df = (
        staged_df.filter("NOT was_known")
        .groupBy("order_line_id")
        .agg(lit(0).alias("rows_before"), count("*").alias("rows_after"))
    )
    is_update = col("rows_before") > 0
    return existing_order_changes_df.unionByName(
        new_order_changes_df, allowMissingColumns=True
    ).select(
        "order_line_id",
        when(is_update, "update").otherwise("insert").alias("change_type"),
        "rows_before",
        "rows_after",
        (is_update & col("ranks_changed")).alias("ranks_changed"),
        (is_update & col("account_changed")).alias("account_changed"),
    )


class PortfolioAccounts:
    """Each portfolio's most recently updated live account, stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        portfolio_bucket = bucket_by_id_range(spark, "portfolio_id")
        self.table = UpsertTable(
            spark, path, ["portfolio_id"], bucket_by=portfolio_bucket
        )

    def merge(self, accounts_df: DataFrame) -> None:
        """Upsert the latest live account per portfolio. Idempotent and order-independent."""
        incoming_df = accounts_df.filter(is_live()).select(*PORTFOLIO_ACCOUNT_COLUMNS)
        latest_df = get_latest_portfolio_accounts(self.table.with_stored(incoming_df))
        self.table.upsert(self.table.next_batch(), latest_df)

    def read(self) -> DataFrame:
        """Return one row per portfolio that has a live account."""
        return self.table.read().select(*PORTFOLIO_ACCOUNT_COLUMNS)


def portfolio_account_upsert(
    spark: SparkSession,
    location: str,
    cutoffs: Sequence[datetime] = (datetime(2020, 1, 1), datetime(2023, 1, 1)),
    path: str | None = None,
) -> DataFrame:
    """Upsert accounts in batches split by creation time, and return the latest per portfolio."""
    table = PortfolioAccounts(
        spark, path or new_scratch_path(spark, "portfolio_accounts")
    )
    for accounts_df in split_by_cutoffs(
        Sources(spark, location)["billing_account"], "created", cutoffs
    ):
        table.merge(accounts_df)
    return table.read()
