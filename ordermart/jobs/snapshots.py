"""Process daily lookup table snapshots to track account history and restate affected orders."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from ordermart.functions.columns import null_as_false
from ordermart.functions.predicates import is_live, is_valid_service_id
from ordermart.operators.joins import (
    semi_join,
    split_by_key_bitmap,
    prefiltered_semi_join,
)
from ordermart.operators.versions import get_changed_rows
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import dimensions, selection
from ordermart.plans.layouts import MART_LINE_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.sources.catalog import Sources
from ordermart.sources.schemas import COLUMNS, SNAPSHOT_TABLES
from ordermart.storage.batches import UpsertTable, bucket_by_id_range
from ordermart.storage.scratch import materialize, new_scratch_path, scratch_scope

_ACCOUNT = "billing_account_id"
_HOLDING = "portfolio_product_id"
_SERVICE = "service_instance_id"
_VERSIONED_COLUMNS = [
    name
    for name in COLUMNS["billing_account"]
    if name not in (_ACCOUNT, "logically_deleted")
]
ACCOUNT_VERSION_COLUMNS = (
    _ACCOUNT,
    "valid_from",
    "valid_to",
    "end_reason",
    *_VERSIONED_COLUMNS,
)


class AccountHistory:
    """SCD Type 2 history of non-deleted billing accounts, stored at ``path``.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). It is closed
    when the account has ``changed`` in any column, is ``deleted``, or is ``missing`` from a
    snapshot.
    """

    def __init__(self, spark: SparkSession, path: str):
        buckets = bucket_by_id_range(spark, _ACCOUNT)
        self.table = UpsertTable(
            spark, path, [_ACCOUNT, "valid_from"], bucket_by=buckets
        )

    def merge(self, snapshot: DataFrame, day: date) -> None:
        """Merge a full daily snapshot, upserting only the versions it closes or opens.

        Merging the same day again is a no-op. Any other day before the latest is rejected.
        """
        is_present = null_as_false(is_live()).alias("is_present")
        accounts = snapshot.select(
            _ACCOUNT, struct(*_VERSIONED_COLUMNS).alias("new"), is_present
        )
        if self.table.batches():
            current = self.table.read().filter("valid_to IS NULL")
        else:
            current = snapshot.limit(0).withColumn("valid_from", lit(day))
        current = current.select(
            _ACCOUNT, "valid_from", struct(*_VERSIONED_COLUMNS).alias("old")
        )

        end_reason = expr(
            "CASE WHEN new IS NULL THEN 'missing' WHEN is_present THEN 'changed' ELSE 'deleted' END"
        )
        closed = struct(
            "valid_from",
            lit(day).alias("valid_to"),
            end_reason.alias("end_reason"),
            col("old").alias("details"),
        )
        opened = struct(
            lit(day).alias("valid_from"),
            lit(None).cast("date").alias("valid_to"),
            lit(None).cast("string").alias("end_reason"),
            col("new").alias("details"),
        )
        events = array(when(isnotnull("old"), closed), when(col("is_present"), opened))
        versions = (
            current.join(accounts, _ACCOUNT, "full")
            .filter(
                ~null_as_false(col("is_present") & col("old").eqNullSafe(col("new")))
            )
            .select(_ACCOUNT, inline(array_compact(events)))
            .select(_ACCOUNT, "valid_from", "valid_to", "end_reason", "details.*")
        )
        self.table.upsert(day.toordinal(), versions)

    def read(self) -> DataFrame:
        """Return one row per account version."""
        return self.table.read().select(*ACCOUNT_VERSION_COLUMNS)

    def as_of(self, day: date) -> DataFrame:
        """Return non-deleted accounts as of the end of ``day``, using the source table schema."""
        is_effective = (col("valid_from") <= day) & ~null_as_false(
            col("valid_to") <= day
        )
        accounts = (
            self.read().filter(is_effective).withColumn("logically_deleted", lit(0))
        )
        return accounts.select(*COLUMNS["billing_account"])


def account_history_load(
    spark: SparkSession,
    location: str,
    day: date = date(2024, 4, 1),
    next_day: date = date(2024, 4, 2),
    path: str | None = None,
) -> DataFrame:
    """Merge the current and next account snapshots into a history and return all versions."""
    sources = Sources(spark, location)
    history = AccountHistory(spark, path or new_scratch_path(spark, "account_history"))
    history.merge(sources["billing_account"], day)
    history.merge(sources["billing_account_next"], next_day)
    return history.read()


def find_affected_orders(plan: MartPlan, new_sources: Sources) -> DataFrame:
    """Return the period's ``order_id`` values that depend on a row changed in ``new_sources``.

    Dependencies are traced backwards through the plan's sources, from the few changed rows to the
    holdings and services that depend on them. Order lines are joined only to those two key sets.
    """
    old_sources = plan.sources

    def get_changes(table: str, key: str) -> DataFrame:
        return materialize(
            get_changed_rows(old_sources[table], new_sources[table], key), "changed"
        )

    def filter_by_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
        keys = ids.toDF(column).dropna()
        candidates, _ = split_by_key_bitmap(df, keys, [column])
        return semi_join(candidates, keys, [column])

    accounts = get_changes("billing_account", _ACCOUNT)
    portfolios = accounts.select("portfolio_id")
    portfolio_holdings = filter_by_ids(
        selection.get_active_holdings(old_sources), "portfolio_id", portfolios
    )
    holdings = get_changes("portfolio_product", _HOLDING).select(_HOLDING)
    holdings = materialize(
        holdings.union(portfolio_holdings.select(_HOLDING)), "holdings"
    )

    # A changed service affects descendants whose ancestor lookup reads it within the hop limit.
    services = level = get_changes("service_instance", _SERVICE).select(_SERVICE)
    for _ in range(plan.rules.ancestor_hops - 1):
        level = filter_by_ids(
            old_sources.live("service_instance"), "parent_id", level
        ).select(_SERVICE)
        services = services.union(level)

    rebilled = accounts.filter(is_valid_service_id(_SERVICE)).select(_SERVICE)
    ancestors = plan.dimension(dimensions.ANCESTORS)
    ancestor_billed = filter_by_ids(ancestors, "ancestor", rebilled).select(_SERVICE)
    self_billed = rebilled.join(
        filter_by_ids(ancestors, _SERVICE, rebilled), _SERVICE, "left_anti"
    )
    services = materialize(
        services.union(ancestor_billed).union(self_billed), "services"
    )

    lines = plan.source_lines()
    by_holding = filter_by_ids(lines, _HOLDING, holdings).select("order_id")
    return by_holding.union(
        filter_by_ids(lines, _SERVICE, services).select("order_id")
    ).distinct()


class SnapshotMart:
    """Final mart lines at ``path``, incrementally updated from numbered lookup snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = UpsertTable(
            spark, path, ["order_id"], bucket_by=bucket_by_id_range(spark, "order_id")
        )

    def _store(
        self, plan: MartPlan, snapshot: int, orders: DataFrame | None = None
    ) -> None:
        df = plan.repaired_lines().withColumn("snapshot", lit(snapshot).cast("bigint"))
        self.table.upsert(snapshot, df, retire=orders)

    def build(self, plan: MartPlan, snapshot: int) -> None:
        """Run the initial load of all orders in the plan, unless the mart already exists."""
        if not self.table.batches():
            with scratch_scope(self.table.spark):
                self._store(plan, snapshot)

    def restate(self, plan: MartPlan, new_sources: Sources, snapshot: int) -> None:
        """Update from the plan's sources to ``new_sources``, restaging only affected orders.

        Each affected order is rebuilt in full, or deleted if it has no valid lines left. Snapshots
        that were already applied are skipped.
        """
        if snapshot in self.table.batches():
            return
        with scratch_scope(self.table.spark):
            orders = materialize(find_affected_orders(plan, new_sources), "orders")
            lines = prefiltered_semi_join(plan.source_lines(), orders, ["order_id"])
            restage_plan = replace(plan, sources=new_sources).for_lines(
                materialize(lines, "lines")
            )
            self._store(restage_plan.sifted(), snapshot, orders)

    def read(self) -> DataFrame:
        """Return the mart lines, each with the last ``snapshot`` that affected its order."""
        return self.table.read().select(*MART_LINE_COLUMNS, "snapshot")


def lookup_change_restatement(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    path: str | None = None,
) -> DataFrame:
    """Build the mart, apply the next lookup snapshots, and flag the restaged lines."""
    plan = MartPlan.over(spark, location, period).prepared(
        dimensions.UNITS, dimensions.ANCESTORS
    )
    snapshots = {table: plan.sources[f"{table}_next"] for table in SNAPSHOT_TABLES}
    mart = SnapshotMart(spark, path or new_scratch_path(spark, "mart"))
    mart.build(plan, snapshot=1)
    mart.restate(plan, plan.sources.replacing(**snapshots), snapshot=2)
    return mart.read().select(
        *MART_LINE_COLUMNS, (col("snapshot") == 2).alias("restaged")
    )
