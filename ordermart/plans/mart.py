"""Query plans that build each stage of the mart from the raw sources."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, nullif

from ordermart.operators.conflicts import repair_conflicts_in_place
from ordermart.operators.gathering import Lookup, with_matches
from ordermart.operators.joins import inner_lookup, left_lookup
from ordermart.operators.running import WindowDefinition, with_running_columns
from ordermart.operators.skew import (
    repartition_unless_skewed,
    hot_groups,
    estimate_num_partitions,
)
from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans import (
    billing,
    dimensions,
    enrichment,
    narrowing,
    pricing,
    repair,
    selection,
)
from ordermart.plans.dimensions import Dimension, StoredDimension
from ordermart.plans.layouts import MART_LINE_COLUMNS, VALID_LINE_COLUMNS
from ordermart.rules import DEFAULT_RULES, Rules
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize

# Columns that determine a line's holding, its price unit and whether it opened a subscription.
_HOLDING_KEYS = ("portfolio_product_id", "created", "backdated_to", "is_exempt")

# Line columns required by downstream stages.
_COUNTED_LINE_COLUMNS = (
    "order_id",
    "order_line_id",
    *_HOLDING_KEYS,
    "systemfix_flag",
    "retailproofofpurchaseid",
    "bundle_id",
    "fulfilmentitemid",
    "action_code",
    "sale_type",
    "salespeed",
    "interest_source",
    "agent_id",
    "service_instance_id",
)

# The shuffle by order carries each line plus one row from each of up to four lookups.
ROWS_PER_LINE = 5

_LOT = "_lot"


def _sale_time() -> Column:
    """Rebuild ``olp_created_dt``, which is only stored and shuffled if it differs from ``created``."""
    return coalesce("backdated_to", "created")


@dataclass(frozen=True)
class MartPlan:
    """Builds the staging tables for a given set of sources, period and rules.

    ``run_keys`` names extra order line columns that split the lines into independent runs.
    Ranking and repair are scoped to a run, so a quarter's nightly runs, or the mart before
    and after a delivery, can be computed in a single pass over the lookup tables.

    ``lot`` is an optional partitioning expression over the ``order_keys``. Orders with the same
    value end up in one partition, so a caller that partitions its output by it needs no extra shuffle.
    """

    sources: Sources
    period: Period = DEFAULT_PERIOD
    rules: Rules = DEFAULT_RULES
    run_keys: tuple[str, ...] = ()
    stored_dimensions: tuple[StoredDimension, ...] = ()
    lot: Column | None = field(default=None, compare=False)

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        location: str,
        period: Period = DEFAULT_PERIOD,
        rules: Rules = DEFAULT_RULES,
    ) -> MartPlan:
        """Create a plan for the source tables at ``location``."""
        return cls(Sources(spark, location), period, rules)

    def for_lines(self, lines: DataFrame, *run_keys: str) -> MartPlan:
        """Return a copy that uses ``lines`` as its order lines, leaving the lookup tables unchanged."""
        return replace(
            self, sources=self.sources.replacing(order_line=lines), run_keys=run_keys
        )

    def prepared(self, *shared_dims: Dimension) -> MartPlan:
        """Return a copy with the given dimensions (all by default) materialized for reuse across runs.

        A run rebuilds a dimension if its lookup tables or rules have since changed.
        """
        sources, shared_dims = (
            self.sources.require(),
            shared_dims or dimensions.MART_DIMENSIONS,
        )
        stored_dims = tuple(
            dimensions.materialize_dimension(dim, sources, self.rules)
            for dim in shared_dims
        )
        return replace(self, stored_dimensions=stored_dims)

    def narrowed(self) -> MartPlan:
        """Return a copy with the large lookup tables pruned, if the run is small relative to them."""
        sources = narrowing.narrowed(
            self.sources.require(), self.source_lines(), self.rules
        )
        return replace(self, sources=sources)

    def sifted(self) -> MartPlan:
        """Prune approximately for materialized lines of any size, preserving stored dimensions."""
        stored_dims = filter(self._stored, dimensions.MART_DIMENSIONS)
        tables = set(narrowing.GROWING_TABLES).difference(
            *(dim.tables for dim in stored_dims)
        )
        return replace(self, sources=narrowing.sifted(self.sources, self.rules, tables))

    @property
    def order_keys(self) -> tuple[str, ...]:
        """The columns that identify one order within one run."""
        return (*self.run_keys, "order_id")

    def source_lines(self) -> DataFrame:
        """Return the raw order lines created in the period, including invalid ones."""
        return self.sources.lines_created(self.period)

    def valid_lines(self, census: DataFrame | None = None) -> DataFrame:
        """Return unranked base lines, which avoids a shuffle when ranks aren't needed."""
        lines = selection.valid_lines(self.sources, self.period, self.rules, census)
        return lines.select(*self.run_keys, *VALID_LINE_COLUMNS)

    def valid_lines_by_order(self) -> DataFrame:
        """Return valid lines partitioned by order, unless skewed, for chained per-order aggregations."""
        return repartition_unless_skewed(
            self.valid_lines(), self.source_lines().select(*self.order_keys)
        )

    def ranked(self, lines: DataFrame, *windows: WindowDefinition) -> DataFrame:
        """Rank valid lines within each order, by default adding both ``rownum`` and ``rownum2``."""
        windows = windows or self._both_ranks()
        return with_running_columns(
            lines, *windows, census=self.source_lines().select(*self.order_keys)
        )

    def priced(self, lines: DataFrame, count_as: str | None = None) -> DataFrame:
        """Add the unit effective at each line's corrected time, and optionally a candidate count."""
        sources = self.sources.replacing(order_line=self.source_lines())
        return pricing.with_effective_unit(
            lines, "olp_created_dt", sources, self.rules, count_as
        )

    def billed(self, lines: DataFrame) -> DataFrame:
        """Add the billing account to ``lines``, which should have few columns."""
        return billing.with_account(lines, self.sources, self.rules)

    def repaired(self, billed_lines: DataFrame) -> DataFrame:
        """Resolve conflicting account numbers. The input is materialized, so pass few columns."""
        stored_lines = materialize(billed_lines, "billed")
        return repair.repair_accounts(
            stored_lines, self.sources, self.rules, self.order_keys
        )

    def line_accounts(self) -> DataFrame:
        """Return each sales line's accounts, skipping the stages that don't affect them."""
        self.sources.require(*selection.TABLES, *billing.TABLES)
        return self.billed(self.valid_lines()).select(
            *self.order_keys,
            "order_line_id",
            "portfolio_id",
            "billing_account_id",
            "account_number",
        )

    def base_lines(self, num_partitions: int | None = None) -> DataFrame:
        """Build stage 1: the period's sales lines, classified, date-corrected and ranked.

        If the data is not skewed by order, pass ``num_partitions`` to repartition by order. The
        class and product labels are then joined after that shuffle.
        """
        if not num_partitions:
            return self.ranked(self.valid_lines())
        sources = self.sources.require(*selection.TABLES)
        rules = self.rules
        lines = selection.counted_lines(sources, self.period, rules)
        holdings = selection.get_saleable_holdings(sources, rules)
        joined = inner_lookup(
            lines, holdings, "portfolio_product_id", "order_line_id", lines
        )
        valid = selection.with_class_and_product(
            joined.repartition(num_partitions, *self.order_keys), sources, rules
        )
        valid = valid.select(*self.run_keys, *VALID_LINE_COLUMNS)
        orders = lines.select(*self.order_keys)
        return with_running_columns(
            valid, *self._both_ranks(), census=orders, tasks=num_partitions
        )

    def unit_candidates(self) -> DataFrame:
        """Build stage 2: all candidate price units for each base line."""
        self.sources.require(*selection.TABLES, *pricing.TABLES)
        lines = self.valid_lines()
        return pricing.unit_candidates(
            lines, self.sources, self.rules, self.source_lines()
        )

    def latest_unit(self) -> DataFrame:
        """Build stage 3: the catalogue id of the effective unit, for each line that has one."""
        self.sources.require(*selection.TABLES, *pricing.TABLES)
        return self._priced_once(self.valid_lines()).filter(
            col("cat_prod_id").isNotNull()
        )

    def enriched_lines(self) -> DataFrame:
        """Build stage 4: base lines with subscription, retailer, telephony and the priced product."""
        return self._enriched(self._stored_lines())

    def billed_lines(self) -> DataFrame:
        """Build stage 5: enriched lines with their billing account."""
        billed = self._billed(self._stored_lines(), dimensions.PORTFOLIOS)
        return billed.select(*self.run_keys, *MART_LINE_COLUMNS)

    def repaired_lines(self) -> DataFrame:
        """Build stage 6: billed lines resolved to one account number per order where possible."""
        plan = self.narrowed()
        columns = [*self.run_keys, *MART_LINE_COLUMNS]
        lines = plan._stored_lines()
        if plan.has_hot_orders(lines):
            repaired = plan.repaired(
                plan._billed(lines, dimensions.PORTFOLIOS).select(columns)
            )
            if plan.lot is None:
                return repaired
            return plan._with_lot(repaired).hint("rebalance", _LOT).select(columns)
        billed = plan._billed(lines, dimensions.HOUSEHOLDS)
        keys = plan._lot_and_order_keys
        repaired = repair_conflicts_in_place(
            billed, keys, "account_number", "household_number"
        )
        return repaired.select(columns)

    def has_hot_orders(self, lines: DataFrame) -> bool:
        """Check whether any order is too large for one task. ``lines`` must be cheap to scan."""
        return hot_groups(lines.select(*self.order_keys)) is not None

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Return a dimension, reusing the copy materialized by ``prepared`` if it is still valid."""
        stored_dim = self._stored(dimension)
        return (
            stored_dim.rows if stored_dim else dimension.build(self.sources, self.rules)
        )

    def _stored(self, dimension: Dimension) -> StoredDimension | None:
        for stored_dim in self.stored_dimensions:
            if stored_dim.serves(dimension, self.sources, self.rules):
                return stored_dim
        return None

    def _stored_lines(self) -> DataFrame:
        """Materialize candidate sales lines without a shuffle, so each lookup can read its join keys."""
        sources = self.sources.require(
            *selection.TABLES, *pricing.TABLES, *enrichment.TABLES
        )
        lines = selection.counted_lines(sources, self.period, self.rules).withColumns(
            {
                "backdated_to": nullif("olp_created_dt", "created"),
                "is_exempt": enrichment.is_exempt_action("action_code", self.rules),
            }
        )
        return materialize(
            lines.select(*self.run_keys, *_COUNTED_LINE_COLUMNS), "counted_lines"
        )

    def _priced_once(self, valid_lines: DataFrame) -> DataFrame:
        """Return deduplicated sales lines with their ``cat_prod_id``."""
        key_columns = ["order_line_id", "portfolio_product_id"]
        priced = self.priced(valid_lines.select(*key_columns, "olp_created_dt"))
        # Duplicates of a line share the same holding, so deduplicating needs no extra shuffle.
        return priced.select(*key_columns, "cat_prod_id").distinct()

    def _holding_lookup(
        self, stored_lines: DataFrame, portfolio_dim: Dimension | None
    ) -> Lookup:
        """Build a per-order lookup of holding attributes without shuffling the other line columns."""
        sources = self.sources.replacing(order_line=stored_lines)
        rules = self.rules
        lookup_keys = stored_lines.select(*self.order_keys, *_HOLDING_KEYS)
        units = self.dimension(dimensions.UNITS)
        stored_units = self._stored(dimensions.UNITS)
        priced = pricing.with_effective_unit(
            lookup_keys,
            _sale_time(),
            sources,
            rules,
            units=units,
            buckets=stored_units.buckets if stored_units else None,
            keep=["cat_prod_id"],
        )
        priced = priced.select(*lookup_keys.columns, "cat_prod_id").distinct()
        holdings = self.dimension(dimensions.HOLDINGS)
        joined = inner_lookup(
            priced, holdings, "portfolio_product_id", "created", stored_lines
        )
        joined = enrichment.flag_subscription_matches(
            joined, "created", col("is_exempt"), rules
        )
        if portfolio_dim:
            skew_source = sources["portfolio_product"]
            joined = left_lookup(
                joined,
                self.dimension(portfolio_dim),
                "portfolio_id",
                "created",
                skew_source,
            )
        return Lookup(joined, _HOLDING_KEYS)

    def _enriched(
        self,
        stored_lines: DataFrame,
        portfolio_dim: Dimension | None = None,
        **extra_lookups: Lookup,
    ) -> DataFrame:
        """Enrich and rank lines in one shuffle by order, ranking before lookup matches fan them out."""
        lookups = (
            enrichment.build_detail_lookups(stored_lines, self.sources, self.order_keys)
            | extra_lookups
        )
        lookups["holdings"] = self._holding_lookup(stored_lines, portfolio_dim)
        orders = stored_lines.select(*self.order_keys)
        num_partitions = estimate_num_partitions(stored_lines, ROWS_PER_LINE)
        lookups = {
            name: Lookup(self._with_lot(df), join_keys)
            for name, (df, join_keys) in lookups.items()
        }
        keys = self._lot_and_order_keys
        partition_keys = self._lot_keys
        matched = with_matches(
            self._with_lot(stored_lines),
            keys,
            lookups,
            num_partitions,
            deal_by=partition_keys,
        )
        exploded = matched.select(
            "*", inline("holdings"), _sale_time().alias("olp_created_dt")
        )
        if self.has_hot_orders(stored_lines):
            # Skewed orders are ranked separately, so materialize to avoid running every lookup twice.
            exploded = materialize(exploded.drop("holdings"), "held_lines")
        valid = selection.with_class_and_product(exploded, self.sources, self.rules)
        base = with_running_columns(
            valid,
            *self._both_ranks(keys),
            census=orders,
            tasks=num_partitions,
            deal_by=partition_keys,
        )
        return enrichment.enrich_from_matches(base, self.sources, self.rules)

    def _billed(self, stored_lines: DataFrame, portfolio_dim: Dimension) -> DataFrame:
        keys = self.order_keys
        ancestors = self.dimension(dimensions.ANCESTORS)
        service_lookup = billing.build_service_lookup(
            stored_lines, self.sources, self.rules, keys, ancestors
        )
        enriched = self._enriched(
            stored_lines, portfolio_dim, service_accounts=service_lookup
        )
        return billing.with_account_from_matches(enriched)

    @property
    def _lot_keys(self) -> tuple[str, ...]:
        return () if self.lot is None else (_LOT,)

    @property
    def _lot_and_order_keys(self) -> tuple[str, ...]:
        """The order and partition keys, with ``order_id`` first as a selective leading key sorts fastest."""
        return ("order_id", *self.run_keys, *self._lot_keys)

    def _with_lot(self, df: DataFrame) -> DataFrame:
        return df if self.lot is None else df.withColumn(_LOT, self.lot)

    def _both_ranks(
        self, keys: tuple[str, ...] = ()
    ) -> tuple[WindowDefinition, WindowDefinition]:
        keys = keys or self.order_keys
        return selection.order_by_priority(keys), selection.order_by_entry_time(
            keys, "rownum"
        )
