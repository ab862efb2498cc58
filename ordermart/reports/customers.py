"""Customer reports: order history, campaign attribution and cancellation cohorts.

A single trade customer can account for a large share of all lines, so windows partitioned by
portfolio use ``with_running_columns`` to handle the skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from ordermart.functions.columns import flag, null_as_false, coalesce_unknown
from ordermart.functions.predicates import cancelled_after_creation, is_cancelled
from ordermart.functions.times import start_of_week, days_interval
from ordermart.operators.running import (
    LastNonNull,
    WindowDefinition,
    Lag,
    RunningSum,
    with_running_columns,
)
from ordermart.plans.selection import deduplicate_lines, held_lines, with_portfolio
from ordermart.sources.catalog import Sources
from ordermart.storage.scratch import materialize

# Event types on a portfolio's timeline, in tie-break order for equal timestamps.
_LOOKBACK_START, _LOOKBACK_END, _ORDER = range(3)


def portfolio_order_history(
    spark: SparkSession, location: str, lookback_days: int = 30
) -> DataFrame:
    """Number each customer's orders and count those in the ``lookback_days`` before each one.

    A sliding window frame cannot be split across tasks. Instead, each order emits an event at both
    ends of its lookback window, and the count is the difference between their running order counts.
    """
    sources = Sources(spark, location).require("order_line", "portfolio_product")
    orders = materialize(
        held_lines(sources)
        .dropna(subset=["portfolio_id", "order_id", "created"])
        .groupBy("portfolio_id", "order_id")
        .agg(
            F.min("created").alias("ordered_at"),
            count_distinct("order_line_id").alias("line_count"),
        ),
        "orders",
    )
    event_type = col("mark")
    ordered_at = col("ordered_at")
    events = orders.withColumn(
        "mark", explode(lit([_LOOKBACK_START, _LOOKBACK_END, _ORDER]))
    )
    event_time = when(
        event_type == _LOOKBACK_START, ordered_at - days_interval(lookback_days)
    ).otherwise(ordered_at)
    running_count = RunningSum(flag(event_type == _ORDER))
    timeline = with_running_columns(
        events.withColumn("at", event_time),
        WindowDefinition(
            ["portfolio_id"], ["at", "mark", "order_id"], {"so_far": running_count}
        ),
        WindowDefinition(
            ["portfolio_id", "mark"], ["at", "order_id"], {"previous": Lag("order_id")}
        ),
        census=orders.select("portfolio_id"),
    )

    def get_order_count_at(target_event: int) -> Column:
        return F.max(when(event_type == target_event, col("so_far")))

    return timeline.groupBy(orders.columns).agg(
        get_order_count_at(_ORDER).alias("order_no"),
        F.max("previous").alias("previous_order_id"),
        (get_order_count_at(_LOOKBACK_END) - get_order_count_at(_LOOKBACK_START)).alias(
            "recent_orders"
        ),
    )


def interest_source_attribution(
    spark: SparkSession, location: str, lookback_days: int = 30
) -> DataFrame:
    """Attribute each non-deleted line to a campaign.

    Lines without their own campaign fall back to the portfolio's latest within ``lookback_days``.
    """
    sources = Sources(spark, location).require("order_line", "portfolio_product")
    lacks_source = ~null_as_false(col("interest_source") != "")
    lines = deduplicate_lines(
        sources.live("order_line"),
        "portfolio_product_id",
        "created",
        "interest_source",
        lacks_source.alias("lacks_source"),
    )
    lines = materialize(
        with_portfolio(lines, sources).drop("portfolio_product_id"), "lines"
    )

    has_source = ~col("lacks_source")
    current_line = struct("order_line_id", "interest_source", "created")
    can_forward_fill = has_source & col("portfolio_id").isNotNull()
    timeline = with_running_columns(
        lines,
        WindowDefinition(
            keys=["portfolio_id"],
            order=["created", "lacks_source", "order_line_id"],
            columns={"latest": LastNonNull(when(can_forward_fill, current_line))},
        ),
    )
    is_recent = col("latest.created") >= col("created") - days_interval(lookback_days)
    attributed_line = when(has_source, current_line).when(is_recent, col("latest"))
    return timeline.select(
        "order_line_id",
        attributed_line["order_line_id"].alias("credited_line_id"),
        attributed_line["interest_source"].alias("credited_source"),
        when(has_source, "own")
        .when(is_recent, "carried")
        .otherwise("none")
        .alias("basis"),
    )


def cancellation_cohorts(
    spark: SparkSession, location: str, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count cancellations at creation and within each horizon (days) by week and delivery speed."""
    dated_lines = (
        Sources(spark, location).live("order_line").filter(col("created").isNotNull())
    )
    created = col("created")
    status_changed = col("status_changed")
    outcomes = {
        "cancelled_lines": is_cancelled(),
        "undated": is_cancelled() & status_changed.isNull(),
        "at_creation": is_cancelled() & (status_changed <= created),
    }
    for days in horizons:
        within_horizon = status_changed <= created + days_interval(days)
        outcomes[f"within_{days}d"] = cancelled_after_creation() & within_horizon
    return (
        deduplicate_lines(
            dated_lines, "created", "salespeed", "status_code", "status_changed"
        )
        .groupBy(
            start_of_week("created").alias("week_start"),
            coalesce_unknown("salespeed").alias("salespeed"),
        )
        .agg(
            count("*").alias("line_count"),
            *(count_if(outcome).alias(name) for name, outcome in outcomes.items()),
        )
        .withColumn("cancel_rate", col("cancelled_lines") / col("line_count"))
    )
