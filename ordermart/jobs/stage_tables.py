"""Rebuild a single staging table directly from the sources, without writing upstream tables.

Each function overwrites its table in the ``target`` directory, then reads it back and returns it.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.period import DEFAULT_PERIOD, Period
from ordermart.plans.layouts import STAGE_COLUMNS
from ordermart.plans.mart import MartPlan
from ordermart.rules import DEFAULT_RULES, Rules
from ordermart.storage.tables import publish


def _store(stage: str, df: DataFrame, target: str | None) -> DataFrame:
    return publish(df.select(*STAGE_COLUMNS[stage]), stage, target)


def base_lines(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the period's sales lines, classified, date-adjusted and ranked within each order."""
    plan = MartPlan.over(spark, location, period, rules)
    return _store("base_lines", plan.base_lines(), target)


def unit_candidates(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Find all priceable units that could be in effect for each sales line."""
    plan = MartPlan.over(spark, location, period, rules)
    return _store("unit_candidates", plan.unit_candidates(), target)


def latest_unit(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Resolve the catalogue ID used to price each sales line."""
    plan = MartPlan.over(spark, location, period, rules)
    return _store("latest_unit", plan.latest_unit(), target)


def enriched_lines(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Enrich sales lines with subscription, retailer, telephony and priced product details."""
    plan = MartPlan.over(spark, location, period, rules)
    return _store("enriched_lines", plan.enriched_lines(), target)


def billed_lines(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the billing account to each enriched line, resolved via its service or portfolio."""
    plan = MartPlan.over(spark, location, period, rules)
    return _store("billed_lines", plan.billed_lines(), target)


def repaired_lines(
    spark: SparkSession,
    location: str,
    period: Period = DEFAULT_PERIOD,
    target: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build billed lines with multi-account orders reassigned to their household's account."""
    plan = MartPlan.over(spark, location, period, rules)
    return _store("repaired_lines", plan.repaired_lines(), target)
