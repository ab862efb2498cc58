"""Deterministic stratified sampling of whole orders for manual audit."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftrightunsigned, when, xxhash64

from ordermart.functions.predicates import is_backdated
from ordermart.operators.joins import left_lookup
from ordermart.plans.selection import deduplicate_lines
from ordermart.sources.catalog import Sources


def _uniform_hash(key_col: str, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key_col), 11) / float(2**53)


def order_audit_sample(
    spark: SparkSession,
    location: str,
    backdated_rate: float = 0.25,
    plain_rate: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Return all live lines of sampled orders, oversampling orders with a backdated line.

    ``sample_weight`` is the inverse sampling rate, for extrapolating to all orders. Sampling uses
    a hash of ``order_id``, so most lines are filtered out during the scan, before any shuffle.
    """
    order_hash = _uniform_hash("order_id", seed)
    candidates_df = (
        Sources(spark, location)
        .live("order_line")
        .filter(
            col("order_id").isNotNull() & (order_hash < max(backdated_rate, plain_rate))
        )
    )
    backdated_df = (
        candidates_df.filter(is_backdated())
        .selectExpr("order_id", "true AS backdated")
        .distinct()
    )
    rate = when(col("backdated"), backdated_rate).otherwise(plain_rate)
    sampled_df = left_lookup(candidates_df, backdated_df, "order_id").filter(
        order_hash < rate
    )
    return deduplicate_lines(
        sampled_df,
        "order_id",
        when(col("backdated"), "backdated").otherwise("plain").alias("stratum"),
        (1 / rate).alias("sample_weight"),
    )
