"""Data skew detection and handling for groups that are too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_THRESHOLD_CONF = "spark.ordermart.hotGroupRows"
DEFAULT_HOT_KEY_THRESHOLD = 250_000

ROWS_PER_TASK_CONF = "spark.ordermart.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Expected sample size for a group at the threshold, giving a size estimate accurate to about 7%.
_SAMPLE_ROWS_AT_THRESHOLD = 200

_SLICE = "_hot_slice"
_MAX_SLICES = 4096


def hot_groups(keys: DataFrame) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if there are no hot keys.

    ``keys`` holds the grouping columns, with one row per input row. A key is hot when its row
    count exceeds both ``spark.ordermart.hotGroupRows`` and the average shuffle partition size, so
    there are no more hot keys than partitions. Only their hashes are collected to the driver.

    Counts are estimated from a sample. The estimate only selects between two equivalent plans, so
    a missed key or a hash collision can affect performance but never the result.
    """
    conf = keys.sparkSession.conf
    threshold = int(conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_THRESHOLD)))
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)

    key_hash = xxhash64(*keys.columns)
    top_counts = dict(
        keys.sample(fraction, seed=0)
        .select(key_hash.alias("group"))
        .rollup("group")
        .count()
        .filter(col("count") > threshold * fraction)
        .orderBy(desc("count"))
        .take(num_partitions + 1)
    )
    sample_size = top_counts.pop(None, 0)
    hot_hashes = [
        h for h, count in top_counts.items() if count * num_partitions > sample_size
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def estimate_num_partitions(census: DataFrame, weight: int = 1) -> int:
    """Return the partition count for ``spark.ordermart.rowsPerTask``, at least one per core.

    Adaptive query execution sizes tasks by compressed bytes, which can put many millions of narrow
    rows in one sort or hash table. Each row of ``census`` represents ``weight`` input rows.
    """
    spark = census.sparkSession
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(census.count() * weight / rows_per_task),
    )


def aggregate_high_cardinality(
    df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by a high-cardinality key, sizing partitions by row count.

    Only hot keys are partially aggregated before the shuffle. ``df`` must be cheap to scan.
    """
    num_partitions = estimate_num_partitions(df)
    is_hot = hot_groups(df.select(key))
    if is_hot is None:
        return df.repartition(num_partitions, key).groupBy(key).agg(*agg_exprs)
    unskewed_df = (
        df.filter(~is_hot).repartition(num_partitions, key).groupBy(key).agg(*agg_exprs)
    )
    return unskewed_df.union(df.filter(is_hot).groupBy(key).agg(*agg_exprs))


def repartition_unless_skewed(
    df: DataFrame, census: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Repartition by the columns of ``census`` so that later aggregations share one shuffle.

    If any key is hot, ``df`` is returned unchanged so that each aggregation can pre-aggregate
    before its own shuffle. ``tasks`` sets the partition count, which is otherwise left to Spark.
    """
    if hot_groups(census) is not None:
        return df
    return (
        df.repartition(tasks, *census.columns)
        if tasks
        else df.repartition(*census.columns)
    )


def salt_hot_keys(
    df: DataFrame, lookup: DataFrame, census: DataFrame, salt_by: Sequence[str]
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join to spread hot keys across tasks, regardless of session config.

    Returns both sides and the extra join keys: the salt column if ``census`` has hot keys, or none
    otherwise. Rows with hot keys are salted by the hash of ``salt_by``, and the matching lookup
    rows are replicated for each salt value.
    """
    is_hot = hot_groups(census)
    if is_hot is None:
        return df, lookup, []
    num_salts = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), _MAX_SLICES
    )
    row_salt = when(is_hot, pmod(F.hash(*salt_by), lit(num_salts))).otherwise(0)
    lookup_salts = explode(sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0)))
    return (
        df.withColumn(_SLICE, row_salt),
        lookup.withColumn(_SLICE, lookup_salts),
        [_SLICE],
    )
