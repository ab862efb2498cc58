"""Equi-joins that handle skew from hot or null keys on the left side.

Only the bounded-size bitmap in ``split_by_key_bitmap`` has a broadcast hint. Spark broadcasts any
other side whose measured size is under its threshold and shuffles otherwise. Lookups salt their hot
keys when given a ``census`` table to sample; the other joins are structured so that adaptive query
execution (AQE) can split skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    pmod,
    shiftright,
    xxhash64,
)

from ordermart.operators.skew import salt_hot_keys

_NULL_KEY_SALT = "_scatter"
_RECENT_IDS = 1 << 16

# Max 64-bit words in the ``split_by_key_bitmap`` bitmap. A million keys give 3% false positives.
SIEVE_WORDS = 1 << 19


def _salt(on: Sequence[str], scatter_by: str | None) -> Column:
    keys = [f"`{key}`" for key in on]
    salt = f"hash({', '.join(keys)})"
    if scatter_by:
        has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
        salt = f"IF({has_null_key}, hash(`{scatter_by}`), {salt})"
    return expr(salt)


def _with_common_key_types(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Cast join keys to a common type so equal values (e.g. int and bigint) get the same salt."""
    if all(left.schema[key].dataType == right.schema[key].dataType for key in on):
        return left, right
    common_schema = left.select(*on).union(right.select(*on)).schema
    casts = {key.name: col(key.name).cast(key.dataType) for key in common_schema}
    return left.withColumns(casts), right.withColumns(casts)


def _will_be_broadcast(lookup: DataFrame) -> bool:
    threshold = lookup.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        lookup._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _salt_unless_broadcast(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    scatter_by: str | None,
    census: DataFrame | None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Apply ``salt_hot_keys``, skipping sampling and salting if ``rows`` will not be shuffled."""
    if census is None or census.isStreaming or _will_be_broadcast(lookup):
        return rows, lookup, []
    rows, lookup = _with_common_key_types(rows, lookup, [key])
    keys_df = census.select(col(key).cast(rows.schema[key].dataType)).dropna()
    return salt_hot_keys(
        rows, lookup, keys_df, [scatter_by] if scatter_by else rows.columns
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    scatter_by: str | None = None,
) -> DataFrame:
    """Return the equivalent of ``left.join(right, on, how)``, joining on the keys plus a salt.

    Left rows with a null key never match and are salted by ``scatter_by`` to spread them across
    partitions. For other rows the salt is the hash of the key, which sorts much faster than string
    ids with a common prefix. The extra key also forces a separate shuffle for each side. Spark
    needs this to split a skewed join: it skips the optimization if the join shares its shuffle
    with an upstream or downstream aggregate. The salt is part of the join condition rather than a
    column, so it does not increase the shuffle size.
    """
    left, right = _with_common_key_types(left, right, on)
    if scatter_by not in on and scatter_by in right.columns:
        left = left.withColumn(_NULL_KEY_SALT, col(scatter_by))
        scatter_by = _NULL_KEY_SALT
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [col(key) == col(right_key) for key, right_key in right_keys.items()]
    salt_condition = _salt(on, scatter_by) == _salt(list(right_keys.values()), None)
    joined = left.join(
        right.withColumnsRenamed(right_keys), [salt_condition, *conditions], how
    )
    key_cols = [col(key) for key in on]
    if how.startswith(("right", "full", "outer")):
        key_cols = [
            coalesce(key, right_key).alias(key) for key, right_key in right_keys.items()
        ]
    non_key_cols = expr(f"* EXCEPT ({', '.join(f'`{key}`' for key in on)})")
    return joined.select(*key_cols, non_key_cols).drop(
        _NULL_KEY_SALT, *right_keys.values()
    )


def inner_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    scatter_by: str,
    census: DataFrame | None,
) -> DataFrame:
    """Inner join ``rows`` to ``lookup`` on ``key``, salting hot keys by ``scatter_by``.

    Hot keys are detected by sampling ``census``: a table that is cheap to read, such as a source or
    a materialized step, and has roughly the same ``key`` frequencies as ``rows``.
    """
    rows, lookup, salt_cols = _salt_unless_broadcast(
        rows, lookup, key, scatter_by, census
    )
    return rows.join(lookup, [key, *salt_cols]).drop(*salt_cols)


def left_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    scatter_by: str | None = None,
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join ``rows`` to ``lookup``, returning one row per match, or nulls if unmatched.

    Filter ``lookup`` before the join, so that rows whose match is filtered out are preserved. See
    ``inner_lookup`` for ``census``.
    """
    rows, lookup, salt_cols = _salt_unless_broadcast(
        rows, lookup, key, scatter_by, census
    )
    return balanced_join(rows, lookup, [key, *salt_cols], "left", scatter_by).drop(
        *salt_cols
    )


def semi_join(rows: DataFrame, keys_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``keys_df``, without adding or removing duplicates."""
    return balanced_join(rows, keys_df.select(*on).distinct(), on, "left_semi")


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other."""
    right_keys = {key: f"_right_{key}" for key in on}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def split_by_key_bitmap(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for the keys in ``keys_df``.

    Rows are tested against a null-safe bitmap of key hashes (a Bloom filter) and are not shuffled.
    False positives increase with the key count, so apply an exact join to the first result.
    """
    typed_keys, keys_df = _with_common_key_types(rows.select(*on), keys_df, on)
    key_hash = xxhash64(
        *(col(key.name).cast(key.dataType) for key in typed_keys.schema)
    )
    word_index = pmod(shiftright(key_hash, 6), lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return joined.filter(might_match).drop("_word", "_bits"), joined.filter(
        ~might_match
    ).drop("_word", "_bits")


def prefiltered_semi_join(
    rows: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Perform a null-safe semi join, dropping most non-matching rows before the shuffle."""
    candidates, _ = split_by_key_bitmap(rows, keys_df, on)
    return null_safe_join(candidates, keys_df.select(*on), on, "left_semi")


def prefilter_by_id_ranges(
    rows: DataFrame, batch_df: DataFrame, column: str
) -> DataFrame:
    """Keep rows whose integer id is null or in one of a few ranges that cover ``batch_df``.

    Use this before joining a large stored table to a small batch. The bounds are pushed down to the
    Parquet scan, which skips older row groups using their statistics. Ids are bucketed by log
    distance from the maximum id, so a late-arriving id adds its own narrow range.
    """
    max_id = float(batch_df.agg(F.max(column)).first()[0] or 0)
    age_bucket = floor(log2(max_id - col(column) + _RECENT_IDS))
    ranges = (
        batch_df.dropna(subset=column)
        .groupBy(age_bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    predicates = (col(column).between(lower, upper) for _, lower, upper in ranges)
    return rows.filter(reduce(or_, predicates, col(column).isNull()))
