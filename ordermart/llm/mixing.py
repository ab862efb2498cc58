"""Mix sources to target weights by upsampling and downsampling their documents.

``plan_mix`` derives each source's sampling rate from its token count. ``apply_mix`` emits each
document floor(rate) times, plus once more if a hash of its id is below the rate's fractional part.
Each source therefore meets its target in expectation, and reruns and retries are deterministic.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ordermart.llm.cluster import salted_join, materialize
from ordermart.llm.columns import word_count
from ordermart.operators.running import (
    WindowDefinition,
    RowNumber,
    with_running_columns,
)

MAX_BROADCAST_BYTES = 32 << 20
_ROW_BYTES = 64
_RANDOM_BITS = 53


def source_sizes(docs: DataFrame, token_count: Column | None = None) -> DataFrame:
    """Return ``n_docs`` and ``source_size`` (the sum of ``token_count``) for each ``source``.

    ``token_count`` defaults to the word count of ``text``. Null sources form their own group, null
    token counts are treated as 0, and duplicate rows are all counted.
    """
    size = F.sum(coalesce(word_count() if token_count is None else token_count, lit(0)))
    totals = docs.groupBy("source").agg(
        count("*").alias("n_docs"), size.alias("source_size")
    )
    return materialize(totals, "sources")


def assign_weights_by_name(
    sources: DataFrame, weights: Mapping[str | None, float], default: float = 0.0
) -> DataFrame:
    """Add a ``weight`` column by looking up each source, falling back to ``default``."""
    weight = lit(float(default))
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return sources.withColumn("weight", weight)


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add a ``weight`` column, assigned round-robin to sources in code point order, nulls last."""
    with_sort_keys = sources.withColumns({"_all": lit(0), "_unnamed": isnull("source")})
    ranked = with_running_columns(
        with_sort_keys,
        WindowDefinition(["_all"], ["_unnamed", "source"], {"_n": RowNumber()}),
    )
    weight_index = ((col("_n") - 1) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return materialize(
        ranked.select(*sources.columns, weight.alias("weight")), "weights"
    )


def plan_mix(
    sources: DataFrame, scale: float = 1.0, max_rate: float = 4.0
) -> DataFrame:
    """Add a ``target`` size and sampling ``rate`` to each weighted source.

    A token budget of ``scale`` times the total size is allocated by weight. Each target is capped
    at ``max_rate`` times its source's size, and the excess is redistributed until no target exceeds
    its cap. If every source is capped, the mix falls short of the budget. A source with no tokens
    or no weight gets rate 0.
    """
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    cap = size * float(max_rate)

    # Each iteration fixes the sources that reach their cap at the current tokens per unit weight.
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_tokens, n_capped, capped_tokens, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        tokens_per_weight = (scale * total_tokens - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped

    target = least(cap, weight * tokens_per_weight)
    rate = when(
        size > 0, least(lit(float(max_rate)), weight * tokens_per_weight / size)
    ).otherwise(0.0)
    return sources.withColumns({"target": target, "rate": rate})


def with_copy_counts(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row as the struct ``doc``, with ``source_size``, ``target`` and ``copies``.

    A plan of up to ``max_broadcast_bytes`` is broadcast to avoid shuffling the text. A larger one,
    such as a plan by host name, uses a join that salts the hot sources. Rows with the same
    ``doc_id``, including null, get the same random value. Sources not in the plan get 0 copies.
    """
    # Wrap the join key in an array for null-safe equality, so the null source matches its rate.
    join_key = array("source").alias("key")
    keyed_docs = docs.select(struct("*").alias("doc"), join_key, "doc_id")
    rates = plan.select(join_key, "source_size", "target", "rate")
    name_bytes = coalesce(octet_length(col("source").cast("string")), lit(0))
    if (
        plan.agg(F.sum(name_bytes + _ROW_BYTES)).first()[0] or 0
    ) <= max_broadcast_bytes:
        joined = keyed_docs.join(broadcast(rates), "key", "left")
    else:
        key_counts = plan.select(join_key, col("n_docs").alias("count"))
        joined = salted_join(keyed_docs, rates, ["key"], ["doc_id"], "left", key_counts)

    random_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _RANDOM_BITS)
    rate = coalesce("rate", lit(0.0))
    has_extra_copy = random_bits / float(1 << _RANDOM_BITS) < rate - floor(rate)
    copies = floor(rate) + has_extra_copy.cast("bigint")
    return joined.select("doc", "source_size", "target", copies.alias("copies"))


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    seed: int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Repeat each row, unchanged, by its ``with_copy_counts`` count. Empty input yields no rows."""
    sampled = with_copy_counts(docs, plan, seed, max_broadcast_bytes).filter(
        "copies > 0"
    )
    return sampled.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")
