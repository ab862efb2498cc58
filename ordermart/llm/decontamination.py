"""Detect and remove benchmark contamination in a training corpus using built-in Spark functions.

The benchmark's word n-grams are broadcast as a lookup table keyed by hash. Each sliding window of
each document is joined to it during the scan, and matches are verified word for word to rule out
hash collisions. Only the matches and one row per document are shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters, compared after ASCII lowercasing.
A non-empty benchmark item with fewer than ``width`` words yields a single shorter n-gram.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_sort,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ordermart.llm.cluster import materialize
from ordermart.llm.columns import (
    ascii_lower,
    coalesce_empty,
    variant,
    remove_at_indices,
)

# All non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_ELEMENT_BYTES = 16


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for matching documents against a benchmark.

    A document is contaminated when benchmark n-grams of ``width`` words cover at least one of its
    words and at least ``min_share`` of them. An n-gram table larger than ``max_broadcast_bytes`` is
    partitioned by hash, and the corpus is scanned once per partition.
    """

    width: int = 13
    min_share: Fraction = Fraction(1, 20)
    max_broadcast_bytes: int = 128 << 20


def _words() -> Column:
    return regexp_extract_all(ascii_lower(coalesce_empty()), lit(_WORD_PATTERN), 0)


def benchmark_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each distinct n-gram as ``gram``, with its ``hash`` and the ``items`` containing it."""
    length = least(size("words"), lit(width))
    starts = sequence(lit(1), size("words") - length + 1)
    return (
        benchmark.select(col("item_id").cast("string"), _words().alias("words"))
        .filter(size("words") > 0)
        .select("item_id", "words", explode(starts).alias("start"))
        .groupBy(F.slice("words", "start", length).alias("gram"))
        .agg(array_sort(collect_set("item_id")).alias("items"))
        .withColumn("hash", xxhash64("gram"))
    )


def _scan(docs: DataFrame, ngrams: DataFrame, lengths: list[int]) -> DataFrame:
    """Return a row per verified ``hit``, keeping at least one row for every document."""
    n_words = size("words")
    start = col("start")
    length = col("length")
    window = F.slice("words", start + 1, length)
    starts = sequence(lit(0), greatest(n_words - length, lit(0)))
    is_hash_match = col("gram").isNotNull()
    return (
        docs.select("doc_id", variant().alias("variant"), _words().alias("words"))
        .withColumn("length", explode(lit(lengths)))
        .withColumn("start", explode(starts))
        .join(broadcast(ngrams), xxhash64(window) == col("hash"), "left")
        .filter(is_hash_match | ((start == 0) & (length == lengths[0])))
        .select(
            "doc_id",
            "variant",
            n_words.cast("bigint").alias("n_words"),
            when(
                col("gram") == window,
                struct("start", (start + size("gram") - 1).alias("last"), "items"),
            ).alias("hit"),
        )
    )


def _positions_to_spans(positions: Column) -> Column:
    """Merge consecutive positions in a sorted array into half-open ``start``/``stop`` spans."""
    run_starts = F.filter(
        positions, lambda pos, i: ~get(positions, i - 1).eqNullSafe(pos - 1)
    )
    run_ends = F.filter(
        positions, lambda pos, i: ~get(positions, i + 1).eqNullSafe(pos + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("start"), (last + 1).alias("stop")),
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: DecontaminationConfig
) -> DataFrame:
    ngrams = materialize(benchmark_ngrams(benchmark, config.width), "ngrams")
    strings = concat("gram", "items")
    estimated_bytes, lengths = ngrams.agg(
        F.sum(
            octet_length(array_join(strings, "")) + _ELEMENT_BYTES * (size(strings) + 4)
        ),
        array_sort(collect_set(size("gram"))),
    ).first()
    n_partitions = -(-(estimated_bytes or 1) // config.max_broadcast_bytes)
    if n_partitions == 1:
        hits = _scan(docs, ngrams, lengths or [config.width])
    else:
        partitions = (
            ngrams.filter(pmod("hash", lit(n_partitions)) == i)
            for i in range(n_partitions)
        )
        scans = (
            materialize(_scan(docs, partition, lengths), "hits")
            for partition in partitions
        )
        hits = reduce(DataFrame.unionByName, scans)

    hit_positions = flatten(
        transform("hits", lambda hit: sequence(hit["start"], hit["last"]))
    )
    n_hit = size("places").cast("bigint")
    min_share = config.min_share
    meets_threshold = (
        n_hit * min_share.denominator >= col("n_words") * min_share.numerator
    )
    return (
        hits.groupBy("doc_id", "variant", "n_words")
        .agg(collect_set("hit").alias("hits"))
        .withColumn("places", sort_array(array_distinct(hit_positions)))
        .withColumn("items", sort_array(array_distinct(flatten(col("hits.items")))))
        .withColumns({"n_hit": n_hit, "contaminated": (n_hit > 0) & meets_threshold})
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Compute each document's overlap with the ``benchmark`` (``item_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``n_hit`` (number of matched words), ``spans`` (zero-based word
    ranges with an exclusive ``stop``), ``items`` (matched ids as sorted strings) and
    ``contaminated``. Null text has no words. There is one row per distinct (id, text) pair,
    including null ids, and none for an empty corpus. Duplicate items count once. Items with a null
    id produce hits but are omitted from ``items``. An empty benchmark flags no documents.
    """
    spans = _positions_to_spans(col("places")).alias("spans")
    contamination = _compute_contamination(docs, benchmark, config)
    return contamination.select(
        "doc_id", "n_words", "n_hit", spans, "items", "contaminated"
    )


def _join_contamination(
    docs: DataFrame, contamination: DataFrame, how: str
) -> DataFrame:
    # The contamination table is small. Materializing it gives Spark its size, so it is broadcast
    # if it is under the auto-broadcast threshold. Struct keys make the join null-safe.
    join_key = struct("doc_id", "variant").alias("key")
    lookup = materialize(
        contamination.withColumn("key", join_key).drop("doc_id", "variant"), "findings"
    )
    doc_key = struct("doc_id", variant().alias("variant")).alias("key")
    return docs.select(struct("*").alias("doc"), doc_key).join(lookup, "key", how)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, preserving columns, duplicates and nulls."""
    contaminated = (
        _compute_contamination(docs, benchmark, config)
        .filter("contaminated")
        .select("doc_id", "variant")
    )
    return _join_contamination(docs, contaminated, "left_anti").select("doc.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Remove each matched word and its trailing separators from ``text``, keeping all rows.

    Other characters, other columns and texts with no match (including null) are unchanged.
    """
    matches = _compute_contamination(docs, benchmark, config).filter("n_hit > 0")
    text = col("doc.text")
    positions = col("places")
    prefix = regexp_extract(text, f"^[{_SEPARATORS}]*", 0)
    tokens = regexp_extract_all(text, lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    # Bind the tokens to a lambda argument so the text is tokenized once rather than once per word.
    clean_tokens = transform(
        array(tokens), lambda arr: remove_at_indices(arr, positions)
    )[0]
    clean_text = when(positions.isNull(), text).otherwise(
        concat(prefix, array_join(clean_tokens, ""))
    )
    joined = _join_contamination(
        docs, matches.select("doc_id", "variant", "places"), "left"
    )
    return joined.select(col("doc").withField("text", clean_text).alias("doc")).select(
        "doc.*"
    )
