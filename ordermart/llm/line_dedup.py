"""Deduplicate lines across documents to remove boilerplate such as menus, notices and signatures.

The first pass builds two Bloom filters, for line hashes seen once and seen twice. The second pass
shuffles only the lines flagged as candidate duplicates, then compares their text to confirm them
and choose which document keeps each. False positives therefore affect cost, never the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    size,
    sort_array,
    split,
)

from ordermart.llm.cluster import (
    map_batches,
    salted_join,
    materialize,
    stores_only_result,
)
from ordermart.llm.columns import (
    select_id_and_text,
    coalesce_empty,
    variant,
    remove_at_indices,
)
from ordermart.llm.sketches import DuplicateBloomFilter, sketch_corpus
from ordermart.llm.texts import hash_spans, split_batches, text_bytes
from ordermart.operators.joins import balanced_join


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    A line's key is the line after ASCII whitespace trimming and ASCII lowercasing. A key of at
    least ``min_chars`` code points that appears in at least ``min_docs`` documents is kept only in
    the one with the ``first`` or ``last`` id. Each Bloom filter uses one byte per corpus line,
    capped at ``max_filter_bytes``; beyond that, the false positive rate increases.
    """

    min_chars: int = 20
    min_docs: int = 2
    keep: Literal["first", "last"] = "first"
    max_filter_bytes: int = 64 << 20


class _Lines(NamedTuple):
    rows: np.ndarray
    places: np.ndarray
    keys: pa.Array
    hashes: np.ndarray


def _extract_long_lines(texts: pa.Array, min_chars: int) -> _Lines:
    lines = pc.split_pattern(pc.ascii_lower(texts.fill_null("")), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    long_indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_chars)
    rows = lines.value_parent_indices().to_numpy()[long_indices]
    keys = keys.take(long_indices)
    data, offsets = text_bytes(keys)
    hashes = hash_spans(data, offsets[:-1], np.diff(offsets))
    return _Lines(rows, long_indices - lines.offsets.to_numpy()[rows], keys, hashes)


def find_candidate_duplicates(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    """Return ``doc_id``, ``variant``, ``place`` and ``key`` for possibly duplicated long lines."""
    n_lines = docs.agg(F.sum(size(split(coalesce_empty(), "\n")))).first()[0] or 1
    filter_factory = partial(DuplicateBloomFilter, min(n_lines, rule.max_filter_bytes))
    filters = sketch_corpus(
        docs,
        filter_factory,
        lambda texts: _extract_long_lines(texts, rule.min_chars).hashes,
    )
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def extract_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            lines = _extract_long_lines(batch["text"], rule.min_chars)
            is_candidate = broadcast_filters.value.may_repeat(lines.hashes)
            yield (
                batch.select(["doc_id", "variant"])
                .take(lines.rows[is_candidate])
                .append_column(
                    "place", pa.array(lines.places[is_candidate], pa.int32())
                )
                .append_column("key", lines.keys.filter(is_candidate))
            )

    schema = "doc_id bigint, variant bigint, place int, key string"
    return map_batches(
        docs.select("doc_id", variant().alias("variant"), "text"),
        extract_candidates,
        schema,
    )


@stores_only_result
def _dropped_lines(docs: DataFrame, rule: LineDedupConfig) -> DataFrame:
    candidates = materialize(find_candidate_duplicates(docs, rule), "suspects")
    canonical_id = {"first": F.min, "last": F.max}[rule.keep]("doc_id").alias("keeper")
    duplicates = materialize(
        candidates.groupBy("key")
        .agg(
            canonical_id,
            count_distinct("doc_id").alias("docs"),
            count("*").alias("count"),
        )
        .filter(col("docs") >= rule.min_docs),
        "confirmed",
    )
    canonical_lookup = duplicates.select("key", "keeper")
    return (
        salted_join(
            candidates, canonical_lookup, ["key"], ["doc_id", "place"], loads=duplicates
        )
        .filter("doc_id != keeper")
        .groupBy("doc_id", "variant")
        .agg(sort_array(collect_set("place")).alias("dropped"))
    )


def remove_repeated_lines(
    docs: DataFrame, rule: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines that are duplicated across documents.

    Returns one row per input row, with ``doc_id``, ``n_lines``, ``n_dropped``, ``dropped``
    (zero-based line indices) and the remaining ``text``.

    Text is split on line feeds, and null or empty text counts as one empty line. The document that
    keeps a key keeps all its lines with that key. Rows with the same id count as one document.
    Rows with a null id are excluded from the counts and have no lines removed.
    """
    docs = select_id_and_text(docs).withColumn("variant", variant())
    lines_to_drop = _dropped_lines(docs.filter("doc_id IS NOT NULL"), rule)
    dropped = coalesce("dropped", array().cast("array<int>"))
    return (
        balanced_join(docs, lines_to_drop, ["doc_id", "variant"], "left")
        .withColumn("lines", split(coalesce_empty(), "\n"))
        .select(
            "doc_id",
            size("lines").cast("bigint").alias("n_lines"),
            size(dropped).cast("bigint").alias("n_dropped"),
            dropped.alias("dropped"),
            array_join(remove_at_indices(col("lines"), dropped), "\n").alias("text"),
        )
    )
