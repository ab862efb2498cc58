"""Substring deduplication using fixed-size blocks as anchors.

1. Split each text into non-overlapping blocks of half a window and index them. Regardless of
   alignment, the first occurrence of a duplicated window contains one complete block.
2. Probe the index with every n-gram of the block length. A match marks both positions as anchors.
3. Extend each anchor left and right to every full window whose first block it could be. Windows
   with identical words are duplicates of the earliest one, and overlapping duplicates are merged
   into maximal spans.

Comparing matching anchors pairwise would be quadratic in the number of copies of a passage.
Windows are instead grouped by a 128-bit fingerprint of their words, an aggregation that stays
linear even when a third of the corpus shares one passage.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    pmod,
    struct,
)

from ordermart.llm.cluster import (
    map_batches,
    salted_join,
    materialize,
    stores_only_result,
)
from ordermart.llm.columns import select_id_and_text
from ordermart.llm.texts import (
    Words,
    sizes_to_offsets,
    to_list_array,
    rolling_hash,
    mix64,
    split_batches,
)
from ordermart.operators.joins import balanced_join


def _block_words(window: int) -> int:
    return (window + 1) // 2


def _coverage_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _ngram_hashes(
    docs: DataFrame, width: int, step: int, pass_index: int = 0, passes: int = 1
) -> DataFrame:
    """Hash the ``width``-word n-gram at every ``step``-th position, keeping one pass's hashes."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = Words(batch["text"])
            hashes = rolling_hash(words.hashes(), width).view(np.int64)
            positions = words.places()
            mask = (
                words.starts_window(width)
                & (positions % step == 0)
                & (hashes % passes == pass_index)
            )
            indices = np.flatnonzero(mask)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)[indices]
            yield pa.record_batch(
                {
                    "hash": hashes[indices],
                    "doc_id": doc_ids,
                    "place": positions[indices],
                }
            )

    return map_batches(docs, hash_batches, "hash bigint, doc_id bigint, place bigint")


@stores_only_result
def find_anchors(docs: DataFrame, window: int, passes: int) -> DataFrame:
    """Return ``anchors`` per ``doc_id``: positions of repeated blocks and their later matches."""
    block_size = _block_words(window)
    location = struct("doc_id", "place")
    blocks_by_hash = _ngram_hashes(docs, block_size, step=block_size).groupBy("hash")
    index = materialize(
        blocks_by_hash.agg(F.min(location).alias("first"), count("*").alias("blocks")),
        "index",
    )

    def probe_index(pass_index: int) -> DataFrame:
        index_subset = index.filter(pmod("hash", lit(passes)) == pass_index)
        estimated_counts = index_subset.select(
            "hash", (col("blocks") * block_size).alias("count")
        )
        probes = _ngram_hashes(docs, block_size, 1, pass_index, passes)
        first_blocks = index_subset.select("hash", "first")
        matches = salted_join(
            probes,
            first_blocks,
            ["hash"],
            ["doc_id", "place"],
            loads=estimated_counts,
            hash_lookup=True,
        )
        return materialize(matches.filter(location > col("first")).drop("hash"), "hits")

    return (
        reduce(DataFrame.union, map(probe_index, range(passes)))
        .select(inline(array(location, "first")))
        .groupBy("doc_id")
        .agg(collect_set("place").alias("anchors"))
    )


class _AnchorWindows(NamedTuple):
    """Start positions and fingerprint halves of the windows around a batch's anchors."""

    at: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    high: np.ndarray
    low: np.ndarray


def _build_anchor_windows(
    batch: pa.RecordBatch, words: Words, window: int
) -> _AnchorWindows:
    rows = batch["anchors"].value_parent_indices().to_numpy()
    text_starts = words.bounds[rows]
    text_stops = words.bounds[rows + 1]
    anchors = text_starts + batch["anchors"].flatten().to_numpy()
    earliest_starts = np.clip(
        anchors - _block_words(window) + 1, text_starts, text_stops
    )
    is_candidate = _coverage_mask(
        len(words), earliest_starts, np.minimum(anchors + 1, text_stops)
    )
    window_starts = np.flatnonzero(is_candidate & words.starts_window(window))
    high, low = (
        rolling_hash(words.hashes(seed), window)[window_starts].view(np.int64)
        for seed in (1, 2)
    )
    doc_ids = np.repeat(batch["doc_id"].fill_null(0).to_numpy(), words.counts)[
        window_starts
    ]
    return _AnchorWindows(
        window_starts, doc_ids, words.places()[window_starts], high, low
    )


@stores_only_result
def _first_occurrences(docs: DataFrame, window: int, passes: int) -> DataFrame:
    """Return ``anchors`` per ``doc_id``, with a tag for each anchor window first seen there."""

    def fingerprint_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchor_windows = _build_anchor_windows(batch, Words(batch["text"]), window)
            yield pa.record_batch(
                list(anchor_windows[1:]), ["doc_id", "place", "high", "low"]
            )

    anchors = find_anchors(docs, window, passes)
    anchored_docs = balanced_join(docs, anchors, ["doc_id"])
    first_occurrences = (
        map_batches(
            anchored_docs,
            fingerprint_windows,
            "doc_id bigint, place bigint, high bigint, low bigint",
        )
        .groupBy("high", "low")
        .agg(F.min(struct("doc_id", "place")).alias("first"))
        .groupBy("first.doc_id")
        .agg(collect_list(col("high").bitwiseXOR(col("first.place"))).alias("firsts"))
    )
    return anchors.join(first_occurrences, "doc_id", "left")


def _duplicate_word_mask(
    batch: pa.RecordBatch, words: Words, window: int
) -> np.ndarray:
    def mix_in_doc_ids(tags: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        return tags.view(np.uint64) ^ mix64(doc_ids.view(np.uint64))

    anchor_windows = _build_anchor_windows(batch, words, window)
    first_tags = batch["firsts"]
    first_doc_ids = batch["doc_id"].take(first_tags.value_parent_indices()).to_numpy()
    is_first = np.isin(
        mix_in_doc_ids(
            anchor_windows.high ^ anchor_windows.places, anchor_windows.doc_ids
        ),
        mix_in_doc_ids(first_tags.flatten().to_numpy(), first_doc_ids),
    )
    return _coverage_mask(
        len(words), anchor_windows.at[~is_first], anchor_windows.at[~is_first] + window
    )


def _remove_duplicate_spans(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    words = Words(batch["text"])
    duplicate_indices = np.flatnonzero(_duplicate_word_mask(batch, words, window))
    rows = words.rows()[duplicate_indices]
    run_starts = np.flatnonzero(np.diff(duplicate_indices + rows, prepend=-2) != 1)
    rows = rows[run_starts]
    starts = duplicate_indices[run_starts]
    stops = starts + np.diff(run_starts, append=len(duplicate_indices))
    spans = pa.StructArray.from_arrays(
        [starts - words.bounds[rows], stops - words.bounds[rows]], ["start", "stop"]
    )
    span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))

    # Also remove each span's trailing whitespace, up to the next word or the end of the text.
    byte_starts = words.starts[starts]
    byte_stops = np.minimum(
        np.append(words.starts, len(words.data))[stops], words.edges[rows + 1]
    )
    retained_chunks = np.split(
        words.data, np.column_stack([byte_starts, byte_stops]).ravel()
    )[::2]
    text_offsets = (
        words.edges - sizes_to_offsets(byte_stops - byte_starts)[span_offsets]
    )
    buffers = [
        None,
        pa.py_buffer(text_offsets.astype(np.int32)),
        pa.py_buffer(np.concatenate(retained_chunks)),
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_removed": np.diff(sizes_to_offsets(stops - starts)[span_offsets]),
            "spans": to_list_array(spans, span_offsets),
            "text": pa.Array.from_buffers(pa.string(), len(batch), buffers),
        }
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, passes: int = 3
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by word position. Words are split on ASCII
    whitespace and compared exactly, and duplicates are detected on the original input. The probes
    are shuffled in ``passes`` sequential passes to reduce peak disk usage.

    Returns ``doc_id``, ``n_words``, ``n_removed``, the maximal ``spans`` removed (zero-based word
    positions, ``stop`` exclusive) and the remaining ``text`` with its formatting preserved. There
    is one output row per input row, and null text is treated as empty. Identical rows tie, so they
    are not deduplicated against each other. Rows with a null id are excluded from matching and
    have nothing removed.
    """
    docs = select_id_and_text(docs)
    first_occurrences = _first_occurrences(
        docs.filter("doc_id IS NOT NULL"), window, passes
    )
    return map_batches(
        balanced_join(docs, first_occurrences, ["doc_id"], "left", scatter_by="text"),
        lambda batches: (
            _remove_duplicate_spans(batch, window) for batch in split_batches(batches)
        ),
        "doc_id bigint, n_words bigint, n_removed bigint,"
        " spans array<struct<start: bigint, stop: bigint>>, text string",
    )
