"""Build word shingle sets and the prefixes used for prefix filtering in similarity joins."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame

from ordermart.llm.cluster import map_batches
from ordermart.llm.sketches import HashCounts, cell_index, sketch_corpus
from ordermart.llm.texts import (
    Words,
    sizes_to_offsets,
    to_list_array,
    concat_ranges,
    rolling_hash,
    split_batches,
)

_LEVEL_BITS, _BREVITY_BITS = 7, 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match when their sets of ``width``-word shingles reach a Jaccard ``threshold``.

    Words are split on ASCII whitespace and only A to Z are lowercased. A text with fewer than
    ``width`` words forms a single shingle. ``sketch_bits`` sets the size of the shingle frequency
    sketch, which affects performance but not results.
    """

    width: int = 5
    threshold: Fraction = Fraction(4, 5)
    sketch_bits: int = 22

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    def is_reached(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Check in integer arithmetic whether the set sizes and overlap meet the threshold."""
        union_size, (numerator, denominator) = (
            left_size + right_size - overlap,
            self.threshold.as_integer_ratio(),
        )
        return overlap.cast("bigint") * denominator >= union_size * numerator


def _sort_segments(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with offsets.

    The high bits of a hash encode how short the shingle is, so that longer shingles sort first.
    """
    words = Words(pc.ascii_lower(texts))
    padded_offsets = sizes_to_offsets(words.counts + width - 1)
    word_positions = concat_ranges(padded_offsets[:-1], words.counts)
    word_hashes, word_sizes = np.zeros((2, padded_offsets[-1]), dtype=np.uint64)
    word_hashes[word_positions], word_sizes[word_positions] = (
        words.hashes(),
        words.sizes,
    )

    shingle_counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = concat_ranges(padded_offsets[:-1], shingle_counts)
    offsets = sizes_to_offsets(shingle_counts)
    byte_offsets = sizes_to_offsets(word_sizes)
    byte_lengths = byte_offsets[starts + width] - byte_offsets[starts]
    inverted_lengths = np.maximum((1 << _BREVITY_BITS) - byte_lengths, 0).astype(
        np.uint64
    )
    hashes = (inverted_lengths << (64 - _BREVITY_BITS)) | (
        rolling_hash(word_hashes, width)[starts] >> _BREVITY_BITS
    )

    _sort_segments(hashes, offsets)
    is_first_occurrence = np.ones(len(hashes) + 1, dtype=bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    distinct_idx = np.flatnonzero(is_first_occurrence[:-1])
    return hashes[distinct_idx], np.searchsorted(distinct_idx, offsets)


class ShingleOrder:
    """A global ordering of a corpus's shingles for prefix filtering, rarest first.

    Under any global ordering, the prefixes of two matching sets must share an element. Sorting
    frequent shingles last keeps boilerplate out of the prefixes. Frequencies are counted over all
    texts in a fixed-size sketch, which is broadcast at one byte per cell. Among shingles too rare
    for the sketch to distinguish, longer ones sort first, because chance overlaps between
    unrelated texts come from sequences of short, common words.
    """

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        sketch_factory = partial(HashCounts, similarity.sketch_bits)
        width = similarity.width
        counts = sketch_corpus(
            docs, sketch_factory, lambda texts: shingle_sets(texts, width)[0]
        )
        self._levels = docs.sparkSession.sparkContext.broadcast(counts.levels())
        self.similarity = similarity

    def _prefixes(self, hashes: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        levels = self._levels.value[cell_index(hashes, self._levels.value)].astype(
            np.uint64
        )
        sort_keys = ((levels << (64 - _LEVEL_BITS)) | (hashes >> _LEVEL_BITS)).view(
            np.int64
        )
        _sort_segments(sort_keys, offsets)
        sizes = np.diff(offsets)
        max_distance = 1 - self.similarity.threshold
        prefix_lengths = np.minimum(
            sizes * max_distance.numerator // max_distance.denominator + 1, sizes
        )
        return to_list_array(
            sort_keys[concat_ranges(offsets[:-1], prefix_lengths)],
            sizes_to_offsets(prefix_lengths),
        )

    def describe(self, docs: DataFrame, with_shingles: bool = False) -> DataFrame:
        """Replace ``text`` with its shingle set's ``size``, 128-bit ``digest`` and ``prefix``."""

        def describe_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                hashes, offsets = shingle_sets(batch["text"], self.similarity.width)
                digests = [
                    xxhash.xxh3_128_digest(hashes[start:stop])
                    for start, stop in pairwise(offsets)
                ]
                output_batch = (
                    batch.drop_columns("text")
                    .append_column("size", pa.array(np.diff(offsets)))
                    .append_column("digest", pa.array(digests, pa.binary()))
                    .append_column("prefix", self._prefixes(hashes, offsets))
                    .append_column(
                        "shingles", to_list_array(hashes.view(np.int64), offsets)
                    )
                )
                yield (
                    output_batch
                    if with_shingles
                    else output_batch.drop_columns("shingles")
                )

        fields = [f"{name} {dtype}" for name, dtype in docs.drop("text").dtypes]
        fields += ["size bigint", "digest binary", "prefix array<bigint>"]
        fields += ["shingles array<bigint>"] if with_shingles else []
        return map_batches(docs, describe_batches, ", ".join(fields))
