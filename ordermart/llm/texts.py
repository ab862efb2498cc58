"""Cutting and hashing a batch of texts with numpy, inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are several times as large as their texts; at this size they stay in the cache.
SLICE_BYTES = 1 << 18
SLICE_ROWS = 1 << 10

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where consecutive runs of the given sizes start, followed by their total."""
    bounds = np.zeros(len(sizes) + 1, dtype=np.int64)
    np.cumsum(sizes, dtype=np.int64, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, joined into one array."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """An Arrow list for each run of ``values`` between two ``bounds``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts of about ``slice_bytes``, which bound a task's working memory."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    run = starts // slice_bytes + np.arange(len(texts)) // SLICE_ROWS
    cuts = [*np.flatnonzero(np.diff(run, prepend=-1)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def split_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold about ``slice_bytes`` of ``text``."""
    for batch in batches:
        for rows in text_slices(batch["text"], slice_bytes):
            yield batch[rows]


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and each text's bounds in it. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every input bit affects every output bit."""
    mixed = values + _GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def hash_spans(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 0
) -> np.ndarray:
    """A 64-bit hash of each span of bytes: the sum of its eight-byte pieces, each scrambled."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight_bytes_from = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    keys = mix64(
        np.arange(sizes.max(initial=0) + 1, dtype=np.uint64) + np.uint64(seed << 40)
    )

    def pieces(at: np.ndarray, left: np.ndarray) -> np.ndarray:
        return mix64(
            (eight_bytes_from[at] & _LOW_BYTE_MASKS[np.minimum(left, 8)]) ^ keys[left]
        )

    hashes = pieces(starts, sizes)
    longer = np.flatnonzero(sizes > 8)
    if longer.size:
        counts = (sizes[longer] - 1) // 8
        skipped = 8 * concat_ranges(np.ones_like(counts), counts)
        owners = np.repeat(longer, counts)
        rest = pieces(starts[owners] + skipped, sizes[owners] - skipped)
        hashes[longer] += np.add.reduceat(rest, sizes_to_offsets(counts)[:-1])
    return hashes


def rolling_hash(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` values that start at each place, reading zeros beyond the end."""
    rolled = hashes.copy()
    for step in range(1, width):
        rolled *= _FIRST_MULTIPLIER
        rolled[:-step] += hashes[step:]
    return mix64(rolled)


class Words:
    """The words of a batch of texts, numbered through the batch.

    ``starts`` and ``sizes`` locate each word in ``data``. Text ``i`` has the bytes between
    ``edges[i]`` and ``edges[i + 1]``, and the words between ``bounds[i]`` and ``bounds[i + 1]``.
    Words end at ASCII white space, or at every byte that the table ``word_bytes`` marks false.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray | None = None):
        self.data, self.edges = text_bytes(texts)
        inside = ~is_space(self.data) if word_bytes is None else word_bytes[self.data]
        continues = np.zeros(len(inside) + 1, dtype=bool)
        continues[1:-1] = inside[1:] & inside[:-1]
        continues[self.edges] = False
        self.starts = np.flatnonzero(inside & ~continues[:-1])
        self.sizes = np.flatnonzero(inside & ~continues[1:]) + 1 - self.starts
        self.bounds = np.searchsorted(self.starts, self.edges)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.sizes, seed)

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def places(self) -> np.ndarray:
        """Each word's place in its text, from 0."""
        return concat_ranges(np.zeros_like(self.counts), self.counts)

    def starts_window(self, width: int) -> np.ndarray:
        """Which words are the first of ``width`` consecutive words of one text."""
        return np.arange(width, len(self) + width) <= np.repeat(
            self.bounds[1:], self.counts
        )
