"""A minimal perfect hash function that maps n known keys to the indices 0 to n - 1.

Follows Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017).
Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys move to
the next, smaller level. A key's index is the rank of its bit (the number of set bits before it).
This takes a little over three bits per key and fewer than two probes per lookup on average.
"""

from itertools import pairwise
from typing import BinaryIO, Self

import numpy as np

from ordermart.llm.texts import sizes_to_offsets, mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64
_WORD_DTYPE = np.dtype("<u8")


def _bit_positions(keys: np.ndarray, level: int, num_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * num_words)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash over 128-bit keys, each given as a row of two unsigned integers."""

    def __init__(self, level_words: np.ndarray, bits: np.ndarray):
        self._level_words = level_words
        self._bits = bits
        self._set_before = sizes_to_offsets(np.bitwise_count(bits))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build the hash function for ``keys``. Raises ``ValueError`` on duplicate keys."""
        levels = []
        while len(keys):
            if len(levels) == _MAX_LEVELS:
                raise ValueError("the keys of a perfect hash must be distinct")
            num_words = -(-_BITS_PER_KEY * len(keys) // 64)
            positions = _bit_positions(keys, len(levels), num_words)
            has_single_key = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(
                np.packbits(has_single_key, bitorder="little").view(_WORD_DTYPE)
            )
            keys = keys[~has_single_key[positions]]
        level_words = np.array([len(level) for level in levels], dtype=_WORD_DTYPE)
        return cls(level_words, np.concatenate([np.empty(0, _WORD_DTYPE), *levels]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's index. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, stop) in enumerate(
            pairwise(sizes_to_offsets(self._level_words).tolist())
        ):
            positions = _bit_positions(keys[pending], level, stop - start)
            word_idx = start + (positions >> 6)
            masks = np.uint64(1) << (positions & 63).astype(np.uint64)
            is_set = self._bits[word_idx] & masks > 0
            ranks = self._set_before[word_idx] + np.bitwise_count(
                self._bits[word_idx] & (masks - 1)
            )
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            if not len(pending):
                break
        return indices

    def to_bytes(self) -> bytes:
        """Serialize the level count, per-level word counts and bits as little-endian uint64."""
        header = np.array([len(self._level_words)], dtype=_WORD_DTYPE)
        return np.concatenate([header, self._level_words, self._bits]).tobytes()

    @classmethod
    def read(cls, stream: BinaryIO) -> Self:
        """Deserialize the output of ``to_bytes``, leaving the stream positioned just after it."""

        def read_words(count: int) -> np.ndarray:
            return np.frombuffer(
                stream.read(int(count) * _WORD_DTYPE.itemsize), _WORD_DTYPE
            )

        level_words = read_words(read_words(1)[0])
        return cls(level_words, read_words(level_words.sum()))
