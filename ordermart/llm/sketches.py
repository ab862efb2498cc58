"""Fixed-size sketches of a corpus, built per task and merged with Spark."""

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordermart.llm.cluster import map_batches
from ordermart.llm.texts import mix64, split_batches

_SEGMENT_CELLS = 1 << 14
_POSITION_DTYPE = np.dtype("<u2")
_SPARSE_THRESHOLD = 0.25


class Sketch(Protocol):
    """A summary of hashes, stored in a ``cells`` array that can be merged element-wise."""

    cells: np.ndarray

    def add(self, hashes: np.ndarray) -> None: ...

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray: ...


class DuplicateBloomFilter:
    """Two Bloom filters with shared bit positions that track hashes seen once and seen twice.

    A bit is set in the second filter when it is hit while already set in the first. Duplicates are
    therefore always detected, even across tasks, with a low false positive rate.
    """

    _PROBES = 3
    _PAIR = np.dtype([("once", np.uint8), ("twice", np.uint8)])

    def __init__(self, filter_bytes: int):
        self.cells = np.zeros(filter_bytes, dtype=self._PAIR)

    def _bits(self, hashes: np.ndarray) -> np.ndarray:
        probes = np.arange(self._PROBES, dtype=np.uint64)[:, None]
        return (mix64(hashes + probes) % np.uint64(8 * len(self.cells))).astype(
            np.int64
        )

    def add(self, hashes: np.ndarray) -> None:
        bits, hit_counts = np.unique(self._bits(hashes), return_counts=True)
        byte_idx = bits >> 3
        masks = (1 << (bits & 7)).astype(np.uint8)
        is_repeated = (hit_counts > 1) | (self.cells["once"][byte_idx] & masks > 0)
        np.bitwise_or.at(self.cells["twice"], byte_idx[is_repeated], masks[is_repeated])
        np.bitwise_or.at(self.cells["once"], byte_idx, masks)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        merged = np.empty_like(left)
        merged["once"] = left["once"] | right["once"]
        merged["twice"] = (
            left["twice"] | right["twice"] | (left["once"] & right["once"])
        )
        return merged

    def may_repeat(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may have been added more than once."""
        bits = self._bits(hashes)
        return (self.cells["twice"][bits >> 3] >> (bits & 7) & 1).all(axis=0)


class HashCounts:
    """A frequency sketch that counts hashes in ``2 ** bits`` cells. Counts saturate on merge."""

    def __init__(self, bits: int):
        self.cells = np.zeros(1 << bits, dtype=np.uint32)

    def add(self, hashes: np.ndarray) -> None:
        np.add.at(self.cells, cell_index(hashes, self.cells), np.uint32(1))

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left + np.minimum(right, ~left)

    def levels(self) -> np.ndarray:
        """Return each cell's count above the noise floor from rare hashes, on a log2 scale."""
        noise = float(np.median(self.cells))
        excess = np.maximum(self.cells.astype(np.float32) - (noise + 4 * noise**0.5), 0)
        return np.ceil(np.log2(1 + excess)).astype(np.uint8)


def cell_index(hashes: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Return each hash's index into ``cells``, whose length must be a power of two."""
    return hashes.view(np.int64) & (len(cells) - 1)


def _serialize_segment(start: int, segment: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Serialize a segment as one row, or yield nothing if it is all zeros.

    A sparse segment stores only its non-zero cells and their positions.
    """
    nonzero_idx = np.flatnonzero(segment.view(f"u{segment.itemsize}")).astype(
        _POSITION_DTYPE
    )
    if len(nonzero_idx):
        is_sparse = len(nonzero_idx) < _SPARSE_THRESHOLD * len(segment)
        positions = pa.array(
            [nonzero_idx.tobytes() if is_sparse else None], pa.binary()
        )
        cells = (segment[nonzero_idx] if is_sparse else segment).tobytes()
        yield pa.record_batch({"start": [start], "places": positions, "cells": [cells]})


def _deserialize_positions(positions: bytes | None) -> np.ndarray | slice:
    return (
        slice(None) if positions is None else np.frombuffer(positions, _POSITION_DTYPE)
    )


def sketch_corpus(
    docs: DataFrame,
    sketch_factory: Callable[[], Sketch],
    hash_texts: Callable[[pa.Array], np.ndarray],
) -> Sketch:
    """Build a single sketch from the hashes of the ``text`` column.

    Per-task sketches are split into segments and merged in parallel, so the driver collects only
    one sketch's worth of bytes. Tasks send only the non-zero cells of sparse segments, so a task's
    shuffle size scales with its own input even when the sketch is sized for the whole corpus.
    """
    result = sketch_factory()
    dtype = result.cells.dtype
    num_cells = len(result.cells)
    merge = result.merge

    def build_partial_sketch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sketch = sketch_factory()
        for batch in split_batches(batches):
            sketch.add(hash_texts(batch["text"]))
        for start in range(0, num_cells, _SEGMENT_CELLS):
            yield from _serialize_segment(
                start, sketch.cells[start : start + _SEGMENT_CELLS]
            )

    def merge_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, positions, cells in zip(*batch.to_pydict().values()):
                if start not in merged:
                    merged[start] = np.zeros(
                        min(_SEGMENT_CELLS, num_cells - start), dtype
                    )
                segment = merged[start]
                cell_idx = _deserialize_positions(positions)
                segment[cell_idx] = merge(
                    segment[cell_idx], np.frombuffer(cells, dtype)
                )
        for start, segment in merged.items():
            yield from _serialize_segment(start, segment)

    schema = "start bigint, places binary, cells binary"
    segments_df = map_batches(
        docs.select("text"), build_partial_sketch, schema
    ).repartition("start")
    for start, positions, cells in map_batches(
        segments_df, merge_segments, schema
    ).collect():
        segment = result.cells[start : start + _SEGMENT_CELLS]
        segment[_deserialize_positions(positions)] = np.frombuffer(cells, dtype)
    return result
