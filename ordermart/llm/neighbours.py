"""Approximate nearest neighbour search by inner product, using learned partitions.

A router trained on a bounded sample (see ``routing``) assigns each vector to its most probable
partition and routes each query to its top few partitions, where candidates are ranked by exact
score. The probe count is tuned empirically: a sample of queries is run by brute force over all
rows, and the smallest probe count that reaches the target recall on that sample is used.

Each task scores one query block against one row block, so large partitions are split across tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    get,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from ordermart.llm.cluster import map_batches, materialize
from ordermart.llm.routing import Router, fit_router
from ordermart.llm.texts import sizes_to_offsets, to_list_array

_SAMPLE_ROWS_PER_PART = 16


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    ``sample_rows`` caps the router's training sample. ``test_queries`` caps the number of
    brute-force queries used to measure recall.
    """

    parts: int = 64
    sample_rows: int = 8_192
    graph_degree: int = 10
    test_queries: int = 256
    block_rows: int = 4_096
    block_queries: int = 512


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64).reshape(len(vectors), dimensions)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < float("inf")

    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull()
        & forall("embedding", is_finite)
        & exists("embedding", lambda value: value != 0)
    )


def _deduplicate_by_id(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_df = _filter_valid_vectors(vectors).filter(F.size("embedding") == dimensions)
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _sample(vectors: DataFrame, size: int) -> DataFrame:
    return vectors.orderBy(xxhash64("vec_id")).limit(size)


def _count_by_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("part").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _route_to_partitions(
    vectors: DataFrame, router: Router, probes: int, sizes: np.ndarray, min_rows: int
) -> DataFrame:
    """Return one row per vector for each of its ``probes`` most probable partitions.

    Further partitions are added until the selected ones contain at least ``min_rows`` rows.
    """
    dimensions = len(router.hidden)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranked = router.rank_parts(_to_matrix(batch["embedding"], dimensions))
            rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            is_probed = (np.arange(len(sizes)) < probes) | (rows_before < min_rows)
            yield batch.append_column(
                "parts",
                to_list_array(
                    ranked[is_probed], sizes_to_offsets(is_probed.sum(axis=1))
                ),
            )

    schema = f"vec_id bigint, embedding {dict(vectors.dtypes)['embedding']}, parts array<bigint>"
    routes_df = materialize(map_batches(vectors, route_batches, schema), "routes")
    return routes_df.select(
        "vec_id", "embedding", posexplode("parts").alias("probe", "part")
    )


def _rerank(queries: pa.Table, rows: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return the top ``k`` rows for each query by exact inner product."""
    query_matrix, row_matrix = (
        _to_matrix(table["embedding"], dimensions) for table in (queries, rows)
    )
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    is_candidate = query_ids[:, None] != row_ids
    if len(rows) > k:
        approx_scores = np.where(is_candidate, query_matrix @ row_matrix.T, -np.inf)
        tolerance = (
            4
            * dimensions
            * np.finfo(float).eps
            * (np.abs(query_matrix) @ np.abs(row_matrix).max(axis=0))
        )
        is_candidate &= ~(
            approx_scores
            < (np.partition(approx_scores, -k)[:, -k] - tolerance)[:, None]
        )
    query_idx, row_idx = np.nonzero(is_candidate)

    # The summation order of a matrix product depends on the block. Rescore the candidates in
    # component order so that identical vectors get identical scores in every block.
    scores = np.zeros(len(query_idx))
    for query_component, row_component in zip(
        query_matrix.T.copy(), row_matrix.T.copy()
    ):
        scores += query_component[query_idx] * row_component[row_idx]
    order = np.lexsort((row_ids[row_idx], -scores, query_idx))
    top_k = order[np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k]
    return pa.table(
        {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": row_ids[row_idx[top_k]],
            "score": scores[top_k],
            "probe": queries["probe"].to_numpy()[query_idx[top_k]],
        }
    )


@dataclass(frozen=True)
class VectorIndex:
    """All valid vectors with their partition (``part``), plus the row count of each partition."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray
    settings: IndexSettings

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return len(self.router.hidden)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find the top ``k`` rows for each query in its ``probes`` most probable partitions.

        Returns ``query_id``, the 1-based ``rank``, ``vec_id``, the exact double-precision ``score``
        and the 0-based ``probe`` that found the row. Ties go to the smaller id, and the row with
        the query's own id is excluded. Extra partitions are probed if needed, so a query gets
        fewer than ``k`` results only when the index is too small. Queries are filtered and
        deduplicated as in ``build_index``.
        """
        dimensions = self.dimensions
        routed_df = _route_to_partitions(
            _deduplicate_by_id(queries, dimensions),
            self.router,
            probes,
            self.sizes,
            k + 1,
        )

        def count_blocks(counts: np.ndarray, block_size: int) -> Column:
            return get(
                lit((-(-counts // block_size)).tolist()), col("part").cast("int")
            )

        def group_by_block_pair(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            return (
                df.filter(block_counts[replica_col] > 0)
                .withColumn(
                    salt_col,
                    pmod(xxhash64("vec_id"), block_counts[salt_col]).cast("int"),
                )
                .withColumn(
                    replica_col,
                    explode(sequence(lit(0), block_counts[replica_col] - 1)),
                )
                .groupBy("part", "query_block", "row_block")
            )

        query_counts = _count_by_partition(routed_df, len(self.sizes))
        block_counts = {
            "query_block": count_blocks(query_counts, self.settings.block_queries),
            "row_block": count_blocks(self.sizes, self.settings.block_rows),
        }
        candidates_df = (
            group_by_block_pair(routed_df, "query_block", "row_block")
            .cogroup(group_by_block_pair(self.rows, "row_block", "query_block"))
            .applyInArrow(
                lambda left, right: _rerank(left, right, dimensions, k),
                "query_id bigint, vec_id bigint, score double, probe int",
            )
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window).alias("rank")
        return candidates_df.select(
            "query_id", rank, "vec_id", "score", "probe"
        ).filter(col("rank") <= k)

    def recall_by_probes(self, queries: DataFrame, k: int) -> np.ndarray:
        """Measure recall for 1, 2, ... probes against a brute-force search of sampled queries."""
        sample_df = _sample(
            _deduplicate_by_id(queries, self.dimensions), self.settings.test_queries
        )
        ground_truth_df = self.search(sample_df, k, len(self.sizes)).select(
            col("probe").alias("part")
        )
        cumulative_hits = np.cumsum(
            _count_by_partition(ground_truth_df, len(self.sizes))
        )
        return (
            cumulative_hits / cumulative_hits[-1]
            if cumulative_hits[-1]
            else np.ones(len(cumulative_hits))
        )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A row is dropped if its id is null, or its vector is null, is all zeros, has a null or
    non-finite component, or differs from the most common length. Duplicate ids keep the
    lexicographically greatest vector. An empty table produces an empty index.
    """
    length_counts_df = (
        _filter_valid_vectors(vectors)
        .groupBy(F.size("embedding").alias("length"))
        .count()
    )
    dimensions = (length_counts_df.orderBy(desc("count"), "length").first() or [1])[0]
    deduped_df = _deduplicate_by_id(vectors, dimensions)
    sample = _to_matrix(
        _sample(deduped_df, settings.sample_rows).toArrow()["embedding"], dimensions
    )
    num_partitions = max(1, min(settings.parts, len(sample) // _SAMPLE_ROWS_PER_PART))
    router = fit_router(sample, num_partitions, settings.graph_degree)
    indexed_df = _route_to_partitions(
        deduped_df, router, probes=1, sizes=np.zeros(num_partitions), min_rows=0
    )
    return VectorIndex(
        router, indexed_df, _count_by_partition(indexed_df, num_partitions), settings
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    min_recall: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Build and search an index with the fewest probes that reach ``min_recall`` on test queries.

    Returns the columns of ``search``, with ``probes`` and ``measured_recall`` replacing ``probe``.
    """
    index = build_index(vectors, settings)
    recall = index.recall_by_probes(queries, k)
    probes = min(int(np.searchsorted(recall, min_recall)) + 1, len(recall))
    metric_cols = {
        "probes": lit(probes),
        "measured_recall": lit(float(recall[probes - 1])),
    }
    return index.search(queries, k, probes).drop("probe").withColumns(metric_cols)
