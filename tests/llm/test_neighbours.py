"""Tests for nearest-neighbour search, checked against a brute-force inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from ordermart.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from ordermart.llm.routing import partition_graph, l2_normalize, build_knn_graph
from tests.llm.corpora import table, collect_tuples, with_clashing_columns

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def make_vectors_df(spark, rows):
    return table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def generate_clustered_points(size, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(16, 12))
    points = centroids[np.arange(size) % 16] + rng.normal(0, 0.3, (size, 12))
    return (points * rng.uniform(0.5, 2, (size, 1))).astype(np.float32)


def brute_force(points, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(
            points.astype(float) * points[query_id].astype(float), axis=1
        )[:, -1]
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:k]
        neighbours += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return neighbours


def test_partitions_are_balanced_and_colocate_neighbours():
    graph = build_knn_graph(l2_normalize(generate_clustered_points(1_600)), 10)
    partition_ids = partition_graph(graph, 7, np.random.default_rng(0))
    assert np.bincount(partition_ids).max() <= np.ceil(1.05 * 1_600 / 7)
    assert np.mean(partition_ids[graph] == partition_ids[:, None]) > 0.85


def test_reaches_target_recall_on_unseen_queries_with_few_probes(spark):
    points = generate_clustered_points(2_000)
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    settings = IndexSettings(parts=16, sample_rows=800, test_queries=40)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), 10, settings=settings
    )
    pairs = collect_tuples(neighbours_df, "query_id", "vec_id", "score", "probes")
    expected = {
        (query_id, *neighbour)
        for query_id, _, *neighbour in brute_force(points, range(0, 2_000, 7), 10)
    }
    assert len(pairs) == len(expected)
    assert len(expected & {pair[:3] for pair in pairs}) >= 0.9 * len(expected)
    assert pairs[0][3] <= 8


def test_probing_all_partitions_is_exact_with_tied_scores(spark, like_a_cluster):
    points = generate_clustered_points(300)
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(
        vectors_df, IndexSettings(parts=4, block_rows=40, block_queries=16)
    )
    assert index.sizes.sum() == 300
    neighbours_df = index.search(vectors_df.filter("vec_id % 10 = 0"), 5, probes=4)
    assert collect_tuples(neighbours_df, *RESULT_COLUMNS) == brute_force(
        points, range(0, 300, 10), 5
    )


def test_edge_case_rows(spark):
    valid_rows = [(1, [1, 0]), (2, [2, 1]), (2, [2, 1]), (2, [0, 9]), (3, [-1, 0])]
    invalid_embeddings = [
        None,
        [],
        [0, 0],
        [1, None],
        [float("nan"), 1],
        [float("-inf"), 1],
        [1, 2, 3],
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_embeddings, start=4), (None, [5, 5])]
    )
    vectors_df = with_clashing_columns(vectors_df)
    assert collect_tuples(
        nearest_neighbours(vectors_df, vectors_df, 20), *RESULT_COLUMNS
    ) == [
        *[(1, 1, 2, 2), (1, 2, 3, -1), (2, 1, 1, 2)],
        *[(2, 2, 3, -2), (3, 1, 1, -1), (3, 2, 2, -2)],
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, [1, 2])]], ids=["empty table", "only the query"]
)
def test_no_candidates(spark, rows):
    assert (
        collect_tuples(
            nearest_neighbours(
                make_vectors_df(spark, rows), make_vectors_df(spark, rows), 20
            )
        )
        == []
    )
