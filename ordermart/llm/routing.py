"""Learn a partitioning of the vector space from a bounded sample, using NumPy.

Follows Dong et al., "Learning Space Partitions for Nearest Neighbor Search" (2020): split the
sample's k-NN graph into balanced partitions that keep neighbours together, then train a small
classifier to predict the partition of any vector.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_BLOCK = 256
_SMOOTHING_STEPS = 40
_REFINEMENTS = 8
_IMBALANCE = 1.05
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH = 256
_LEARNING_RATE = 0.01


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. The vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's ``degree`` nearest neighbours by inner product, excluding itself."""
    graph = np.empty((len(points), degree), dtype=np.int64)
    for start in range(0, len(points), _GRAPH_BLOCK):
        distances = -points[start : start + _GRAPH_BLOCK] @ points.T
        np.fill_diagonal(distances[:, start:], np.inf)
        graph[start : start + _GRAPH_BLOCK] = np.argpartition(distances, degree)[
            :, :degree
        ]
    return graph


def _recursive_bisection(
    edges: np.ndarray, num_nodes: int, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split a graph into balanced partitions by recursive spectral bisection.

    Each split approximates the Fiedler vector by power iteration on the random walk matrix.
    """
    labels = np.zeros(num_nodes, dtype=np.int64)
    if num_partitions == 1:
        return labels
    degrees = np.bincount(edges[0], minlength=num_nodes) + 1
    fiedler = rng.normal(size=num_nodes)
    for _ in range(_SMOOTHING_STEPS):
        fiedler = (
            fiedler + np.bincount(edges[0], fiedler[edges[1]], num_nodes)
        ) / degrees
        fiedler -= np.average(fiedler, weights=degrees)
    half = num_partitions // 2
    is_lower = np.argsort(np.argsort(fiedler)) < num_nodes * half // num_partitions
    for mask, label_offset, num_labels in (
        (is_lower, 0, half),
        (~is_lower, half, num_partitions - half),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = label_offset + _recursive_bisection(
            subgraph_edges, mask.sum(), num_labels, rng
        )
    return labels


def _assign_within_capacity(scores: np.ndarray, capacity: int) -> np.ndarray:
    """Greedily assign each row to its best partition with spare capacity, highest scores first."""
    labels = np.full(len(scores), -1)
    free_slots = np.full(scores.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        best_partitions = np.where(free_slots > 0, scores[unassigned], -np.inf).argmax(
            axis=1
        )
        for partition in np.unique(best_partitions):
            candidates = unassigned[best_partitions == partition]
            assigned = candidates[
                np.argsort(-scores[candidates, partition])[: free_slots[partition]]
            ]
            labels[assigned] = partition
            free_slots[partition] -= len(assigned)
    return labels


def _count_neighbour_labels(
    edges: np.ndarray, labels: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count each node's neighbours per partition, including the node itself."""
    counts = np.eye(num_partitions, dtype=np.float32)[labels]
    np.add.at(counts, (edges[0], labels[edges[1]]), 1)
    return counts


def _to_edge_list(graph: np.ndarray) -> np.ndarray:
    return np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()])


def partition_graph(
    graph: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Partition nodes by recursive bisection, refined by capacity-constrained label propagation."""
    directed_edges = _to_edge_list(graph)
    edges = np.concatenate([directed_edges, directed_edges[::-1]], axis=1)
    labels = _recursive_bisection(edges, len(graph), num_partitions, rng)
    capacity = int(np.ceil(_IMBALANCE * len(graph) / num_partitions))
    for _ in range(_REFINEMENTS):
        labels = _assign_within_capacity(
            _count_neighbour_labels(edges, labels, num_partitions), capacity
        )
    return labels


@dataclass(frozen=True)
class Router:
    """A classifier with one hidden layer that predicts a vector's partition from its direction."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def forward(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the hidden activations and logits for unit vectors."""
        activations = np.maximum(points @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def rank_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self.forward(l2_normalize(vectors))[1], axis=1, kind="stable"
        )


def _train_router(
    points: np.ndarray, targets: np.ndarray, rng: np.random.Generator
) -> Router:
    """Minimize cross-entropy against ``targets`` using Adam with linear learning rate decay."""
    params = [
        rng.normal(0, 1, (points.shape[1], _HIDDEN_UNITS)),
        np.zeros(_HIDDEN_UNITS),
        rng.normal(0, 0.01, (_HIDDEN_UNITS, targets.shape[1])),
        np.zeros(targets.shape[1]),
    ]
    router = Router(*params)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1 if targets.shape[1] > 1 else 0):
        batch = rng.integers(len(points), size=_BATCH)
        activations, logits = router.forward(points[batch])
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        ) / _BATCH
        grad_hidden = grad_logits @ router.output.T * (activations > 0)
        grads = (
            points[batch].T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(axis=0),
        )
        lr = _LEARNING_RATE * (1 - step / _TRAINING_STEPS)
        for param, grad, m, v in zip(params, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return router


def fit_router(
    sample: np.ndarray, num_partitions: int, degree: int, seed: int = 0
) -> Router:
    """Partition the sample's k-NN graph and train a router to predict neighbours' partitions."""
    rng = np.random.default_rng(seed)
    points = l2_normalize(sample)
    if num_partitions == 1:
        return _train_router(points, np.ones((len(points), 1)), rng)
    graph = build_knn_graph(points, min(degree, len(points) - 1))
    label_counts = _count_neighbour_labels(
        _to_edge_list(graph),
        partition_graph(graph, num_partitions, rng),
        num_partitions,
    )
    return _train_router(
        points, label_counts / label_counts.sum(axis=1, keepdims=True), rng
    )
