"""Learned space partitions (Dong et al., 2020): partition a k-NN graph, then fit a classifier.

Everything here operates on the bounded sample used to fit an index.
"""

from typing import NamedTuple

import numpy as np

_GRAPH_NEIGHBOURS = 15
_MAX_IMBALANCE = 1.05
_SEED_PASSES = 8
_REFINE_PASSES = 12
_GRAPH_BLOCK = 512

_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 0.1


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return L2-normalized vectors as float32. Zero vectors stay zero."""
    scaled = vectors / np.maximum(np.abs(vectors).max(axis=1, keepdims=True), 1e-300)
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype("f4")


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the row indices of each point's nearest neighbours, usually including itself."""
    k = min(_GRAPH_NEIGHBOURS + 1, len(points))
    blocks = (
        points[start : start + _GRAPH_BLOCK]
        for start in range(0, len(points), _GRAPH_BLOCK)
    )
    return np.vstack(
        [np.argpartition(block @ points.T, -k)[:, -k:].copy() for block in blocks]
    )


def _assign_with_capacity(scores: np.ndarray) -> np.ndarray:
    """Assign each point to its highest-scoring partition with remaining capacity.

    An oversubscribed partition accepts its highest-scoring candidates first.
    """
    n_points, n_partitions = scores.shape
    capacity = np.full(
        n_partitions, int(np.ceil(_MAX_IMBALANCE * n_points / n_partitions))
    )
    assignments = np.empty(n_points, np.int64)
    unassigned = np.arange(n_points)
    while unassigned.size:
        masked_scores = np.where(capacity > 0, scores[unassigned], -np.inf)
        preferred = masked_scores.argmax(axis=1)
        order = np.lexsort((-masked_scores.max(axis=1), preferred))
        unassigned = unassigned[order]
        preferred = preferred[order]
        accepted = (
            np.arange(len(preferred)) - np.searchsorted(preferred, preferred)
            < capacity[preferred]
        )
        assignments[unassigned[accepted]] = preferred[accepted]
        capacity -= np.bincount(preferred[accepted], minlength=n_partitions)
        unassigned = unassigned[~accepted]
    return assignments


def _count_votes(
    point_ids: np.ndarray, partition_ids: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    return np.bincount(
        point_ids * shape[1] + partition_ids, minlength=shape[0] * shape[1]
    ).reshape(shape)


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, n_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Split the graph into partitions of nearly equal size with a small edge cut.

    Initializes with balanced spherical k-means. Capacity-constrained label propagation then moves
    about half of the points per pass to the partition containing most of their neighbours.
    """
    shape = len(points), n_partitions
    centroids = points[rng.choice(len(points), n_partitions, replace=False)]
    for _ in range(_SEED_PASSES):
        assignments = _assign_with_capacity(points @ centroids.T)
        centroids = normalize_vectors(np.eye(n_partitions)[assignments].T @ points)
    src = np.repeat(np.arange(len(points)), graph.shape[1])
    dst = graph.ravel()
    for _ in range(_REFINE_PASSES):
        scores = (
            _count_votes(src, assignments[dst], shape)
            + _count_votes(dst, assignments[src], shape)
            + 0.0
        )
        scores[np.arange(len(points)), assignments] += rng.choice(
            [0.5, graph.size], len(points)
        )
        assignments = _assign_with_capacity(scores)
    return assignments


class Router(NamedTuple):
    """MLP with one hidden layer and a linear skip connection that maps directions to partitions."""

    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    shortcut: np.ndarray
    bias: np.ndarray

    def _layers(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(points @ self.hidden + self.hidden_bias, 0)
        return (
            activations,
            activations @ self.output + points @ self.shortcut + self.bias,
        )

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions by descending probability for each vector."""
        points = normalize_vectors(vectors) * len(self.hidden) ** 0.5
        return np.argsort(
            -self._layers(points.astype(np.float64))[1], axis=1, kind="stable"
        )

    def gradients(self, points: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each parameter."""
        activations, logits = self._layers(points)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        d_logits = (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets) / len(
            points
        )
        d_hidden = (d_logits @ self.output.T) * (activations > 0)
        return [
            points.T @ d_hidden,
            d_hidden.sum(0),
            activations.T @ d_logits,
            points.T @ d_logits,
            d_logits.sum(0),
        ]


def fit_router(vectors: np.ndarray, n_partitions: int, seed: int = 0) -> Router:
    """Train a router with AdamW to predict the partition distribution of a point's neighbours."""
    rng = np.random.default_rng(seed)
    points = normalize_vectors(vectors)
    (n_points, dim), graph = points.shape, build_knn_graph(points)
    assignments = balanced_partition(points, graph, n_partitions, rng)
    point_ids = np.repeat(np.arange(n_points), graph.shape[1])
    targets = (
        _count_votes(point_ids, assignments[graph.ravel()], (n_points, n_partitions))
        / graph.shape[1]
    )

    hidden = rng.normal(0, dim**-0.5, (dim, _HIDDEN_UNITS))
    shapes = (
        _HIDDEN_UNITS,
        (_HIDDEN_UNITS, n_partitions),
        (dim, n_partitions),
        n_partitions,
    )
    router = Router(hidden, *map(np.zeros, shapes))
    first_moments, second_moments = (
        [np.zeros_like(param) for param in router] for _ in range(2)
    )
    for step in range(1, _TRAINING_STEPS + 1):
        batch = rng.integers(n_points, size=_BATCH_SIZE)
        lr = _LEARNING_RATE * (1 - (step - 1) / _TRAINING_STEPS)
        gradients = router.gradients(points[batch] * dim**0.5, targets[batch])
        for param, gradient, first_moment, second_moment in zip(
            router, gradients, first_moments, second_moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8
            param -= lr * (
                first_moment / (1 - 0.9**step) / scale + _WEIGHT_DECAY * param
            )
    return router
