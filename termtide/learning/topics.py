"""Topic modelling on hashed term counts: smoothed PLSA (Hofmann, 1999), fitted by EM."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from termtide.learning.matrix import Block, DocumentMatrix, NotConvergedError
from termtide.learning.parameters import Vectors
from termtide.learning.themes import truncated_svd
from termtide.settings import DEFAULT_MODEL, ModelSettings
from termtide.sources import models

# Pseudocounts that smooth the document-topic and topic-bucket distributions.
_DOC_TOPIC_PRIOR = 0.1
_TOPIC_BUCKET_PRIOR = 0.01
_MIN_GAIN = 0.001


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _normalize_over_buckets(weights: Vectors) -> Vectors:
    """Normalise each vector to a probability distribution over the buckets."""
    sums = sum(weights.summaries(lambda shard: shard.sum(axis=1, keepdims=True)))
    return weights.map(lambda shard: shard / sums)


def _next_anchor(
    piece: np.ndarray, pivots: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Project out the pivots; return the column with the largest residual, and that residual."""
    residual = piece.copy()
    for pivot in pivots:
        residual -= np.outer(pivot, pivot @ residual)
    column = (residual**2).sum(axis=0).argmax()
    return piece[:, column], residual[:, column]


def _init_topics(
    matrix: DocumentMatrix, count: int, seed: int, max_passes: int
) -> Vectors:
    """Initialise topics from an SVD, since random initialisation often merges distinct topics.

    The top singular vectors are transformed so that each has its own anchor bucket, chosen by
    column pivoting (Damle, Minden and Ying, 2019).
    """
    components, strengths, _ = truncated_svd(matrix, count, seed, max_passes)
    components, pivots = components.materialize(), []
    anchors = np.zeros((len(strengths), len(strengths)))
    for i in range(len(strengths)):
        candidates = components.summaries(partial(_next_anchor, pivots=pivots))
        anchors[:, i], residual = max(
            candidates, key=lambda candidate: (candidate[1] ** 2).sum()
        )
        pivots.append(residual / np.linalg.norm(residual))

    def blend(noise: np.ndarray, anchored: np.ndarray) -> np.ndarray:
        return np.r_[noise[: len(anchored)] + 9 * anchored, noise[len(anchored) :]]

    noise = matrix.random_vectors(count, seed, lambda rng, n: rng.uniform(1, 2, n))
    anchored = components.map(lambda shard: np.linalg.solve(anchors, shard).clip(min=0))
    return _normalize_over_buckets(
        _normalize_over_buckets(noise)
        .map(blend, _normalize_over_buckets(anchored))
        .materialize()
    )


def _fit_topic_proportions(
    block: Block, topics: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's topic proportions and the resulting probability of each entry."""
    proportions = _normalize_rows(np.ones((len(block.sizes), topics.shape[1])))
    probabilities = np.ones(len(block.columns))
    for doc_indices, entries, mask in block.slabs():
        topic_probs = topics.take(block.columns[entries], axis=0)
        counts = (block.counts[entries] * mask)[:, None]
        mixture = proportions[doc_indices, None]
        for _ in range(steps):
            ratios = counts / (mixture @ topic_probs.swapaxes(1, 2))
            mixture = _normalize_rows(
                mixture * (ratios @ topic_probs) + _DOC_TOPIC_PRIOR
            )
        proportions[doc_indices] = mixture[:, 0]
        probabilities[entries[mask]] = (mixture @ topic_probs.swapaxes(1, 2))[:, 0][
            mask
        ]
    return proportions, probabilities


def _accumulate_expected_counts(
    block: Block, topics: np.ndarray, totals: np.ndarray, steps: int
) -> float:
    """Add the block's E-step statistics to ``totals`` and return its negative log-likelihood."""
    proportions, probabilities = _fit_topic_proportions(block, topics, steps)
    block.scatter(block.counts / probabilities, proportions, totals)
    return -(block.counts @ np.log(probabilities))


def _fit_topics(
    matrix: DocumentMatrix, topics: Vectors, count: int, max_passes: int, steps: int
) -> tuple[Vectors, int]:
    e_step = partial(_accumulate_expected_counts, steps=steps)
    loss = np.inf
    for n_passes in range(1, max_passes + 1):
        prev_loss = loss
        totals, loss = matrix.total(e_step, topics, count)
        expected = topics.map(
            lambda topic, total: topic * total + _TOPIC_BUCKET_PRIOR, totals
        )
        topics = _normalize_over_buckets(expected.materialize())
        if prev_loss - loss <= _MIN_GAIN * abs(loss):
            return topics, n_passes
    raise NotConvergedError(max_passes)


def _infer_topic_mixtures(
    block: Block, topics: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    proportions, _ = _fit_topic_proportions(block, topics, steps)
    return block.doc_ids, proportions


def topic_mixtures(
    documents: DataFrame,
    path: str,
    count: int = 10,
    settings: ModelSettings = DEFAULT_MODEL,
    seed: int = 0,
    max_passes: int = 100,
    steps_per_document: int = 8,
) -> DataFrame:
    """Fit and save ``count`` topics; return ``(doc_id, topic, share)`` per document and topic.

    A topic is a distribution over the buckets, excluding those present in every document. A
    document's shares sum to 1, and are uniform if it has no tokens in the remaining buckets. They
    are updated ``steps_per_document`` times per pass. Raises ``NotConvergedError`` if the fit does
    not converge within ``max_passes``.
    """
    matrix = DocumentMatrix(documents, settings)
    initial_topics = _init_topics(matrix, count, seed, max_passes)
    topics, n_passes = _fit_topics(
        matrix, initial_topics, count, max_passes, steps_per_document
    )
    topics_df = matrix.to_table(topics, "topic", "probability")
    models.save(topics_df, path, "topics", settings, n_passes=n_passes)
    infer_mixtures = partial(_infer_topic_mixtures, steps=steps_per_document)
    mixtures = matrix.map(infer_mixtures, topics, "doc_id bigint, shares array<double>")
    return mixtures.select("doc_id", posexplode("shares").alias("topic", "share"))
