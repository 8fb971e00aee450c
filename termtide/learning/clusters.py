"""Document clustering with spherical k-means (Dhillon and Modha, 2001)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termtide.learning.matrix import Block, DocumentMatrix, NotConvergedError
from termtide.learning.parameters import Vectors
from termtide.settings import DEFAULT_MODEL, ModelSettings
from termtide.sources import models

# Converged when at most this fraction of documents has a centroid closer by more than _MARGIN.
_REASSIGNMENT_TOLERANCE = 0.01
_MARGIN = 0.0005
# Round cosine similarities before comparing, so identical vectors always get the same cluster.
_DECIMALS = 10


def _stack_vectors(first: Vectors, second: Vectors) -> Vectors:
    return first.map(lambda *shards: np.vstack(shards), second)


def _reassign_clusters(
    matrix: DocumentMatrix, prev_centroids: Vectors, centroids: Vectors, count: int
) -> tuple[Vectors, float]:
    """Return the sum of the document vectors nearest each centroid, and the reassignment rate.

    The rate is the fraction of nonzero documents whose best match in ``centroids`` beats the
    cluster assigned by ``prev_centroids`` by more than ``_MARGIN``.
    """

    def accumulate(
        block: Block, stacked_centroids: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        prev_sims, sims = np.hsplit(block.times(stacked_centroids).round(_DECIMALS), 2)
        nearest = sims.argmax(axis=1)
        assigned_sims = sims[np.arange(len(sims)), prev_sims.argmax(axis=1)]
        flat_indices = (nearest * totals.shape[1]).repeat(block.sizes) + block.columns
        np.add.at(totals.ravel(), flat_indices, block.values)
        return np.count_nonzero(
            [block.sizes > 0, sims.max(axis=1) > assigned_sims + _MARGIN], axis=1
        )

    sums, doc_counts = matrix.total(
        accumulate, _stack_vectors(prev_centroids, centroids), count
    )
    n_assigned, n_reassigned = np.broadcast_to(doc_counts, 2)
    return sums, n_reassigned / max(n_assigned, 1)


def _assign_clusters(
    matrix: DocumentMatrix, assignment_centroids: Vectors, centroids: Vectors
) -> DataFrame:
    """Assign clusters by ``assignment_centroids``; measure cosine similarity to ``centroids``."""

    def assign_block(
        block: Block, stacked_centroids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        assignment_sims, sims = np.hsplit(block.times(stacked_centroids), 2)
        cluster_ids = assignment_sims.round(_DECIMALS).argmax(axis=1)
        cosines = np.minimum(sims[np.arange(len(sims)), cluster_ids], 1.0)
        is_zero = block.sizes == 0
        return (
            block.doc_ids,
            np.ma.array(cluster_ids, mask=is_zero),
            np.ma.array(cosines, mask=is_zero),
        )

    schema = "doc_id bigint, cluster_id int, similarity double"
    return matrix.map(
        assign_block, _stack_vectors(assignment_centroids, centroids), schema
    )


def _reseed_empty_clusters(
    matrix: DocumentMatrix, centroids: Vectors, empty_clusters: np.ndarray
) -> Vectors | None:
    """Reseed empty clusters from the worst-fitting documents. Return None if none is reseeded."""
    if not len(empty_clusters):
        return None
    outliers = (
        _assign_clusters(matrix, centroids, centroids)
        .groupBy(F.round("similarity", _DECIMALS).alias("fit"))
        .agg(F.min("doc_id").alias("doc_id"))
        .filter("fit < 1")
        .orderBy("fit")
        .take(len(empty_clusters))
    )
    if not outliers:
        return None

    def reseed_shard(shard: np.ndarray, seed_shard: np.ndarray) -> np.ndarray:
        reseeded = shard.copy()
        reseeded[empty_clusters[: len(seed_shard)]] = seed_shard
        return reseeded

    seed_vectors, _ = _normalize(matrix.vectors_of([row.doc_id for row in outliers]))
    return centroids.map(reseed_shard, seed_vectors).materialize()


def _normalize(vectors: Vectors) -> tuple[Vectors, np.ndarray]:
    """Return the L2-normalized vectors and the indices of any zero vectors."""
    norms = np.sqrt(sum(vectors.summaries(lambda shard: (shard**2).sum(axis=1))))
    divisors = np.where(norms > 0, norms, 1.0)[:, None]
    return vectors.map(lambda shard: shard / divisors), np.flatnonzero(norms == 0)


def cluster_documents(
    documents: DataFrame,
    path: str,
    count: int = 10,
    settings: ModelSettings = DEFAULT_MODEL,
    seed: int = 0,
    max_passes: int = 100,
) -> DataFrame:
    """Save ``count`` centroids and the IDF used; return ``(doc_id, cluster_id, similarity)``.

    A saved centroid is the sum of its members' unit vectors and serves as the cluster's relevance
    vector. Documents with a zero vector get nulls. Unlike MLlib's k-means, this leaves no cluster
    empty if there are enough distinct vectors. Raises ``NotConvergedError`` if the fit needs more
    than ``max_passes``.
    """
    matrix = DocumentMatrix(documents, settings)
    assignment_centroids = matrix.random_vectors(
        count, seed, lambda rng, n: rng.standard_normal(n)
    )
    sums, _ = _reassign_clusters(
        matrix, assignment_centroids, assignment_centroids, count
    )
    for n_passes in range(1, max_passes + 1):
        centroids, empty_clusters = _normalize(sums)
        reseeded = _reseed_empty_clusters(matrix, centroids, empty_clusters)
        centroids = reseeded or centroids
        next_sums, reassignment_rate = _reassign_clusters(
            matrix, assignment_centroids, centroids, count
        )
        if reassignment_rate <= _REASSIGNMENT_TOLERANCE and not reseeded:
            break
        assignment_centroids, sums = centroids, next_sums
    else:
        raise NotConvergedError(max_passes)
    models.save_idf(matrix.idf, path, settings, matrix.n_docs)
    centroids_df = matrix.to_table(sums, "cluster_id", "score").filter("score > 0")
    models.save(centroids_df, path, "centres", settings, n_passes=n_passes)
    return _assign_clusters(matrix, assignment_centroids, centroids)
