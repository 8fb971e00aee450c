"""Latent semantic analysis: the top singular vectors of the corpus's TF-IDF matrix."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from termtide.learning.matrix import Block, DocumentMatrix, NotConvergedError
from termtide.learning.parameters import Vectors
from termtide.settings import DEFAULT_MODEL, ModelSettings
from termtide.sources import models

_N_OVERSAMPLES = 14
_MIN_GAIN = 0.005
_EPSILON = 1e-12


def _orthonormalize(vectors: Vectors, shard_offsets: Vectors) -> Vectors:
    """Compute the Q factor from per-shard QR decompositions (TSQR; Demmel et al., 2012).

    ``shard_offsets`` holds each shard's first column index. The leading columns of the full matrix
    determine the signs, so they bypass the per-shard QR to keep the result independent of sharding.
    """

    def factorize_shard(
        shard: np.ndarray, offset: int
    ) -> tuple[np.ndarray, int, np.ndarray]:
        leading, rest = np.split(shard.T, [max(len(shard) - offset, 0)])
        q, r = np.linalg.qr(rest)
        return q, offset, np.r_[leading, r]

    def reconstruct_q(shard_qr: tuple[np.ndarray, int, np.ndarray]) -> np.ndarray:
        q, offset, r = shard_qr
        leading, q_block = np.split(q_blocks[offset], [len(r) - q.shape[1]])
        return np.r_[leading, q @ q_block].T

    factors = vectors.map(factorize_shard, shard_offsets).materialize()
    offsets, r_factors = zip(*factors.summaries(lambda shard_qr: shard_qr[1:]))
    ends = np.cumsum([len(r) for r in r_factors])
    q_blocks = dict(zip(offsets, np.split(np.linalg.qr(np.vstack(r_factors))[0], ends)))
    return factors.map(reconstruct_q)


def truncated_svd(
    matrix: DocumentMatrix, count: int, seed: int, max_passes: int
) -> tuple[Vectors, np.ndarray, int]:
    """Return the top right singular vectors, their squared singular values and the pass count.

    Uses subspace iteration (Halko, Martinsson and Tropp, 2011), oversampled to converge faster.
    """

    def accumulate_gram_product(
        block: Block, basis: np.ndarray, sketch: np.ndarray
    ) -> None:
        block.scatter(block.values, block.times(basis), sketch)

    if not matrix.width:
        return matrix.vectors(lambda _: np.zeros((0, 0))), np.zeros(0), 0
    n_vectors = min(count + _N_OVERSAMPLES, matrix.width)
    energy = 0.0
    sketch = matrix.random_vectors(
        n_vectors, seed, lambda rng, n: rng.standard_normal(n)
    )
    shard_offsets = matrix.vectors(lambda span: span.start)
    for n_passes in range(1, max_passes + 1):
        basis = _orthonormalize(sketch, shard_offsets)
        sketch, _ = matrix.total(accumulate_gram_product, basis, n_vectors)
        eigvals, eigvecs = np.linalg.eigh(sum(sketch.summaries(np.inner, basis)))
        prev_energy = energy
        energy = eigvals[-count:].sum()
        if energy - prev_energy <= _MIN_GAIN * energy:
            top = np.flatnonzero(eigvals > _EPSILON * eigvals[-1])[::-1][:count]
            return (
                basis.map(partial(np.matmul, eigvecs[:, top].T)),
                eigvals[top],
                n_passes,
            )
    raise NotConvergedError(max_passes)


def learn_themes(
    documents: DataFrame,
    path: str,
    count: int = 10,
    settings: ModelSettings = DEFAULT_MODEL,
    seed: int = 0,
    max_passes: int = 100,
) -> DataFrame:
    """Save up to ``count`` themes and the IDF used; return ``(theme, bucket, loading, strength)``.

    A theme's strength is the sum of its squared dot products with the documents' unit vectors.
    Themes are numbered from 1 by descending strength; the matrix rank limits how many there are.
    Raises ``NotConvergedError`` if the fit does not converge within ``max_passes``.
    """
    matrix = DocumentMatrix(documents, settings)
    components, strengths, n_passes = truncated_svd(matrix, count, seed, max_passes)
    strength = lit(strengths.tolist()).cast("array<double>")[col("index")]
    themes = matrix.to_table(components, "index", "loading").select(
        (col("index") + 1).alias("theme"),
        "bucket",
        "loading",
        strength.alias("strength"),
    )
    models.save_idf(matrix.idf, path, settings, matrix.n_docs)
    return models.save(themes, path, "themes", settings, n_passes=n_passes).rows
