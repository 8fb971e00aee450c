"""Propagate model scores to related terms with personalised PageRank over documents and buckets."""

import numpy as np
from pyspark.sql import DataFrame

from termtide.learning.matrix import Block, DocumentMatrix
from termtide.learning.parameters import Vectors
from termtide.operators.model import count_window_tokens
from termtide.operators.weighting import hash_documents
from termtide.operators.windows import select_corpus_window
from termtide.settings import DEFAULT_MODEL, ModelSettings


def _start(matrix: DocumentMatrix, documents: DataFrame) -> Vectors:
    """Return the restart distribution: the model's scores normalised over the matrix columns."""
    window = hash_documents(
        select_corpus_window(documents, matrix.settings), matrix.settings
    )
    buckets, counts = map(np.asarray, count_window_tokens(window).toArrow())
    _, columns, count_indices = np.intersect1d(
        matrix.buckets, buckets, return_indices=True
    )
    scores = np.bincount(columns, counts[count_indices], matrix.width) * matrix.weights
    distribution = scores / (scores.sum() or 1)
    return matrix.vectors(lambda span: distribution[None, span])


def _accumulate_token_counts(block: Block, _: np.ndarray, totals: np.ndarray) -> None:
    block.scatter(block.counts, np.ones((len(block.sizes), 1)), totals)


def _accumulate_flow(block: Block, per_token: np.ndarray, totals: np.ndarray) -> None:
    """Sum each document's token mass and redistribute it to its buckets by edge weight."""
    rows = np.arange(len(block.sizes)).repeat(block.sizes)
    doc_mass = np.bincount(
        rows, block.counts * per_token[block.columns, 0], len(block.sizes)
    )
    block.scatter(
        block.values / np.bincount(rows, block.values)[rows], doc_mass[:, None], totals
    )


def propagate_relevance(
    documents: DataFrame,
    steps: int = 10,
    restart_probability: float = 0.5,
    settings: ModelSettings = DEFAULT_MODEL,
) -> DataFrame:
    """Return ``(bucket, mass)`` for each bucket with positive mass; the masses sum to 1.

    In each step, mass flows from buckets to their documents and on to those documents' buckets,
    in proportion to TF-IDF. A fraction ``restart_probability`` then resets to the initial
    distribution. Documents stay in their partitions, so a step shuffles only per-bucket totals.
    """

    def apply_restart(propagated: np.ndarray, initial: np.ndarray) -> np.ndarray:
        return (1 - restart_probability) * propagated + restart_probability * initial

    matrix = DocumentMatrix(documents, settings)
    mass = initial_mass = _start(matrix, documents)
    n_tokens, _ = matrix.total(_accumulate_token_counts, initial_mass, 1)
    for _ in range(steps):
        propagated, _ = matrix.total(_accumulate_flow, mass.map(np.divide, n_tokens), 1)
        mass = propagated.map(apply_restart, initial_mass)
    return matrix.to_table(mass, "index", "mass").filter("mass > 0").drop("index")
