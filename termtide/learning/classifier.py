"""Document relevance classification, trained on reader-provided labels."""

import logging
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from termtide.learning.matrix import Block, DocumentMatrix, NotConvergedError
from termtide.learning.parameters import Vectors
from termtide.operators.evaluation import compute_ranking_auc
from termtide.settings import DEFAULT_MODEL, ModelSettings
from termtide.sources import models, tables

log = logging.getLogger(__name__)

# The intercept applies to every document, so scale its step down to that of a common term.
_INTERCEPT_STEP_SCALE = 0.01
_GRADIENT_TOLERANCE = 0.02


def _predict(block: Block, weights: np.ndarray, intercept: float) -> np.ndarray:
    """Return each document's probability, given one weight per column and the intercept."""
    # Sum entry by entry so identical texts get bitwise-identical results in any block.
    rows = np.arange(len(block.sizes)).repeat(block.sizes)
    margins = np.bincount(
        rows, block.values * weights[block.columns, 0], len(block.sizes)
    )
    return (1 + np.tanh((margins + intercept) / 2)) / 2


def _accumulate_vectors(
    block: Block,
    weights: np.ndarray,
    totals: np.ndarray,
    intercept: float | None = None,
) -> float:
    """Add the weighted document vectors to ``totals`` and return the weighted document count.

    Each document is weighted by its predicted probability if ``intercept`` is given, else by 1.
    """
    doc_weights = (
        np.ones(len(block.sizes))
        if intercept is None
        else _predict(block, weights, intercept)
    )
    block.scatter(block.values, doc_weights[:, None], totals)
    return doc_weights.sum()


def _step_size_terms(
    slope: np.ndarray | float, before: np.ndarray | float
) -> np.ndarray:
    """Return the dot products for the convergence check and the Barzilai-Borwein step size.

    ``slope`` is the current gradient and ``before`` is the previous one.
    """
    delta = slope - before
    return np.array(
        [np.vdot(slope, slope), np.vdot(delta, delta), np.vdot(delta, before)]
    )


def _fit_logistic_regression(
    matrix: DocumentMatrix, examples: DataFrame, max_passes: int
) -> tuple[Vectors, float, int]:
    """Fit logistic regression with a standard normal prior by Barzilai-Borwein gradient descent.

    On unit vectors this converges in about ten passes. MLlib rescales every feature to unit
    variance, which with so many rare terms leaves it far from the optimum after a hundred.
    """
    training = matrix.subset(examples)
    positives = matrix.subset(examples.filter("relevant"))
    weights, intercept = (
        matrix.vectors(lambda span: np.zeros((1, span.stop - span.start))),
        0.0,
    )
    observed, n_positives = positives.total(_accumulate_vectors, weights, 1)

    def compute_gradient(
        current_weights: Vectors, intercept: float
    ) -> tuple[Vectors, float]:
        expected, n_expected = training.total(
            partial(_accumulate_vectors, intercept=intercept), current_weights, 1
        )
        grad = expected.map(
            lambda pred, obs, weight: pred - obs + weight, observed, current_weights
        )
        return grad.materialize(), n_expected - n_positives + intercept

    def apply_gradient(
        weight: np.ndarray, slope: np.ndarray, step_size: float
    ) -> np.ndarray:
        return weight - step_size * slope

    grad, intercept_grad = compute_gradient(weights, intercept)
    grad_norm_sq = sum(grad.summaries(lambda shard: np.vdot(shard, shard)))
    grad_norm_sq += _INTERCEPT_STEP_SCALE * intercept_grad**2
    initial_grad_norm = np.sqrt(grad_norm_sq)
    step_size, n_passes = 1 / max(initial_grad_norm, 1), 0
    while np.sqrt(grad_norm_sq) > _GRADIENT_TOLERANCE * initial_grad_norm:
        if n_passes == max_passes:
            raise NotConvergedError(max_passes)
        n_passes += 1
        weights = weights.map(
            partial(apply_gradient, step_size=step_size), grad
        ).materialize()
        intercept -= step_size * _INTERCEPT_STEP_SCALE * intercept_grad
        prev_grad = grad
        prev_intercept_grad = intercept_grad
        grad, intercept_grad = compute_gradient(weights, intercept)
        intercept_terms = _INTERCEPT_STEP_SCALE * _step_size_terms(
            intercept_grad, prev_intercept_grad
        )
        grad_norm_sq, delta_norm_sq, delta_dot_prev = (
            sum(grad.summaries(_step_size_terms, prev_grad)) + intercept_terms
        )
        step_size *= -delta_dot_prev / delta_norm_sq
    return weights, intercept, n_passes


def _score_block(
    block: Block, weights: np.ndarray, intercept: float
) -> tuple[np.ndarray, ...]:
    return block.doc_ids, _predict(block, weights, intercept)


def train_relevance_classifier(
    documents: DataFrame,
    labels: DataFrame,
    path: str,
    test_from: datetime,
    settings: ModelSettings = DEFAULT_MODEL,
    max_passes: int = 100,
) -> DataFrame:
    """Train on labels created before ``test_from`` and return ``(doc_id, subset, probability)``.

    ``subset`` is ``train``, ``test`` or ``unmarked``. Saves the following under ``path``: the
    ``weights`` and intercept, the ``idf`` used, the ``probabilities``, and the ranking ``quality``
    on the test set. Raises ``NotConvergedError`` if the fit needs more than ``max_passes``.
    """
    examples = labels.filter(col("relevant").isNotNull()).select(
        "doc_id",
        "relevant",
        when(col("marked_at") < test_from, "train").otherwise("test").alias("subset"),
    )
    matrix = DocumentMatrix(documents, settings)
    coefficients, intercept, n_passes = _fit_logistic_regression(
        matrix, examples.filter("subset = 'train'"), max_passes
    )

    models.save_idf(matrix.idf, path, settings, matrix.n_docs)
    weights = matrix.to_table(coefficients, "index", "weight").filter("weight != 0")
    metadata = {"intercept": intercept, "n_passes": n_passes}
    models.save(weights.drop("index"), path, "weights", settings, **metadata)
    predict = partial(_score_block, intercept=intercept)
    predictions = (
        matrix.map(predict, coefficients, "doc_id bigint, probability double")
        .join(examples, "doc_id", "left")
        .fillna({"subset": "unmarked"})
        .transform(tables.write_table, path, "probabilities")
    )

    test_scores = predictions.filter("subset = 'test'").withColumnRenamed(
        "probability", "score"
    )
    quality = tables.write_table(
        compute_ranking_auc(test_scores), path, "quality"
    ).first()
    log.info("ranking quality on the test documents: %s", quality.asDict())
    return predictions.select("doc_id", "subset", "probability")
