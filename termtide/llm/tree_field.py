"""Tree-structured conditional random field (CRF): exact sum-product inference and training."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from termtide.llm.arrays import Ragged, lengths_to_offsets

_LBFGS_HISTORY_SIZE = 12
_TOLERANCE = 1e-4


class Forest:
    """Trees stored in a single parent array so traversals can be vectorized by level."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray) -> None:
        self.parents = parents
        by_depth = Ragged(
            np.argsort(depths, kind="stable"), lengths_to_offsets(np.bincount(depths))
        )
        self.roots, *self.levels = by_depth.rows()

    def subtree_totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        totals = values.copy()
        for nodes in reversed(self.levels):
            np.add.at(totals, self.parents[nodes], totals[nodes])
        return totals


class NodeFeatures(NamedTuple):
    """CRF inputs: (node, feature) pairs and node kinds, which select the parent-edge potentials."""

    forest: Forest
    kinds: np.ndarray
    nodes: np.ndarray
    features: np.ndarray


def _sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    columns = values.reshape(len(values), -1).T
    sums = np.stack(
        [np.bincount(groups, column, n_groups) for column in columns], axis=1
    )
    return sums.reshape(n_groups, *values.shape[1:])


def _softmax_with_log_norm(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` along the last axis."""
    max_scores = np.maximum.reduce(np.moveaxis(scores, -1, 0).copy())
    exp_scores = np.exp(scores - max_scores[..., None])
    total = exp_scores @ np.ones(scores.shape[-1])
    return exp_scores / total[..., None], max_scores + np.log(total)


class TreeCRF(NamedTuple):
    """Log potentials: unary by (feature, state), pairwise by (child kind, parent state, child state)."""

    unary: np.ndarray
    pairwise: np.ndarray

    def infer(self, inputs: NodeFeatures) -> tuple[np.ndarray, np.ndarray, float]:
        """Return node marginals, parent-child joint marginals and the log partition function."""
        forest = inputs.forest
        inside_scores = _sum_by_group(
            inputs.nodes, self.unary.take(inputs.features, 0), len(inputs.kinds)
        )
        joint = np.zeros((len(inside_scores), *self.pairwise.shape[1:]))
        for nodes in reversed(forest.levels):
            scores = self.pairwise[inputs.kinds[nodes]] + inside_scores[nodes, None, :]
            joint[nodes], message = _softmax_with_log_norm(scores)
            np.add.at(inside_scores, forest.parents[nodes], message)
        marginals = np.zeros_like(inside_scores)
        marginals[forest.roots], log_norms = _softmax_with_log_norm(
            inside_scores[forest.roots]
        )
        for nodes in forest.levels:
            joint[nodes] = level_joint = (
                joint[nodes] * marginals[forest.parents[nodes], :, None]
            )
            marginals[nodes] = np.einsum("npc->nc", level_joint)
        return marginals, joint, float(log_norms.sum())


def fit_tree_crf(
    inputs: NodeFeatures,
    states: np.ndarray,
    shape: tuple[int, int, int],
    l2_penalty: float,
    max_steps: int,
) -> TreeCRF:
    """Fit by L2-regularized maximum likelihood. ``shape`` is (n_features, n_kinds, n_states)."""
    n_features, n_kinds, n_states = shape

    def build_crf(weights: np.ndarray) -> TreeCRF:
        unary, pairwise = np.split(weights, [n_features * n_states])
        return TreeCRF(
            unary.reshape(-1, n_states), pairwise.reshape(-1, n_states, n_states)
        )

    def count_features(marginals: np.ndarray, joint: np.ndarray) -> np.ndarray:
        unary = _sum_by_group(
            inputs.features, marginals.take(inputs.nodes, 0), n_features
        )
        return np.append(unary, _sum_by_group(inputs.kinds, joint, n_kinds))

    one_hot = np.eye(n_states)[states]
    one_hot_pairs = one_hot[inputs.forest.parents, :, None] * one_hot[:, None, :]
    one_hot_pairs[inputs.forest.roots] = 0
    observed = count_features(one_hot, one_hot_pairs)
    # Diagonal preconditioning: frequent features take smaller steps to even out the curvature.
    frequencies = count_features(np.ones_like(one_hot), np.ones_like(one_hot_pairs))
    scale = (1 + frequencies) ** -0.25

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scale
        marginals, joint, log_norm = build_crf(weights).infer(inputs)
        loss = log_norm - observed @ weights + l2_penalty * (weights @ weights) / 2
        return (
            loss,
            (count_features(marginals, joint) - observed + l2_penalty * weights)
            * scale,
        )

    return build_crf(
        _minimize_lbfgs(objective, np.zeros(len(observed)), max_steps) * scale
    )


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with backtracking line search."""
    (loss, gradient), history = objective(params), []
    for _ in range(max_steps):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        while (trial := objective(params + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        history = [*history, (direction, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        improvement, params, (loss, gradient) = (
            loss - trial[0],
            params + direction,
            trial,
        )
        if improvement <= _TOLERANCE * max(loss, 1):
            return params
    raise RuntimeError(f"the fit has not converged in {max_steps} steps")
