"""Tree-structured conditional random field with exact inference by sum-product message passing.

Each node has one potential per (parent state, node state) pair, log-linear in the node's features.
Root nodes use 0 as their parent state. Computation is vectorized across many trees, one level at
a time.
"""

from itertools import pairwise

import numpy as np

from scorelake.llm.arrays import sizes_to_offsets
from scorelake.llm.lbfgs import minimize


class Trees:
    """A forest stored as parent indices. The parent index of a root (depth 0) is ignored."""

    def __init__(self, parents: np.ndarray, depths: np.ndarray):
        self._order = np.argsort(depths, kind="stable")
        self._rank = np.argsort(self._order)
        self._parents = self._rank[parents[self._order]]
        self._levels = [
            slice(*bounds) for bounds in pairwise(sizes_to_offsets(np.bincount(depths)))
        ]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values[self._order].astype(np.float64)
        for level in self._levels[:0:-1]:
            np.add.at(sums, self._parents[level], sums[level].copy())
        return sums[self._rank]

    def sum_above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values[self._order].astype(np.float64)
        for level in self._levels[1:]:
            sums[level] += sums[self._parents[level]]
        return sums[self._rank]

    def sum_product(self, log_potentials: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the pairwise marginals and the log-partition function summed over all trees.

        Potentials and marginals are indexed by (parent state, node state, node).
        """
        pair_beliefs = log_potentials.take(self._order, axis=2).astype(np.float64)
        child_messages = np.zeros(pair_beliefs.shape[1:])
        # Upward pass: marginalize out each node's state and store P(state | parent state).
        for level in reversed(self._levels):
            beliefs = pair_beliefs[:, :, level]
            beliefs += child_messages[:, level]
            max_beliefs = beliefs.max(axis=1, keepdims=True)
            np.exp(beliefs - max_beliefs, out=beliefs)
            normalizers = beliefs.sum(axis=1, keepdims=True)
            beliefs /= normalizers
            messages = (max_beliefs + np.log(normalizers))[:, 0]
            if level.start:
                for incoming, outgoing in zip(child_messages, messages):
                    np.add.at(incoming, self._parents[level], outgoing)
        # Downward pass: multiply the conditionals by the parent marginal to get pairwise marginals.
        pair_beliefs[1:, :, self._levels[0]] = 0
        for parent_level, level in pairwise(self._levels):
            marginals = pair_beliefs[:, :, parent_level].sum(axis=0)
            pair_beliefs[:, :, level] *= marginals.take(
                self._parents[level] - parent_level.start, 1
            )[:, None]
        return pair_beliefs.take(self._rank, axis=2), messages[0].sum()


def log_potentials(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute log-potentials from (parent state, state, feature) weights and per-node features."""
    return np.tensordot(weights.astype(features.dtype), features, axes=(2, 1))


def fit_potentials(
    parents: np.ndarray,
    depths: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    *,
    states: int,
    penalty: float,
) -> np.ndarray:
    """Fit the weights that maximize the penalized likelihood of the node ``labels``.

    The weights are the sum of a per-parent-state component and a shared component, so a feature's
    effect generalizes to parent states it was never observed with.
    """
    trees = Trees(parents, depths)
    shape = (states + 1, states, features.shape[1])
    mixing_matrix = np.column_stack([np.eye(states), np.full(states, 2)])
    observed = np.where(depths > 0, labels[parents], 0), labels, np.arange(len(labels))

    def to_weights(params: np.ndarray) -> np.ndarray:
        return np.tensordot(mixing_matrix, params.reshape(shape), axes=1)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        potentials = log_potentials(to_weights(params), features)
        residuals, log_partition = trees.sum_product(potentials)
        residuals[observed] -= 1
        gradient = residuals.reshape(states**2, -1).astype(features.dtype) @ features
        loss = log_partition - potentials[observed].sum(dtype=np.float64)
        return loss, (mixing_matrix.T @ gradient.reshape(states, -1)).ravel()

    return to_weights(minimize(objective, np.prod(shape), penalty, max_steps=150))
