"""A conditional random field on trees, with exact marginals by sum-product message passing."""

from dataclasses import dataclass

import numpy as np

from freguesia.llm.descent import minimise_with_adam


class Trees:
    """A forest stored as arrays and processed level by level. A root is its own parent."""

    def __init__(self, parents: list[int], depths: list[int]):
        self.parents = np.array(parents)
        depths = np.array(depths)
        self.roots, *self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        )[:-1]

    def sum_below(self, values: np.ndarray) -> np.ndarray:
        """Return the sum of ``values`` over each node's subtree."""
        sums = values.astype(np.int64)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def inherit(self, values: np.ndarray) -> np.ndarray:
        """Return the first non-zero value on the path from each node to its root."""
        inherited = values.copy()
        for nodes in self.levels:
            inherited[nodes] = np.where(
                values[nodes], values[nodes], inherited[self.parents[nodes]]
            )
        return inherited


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _sum_by(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    return np.column_stack(
        [
            np.bincount(groups, column, n_groups)
            for column in values.reshape(len(groups), -1).T
        ]
    )


@dataclass(frozen=True)
class TreeModel:
    """Log potentials: ``node_weights[feature, state]`` and ``edge_weights[edge type, parent state, child state]``.

    Each node has a row of feature indices and the type of the edge to its parent.
    """

    node_weights: np.ndarray
    edge_weights: np.ndarray

    def marginals(
        self,
        trees: Trees,
        features: np.ndarray,
        edge_types: np.ndarray,
        max_effective_children: float = np.inf,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the state marginals of each node and the pairwise marginals of each parent and child.

        Siblings are correlated, so weak evidence from thousands of them would make the parent overconfident.
        Messages from a node's children are therefore scaled to a total weight of at most ``max_effective_children``.
        """
        potentials = np.exp(self.edge_weights)
        message_weights = np.minimum(
            max_effective_children / np.bincount(trees.parents)[trees.parents], 1
        )
        scores = sum(self.node_weights[column] for column in features.T)
        conditionals = np.zeros((len(scores), *potentials.shape[1:]))
        for nodes in reversed(trees.levels):
            joint = potentials[edge_types[nodes]] * _softmax(scores[nodes])[:, None, :]
            upward_messages = joint.sum(axis=2)
            conditionals[nodes] = joint / upward_messages[:, :, None]
            for state, log_messages in enumerate(
                np.log(upward_messages).T * message_weights[nodes]
            ):
                np.add.at(scores[:, state], trees.parents[nodes], log_messages)

        node_marginals = np.empty_like(scores)
        edge_marginals = conditionals
        node_marginals[trees.roots] = _softmax(scores[trees.roots])
        for nodes in trees.levels:
            edge_marginals[nodes] *= node_marginals[trees.parents[nodes], :, None]
            node_marginals[nodes] = edge_marginals[nodes].sum(axis=1)
        return node_marginals, edge_marginals

    def fitted(
        self,
        trees: Trees,
        features: np.ndarray,
        edge_types: np.ndarray,
        labels: np.ndarray,
        l2_penalty: float = 0.1,
    ) -> "TreeModel":
        """Fit a new model by maximising the L2-penalised likelihood of ``labels``, starting from these weights."""
        node_targets = np.eye(self.node_weights.shape[1])[labels]
        edge_targets = node_targets[trees.parents, :, None] * node_targets[:, None, :]
        edge_targets[trees.roots] = 0

        def build_model(weights: np.ndarray) -> TreeModel:
            node_params, edge_params = np.split(weights, [self.node_weights.size])
            return TreeModel(
                node_params.reshape(self.node_weights.shape),
                edge_params.reshape(self.edge_weights.shape),
            )

        def compute_gradient(weights: np.ndarray) -> np.ndarray:
            node_marginals, edge_marginals = build_model(weights).marginals(
                trees, features, edge_types
            )
            errors = np.asfortranarray(node_marginals - node_targets)
            node_gradient = sum(
                _sum_by(column, errors, len(self.node_weights)) for column in features.T
            )
            edge_gradient = _sum_by(
                edge_types, edge_marginals - edge_targets, len(self.edge_weights)
            )
            return np.append(node_gradient, edge_gradient) + l2_penalty * weights

        return build_model(
            minimise_with_adam(
                compute_gradient,
                np.append(self.node_weights, self.edge_weights),
                100,
                step_size=0.3,
            )
        )
