"""A small neural network that predicts a masked token from its left and right context.

Each context position has its own embeddings, which are summed and passed through tanh. The output
is a two-level hierarchical softmax (Goodman, "Classes for fast maximum entropy training", 2001):
it predicts the token's group, then its index within the group. Probabilities remain exact, and
each of the two softmaxes has only about sqrt(vocabulary size) outputs.
"""

from math import ceil, prod, sqrt

import numpy as np


class WindowNetwork:
    """Network dimensions and weight matrices, stored as views into one ``parameters`` vector."""

    def __init__(
        self, tokens: int, reach: int, hidden: int, parameters: np.ndarray | None = None
    ):
        self.tokens = tokens
        self.reach = reach
        self.hidden = hidden
        self.side = ceil(sqrt(tokens))
        shapes = {
            "embeddings": (2 * reach * tokens, hidden),
            "group_weights": (self.side, hidden),
            "group_bias": (self.side, 1),
            "group_gates": (self.side, hidden),
            "member_weights": (self.side, hidden),
            "member_bias": (self.side, self.side),
        }
        ends = np.cumsum([prod(shape) for shape in shapes.values()])
        self.parameters = np.zeros(ends[-1], np.float32)
        if parameters is not None:
            self.parameters[:] = parameters
        parts = zip(shapes.items(), np.split(self.parameters, ends[:-1]), strict=True)
        self.weights = {name: part.reshape(shape) for (name, shape), part in parts}

    def __reduce__(self):
        return WindowNetwork, (self.tokens, self.reach, self.hidden, self.parameters)

    @classmethod
    def untrained(
        cls, counts: np.ndarray, reach: int, hidden: int, seed: int
    ) -> "WindowNetwork":
        """Initialize a network whose predictions approximate the unigram distribution."""
        network = cls(len(counts), reach, hidden)
        rng = np.random.default_rng(seed)
        weights, side = network.weights, network.side
        for name in ("group_weights", "member_weights"):
            weights[name][:] = rng.normal(0, 1 / sqrt(hidden), weights[name].shape)
        weights["group_gates"][:] = rng.choice([-1, 1], weights["group_gates"].shape)
        # Smooth the counts so no token has zero probability. Padding slots get negligible mass.
        smoothed = np.append(
            counts + 0.5, np.full(side**2 - len(counts), 1e-9)
        ).reshape(side, side)
        weights["group_bias"][:, 0] = np.log(smoothed.sum(axis=0) / smoothed.sum())
        weights["member_bias"][:] = np.log(smoothed / smoothed.sum(axis=0))
        return network

    def with_parameters(self, parameters: np.ndarray) -> "WindowNetwork":
        """Return a network with the same dimensions and a copy of the given parameters."""
        return WindowNetwork(self.tokens, self.reach, self.hidden, parameters)

    def log_probabilities(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log probability of the token at each position, given only its context."""
        return _ForwardPass(self, sequence, positions).log_probabilities

    def gradients(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> dict[str, tuple]:
        """Return the gradient of the summed loss as (row indices, values) per weight matrix."""
        return _ForwardPass(self, sequence, positions).gradients()


class _ForwardPass:
    """One forward pass over a batch. Logits have one column per example."""

    def __init__(
        self, network: WindowNetwork, sequence: np.ndarray, positions: np.ndarray
    ):
        weights = self.weights = network.weights
        offsets = [*range(-network.reach, 0), *range(1, network.reach + 1)]
        self.inputs = [
            sequence[positions + offset] + i * network.tokens
            for i, offset in enumerate(offsets)
        ]
        self.members, self.groups = np.divmod(sequence[positions], network.side)

        self.state = weights["embeddings"].take(self.inputs[0], axis=0)
        for rows in self.inputs[1:]:
            self.state += weights["embeddings"].take(rows, axis=0)
        np.tanh(self.state, out=self.state)
        self.gates = weights["group_gates"].take(self.groups, axis=0)
        self.gated = self.state * self.gates
        self.group_odds = weights["group_weights"] @ self.state.T
        self.group_odds += weights["group_bias"]
        self.member_odds = weights["member_weights"] @ self.gated.T
        self.member_odds += weights["member_bias"].take(self.groups, axis=1)
        self.log_probabilities = _log_softmax(self.group_odds, self.groups)
        self.log_probabilities += _log_softmax(self.member_odds, self.members)

    def gradients(self) -> dict[str, tuple]:
        weights, all_rows = self.weights, slice(None)
        grad_group_logits = _softmax_gradients(self.group_odds, self.groups)
        grad_member_logits = _softmax_gradients(self.member_odds, self.members)
        group_one_hot = np.eye(len(grad_group_logits), dtype=np.float32)[self.groups]
        grad_gated = grad_member_logits.T @ weights["member_weights"]
        grad_state = (
            grad_group_logits.T @ weights["group_weights"] + grad_gated * self.gates
        )
        grad_preactivation = grad_state * (1 - self.state**2)

        rows, inverse_indices = np.unique_inverse(np.concatenate(self.inputs))
        grad_embeddings = np.zeros((len(rows), grad_preactivation.shape[1]), np.float32)
        for row_offsets in np.split(
            inverse_indices * grad_preactivation.shape[1], len(self.inputs)
        ):
            flat_indices = row_offsets[:, None] + np.arange(grad_preactivation.shape[1])
            np.add.at(
                grad_embeddings.ravel(),
                flat_indices.ravel(),
                grad_preactivation.ravel(),
            )
        return {
            "embeddings": (rows, grad_embeddings),
            "group_weights": (all_rows, grad_group_logits @ self.state),
            "group_bias": (all_rows, grad_group_logits.sum(axis=1, keepdims=True)),
            "group_gates": (all_rows, group_one_hot.T @ (grad_gated * self.state)),
            "member_weights": (all_rows, grad_member_logits @ self.gated),
            "member_bias": (all_rows, grad_member_logits @ group_one_hot),
        }


class Adagrad:
    """In-place row-wise Adagrad. Each row's learning rate decays as squared gradients accumulate."""

    def __init__(self, network: WindowNetwork, learning_rate: float):
        self.network, self.rate = network, learning_rate
        self._squares = {
            name: np.ones(len(matrix), np.float32)
            for name, matrix in network.weights.items()
        }

    def step(self, sequence: np.ndarray, positions: np.ndarray) -> None:
        """Run one optimizer step, masking the token at each position independently."""
        for name, (rows, gradient) in self.network.gradients(
            sequence, positions
        ).items():
            self._squares[name][rows] += (
                np.vecdot(gradient, gradient) / gradient.shape[1]
            )
            step_sizes = self.rate / np.sqrt(self._squares[name][rows])
            self.network.weights[name][rows] -= step_sizes[:, None] * gradient


def _log_softmax(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each column's target log probability. Overwrites logits with unnormalized probabilities."""
    logits -= logits.max(axis=0)
    target_logits = logits[targets, np.arange(len(targets))]
    return target_logits - np.log(np.exp(logits, out=logits).sum(axis=0))


def _softmax_gradients(exp_logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    grad_logits = exp_logits / exp_logits.sum(axis=0)
    grad_logits[targets, np.arange(len(targets))] -= 1
    return grad_logits
