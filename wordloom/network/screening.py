"""Single-precision fast path for token sampling, used when rounding error cannot change the result."""

from functools import cached_property

import numpy as np

from wordloom.network.gradient import SINGLE_PRECISION_FLOOR
from wordloom.network.model import Network

EPSILON = float(np.finfo(np.float32).eps)
# Sampling weights would overflow at temperatures far below this.
MIN_TEMPERATURE = 0.05
# Sampling has two stages: select a group of this many tokens, then a token within the group.
GROUP_SIZE = 64


class ScreeningSampler:
    """Approximates sampling with weights exp(p / T) from a double-precision network.

    Each weight is at least 1, and the total error across all weights is much smaller than that, so only
    the few draws that fall near the boundary between two tokens are ambiguous.
    """

    def __init__(self, network: Network):
        self._network = network
        output_layer = network.layers[-1]
        self._longest = np.linalg.norm(output_layer.weights, axis=1).max()
        self._largest_bias = np.abs(output_layer.bias).max()

    def choose(
        self, contexts: np.ndarray, draws: np.ndarray, temperature: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each draw's token and whether it is guaranteed to match the double-precision result.

        All but the largest x = p / T are small, so their weights use the Taylor approximation 1 + x + x**2 / 2. A
        group's weight then follows from its sums of x and x**2, and only the selected group needs per-token weights.
        """
        hidden = self._network.hidden(contexts)
        rows = np.arange(len(contexts))
        top_tokens, odds = self._odds(hidden)
        sums = np.einsum("cgt->cg", odds).astype(np.float64)
        sum_squares = np.vecdot(odds, odds).astype(np.float64)
        max_scores = 1 / (temperature * (1 + sums.sum(axis=1)))
        group_weights = self._group_sizes + max_scores[:, None] * (
            sums + max_scores[:, None] / 2 * sum_squares
        )
        group_weights[rows, top_tokens // GROUP_SIZE] += np.expm1(max_scores)
        group_ends = group_weights.cumsum(axis=1)
        targets = (draws * group_ends[:, -1])[:, None]
        group_ids = (group_ends >= targets).argmax(axis=1)

        scores = odds[rows, group_ids] * max_scores[:, None]
        has_top = top_tokens // GROUP_SIZE == group_ids
        weights = 1 + scores + scores**2 / 2
        weights[has_top, top_tokens[has_top] % GROUP_SIZE] = np.exp(max_scores[has_top])
        boundaries = np.column_stack(
            [group_ends[rows, group_ids] - group_weights[rows, group_ids], weights]
        ).cumsum(axis=1)
        tokens = group_ids * GROUP_SIZE + (boundaries[:, 1:] >= targets).argmax(axis=1)
        error_bound = self._doubt(
            hidden,
            max_scores,
            max_scores * np.sqrt(sum_squares.sum(axis=1)),
            temperature,
        )
        return tokens, np.abs(boundaries - targets).min(axis=1) > error_bound

    @cached_property
    def _group_sizes(self) -> np.ndarray:
        num_classes = self._network.shape.outputs
        return np.diff(np.arange(0, num_classes, GROUP_SIZE), append=num_classes)

    @cached_property
    def _weights(self) -> np.ndarray:
        """Output layer weights with the bias as an extra column, edge-padded to a multiple of ``GROUP_SIZE`` rows."""
        output_layer = self._network.layers[-1]
        weights = np.hstack(
            [output_layer.weights, output_layer.bias[:, None]], dtype=np.float32
        )
        return np.pad(weights, [(0, -len(weights) % GROUP_SIZE), (0, 0)], mode="edge")

    def _odds(self, hidden: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's top token and the other tokens' probabilities relative to it, by group."""
        num_classes = self._network.shape.outputs
        values = (
            np.hstack([hidden, np.ones((len(hidden), 1))], dtype=np.float32)
            @ self._weights.T
        )
        rows = np.arange(len(values))
        top_tokens = np.minimum(values.argmax(axis=1), num_classes - 1)
        values -= values[rows, top_tokens][:, None]
        if values.min() < SINGLE_PRECISION_FLOOR:
            values.clip(SINGLE_PRECISION_FLOOR, 0, out=values)
        np.exp(values, out=values)
        values[rows, top_tokens] = values[:, num_classes:] = 0
        return top_tokens, values.reshape(len(values), -1, GROUP_SIZE)

    def _doubt(
        self,
        hidden: np.ndarray,
        max_scores: np.ndarray,
        tail_norm: np.ndarray,
        temperature: float,
    ) -> np.ndarray:
        """Bound the total error in each context's weights, given its largest p / T and the L2 norm of the rest."""
        logit_bound = (
            np.linalg.norm(hidden, axis=1) * self._longest + self._largest_bias
        )
        with np.errstate(over="ignore"):
            relative_error = np.expm1(
                2 * EPSILON * ((hidden.shape[1] + 5) * logit_bound + GROUP_SIZE)
            )
            rounding_error = (
                relative_error / temperature * np.exp(max_scores * (1 + relative_error))
            )
        return rounding_error + tail_norm**3 * np.exp(tail_norm) / 6
