"""Scoring and sampling with a trained network, in double precision."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

import numpy as np

from wordloom.defaults import TEMPERATURE
from wordloom.network.arrays import iter_slices
from wordloom.network.model import Network, NetworkShape
from wordloom.network.screening import MIN_TEMPERATURE, ScreeningSampler

# A task keeps tables of at most this many doubles (128 MiB) and fills them in cache-sized blocks.
TABLE_CELLS = 1 << 24
BLOCK_CELLS = 1 << 18


class ContextRowCache:
    """A row of values for each context, such as its next-token log-probabilities.

    With a window of one there are only as many contexts as tokens. If a row for each fits the
    table, it is computed on first use and kept, so the cost no longer grows with the text.
    """

    def __init__(
        self, shape: NetworkShape, compute: Callable[[np.ndarray], np.ndarray]
    ):
        self._compute = compute
        # The last row belongs to the empty context, whose token is -1.
        rows = shape.tokens + 1
        self._keeps = shape.window == 1 and rows * shape.outputs <= TABLE_CELLS
        self._block = max(BLOCK_CELLS // shape.outputs, 1)
        if self._keeps:
            self._table = np.empty((rows, shape.outputs))
            self._filled = np.zeros(rows, dtype=bool)

    def groups(self, contexts: np.ndarray):
        """Yield (members, table, rows): ``table[rows]`` holds the values of ``contexts[members]``."""
        if self._keeps:
            rows = contexts[:, 0] % len(self._table)
            fresh = np.unique(contexts[~self._filled[rows], 0])
            for span in iter_slices(len(fresh), self._block):
                self._table[fresh[span]] = self._compute(fresh[span, None])
            self._filled[fresh] = True
            yield slice(None), self._table, rows
            return
        distinct, rows = np.unique(contexts, axis=0, return_inverse=True)
        order = np.argsort(rows.ravel())
        rows = rows.ravel()[order]
        for span in iter_slices(len(distinct), self._block):
            own = slice(*rows.searchsorted((span.start, span.stop)))
            yield order[own], self._compute(distinct[span]), rows[own] - span.start


@dataclass(frozen=True)
class SamplingConfig:
    """How the next token is chosen from the probabilities p.

    ``exp`` weighs tokens by exp(p / T), which is close to uniform and very varied. ``power`` weighs
    them by p ** (1 / T), the usual temperature. ``greedy`` takes the most probable token.
    """

    mode: Literal["exp", "power", "greedy"] = "exp"
    temperature: float = TEMPERATURE

    def __post_init__(self):
        if self.mode not in ("exp", "power", "greedy") or self.temperature <= 0:
            raise ValueError(f"not a valid way to sample: {self}")

    def running_sums(self, log_probs: np.ndarray) -> np.ndarray:
        """Per row, the running sum of the tokens' chances to be chosen."""
        if self.mode == "greedy":
            # No draw, not even 0, is reached before the likeliest token.
            return np.where(
                np.arange(log_probs.shape[1]) < log_probs.argmax(axis=1)[:, None],
                -1.0,
                1.0,
            )
        scores = np.exp(log_probs) if self.mode == "exp" else log_probs
        weights = scores - scores.max(axis=1, keepdims=True)
        weights /= self.temperature
        np.exp(weights, out=weights)
        weights /= weights.sum(axis=1, keepdims=True)
        return weights.cumsum(axis=1, out=weights)


class Predictor:
    """A network as one task uses it."""

    def __init__(self, network: Network):
        self.window = network.shape.window
        self._shape = network.shape
        network = network.astype(np.float64)
        self._log_probs = ContextRowCache(network.shape, network.log_probs)
        self._screen = ScreeningSampler(network)
        self._running_sums: dict[SamplingConfig, ContextRowCache] = {}

    def log_prob(self, contexts: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """ln p(label | context) for each row."""
        result = np.empty(len(labels))
        for members, table, rows in self._log_probs.groups(contexts):
            result[members] = table[rows, labels[members]]
        return result

    def rank(
        self, contexts: np.ndarray, labels: np.ndarray, count: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``log_prob``, and each row's ``count`` likeliest tokens with their probabilities; ties go to the lowest."""
        size = (len(labels), min(count, self._shape.outputs))
        log_prob = np.empty(len(labels))
        tokens = np.empty(size, dtype=np.int64)
        probs = np.empty(size)
        for members, table, rows in self._log_probs.groups(contexts):
            log_prob[members] = table[rows, labels[members]]
            used, which = np.unique(rows, return_inverse=True)
            remaining = table[used]
            for place in range(size[1]):
                best = remaining.argmax(axis=1)
                remaining[np.arange(len(used)), best] = -np.inf
                tokens[members, place] = best[which]
                probs[members, place] = np.exp(table[rows, best[which]])
        return log_prob, tokens, probs

    def continuation(
        self,
        contexts: np.ndarray,
        draws: np.ndarray,
        sampling: SamplingConfig,
        scored: bool = True,
    ):
        """One token per column of ``draws`` for each context, and their mean -ln p, which is NaN unless ``scored``."""
        contexts = contexts.copy()
        everyone = np.arange(len(contexts))
        lengths = (contexts >= 0).sum(axis=1)
        tokens = np.empty(draws.shape, dtype=np.int64)
        loss = np.full(len(contexts), 0.0 if scored else np.nan)
        for step in range(draws.shape[1]):
            tokens[:, step] = self._choose(contexts, draws[:, step], sampling)
            if scored:
                loss -= self.log_prob(contexts, tokens[:, step])
            full = lengths + step >= self.window
            contexts[full, :-1] = contexts[full, 1:]
            contexts[everyone, np.minimum(lengths + step, self.window - 1)] = tokens[
                :, step
            ]
        return tokens, loss / draws.shape[1]

    def _choose(
        self, contexts: np.ndarray, draws: np.ndarray, sampling: SamplingConfig
    ) -> np.ndarray:
        if (
            self.window == 1
            or sampling.mode != "exp"
            or sampling.temperature < MIN_TEMPERATURE
        ):
            return self._choose_exactly(contexts, draws, sampling)
        chosen = np.empty(len(contexts), dtype=np.int64)
        sure = np.empty(len(contexts), dtype=bool)
        for span in iter_slices(len(contexts), BLOCK_CELLS // self._shape.outputs):
            chosen[span], sure[span] = self._screen.choose(
                contexts[span], draws[span], sampling.temperature
            )
        if not sure.all():
            chosen[~sure] = self._choose_exactly(
                contexts[~sure], draws[~sure], sampling
            )
        return chosen

    def _choose_exactly(
        self, contexts: np.ndarray, draws: np.ndarray, sampling: SamplingConfig
    ) -> np.ndarray:
        if sampling not in self._running_sums:
            self._running_sums[sampling] = ContextRowCache(
                self._shape,
                lambda block: sampling.running_sums(self._distributions(block)),
            )
        chosen = np.empty(len(contexts), dtype=np.int64)
        width = self._shape.outputs
        for members, table, rows in self._running_sums[sampling].groups(contexts):
            starts = rows * width
            chosen[members] = (
                searchsorted_segments(
                    table.ravel(), starts, starts + width, draws[members]
                )
                - starts
            )
        return chosen

    def _distributions(self, contexts: np.ndarray) -> np.ndarray:
        result = np.empty((len(contexts), self._shape.outputs))
        for members, table, rows in self._log_probs.groups(contexts):
            result[members] = table[rows]
        return result


def searchsorted_segments(
    sums: np.ndarray, starts: np.ndarray, stops: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """For each ascending stretch ``sums[start:stop]``, the first index that reaches its target, else its start."""
    found, last = starts.copy(), stops - 1
    for power in reversed(range(int((stops - starts).max()).bit_length())):
        stride = 1 << power
        found += stride * (sums.take(np.minimum(found + (stride - 1), last)) < targets)
    return np.where(found < stops, found, starts)
