"""The next-token network: embeddings, self-attention, ReLU layers and a softmax."""

from dataclasses import dataclass

import numpy as np

from wordloom.network.attention import build_context_features

# Every task holds the whole network in memory, so cap its size at 256 MiB in single precision.
MAX_PARAMETERS = 1 << 26


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. If ``attends`` is false, the input is the raw embedding of a single context token."""

    tokens: int
    embedding_size: int
    window: int
    units: tuple[int, ...]
    attends: bool = True

    def __post_init__(self):
        if min(self.tokens, self.embedding_size, self.window, *self.units) < 1:
            raise ValueError(f"all sizes must be positive: {self}")
        if self.window > 1 and not self.attends:
            raise ValueError("a window of several tokens needs attention")
        if self.parameters > MAX_PARAMETERS:
            raise ValueError(
                f"{self.parameters} parameters exceed the limit of {MAX_PARAMETERS}"
            )

    @property
    def layers(self) -> list[tuple[int, int]]:
        """Weight matrix shape (units, input_dim) of each layer."""
        return list(zip(self.units, (self.window * self.embedding_size, *self.units)))

    @property
    def outputs(self) -> int:
        """Number of softmax output classes."""
        return self.units[-1]

    @property
    def parameters(self) -> int:
        """Total number of embedding and layer parameters."""
        return self.tokens * self.embedding_size + sum(
            units * (input_dim + 1) for units, input_dim in self.layers
        )


@dataclass(frozen=True)
class Layer:
    """Views of one layer's parameters, starting at ``offset`` in the flat parameter vector."""

    offset: int
    weights: np.ndarray
    bias: np.ndarray


class Network:
    """Network backed by a flat parameter vector: embeddings, then each layer's weights (by unit) and biases."""

    def __init__(self, shape: NetworkShape, params: np.ndarray | None = None):
        self.shape = shape
        self.params = (
            np.zeros(shape.parameters, np.float32) if params is None else params
        )
        offset = shape.tokens * shape.embedding_size
        self.embeddings = self.params[:offset].reshape(
            shape.tokens, shape.embedding_size
        )
        self.layer_params = self.params[offset:]
        self.layers: list[Layer] = []
        for units, input_dim in shape.layers:
            bias_offset = offset + units * input_dim
            weights = self.params[offset:bias_offset].reshape(units, input_dim)
            self.layers.append(
                Layer(offset, weights, self.params[bias_offset : bias_offset + units])
            )
            offset = bias_offset + units

    def __reduce__(self):
        return Network, (self.shape, self.params)

    def astype(self, dtype: type) -> "Network":
        """Return a copy with the parameters cast to ``dtype``."""
        return Network(self.shape, self.params.astype(dtype))

    def norm(self) -> float:
        """Return the L2 norm of all layer weights and biases."""
        return float(np.sqrt(np.square(self.layer_params, dtype=np.float64).sum()))

    def features(self, contexts: np.ndarray) -> np.ndarray:
        """Return the first layer's input features for each row of context tokens."""
        if self.shape.attends:
            return build_context_features(self.embeddings, contexts)
        return self.embeddings[contexts[:, 0]] * (contexts >= 0)

    def hidden(self, contexts: np.ndarray) -> np.ndarray:
        """Return the activations that feed the output layer."""
        activations = self.features(contexts)
        for layer in self.layers[:-1]:
            activations = np.maximum(activations @ layer.weights.T + layer.bias, 0)
        return activations

    def logits(self, contexts: np.ndarray) -> np.ndarray:
        """Return the output layer's scores before the softmax."""
        logits = self.hidden(contexts) @ self.layers[-1].weights.T
        logits += self.layers[-1].bias
        return logits

    def log_probs(self, contexts: np.ndarray) -> np.ndarray:
        """Return the next-token log-probabilities for each context."""
        return log_softmax(self.logits(contexts))


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to log-probabilities, in place."""
    logits -= logits.max(axis=1, keepdims=True)
    logits -= np.log(np.exp(logits).sum(axis=1, keepdims=True))
    return logits
