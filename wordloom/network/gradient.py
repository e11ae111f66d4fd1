"""Cross-entropy loss and gradient computation for a batch."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from wordloom.network.arrays import (
    flatten_lists,
    get_list_lengths,
    iter_slices,
    to_padded_matrix,
)
from wordloom.network.attention import self_attention_backward, embed_with_positions
from wordloom.network.memory import Workspace
from wordloom.network.model import Layer, Network

# Layers are processed in blocks of this many weights, so each block stays in the CPU cache
# from gradient computation through the optimizer update.
PIECE = 48_000
# OpenBLAS runs matmuls of up to this many multiplications in place, without repacking the operands.
SMALL_MATMUL_MAX_OPS = 1_000_000
# In larger matmuls, OpenBLAS accumulates in blocks above this inner dimension, which changes rounding.
SMALL_MATMUL_MAX_INNER_DIM = 384
# Maximum number of values in a SIMD register.
SIMD_LANES = 16
# Clamp shifted float32 logits to this minimum to avoid slow arithmetic on denormal probabilities.
SINGLE_PRECISION_FLOOR = -40.0

# A gradient block: (indices into the flat parameter vector, gradient values).
GradientPiece = tuple[slice | np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Batch:
    """Contexts and next-token labels: ``labels[i]`` occurs ``counts[i]`` times after ``contexts[owners[i]]``."""

    contexts: np.ndarray
    owners: np.ndarray
    labels: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_arrow(cls, rows: pa.RecordBatch | pa.Table, window: int) -> "Batch":
        """Build a batch from Arrow rows with columns (ctx, labels, counts)."""
        context_indices = np.repeat(
            np.arange(len(rows)), get_list_lengths(rows["labels"])
        )
        return cls(
            to_padded_matrix(rows["ctx"], window),
            context_indices,
            flatten_lists(rows["labels"]),
            flatten_lists(rows["counts"]),
        )

    def split(self, size: int) -> Iterator["Batch"]:
        """Yield mini-batches of ``size`` contexts; the last may be smaller."""
        for span in iter_slices(len(self.contexts), size):
            label_span = slice(*self.owners.searchsorted((span.start, span.stop)))
            yield Batch(
                self.contexts[span],
                self.owners[label_span] - span.start,
                self.labels[label_span],
                self.counts[label_span],
            )


class ForwardPass:
    """Forward pass over one batch, caching the activations needed for backpropagation.

    A ``workspace`` supports one pass at a time: the next pass overwrites the buffers this one needs for ``backward``.
    """

    def __init__(
        self,
        network: Network,
        batch: Batch,
        dropout: float = 0.0,
        rng: np.random.Generator | None = None,
        workspace: Workspace | None = None,
    ):
        self._network, self._batch = network, batch
        self._workspace = workspace or Workspace(network.params.dtype)
        self._inputs = [network.features(batch.contexts)]
        self._gates = []
        for layer in network.layers[:-1]:
            pre_activations = _affine(layer, self._inputs[-1])
            mask = (pre_activations > 0).astype(pre_activations.dtype)
            if dropout:
                mask *= rng.random(mask.shape, np.float32) >= dropout
                mask /= 1 - dropout
            self._gates.append(mask)
            self._inputs.append(pre_activations * mask)

        logits = _compute_logits(network.layers[-1], self._inputs[-1], self._workspace)
        predicted = logits.argmax(axis=1)
        logits -= logits[np.arange(len(logits)), predicted][:, None]
        label_logits = logits[batch.owners, batch.labels]
        if logits.dtype == np.float32 and logits.min() < SINGLE_PRECISION_FLOOR:
            logits.clip(SINGLE_PRECISION_FLOOR, 0, out=logits)
        self._odds = np.exp(logits, out=logits)
        self._norms = self._odds.sum(axis=1)

        self.samples = int(batch.counts.sum())
        self.correct = int(batch.counts[predicted[batch.owners] == batch.labels].sum())
        self.loss_sum = float(
            batch.counts @ (np.log(self._norms)[batch.owners] - label_logits)
        )

    def backward(self, scale: float) -> Iterator[GradientPiece]:
        """Yield the gradient of ``scale * loss_sum`` w.r.t. all weights and biases in blocks. Call only once.

        A block's parameters are not read again after it is yielded, so they can be updated immediately.
        """
        batch, grad_output = self._batch, self._odds
        label_weights = batch.counts * scale
        grad_output *= (
            np.bincount(batch.owners, label_weights, len(grad_output)) / self._norms
        ).astype(grad_output.dtype)[:, None]
        grad_output[batch.owners, batch.labels] -= label_weights
        for depth, layer in reversed(list(enumerate(self._network.layers))):
            units, input_dim = layer.weights.shape
            inputs, partial_grad = self._workspace.array(
                "inputs", 2, len(grad_output), input_dim
            )
            inputs[:] = self._inputs[depth]
            grad_input = np.zeros(inputs.shape, inputs.dtype)
            for span in iter_slices(units, PIECE // input_dim):
                grad_input += _blocked_matmul(
                    grad_output[:, span], layer.weights[span], partial_grad
                )
                param_span = slice(
                    layer.offset + span.start * input_dim,
                    layer.offset + span.stop * input_dim,
                )
                grad_block = self._workspace.array(
                    "piece", span.stop - span.start, input_dim
                )
                yield param_span, _blocked_matmul(
                    grad_output[:, span].T, inputs, grad_block
                ).ravel()
            bias_offset = layer.offset + units * input_dim
            yield slice(bias_offset, bias_offset + units), grad_output.sum(axis=0)
            grad_output = grad_input * self._gates[depth - 1] if depth else grad_input
        self._feature_error = grad_output

    def backward_with_embeddings(self, scale: float) -> Iterator[GradientPiece]:
        """Yield the gradients from ``backward``, then the gradient w.r.t. the context tokens' embeddings."""
        yield from self.backward(scale)
        contexts = self._batch.contexts
        embeddings = self._network.embeddings
        token_mask = contexts >= 0
        embedding_size = embeddings.shape[1]
        grad_features = self._feature_error.reshape(*contexts.shape, embedding_size)
        if contexts.shape[1] > 1:
            grad_features = self_attention_backward(
                embed_with_positions(embeddings, contexts), token_mask, grad_features
            )
        tokens, inverse = np.unique(contexts[token_mask], return_inverse=True)
        gradient = np.bincount(
            (inverse[:, None] * embedding_size + np.arange(embedding_size)).ravel(),
            grad_features[token_mask].ravel(),
        )
        yield (
            tokens[:, None] * embedding_size + np.arange(embedding_size)
        ).ravel(), gradient.astype(grad_features.dtype)


def _affine(
    layer: Layer, inputs: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``inputs @ weights.T + bias``, laid out so BLAS need not repack the weights for a small batch."""
    units, input_dim = layer.weights.shape
    inputs = np.asfortranarray(inputs)
    outputs = np.empty((len(inputs), units), inputs.dtype) if out is None else out
    for span in iter_slices(units, PIECE // input_dim):
        np.matmul(inputs, layer.weights[span].T, out=outputs[:, span])
    outputs += layer.bias
    return outputs


def _compute_logits(
    layer: Layer, inputs: np.ndarray, workspace: Workspace
) -> np.ndarray:
    """Apply the wide output layer, transposing batches that fill the SIMD lanes to read the weights sequentially."""
    (units, input_dim), batch_size = layer.weights.shape, len(inputs)
    logits = workspace.array("logits", batch_size, units)
    if batch_size % SIMD_LANES or SIMD_LANES * inputs.size > SMALL_MATMUL_MAX_OPS:
        return _affine(layer, inputs, logits)
    transposed_inputs = workspace.array("inputs", input_dim, batch_size)
    transposed_inputs[:] = inputs.T
    for span in iter_slices(units, PIECE // batch_size):
        block = workspace.array("piece", span.stop - span.start, batch_size)
        logits[:, span] = _blocked_matmul(
            layer.weights[span], transposed_inputs, block
        ).T
    logits += layer.bias
    return logits


def _blocked_matmul(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Compute ``left @ right`` as a batch of small matmuls. ``out`` must be contiguous."""
    num_blocks = (
        _count_row_blocks(len(left), right.size)
        if len(right) <= SMALL_MATMUL_MAX_INNER_DIM
        else 1
    )
    np.matmul(
        left.reshape(num_blocks, -1, len(right)),
        right,
        out=out.reshape(num_blocks, -1, right.shape[1]),
    )
    return out


@lru_cache
def _count_row_blocks(rows: int, row_cost: int) -> int:
    """Return the fewest equal row blocks within the small-matmul limit, or 1 if they would have too few rows."""
    candidates = range(1, rows // SIMD_LANES + 1)
    return next(
        (
            count
            for count in candidates
            if rows % count == 0 and rows // count * row_cost <= SMALL_MATMUL_MAX_OPS
        ),
        1,
    )
