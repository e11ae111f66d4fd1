"""Positional encodings and scaled dot-product self-attention (Vaswani et al., 2017), without projections."""

import math
from functools import lru_cache

import numpy as np

POSITION_BASE = 10000.0


def positional_wavelengths(size: int) -> np.ndarray:
    """Return the position divisor for each dimension. Each has its own, rather than one per sine/cosine pair."""
    return POSITION_BASE ** (2 * np.arange(size) / size)


@lru_cache(maxsize=4)
def positional_encodings(length: int, size: int) -> np.ndarray:
    """Return one encoding per position, with sines in the even dimensions and cosines in the odd ones."""
    angles = np.arange(length)[:, None] / positional_wavelengths(size)
    return np.where(np.arange(size) % 2, np.cos(angles), np.sin(angles))


def attention_weights(
    queries: np.ndarray, keys: np.ndarray, mask: np.ndarray | None = None
) -> np.ndarray:
    """Compute ``softmax(queries @ keys.T / sqrt(size))`` per sequence, ignoring keys where ``mask`` is false."""
    scores = queries @ keys.swapaxes(1, 2)
    scores /= math.sqrt(keys.shape[2])
    if mask is not None:
        scores = np.where(mask[:, None, :], scores, np.finfo(scores.dtype).min / 2)
    scores -= scores.max(axis=2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=2, keepdims=True)
    return scores


def self_attention(vectors: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Apply self-attention to padded sequences. The output is zero where ``mask`` is false."""
    if vectors.shape[1] == 1:
        return vectors * mask[:, :, None]
    return (attention_weights(vectors, vectors, mask) * mask[:, :, None]) @ vectors


def self_attention_backward(
    vectors: np.ndarray, mask: np.ndarray, grad_output: np.ndarray
) -> np.ndarray:
    """Backpropagate ``grad_output`` through ``self_attention`` and return the gradient with respect to its input."""
    weights = attention_weights(vectors, vectors, mask) * mask[:, :, None]
    grad_weights = grad_output @ vectors.swapaxes(1, 2)
    grad_scores = weights * (
        grad_weights - (weights * grad_weights).sum(axis=2, keepdims=True)
    )
    grad_scores /= math.sqrt(vectors.shape[2])
    return (
        weights.swapaxes(1, 2) @ grad_output
        + (grad_scores + grad_scores.swapaxes(1, 2)) @ vectors
    )


def embed_with_positions(embeddings: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Look up the embedding of each token in ``contexts`` and add its positional encoding."""
    vectors = embeddings[contexts]
    vectors += positional_encodings(*vectors.shape[1:]).astype(vectors.dtype)
    return vectors


def build_context_features(embeddings: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Build one flat feature vector per context. Short contexts are right-padded with negative token ids."""
    return self_attention(
        embed_with_positions(embeddings, contexts), contexts >= 0
    ).reshape(len(contexts), -1)
