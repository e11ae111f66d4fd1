"""Improved consistent weighted sampling (Ioffe, 2010).

Two weighted sets draw the same sample with a probability equal to their weighted Jaccard similarity.
"""

import numpy as np

from wordloom.llm.arrays import mix64

SHINGLES_PER_STEP = 128


class WeightedMinHash:
    """Draws ``bands * band_samples`` independent samples from a weighted set and hashes each band to an LSH bucket."""

    def __init__(self, bands: int, band_samples: int, seed: int = 0):
        self.bands = bands
        self.samples = bands * band_samples
        rng = np.random.default_rng(seed)
        self._factors = (
            rng.integers(1 << 32, size=(2, 5, 1, self.samples), dtype=np.uint32) | 1
        )
        self._salts = rng.integers(1 << 64, size=self.samples, dtype=np.uint64)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected shingle and its quantized log weight.

        Weights must be positive. Multiple rows of ``weights`` share the same random draws and give one signature each.
        """
        shingles = shingles.view(np.uint64)
        log_weights = np.log(weights).astype(np.float32)
        shape = (*weights.shape[:-1], 1, self.samples)
        min_key = np.full(shape, np.inf, np.float32)
        signature = np.zeros(shape, np.uint64)
        for start in range(0, len(shingles), SHINGLES_PER_STEP):
            chunk = slice(start, start + SHINGLES_PER_STEP)
            uniform = self._uniforms(shingles[chunk])
            # In the paper's notation, r and c are Gamma(2, 1), beta is uniform, and the key is log(a).
            r = -np.log(uniform[0] * uniform[1])
            c = -np.log(uniform[2] * uniform[3])
            beta = uniform[4]
            levels = np.floor(log_weights[..., chunk, None] / r + beta)
            keys = np.log(c) - r * (levels - beta + 1)
            min_indices = keys.argmin(axis=-2, keepdims=True)
            key, level = (
                np.take_along_axis(values, min_indices, axis=-2)
                for values in (keys, levels)
            )
            sample_hashes = mix64(shingles[chunk][min_indices]) + level.astype(
                np.int64
            ).view(np.uint64)
            signature = np.where(key < min_key, sample_hashes, signature)
            min_key = np.minimum(key, min_key)
        return signature.squeeze(-2)

    def buckets(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per weight row and band. Sets share a key if all samples in the band match."""
        salted = mix64(self.sample(shingles, weights) + self._salts)
        return salted.reshape(-1, self.samples // self.bands).sum(axis=1).view(np.int64)

    def _uniforms(self, shingles: np.ndarray) -> np.ndarray:
        """Return five uniform values in (0, 1) per shingle and sample, determined only by that pair and the seed."""
        bits = shingles.astype(np.uint32)[:, None] * self._factors[0]
        bits += (shingles >> 32).astype(np.uint32)[:, None] * self._factors[1]
        bits ^= bits >> 16
        bits *= np.uint32(0x85EBCA6B)
        bits >>= 8
        bits |= 1
        return bits.view(np.int32).astype(np.float32) * np.float32(2**-24)
