"""Deterministic pseudo-random values derived from hashes of a row's key.

Unlike ``rand()``, they do not depend on partitioning or row order, so they are stable across task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordloom.defaults import SEED, TRAIN_PERCENT


def hash_key(*cols: Column | str) -> Column:
    """Return an unsigned 32-bit hash: the first eight hex digits of the MD5 of the colon-joined columns."""
    return F.conv(F.substring(F.md5(F.concat_ws(":", *cols)), 1, 8), 16, 10).cast(
        "bigint"
    )


def is_held_out(train_percent: int = TRAIN_PERCENT) -> Column:
    """Return whether the line identified by (doc_id, line_no) belongs to the validation split."""
    return hash_key("doc_id", "line_no") % 100 >= train_percent


def uniform_draws(key: Column | str, num_steps: int) -> Column:
    """Return an array of uniform samples in [0, 1), one per text generation step."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(num_steps - 1)), lambda step: uniform_draw(key, step)
    )


def uniform_draw(key: Column | str, step: Column) -> Column:
    """Return the uniform sample in [0, 1) for a single generation step."""
    return hash_key(key, step) / float(2**32)


def uniform(*keys: Column | str, seed: int = SEED) -> Column:
    """Return a uniform sample in the open interval (0, 1) that depends only on ``keys`` and ``seed``."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / float(
        2**52
    )


def normal_vector(
    size: Column | int, stddev: Column | float, *keys: str, seed: int = SEED
) -> Column:
    """Return independent zero-mean normal samples that depend only on ``keys`` and ``seed`` (Box-Muller)."""

    def sample_normal(index: Column) -> Column:
        radial, angular = (
            uniform(F.lit(stream), index, *keys, seed=seed) for stream in range(2)
        )
        return F.sqrt(F.ln(radial) * -2) * F.cos(angular * math.tau) * stddev

    return F.transform(F.sequence(F.lit(1), F.lit(size)), sample_normal)
