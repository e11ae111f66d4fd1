"""Text quality classification with supervised subword embeddings (Joulin et al., 2017).

A document is represented by the mean embedding of its words and their character n-grams, and a softmax
layer maps that to class probabilities. Case and punctuation are preserved because they are strong
signals of low-quality text.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordloom.cluster import share
from wordloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wordloom.llm.examples import SampleLimits, train_on_sample
from wordloom.llm.frames import apply_text_udf, with_struct_fields
from wordloom.llm.subwords import Subwords
from wordloom.llm.words import WHITESPACE_TABLE, Words, text_chunks

MAX_WEIGHTS = 1 << 24


@dataclass(frozen=True)
class QualityConfig:
    """Model and training hyperparameters: ``steps`` single-example updates with linear learning rate decay to zero."""

    buckets: int = 1 << 18
    dimensions: int = 8
    gram_sizes: tuple[int, ...] = (2, 3)
    steps: int = 15_000
    rate: float = 0.5
    sample: SampleLimits = SampleLimits()
    seed: int = 0

    def __post_init__(self):
        if self.buckets * self.dimensions > MAX_WEIGHTS:
            raise ValueError(
                f"the model goes to every task, so it may have at most {MAX_WEIGHTS} weights"
            )


@dataclass(frozen=True)
class QualityModel:
    """An embedding per feature bucket, and the softmax weights and biases for the low- and high-quality classes."""

    gram_sizes: tuple[int, ...]
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability that each text is high quality."""
        words = Words(texts, WHITESPACE_TABLE)
        features = Subwords(words, self.gram_sizes, len(self.embeddings), ditto=True)
        text_ids = offsets_to_segment_ids(words.offsets)
        # Both layers are linear, so the output layer can be applied to each embedding before averaging.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        sums, counts = (
            np.bincount(text_ids, features.per_word(values), len(texts))
            for values in (margins, None)
        )
        return np.exp(
            -np.logaddexp(0, self.bias[0] - self.bias[1] - sums / np.maximum(counts, 1))
        )


def train_quality_model(
    docs_df: DataFrame, labels: DataFrame, recipe: QualityConfig = QualityConfig()
) -> QualityModel:
    """Train on a bounded sample of the documents that ``labels (doc_id, label)`` marks as high (1) or low (0) quality.

    With no training examples, the model scores every text 0.5.
    """
    return train_on_sample(docs_df, labels, recipe.sample, partial(fit, recipe=recipe))


def score_quality(docs_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is high quality, without a shuffle.

    Texts are never truncated. Null and empty texts map to the zero vector, so their score depends only on the bias.
    Each row is scored independently, so identical texts get the same score; empty input yields empty output.
    Other columns pass through, nulls included, unless they are named ``score``.
    """
    shared_model = share(docs_df.sparkSession, model)
    return with_struct_fields(
        docs_df,
        apply_text_udf(
            docs_df.sparkSession,
            lambda texts: [shared_model.value.scores(texts)],
            "score double",
        ),
    )


def fit(
    texts: Sequence[bytes], labels: np.ndarray, recipe: QualityConfig
) -> QualityModel:
    """Minimize the cross-entropy by stochastic gradient descent."""
    rng = np.random.default_rng(recipe.seed)
    embeddings = np.zeros((recipe.buckets, recipe.dimensions), np.float32)
    output_weights = rng.standard_normal((recipe.dimensions, 2), np.float32)
    bias = np.zeros(2, np.float32)
    feature_bags = _extract_features(texts, recipe)
    epochs = -(-recipe.steps // len(feature_bags)) if feature_bags else 0
    order = [
        example for _ in range(epochs) for example in rng.permutation(len(feature_bags))
    ]
    for step, example in enumerate(order):
        (buckets, frequencies), learning_rate = feature_bags[example], recipe.rate * (
            1 - step / len(order)
        )
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output_weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example]] -= 1
        embeddings[buckets] = vectors - np.outer(
            frequencies, learning_rate * (output_weights @ error)
        )
        output_weights -= learning_rate * np.outer(hidden, error)
        bias -= learning_rate * error
    return QualityModel(recipe.gram_sizes, embeddings, output_weights, bias)


def _extract_features(
    texts: Sequence[bytes], recipe: QualityConfig
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct feature buckets and their relative frequencies."""
    feature_bags = []
    for _, chunk in text_chunks(pa.array(texts, pa.large_binary())):
        words = Words(chunk, WHITESPACE_TABLE)
        features = Subwords(words, recipe.gram_sizes, recipe.buckets, ditto=True)
        buckets_by_word = features.buckets[np.argsort(features.owners)].astype(np.int32)
        sizes = np.bincount(features.owners)
        starts = lengths_to_offsets(sizes)
        for word_ids in np.split(features.uses, words.offsets[1:-1]):
            buckets, counts = np.unique(
                buckets_by_word[concat_ranges(starts[word_ids], sizes[word_ids])],
                return_counts=True,
            )
            feature_bags.append(
                (buckets, (counts / max(counts.sum(), 1)).astype(np.float32))
            )
    return feature_bags
