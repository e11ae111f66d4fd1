"""Document- and sentence-level toxicity detection, trained on document-level labels.

Each document is a bag of sentences. A logistic model over hashed words and character n-grams predicts
each sentence's probability of being toxic, and a document is toxic if any of its sentences is
(noisy-or; Viola et al., 2005). Fitting this to document labels attributes toxicity to individual sentences,
so one insult in a long text is not averaged away.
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
    run_offsets,
    to_list_array,
)
from wordloom.llm.examples import SampleLimits, train_on_sample
from wordloom.llm.frames import apply_text_udf, with_struct_fields
from wordloom.llm.subwords import Subwords
from wordloom.llm.words import LOWER_ALPHANUMERIC_TABLE, Words, text_chunks

NUM_BUCKETS = 1 << 22
INITIAL_BIAS = -8.0
RESULT_SCHEMA = (
    "score double, offending array<struct<start: int, end: int, score: double>>"
)

Chunks = list[tuple[slice, list[bytes]]]

_ENDS_SENTENCE = bytes(byte in b".!?\n" for byte in range(256))


@dataclass(frozen=True)
class ToxicityConfig:
    """Training hyperparameters.

    ``least_evidence`` is the minimum log-likelihood ratio in favour of toxic documents for a feature to be
    selected, and ``sparsity`` is the L1 penalty on features that may be spurious. Insults are inflected, so
    each distinct word containing a feature adds to its support; ``witnesses`` caps that support per document.
    Features found in only one toxic document are treated as document-specific and get no weight.
    """

    gram_sizes: tuple[int, ...] = (5,)
    least_evidence: float = 4.0
    witnesses: int = 4
    sparsity: float = 0.3
    steps: int = 400
    rate: float = 0.3
    sample: SampleLimits = SampleLimits()


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per feature bucket. Weights are non-negative, so non-toxic words cannot offset an insult."""

    gram_sizes: tuple[int, ...]
    weights: np.ndarray
    bias: float


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, recipe: ToxicityConfig = ToxicityConfig()
) -> ToxicityModel:
    """Train on a bounded sample of the ``docs`` that ``labels (doc_id, label)`` mark as toxic (1) or not (0).

    If there are no toxic examples, all feature weights are zero.
    """
    return train_on_sample(docs, labels, recipe.sample, partial(fit, recipe=recipe))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its ``offending`` sentences. Requires no shuffle.

    Sentences end at ``.``, ``!``, ``?`` or a newline. Those at or above the threshold are listed with their
    score and a zero-based, half-open character span from their first word to their last.

    Long texts are never truncated. Null and empty texts have no sentences and score 0. Rows are scored
    independently, so identical texts get the same score. Empty input gives empty output. Other columns pass
    through, nulls included, unless a result column has the same name.
    """
    broadcast_model = share(docs.sparkSession, model)
    predictions = apply_text_udf(
        docs.sparkSession,
        lambda texts: score_texts(texts, broadcast_model.value, sentence_threshold),
        RESULT_SCHEMA,
    )
    return with_struct_fields(docs, predictions)


def score_texts(
    texts: Sequence[bytes], model: ToxicityModel, sentence_threshold: float
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the toxicity score and offending sentences of each text."""
    words = Words(texts, LOWER_ALPHANUMERIC_TABLE)
    sentence_offsets = _sentence_offsets(words)
    word_scores = Subwords(words, model.gram_sizes, NUM_BUCKETS).per_word(model.weights)
    hazards = np.logaddexp(
        0, model.bias + np.add.reduceat(word_scores, sentence_offsets[:-1])
    )
    text_indices = words.text_of(sentence_offsets[:-1])
    probabilities = -np.expm1(-hazards)

    flagged = np.flatnonzero(probabilities >= sentence_threshold)
    continuation_offsets = np.flatnonzero(
        np.frombuffer(words.source, np.uint8) >> 6 == 2
    )
    byte_offsets = (
        words.text_starts[text_indices[flagged]],
        words.starts[sentence_offsets[flagged]],
        words.ends[sentence_offsets[flagged + 1] - 1],
    )
    text_starts, starts, ends = (
        (offsets - np.searchsorted(continuation_offsets, offsets)).astype(np.int32)
        for offsets in byte_offsets
    )
    spans = pa.record_batch(
        {
            "start": starts - text_starts,
            "end": ends - text_starts,
            "score": probabilities[flagged],
        }
    )
    offending = to_list_array(
        spans.to_struct_array(),
        np.searchsorted(text_indices[flagged], np.arange(len(texts) + 1)),
    )
    return 1 - np.exp(-np.bincount(text_indices, hazards, len(texts))), offending


def fit(
    texts: Sequence[bytes], labels: np.ndarray, recipe: ToxicityConfig
) -> ToxicityModel:
    """Maximize the likelihood of the document labels with Adam, constraining the weights to be non-negative.

    A sentence's hazard is ``-log P(non-toxic)``; noisy-or sums the hazards within a document. One insult is
    enough to explain a label, so the likelihood alone would underweight insults that co-occur with others. Features
    with strong evidence are therefore initialized to their log odds, and only non-toxic documents lower them.
    """
    chunks = list(text_chunks(pa.array(texts, pa.large_binary())))
    candidates, log_odds, spurious_prob = _select_candidate_features(
        chunks, labels, recipe
    )
    sentence_indices, feature_indices, text_indices = _find_candidate_occurrences(
        chunks, candidates, recipe
    )
    parameters = np.append(log_odds * (1 - spurious_prob), INITIAL_BIAS)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, recipe.steps + 1):
        logits = parameters[-1] + np.bincount(
            sentence_indices, parameters[feature_indices], len(text_indices)
        )
        hazards = np.logaddexp(0, logits)
        doc_hazards = np.clip(np.bincount(text_indices, hazards, len(texts)), 1e-12, 50)
        grad_logits = np.where(labels == 1, -1 / np.expm1(doc_hazards), 1)[
            text_indices
        ] * np.exp(logits - hazards)
        grad_weights = (
            np.bincount(feature_indices, grad_logits[sentence_indices], len(candidates))
            + recipe.sparsity * spurious_prob
        )
        gradient = np.append(grad_weights, grad_logits.sum())
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        parameters -= (
            recipe.rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    weights = np.zeros(NUM_BUCKETS, np.float32)
    weights[candidates] = parameters[:-1]
    return ToxicityModel(recipe.gram_sizes, weights, parameters[-1])


def _sentence_offsets(words: Words) -> np.ndarray:
    """Return sentence boundaries as word offsets. The newline between two texts also ends a sentence."""
    terminator_offsets = np.flatnonzero(
        np.frombuffer(words.source.translate(_ENDS_SENTENCE), bool)
    )
    return np.unique(np.append(np.searchsorted(words.starts, terminator_offsets), 0))


def _word_bucket_pairs(
    features: Subwords, selection: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bucket of every occurrence of the selected features."""
    vocab_indices = features.owners[selection]
    buckets = features.buckets[selection]
    counts = np.bincount(vocab_indices, minlength=features.n_distinct)
    occurrence_buckets = buckets[np.argsort(vocab_indices)][
        concat_ranges(lengths_to_offsets(counts)[features.uses], counts[features.uses])
    ]
    return (
        offsets_to_segment_ids(lengths_to_offsets(counts[features.uses])),
        occurrence_buckets,
    )


def _count_bucket_support(
    words: Words, recipe: ToxicityConfig
) -> tuple[np.ndarray, ...]:
    """Return each (text, bucket) pair with its support: the distinct word count, capped at ``recipe.witnesses``."""
    features = Subwords(words, recipe.gram_sizes, NUM_BUCKETS)
    text_indices = offsets_to_segment_ids(words.offsets)
    is_first_occurrence = np.zeros(len(words), bool)
    is_first_occurrence[
        np.unique(
            text_indices * features.n_distinct + features.uses, return_index=True
        )[1]
    ] = True
    word_indices, buckets = _word_bucket_pairs(features, slice(None))
    keys = np.sort(
        (text_indices[word_indices] * NUM_BUCKETS + buckets)[
            is_first_occurrence[word_indices]
        ]
    )
    runs = run_offsets(keys)
    return *np.divmod(keys[runs[:-1]], NUM_BUCKETS), np.minimum(
        np.diff(runs), recipe.witnesses
    ).astype(np.int32)


def _select_candidate_features(
    chunks: Chunks, labels: np.ndarray, recipe: ToxicityConfig
) -> tuple[np.ndarray, ...]:
    """Return buckets overrepresented in toxic documents, with their log odds and probability of being spurious."""
    counts = np.zeros((2, NUM_BUCKETS), np.int32)
    toxic_doc_counts = np.zeros(NUM_BUCKETS, np.int32)
    for rows, chunk in chunks:
        text_indices, buckets, support = _count_bucket_support(
            Words(chunk, LOWER_ALPHANUMERIC_TABLE), recipe
        )
        np.add.at(
            counts.reshape(-1),
            labels[rows][text_indices] * NUM_BUCKETS + buckets,
            support,
        )
        np.add.at(
            toxic_doc_counts, buckets[labels[rows][text_indices] == 1], np.int32(1)
        )
    toxic_prior = (counts[1].sum() + 1) / (counts.sum() + 2)
    toxic_buckets = np.flatnonzero(counts[1])
    observed = counts[:, toxic_buckets]
    expected = np.outer([1 - toxic_prior, toxic_prior], observed.sum(axis=0))
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    is_candidate = (
        (observed[1] > expected[1])
        & (log_likelihood_ratio >= recipe.least_evidence)
        & (toxic_doc_counts[toxic_buckets] > 1)
    )
    log_odds = np.log(
        (observed[1] / toxic_prior + 1) / (observed[0] / (1 - toxic_prior) + 1)
    )
    # Correct for multiple comparisons: among n features, chance alone gives a top likelihood ratio of about n.
    spurious_prob = np.exp(
        -np.logaddexp(0, log_likelihood_ratio - np.log1p(len(toxic_buckets)))
    )
    return (
        toxic_buckets[is_candidate],
        log_odds[is_candidate],
        spurious_prob[is_candidate],
    )


def _find_candidate_occurrences(
    chunks: Chunks, candidates: np.ndarray, recipe: ToxicityConfig
) -> tuple[np.ndarray, ...]:
    """Return the sentence and candidate index of each candidate occurrence, and the text index of each sentence."""
    parts = [(np.zeros(0, np.int64),) * 3]
    n_sentences = 0
    for rows, chunk in chunks:
        words = Words(chunk, LOWER_ALPHANUMERIC_TABLE)
        sentence_offsets = _sentence_offsets(words)
        features = Subwords(words, recipe.gram_sizes, NUM_BUCKETS)
        word_indices, buckets = _word_bucket_pairs(
            features, np.isin(features.buckets, candidates, kind="table")
        )
        text_indices = rows.start + words.text_of(sentence_offsets[:-1])
        parts.append(
            (
                n_sentences + offsets_to_segment_ids(sentence_offsets)[word_indices],
                np.searchsorted(candidates, buckets),
                text_indices,
            )
        )
        n_sentences += len(text_indices)
    return tuple(map(np.concatenate, zip(*parts)))
