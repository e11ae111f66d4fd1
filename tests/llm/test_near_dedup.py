"""Test weighted MinHash and near-duplicate clustering against all-pairs comparison. All texts are synthetic."""

import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm import plain
from wordloom.llm import jobs
from wordloom.llm.weighted_minhash import WeightedMinHash


@pytest.mark.parametrize(
    ("size", "spread"), [(3, 1.0), (40, 0.2), (40, 2.0), (700, 0.6)]
)
def test_minhash_approximates_weighted_jaccard_similarity(size, spread):
    rng = np.random.default_rng(size)
    minhash = WeightedMinHash(bands=60, band_samples=50)
    shingles = rng.integers(2**63, size=size)
    weights = rng.lognormal(1, spread, (2, size))
    collision_rate = np.mean(
        minhash.sample(shingles, weights[0])
        == minhash.sample(shingles[:0:-1].copy(), weights[1, :0:-1])
    )
    weights[1, 0] = 0
    assert collision_rate == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.03
    )


def reference_clusters(docs):
    docs_by_text = by_hand.group_by(
        (doc for doc in docs if None not in doc), lambda doc: doc[1]
    )
    words_by_text = {text: plain.split_alphanumeric(text) for text in docs_by_text}
    counts = {
        text: Counter(plain.ngrams(words, min(5, len(words))))
        for text, words in words_by_text.items()
        if words
    }
    postings = by_hand.group_by(
        ((shingle, text) for text in counts for shingle in counts[text]),
        lambda pair: pair[0],
    )

    def tfidf_weight(shingles):
        return sum(
            n * (1 + math.log((1 + len(docs_by_text)) / (1 + len(postings[shingle]))))
            for shingle, n in shingles.items()
        )

    edges = [
        (group[0][0], doc_id) for group in docs_by_text.values() for doc_id, _ in group
    ]
    total_weights = {text: tfidf_weight(shingles) for text, shingles in counts.items()}
    for left, right in {
        (a, b)
        for entries in postings.values()
        for (_, a), (_, b) in combinations(entries, 2)
    }:
        shared_weight = tfidf_weight(counts[left] & counts[right])
        unweighted_jaccard = (counts[left] & counts[right]).total() / (
            counts[left] | counts[right]
        ).total()
        if (
            max(
                shared_weight
                / (total_weights[left] + total_weights[right] - shared_weight),
                unweighted_jaccard,
            )
            >= 0.8
        ):
            edges.append((docs_by_text[left][0][0], docs_by_text[right][0][0]))
    roots = plain.reference_components(edges)
    return [
        (doc_id, roots.get(doc_id, doc_id), roots.get(doc_id, doc_id) == doc_id)
        for doc_id, _ in docs
    ]


def apply_random_edits(words, seed, n_edits):
    """Return a copy of ``words`` with ``n_edits`` random substitutions.

    Positions and replacements are limited so that edits recur and some variants are closer to each other
    than to the original.
    """
    rng, words = random.Random(seed), list(words)
    for pos in rng.sample(range(6, len(words), 12), n_edits):
        words[pos] = rng.choice(["this", "that"])
    return words


def edge_case_documents():
    base = plain.random_words(1, 120)
    chain = plain.random_words(2, 400)
    long_doc = plain.random_words(3, 40_000)
    texts = [
        *(apply_random_edits(base, seed, 1 + seed % 4) for seed in range(150)),
        *(chain[start : start + 200] for start in range(0, 200, 12)),
        *(plain.random_words(seed, 30) + base[:40] for seed in range(200, 230)),
        long_doc,
        long_doc[300:],
        plain.random_words(4, 10) * 2,
        plain.random_words(4, 10) * 30,
        plain.random_words(4, 10) * 31,
    ]
    texts = [" ".join(words) for words in texts]
    texts += [None, None, "", "", "?!", "?!", "...", "Two words", "two, WORDS!", "two"]
    random.Random(0).shuffle(texts)
    docs = [*enumerate(texts, -5), *((1000 + i, " ".join(base)) for i in range(100))]
    return [*docs, docs[0], (None, "two"), (2000, "two"), (2000, "...")]


def test_report_matches_reference(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in by_hand.rows(sample_dir, "documents")
    ]
    assert_same_rows(jobs.minhash_dedup(spark, sample_dir), reference_clusters(docs))
