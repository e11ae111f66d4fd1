"""Test word splitting, hashing and connected components against reference implementations."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import plain
from wordloom.llm.components import EDGES_SCHEMA, connected_components, union_components
from wordloom.llm.words import (
    WHITESPACE_TABLE,
    LOWER_ALPHANUMERIC_TABLE,
    Words,
    text_chunks,
)

TEXTS = st.lists(st.text("aZ9_é😀\x00\x1c\x85\xa0 \t\x0b\n.", max_size=40), max_size=5)


@pytest.mark.parametrize(
    ("rule", "split"),
    [
        (WHITESPACE_TABLE, plain.split_on_whitespace),
        (LOWER_ALPHANUMERIC_TABLE, plain.split_alphanumeric),
    ],
    ids=["blanks", "alphanumeric"],
)
@settings(deadline=None)
@given(TEXTS)
def test_splits_words_and_hashes_without_collisions(rule, split, texts):
    words = Words([text.encode() for text in texts], rule)
    expected = [word.encode() for text in texts for word in split(text)]
    assert words.values().to_pylist() == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_nearly_identical_long_words_have_distinct_hashes():
    base = b"abcdefgh" * 9
    texts = [base[:pos] + b"x" + base[pos + 1 :] for pos in range(len(base))] + [
        base,
        base + b"\0",
    ]
    assert len(set(Words(texts, WHITESPACE_TABLE).hashes())) == len(texts)


def test_chunking_does_not_split_texts():
    texts = pa.array([b"a" * 50, None, b"", b"b" * 3, b"c" * 9, b"d"])
    chunks = [chunk for _, chunk in text_chunks(texts, limit=10)]
    assert len(chunks) == 3 and sum(chunks, []) == texts.fill_null(b"").to_pylist()
    assert not list(text_chunks(texts[:0]))


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1))
def test_union_components_matches_reference(edges):
    roots = np.arange(20)
    union_components(roots, *np.array(edges).T)
    assert roots.tolist() == [
        plain.reference_components(edges).get(node, node) for node in range(20)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(700, 900)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(130)]
    actual = connected_components(
        plain.create_df(spark, EDGES_SCHEMA, [*edges, (None, 1)])
    ).collect()
    roots = plain.reference_components(edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
