"""Test the FM-index and substring deduplication against brute-force references. All texts are synthetic."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.comparing import assert_same_rows, run_sql
from tests.llm import plain
from wordloom.llm import jobs, sql
from wordloom.llm.fm_index import FMIndex
from wordloom.llm.substring_dedup import ShardingConfig, remove_repeated_passages


def passages_strategy(max_symbol):
    passage_lists = st.lists(
        st.lists(st.integers(1, max_symbol), max_size=25), min_size=1, max_size=6
    )
    return passage_lists.map(
        lambda passages: [symbol for passage in passages for symbol in [*passage, 0]]
    )


def find_occurrences(pattern, text):
    return [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


def reference_match_lengths(query, text, depth, min_occurrences):
    def is_match(start, length):
        pattern = query[start : start + length]
        return (
            0 not in pattern and len(find_occurrences(pattern, text)) >= min_occurrences
        )

    return [
        sum(is_match(start, length) for length in range(1, depth + 1))
        for start in range(len(query))
    ]


@settings(deadline=None)
@given(passages_strategy(3), passages_strategy(5), st.integers(1, 9))
def test_matching_statistics_for_query_text(text, query, depth):
    lengths, _ = FMIndex(np.array(text), depth).matching_statistics(np.array(query))
    assert lengths.tolist() == reference_match_lengths(query, text, depth, 1)


@settings(deadline=None)
@given(passages_strategy(2), st.integers(1, 9))
def test_matching_statistics_for_indexed_text(text, depth):
    index = FMIndex(np.array(text), depth)
    lengths, rows = index.matching_statistics(np.array(text), occurrences=2)
    assert lengths.tolist() == reference_match_lengths(text, text, depth, 2)
    full_matches = np.flatnonzero(lengths == depth)
    assert index.first_place(rows[full_matches]).tolist() == [
        find_occurrences(text[pos : pos + depth], text)[0] for pos in full_matches
    ]


def reference_removed_positions(docs, window):
    seen, removed = set(), {}
    for doc_id, text in sorted(docs):
        removed[doc_id] = set()
        for start, ngram in enumerate(
            plain.ngrams(plain.split_on_whitespace(text), window)
        ):
            if ngram in seen:
                removed[doc_id].update(range(start, start + window))
            seen.add(ngram)
    return removed


def drop_words_at(text, positions):
    return [
        word
        for pos, word in enumerate(plain.split_on_whitespace(text))
        if pos not in positions
    ]


def edge_case_documents():
    shared_words = plain.random_words(1, 60)
    long_doc = plain.random_words(2, 200_000, vocabulary=10**6)
    texts = [
        shared_words,
        shared_words,
        shared_words[:19] + ["x"] + shared_words[20:40] + ["y"] + shared_words[41:],
        [word.upper() for word in shared_words],
        ["again"] * 300,
        ["é", "😀\xa0x", "\x00"] * 30,
        long_doc + shared_words[5:25] + long_doc[:21],
        long_doc[-25:],
        *(
            plain.random_words(seed, 5)
            + shared_words[seed % 9 : 30 + seed % 17]
            + plain.random_words(-seed, 3)
            for seed in range(10, 70)
        ),
        *(plain.random_words(seed, 400, vocabulary=2) for seed in range(70, 80)),
    ]
    docs = [(i - 3, " ".join(words)) for i, words in enumerate(texts)]
    return docs + [
        (500, None),
        (501, ""),
        (502, " \n "),
        (2**62, "\t\r\n \x0b".join(shared_words)),
    ]


@pytest.mark.parametrize(
    ("window", "sharding"),
    [
        (20, ShardingConfig()),
        (20, ShardingConfig(500, 3)),
        (5, ShardingConfig(2000, 50)),
    ],
)
def test_edge_case_documents_match_reference_regardless_of_sharding(
    spark, window, sharding
):
    docs = edge_case_documents()
    rows = [*docs, docs[0], docs[2], (None, docs[0][1])]
    source_df = plain.with_conflicting_columns(
        plain.create_df(spark, plain.DOCUMENTS_SCHEMA, rows),
        "version",
        "start",
        "n_words",
        "removed_spans",
    )
    actual = remove_repeated_passages(source_df, window, sharding).collect()
    expected = reference_removed_positions(docs, window)
    assert len(actual) == len(rows)
    for row in actual:
        removed = expected.get(row.doc_id, set())
        assert plain.covered_positions(row.removed_spans) == removed
        assert (row.n_words, row.n_removed, row.version) == (
            len(plain.split_on_whitespace(row.text)),
            len(removed),
            "mine",
        )
        assert plain.split_on_whitespace(row.kept_text) == drop_words_at(
            row.text, removed
        )
        assert removed or row.kept_text == row.text


def test_preserves_whitespace_and_distinguishes_texts_with_same_id(spark):
    rows = [
        (1, "a b c"),
        (2, "Title\n\nx  a b\nc y\n"),
        (3, "p q r one"),
        (3, "two p q r"),
    ]
    kept_texts = {
        row.kept_text
        for row in remove_repeated_passages(
            plain.create_df(spark, plain.DOCUMENTS_SCHEMA, rows), 3
        ).collect()
    }
    assert (
        kept_texts - {"a b c", "Title\n\nx  y\n"}
        in ({"p q r one", "two "}, {"one", "two p q r"})
        and len(kept_texts) == 4
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(
            plain.create_df(spark, plain.DOCUMENTS_SCHEMA, [])
        ).collect()
        == []
    )


def test_report_matches_reference_and_sql(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"]) for row in by_hand.rows(sample_dir, "documents")
    ]
    removed = reference_removed_positions(docs, 20)
    expected = [
        (
            doc_id,
            len(plain.split_on_whitespace(text)),
            len(removed[doc_id]),
            plain.sha256(" ".join(drop_words_at(text, removed[doc_id]))),
        )
        for doc_id, text in docs
    ]
    report_df = jobs.substring_dedup(spark, sample_dir)
    assert_same_rows(report_df, expected)
    assert_same_rows(report_df, run_sql(sql.WORDS_IN_REPEATED_WINDOWS_SQL, sample_dir))
