"""Test the suffix automaton and decontamination against brute-force n-gram matching. All items are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm import plain
from wordloom.llm import jobs
from wordloom.llm.decontamination import BenchmarkIndex, MatchThresholds, decontaminate
from wordloom.llm.suffix_automaton import SuffixAutomaton
from wordloom.llm.words import LOWER_ALPHANUMERIC_TABLE, Words

BENCHMARK_SCHEMA = "item_id bigint, text string"


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=30))
def test_suffix_automaton_tracks_longest_match(items, text):
    lengths = [
        length
        for _, length in SuffixAutomaton(item.encode() for item in items).stream(
            text.encode()
        )
    ]
    assert lengths == [
        sum(any(text[start:end] in item for item in items) for start in range(end))
        for end in range(1, len(text) + 1)
    ]


def build_item_windows(items, thresholds=MatchThresholds()):
    windows = {}
    for item_id, text in items:
        if words := plain.split_alphanumeric(text):
            for ngram in plain.ngrams(
                words,
                min(thresholds.words, math.ceil(thresholds.coverage * len(words))),
            ):
                windows.setdefault(ngram, set()).add(item_id)
    return windows


def reference_matches(text, windows):
    positions, item_ids = set(), set()
    for size in set(map(len, windows)):
        for start, ngram in enumerate(
            plain.ngrams(plain.split_alphanumeric(text), size)
        ):
            if ngram in windows:
                positions.update(range(start, start + size))
                item_ids |= windows[ngram]
    return positions, sorted(str(item_id) for item_id in item_ids - {None})


TEXT_STRATEGY = st.lists(st.sampled_from("aAbc"), max_size=14).map(" ".join)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TEXT_STRATEGY, max_size=5),
    st.lists(TEXT_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 6),
    st.sampled_from([0.5, 1]),
)
def test_matches_meet_length_or_coverage_threshold(
    items, texts, min_words, min_coverage
):
    thresholds = MatchThresholds(min_words, min_coverage)
    index = BenchmarkIndex(
        [str(i) for i in range(len(items))],
        [item.encode() for item in items],
        thresholds,
    )
    spans, item_ids, _ = index.search(
        Words([text.encode() for text in texts], LOWER_ALPHANUMERIC_TABLE)
    )
    positions = [
        {pos for span in doc_spans for pos in range(*span.values())}
        for doc_spans in spans.to_pylist()
    ]
    assert list(zip(positions, item_ids)) == [
        reference_matches(text, build_item_windows(enumerate(items), thresholds))
        for text in texts
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 200])
def test_edge_cases_match_reference_across_shard_sizes(spark, part_bytes):
    item = plain.random_words(1, 30)
    items = [
        (10, " ".join(item)),
        (9, " ".join(item[5:20])),
        (2, "Écoute, OK?"),
        (None, "no id"),
        (3, None),
        (4, "?!"),
    ]
    items += [items[0], (2, "second text")]
    texts = [
        None,
        "",
        " ".join(item[:9]),
        ", ".join(item[3:16]).upper(),
        "x Écoute ok écoute ok",
        "no id, second text",
    ]
    rows = [
        *enumerate([*texts, " ".join(plain.random_words(2, 300_000) + item)]),
        (None, texts[3]),
        (3, texts[3]),
    ]
    input_df = plain.with_conflicting_columns(
        plain.create_df(spark, plain.DOCUMENTS_SCHEMA, rows),
        "item_ids",
        "item_id",
        "kept_text",
    )
    actual = decontaminate(
        input_df, plain.create_df(spark, BENCHMARK_SCHEMA, items), part_bytes=part_bytes
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        words, (positions, item_ids) = plain.split_alphanumeric(
            row.text
        ), reference_matches(row.text, build_item_windows(items))
        assert (
            plain.covered_positions(row.removed_spans),
            row.item_ids,
            row.item_id,
        ) == (positions, item_ids, "mine")
        assert (row.n_words, row.n_removed) == (len(words), len(positions))
        assert plain.split_alphanumeric(row.kept_text) == [
            word for pos, word in enumerate(words) if pos not in positions
        ]
        assert positions or row.kept_text == row.text
    assert sorted(row.longest_match for row in actual) == [
        0,
        0,
        0,
        2,
        2,
        13,
        13,
        13,
        30,
    ]


def test_empty_documents_or_benchmark(spark):
    non_empty_df, empty_df = (
        plain.create_df(spark, plain.DOCUMENTS_SCHEMA, rows)
        for rows in ([(1, "a text")], [])
    )
    assert decontaminate(empty_df, non_empty_df.toDF("item_id", "text")).collect() == []
    assert (
        decontaminate(non_empty_df, empty_df.toDF("item_id", "text")).first().kept_text
        == "a text"
    )


def test_report_matches_reference(spark, sample_dir):
    windows = build_item_windows(
        tuple(row.values()) for row in by_hand.rows(sample_dir, "benchmark")
    )
    expected = []
    for row in by_hand.rows(sample_dir, "documents"):
        positions, item_ids = reference_matches(row["text"], windows)
        counts = (
            len(plain.split_alphanumeric(row["text"])),
            len(positions),
            len(item_ids),
        )
        expected.append(
            (row["doc_id"], *counts, plain.sha256(",".join(item_ids)), bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(
        jobs.decontamination(spark, sample_dir).drop("longest_match"), expected
    )
