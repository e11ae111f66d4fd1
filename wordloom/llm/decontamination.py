"""Remove benchmark text from training documents using a word-level suffix automaton of the benchmark items.

Large benchmarks are hash-partitioned into shards based on their total size. Each shard's automaton is
broadcast for one pass over the documents, which are never shuffled.
"""

import math
from array import array
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import materialize, share
from wordloom.llm.arrays import offsets_to_segment_ids, run_offsets
from wordloom.llm.frames import apply_text_udf, with_struct_fields
from wordloom.llm.spans import REMOVALS_SCHEMA, remove_spans, with_removals
from wordloom.llm.suffix_automaton import ROOT, SuffixAutomaton
from wordloom.llm.words import LOWER_ALPHANUMERIC_TABLE, SPANS_SCHEMA, Words

INDEX_SHARD_BYTES = 2 << 20
MATCHES_SCHEMA = f"struct<removed_spans: {SPANS_SCHEMA}, item_ids: array<string>, longest_match: int>"
UNKNOWN = -1


@dataclass(frozen=True)
class MatchThresholds:
    """A match qualifies if it spans at least ``words`` words or the fraction ``coverage`` of a benchmark item."""

    words: int = 10
    coverage: float = 1.0

    def __post_init__(self):
        if self.words < 1 or not 0 < self.coverage <= 1:
            raise ValueError(
                "a match needs at least one word, and a coverage in (0, 1]"
            )

    def window(self, item_length: int) -> int:
        """Return the minimum number of consecutive words needed to match an item of this length."""
        return min(self.words, math.ceil(self.coverage * item_length))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: MatchThresholds = MatchThresholds(),
    part_bytes: int = INDEX_SHARD_BYTES,
) -> DataFrame:
    """Remove word spans from ``text`` that match an item in ``benchmark (item_id, text)``.

    Words are runs of ASCII letters, digits and characters from other scripts, with A to Z lowercased. Adds
    ``removed_spans`` (half-open word intervals), ``n_words``, ``n_removed``, ``kept_text``, the matched
    ``item_ids`` as sorted strings, and ``longest_match`` (word count of the longest qualifying match, or 0).

    Null and empty texts have no words, in both documents and items, and texts are never truncated. Items
    with a null id are removed but not reported, and duplicate items are reported once. Documents are processed
    independently, including duplicates. An empty benchmark removes nothing, and empty input produces empty
    output. Other columns pass through, including nulls, unless an output column has the same name.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("binary")
    ).dropna(subset="text")
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = max(math.ceil(total_bytes / part_bytes), 1)
    docs = with_struct_fields(
        docs, F.struct(F.array(), F.array(), F.lit(0)).cast(MATCHES_SCHEMA)
    )
    for shard_id in range(num_shards):
        shard = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard_id
            )
            .distinct()
            .toArrow()
        )
        index = BenchmarkIndex(
            shard["item_id"].to_pylist(), shard["text"].to_pylist(), thresholds
        )
        docs = _add_matches(
            materialize(docs.drop("kept_text")) if shard_id else docs, index
        )
    return docs


class BenchmarkIndex:
    """A suffix automaton over benchmark items. Each item n-gram is recorded as a *mark* on its corresponding state."""

    def __init__(
        self,
        item_ids: Sequence[str | None],
        texts: Sequence[bytes],
        thresholds: MatchThresholds,
    ):
        words = Words(texts, LOWER_ALPHANUMERIC_TABLE)
        encoded = words.values().dictionary_encode()
        items = [
            item.tolist()
            for item in np.split(np.asarray(encoded.indices), words.offsets[1:-1])
        ]
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._automaton = automaton = SuffixAutomaton(items)

        marks = sorted(
            {
                mark
                for idx, item in enumerate(items)
                for mark in self._windows(idx, item, thresholds)
            }
        )
        states, lengths, item_indices = np.array(marks, np.int32).reshape(-1, 3).T
        self._shortest = lengths.min(initial=thresholds.words)
        self._first_mark = array(
            "i", np.searchsorted(states, np.arange(len(automaton) + 1))
        )
        self._mark_lengths = array("i", lengths)
        self._mark_items = array("i", item_indices)
        self._nearest_marked = array("i", [ROOT]) * len(automaton)
        for state in np.argsort(automaton.longest)[1:].tolist():
            is_marked = self._first_mark[state] < self._first_mark[state + 1]
            self._nearest_marked[state] = (
                state if is_marked else self._nearest_marked[automaton.link[state]]
            )

    def search(self, words: Words) -> tuple[pa.ListArray, list[list[str]], list[int]]:
        """Return the matching spans, matched item ids and longest match length for each text."""
        symbols = np.asarray(
            pc.index_in(words.values(), self._vocabulary).fill_null(UNKNOWN)
        )
        # An out-of-vocabulary word resets the automaton, so only sufficiently long runs of known words can match.
        doc_indices = offsets_to_segment_ids(words.offsets)
        in_vocab = symbols != UNKNOWN
        runs = run_offsets(in_vocab, doc_indices)
        starts = []
        ends = []
        matched_ids = [set() for _ in words.counts]
        longest = [0] * len(words.counts)
        for run in np.flatnonzero(
            in_vocab[runs[:-1]] & (np.diff(runs) >= self._shortest)
        ):
            run_start = int(runs[run])
            doc_idx = doc_indices[runs[run]]
            matches = self._automaton.stream(
                symbols[run_start : runs[run + 1]].tolist()
            )
            for end, (state, length) in enumerate(matches, run_start + 1):
                if self._nearest_marked[state] != ROOT and (
                    marks := self._marks_within(state, length)
                ):
                    starts.append(end - max(self._mark_lengths[mark] for mark in marks))
                    ends.append(end)
                    matched_ids[doc_idx].update(
                        self._item_ids[self._mark_items[mark]] for mark in marks
                    )
                    longest[doc_idx] = max(longest[doc_idx], length)
        spans = words.spans_by_text(
            np.array(starts, np.int64), np.array(ends, np.int64)
        )
        return spans, [sorted(ids - {None}) for ids in matched_ids], longest

    def _windows(
        self, item_idx: int, item: list[int], thresholds: MatchThresholds
    ) -> list[tuple[int, int, int]]:
        """Return a (state, length, item index) mark for each n-gram of an item."""
        ngram_size = thresholds.window(len(item))
        matches = self._automaton.stream(item, limit=ngram_size)
        return [
            (state, ngram_size, item_idx)
            for state, length in matches
            if length == ngram_size
        ]

    def _marks_within(self, state: int, length: int) -> list[int]:
        """Return the marks of all n-grams that are suffixes of the match with this state and length."""
        marks = []
        while (state := self._nearest_marked[state]) != ROOT:
            state_marks = range(self._first_mark[state], self._first_mark[state + 1])
            marks += (
                mark for mark in state_marks if self._mark_lengths[mark] <= length
            )
            state = self._automaton.link[state]
        return marks


def _add_matches(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """Scan the documents once and merge this shard's matches with those from earlier shards."""
    broadcast_index = share(docs.sparkSession, index)

    def search(
        texts: list[bytes],
        spans: pa.ListArray,
        item_ids: pa.ListArray,
        longest: pa.Array,
    ) -> tuple:
        words = Words(texts, LOWER_ALPHANUMERIC_TABLE)
        new_spans, new_ids, new_longest = broadcast_index.value.search(words)
        all_ids = [
            sorted({*old, *new}) for old, new in zip(item_ids.to_pylist(), new_ids)
        ]
        return (
            all_ids,
            np.maximum(longest, new_longest),
            *remove_spans(words, spans, new_spans),
        )

    schema = f"item_ids array<string>, longest_match int, {REMOVALS_SCHEMA}"
    return with_removals(
        docs,
        apply_text_udf(
            docs.sparkSession,
            search,
            schema,
            "removed_spans",
            "item_ids",
            "longest_match",
        ),
    )
