"""Substring deduplication: remove passages that repeat earlier text, using one FM-index per shard.

Sharding by document range would require sending every document to every shard. Sharding by content
instead co-locates identical windows and sends each window to only one shard:

1. A window's *anchor* is its word n-gram with the minimum hash. Consecutive windows with the same
   anchor form a *passage*. If an anchor is unique in the corpus, so are its windows.
2. The remaining passages are sharded by anchor. To limit skew, passages with a hot anchor are split into
   single windows and sharded by the hash of the full window. Among identical passages only the first is
   searched; the rest are known duplicates.
3. Each shard indexes its passages and streams them through the index. Matching statistics that reach the
   window length, for a match that starts earlier, give the spans to remove.

Hashes are only used for routing. Equality is always checked on the words themselves.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import map_batches
from wordloom.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from wordloom.llm.fm_index import SEPARATOR, FMIndex
from wordloom.llm.frames import (
    left_join_lookup,
    group_round_robin,
    group_count,
    apply_text_udf,
    checkpoint_and_release,
)
from wordloom.llm.spans import REMOVALS_SCHEMA, remove_spans, with_removals
from wordloom.llm.words import (
    WHITESPACE_TABLE,
    SPANS_SCHEMA,
    Words,
    hash_ngrams,
    text_chunks,
)

ANCHOR_WORDS = 8
PASSAGES_PER_BATCH = 1 << 15
# Corpus sort key. The version is a hash of the text that distinguishes different texts with the same id.
POSITION_COLUMNS = ["doc_id", "version", "start"]
POSITION_SCHEMA = "doc_id bigint, version bigint, start int"


@dataclass(frozen=True)
class ShardingConfig:
    """Target shard size and the occurrence count above which an anchor is hot. Neither affects the result."""

    shard_words: int = 1 << 20
    common_anchor: int = 1024


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, config: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared exactly. Earlier means a smaller ``doc_id``, or an
    earlier start in the same ``text``. Windows are matched against the original input, before any removal.
    Adds ``removed_spans`` (half-open word intervals), ``n_words``, ``n_removed`` and ``kept_text``.

    Null and empty texts have no words and are left unchanged; long texts are never truncated. Rows with a
    null id cannot be ordered, so they are neither deduplicated nor matched against. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered by hash.
    Empty input gives empty output. Other columns pass through unless a result column has the same name.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    ).dropna()
    version = F.xxhash64(F.col("text").cast("binary"))
    anchors = checkpoint_and_release(_find_repeated_anchors(texts, window, config))
    passages = checkpoint_and_release(
        map_batches(
            texts.join(anchors, "doc_id").withColumn("version", version),
            partial(_extract_passages, window=window),
            f"{POSITION_SCHEMA}, length int, route bigint, words binary",
        )
    )
    spans = checkpoint_and_release(_find_repeated_spans(passages, window, config))
    docs = left_join_lookup(docs, spans, doc_id=F.col("doc_id"), version=version)

    def remove_duplicate_spans(texts: list[bytes], spans: pa.ListArray) -> tuple:
        return remove_spans(Words(texts, WHITESPACE_TABLE), spans)

    return with_removals(
        docs,
        apply_text_udf(
            docs.sparkSession, remove_duplicate_spans, REMOVALS_SCHEMA, "removed_spans"
        ),
    )


def _find_repeated_anchors(
    texts: DataFrame, window: int, config: ShardingConfig
) -> DataFrame:
    """Return each document's anchors that occur more than once in the corpus, and the subset that is hot."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in text_chunks(batch["text"]):
                words = Words(chunk, WHITESPACE_TABLE)
                starts, _, anchors = _find_passages(words, words.hashes(), window)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(words.text_of(starts)),
                        "anchor": anchors,
                    }
                )

    occurrences = map_batches(texts, extract_anchors, "doc_id bigint, anchor bigint")
    repeated_anchors = checkpoint_and_release(
        occurrences.groupBy("anchor").count().filter("count > 1")
    )
    hot_anchor = F.when(F.col("count") > config.common_anchor, F.col("anchor"))
    return (
        occurrences.join(repeated_anchors, "anchor")
        .groupBy("doc_id")
        .agg(
            F.collect_set("anchor").alias("repeated"),
            F.collect_set(hot_anchor).alias("common"),
        )
    )


def _find_repeated_spans(
    passages: DataFrame, window: int, config: ShardingConfig
) -> DataFrame:
    """Return the spans to remove per document. Unsearched passages duplicate an earlier one and are removed in full."""
    total_words = passages.agg(F.sum("length")).first()[0] or 0
    n_shards = group_count(passages.sparkSession, total_words, config.shard_words)
    # Only single windows can have more than ``common_anchor`` copies, so deduplicate them before the shuffle.
    single_windows = passages.filter(F.col("length") == window).groupBy(
        "route", "words"
    )
    sharded_passages = (
        single_windows.agg(F.min(F.struct(*POSITION_COLUMNS)).alias("first"))
        .select("first.*", "route", "words")
        .union(passages.filter(F.col("length") > window).drop("length"))
        .select(
            F.pmod("route", F.lit(n_shards)).cast("int").alias("shard"),
            *POSITION_COLUMNS,
            "words",
        )
    )
    search_results = group_round_robin(sharded_passages, "shard").applyInArrow(
        lambda shard: _search_shard(shard, window),
        f"{POSITION_SCHEMA}, matches {SPANS_SCHEMA}",
    )
    full_span = F.array(F.struct(F.lit(0).alias("start"), F.col("length").alias("end")))
    doc_span = F.struct(
        *(
            (F.col("start") + F.col("match")[bound]).alias(bound)
            for bound in ("start", "end")
        )
    )
    return (
        passages.select(*POSITION_COLUMNS, "length")
        .join(search_results, POSITION_COLUMNS, "left")
        .withColumn("match", F.explode(F.coalesce("matches", full_span)))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(doc_span).alias("removed_spans"))
    )


def _find_passages(
    words: Words, hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each passage's first word index, window count and anchor. Hash ties go to the leftmost n-gram."""
    anchor_words = min(ANCHOR_WORDS, window)
    ngram_hashes = hash_ngrams(hashes, anchor_words)
    min_keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
    covered = 1
    ngrams_per_window = window - anchor_words + 1
    while step := min(covered, ngrams_per_window - covered):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered += step
    starts = words.windows(window)
    anchor_positions = min_keys[starts].astype(np.uint32)
    runs = run_offsets(anchor_positions)
    return (
        starts[runs[:-1]],
        np.diff(runs),
        ngram_hashes[anchor_positions[runs[:-1]]].view(np.int64),
    )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, chunk in text_chunks(batch["text"]):
            docs, words = batch[rows], Words(chunk, WHITESPACE_TABLE)
            hashes, values = words.hashes(), words.values()
            starts, window_counts, anchors = _find_passages(words, hashes, window)
            is_repeated, is_hot = (
                np.asarray(pc.is_in(anchors, docs[name].flatten()))
                for name in ("repeated", "common")
            )
            is_unsplit = is_repeated & ~is_hot
            hot_window_starts = concat_ranges(starts[is_hot], window_counts[is_hot])
            shard_keys = np.concatenate(
                [
                    anchors[is_unsplit],
                    hash_ngrams(hashes, window)[hot_window_starts].view(np.int64),
                ]
            )
            lengths = np.concatenate(
                [
                    window_counts[is_unsplit] + window - 1,
                    np.full(len(hot_window_starts), window),
                ]
            )
            starts = np.concatenate([starts[is_unsplit], hot_window_starts])
            for offset in range(0, len(starts), PASSAGES_PER_BATCH):
                part = slice(offset, offset + PASSAGES_PER_BATCH)
                text_indices = words.text_of(starts[part])
                passage_words = to_list_array(
                    values.take(concat_ranges(starts[part], lengths[part])),
                    lengths_to_offsets(lengths[part]),
                )
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"].take(text_indices),
                        "version": docs["version"].take(text_indices),
                        "start": (starts[part] - words.offsets[text_indices]).astype(
                            np.int32
                        ),
                        "length": lengths[part].astype(np.int32),
                        "route": shard_keys[part],
                        "words": pc.binary_join(
                            passage_words, pa.scalar(b" ", pa.large_binary())
                        ).cast(pa.binary()),
                    }
                )


def _search_shard(passages: pa.Table, window: int) -> pa.Table:
    """Return the word spans that repeat earlier text for the first occurrence of each distinct passage in a shard."""
    passages = passages.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    passage_codes = passages["words"].combine_chunks().dictionary_encode().indices
    passages = passages.take(np.unique(passage_codes, return_index=True)[1])
    words = Words(passages["words"].to_pylist(), WHITESPACE_TABLE)
    positions = np.arange(len(words)) + offsets_to_segment_ids(words.offsets)
    symbols = np.full(len(words) + len(passages), SEPARATOR, np.int32)
    symbols[positions] = np.asarray(words.values().dictionary_encode().indices) + 1

    index = FMIndex(symbols, window)
    match_lengths, rows = index.matching_statistics(symbols, occurrences=2)
    match_starts = np.flatnonzero(match_lengths[positions] >= window)
    duplicate_starts = match_starts[
        index.first_place(rows[positions[match_starts]]) < positions[match_starts]
    ]
    return passages.select(POSITION_COLUMNS).append_column(
        "matches", words.spans_by_text(duplicate_starts, duplicate_starts + window)
    )
