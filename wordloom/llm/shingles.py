"""TF-IDF weights of word shingles, with exact document frequencies over the whole corpus.

There are as many shingles as words, so they are shuffled in arrays rather than one per row. Texts are hashed
into *blocks*, and shingle hashes are range-partitioned into the same number of *slices*. Counts are pre-aggregated
per block and summed per slice, and the totals of shingles that occur in multiple texts are shuffled back. A shingle
that occurs in every text therefore costs one entry per block, and no block or slice grows with the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.cluster import map_batches
from wordloom.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_list_array,
)
from wordloom.llm.frames import (
    arrow_schema,
    group_round_robin,
    group_count,
    checkpoint_and_release,
)
from wordloom.llm.words import LOWER_ALPHANUMERIC_TABLE, Words, hash_ngrams, text_chunks

BLOCK_BYTES = 8 << 20
COUNTS_SCHEMA = "block int, shingles array<bigint>, counts array<bigint>"
VECTORS_SCHEMA = (
    "doc_id bigint, shingles array<bigint>, weights array<double>, total_weights double, shared_weights double, "
    "uses array<int>, total_uses double, shared_uses double"
)
WEIGHTINGS = ("weights", "uses")


def compute_shingle_tfidf(
    texts_df: DataFrame,
    n_texts: int,
    total_bytes: int,
    size: int,
    min_shared_ratio: float,
) -> DataFrame:
    """Compute TF-IDF vectors for the ``(doc_id, text)`` rows that share at least ``min_shared_ratio`` of their shingles.

    A shingle's weight is ``uses * (1 + ln((1 + n_texts) / (1 + document frequency)))``, where ``uses`` is its
    term frequency. ``shingles`` lists only those that also occur in another text, in ascending order. Their
    ``weights`` sum to ``shared_weights``, those of all shingles to ``total_weights``, and likewise for ``uses``.
    Shared shingles have the lowest IDF, so a text's shared fraction by weight never exceeds that by term frequency.
    """
    n_blocks = group_count(texts_df.sparkSession, total_bytes, BLOCK_BYTES)
    # If the input was grouped by text, this hash ensures each block's texts are already in the same partition.
    texts_df = texts_df.withColumn("block", F.pmod(F.hash("text"), F.lit(n_blocks)))
    counts_df = map_batches(
        texts_df.sortWithinPartitions("block"),
        partial(_count_block_shingles, size=size, slices=n_blocks),
        f"slice int, {COUNTS_SCHEMA}",
    )
    totals_df = checkpoint_and_release(
        group_round_robin(counts_df, "slice").applyInArrow(
            _aggregate_slice_counts, COUNTS_SCHEMA
        )
    )
    schema = arrow_schema(VECTORS_SCHEMA)

    def compute_block_tfidf(block: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, term_freqs, offsets = _shingle_sets(block["text"], size)
        lookup_indices = pc.index_in(shingles, pc.list_flatten(totals["shingles"]))
        doc_freqs = np.asarray(
            pc.list_flatten(totals["counts"]).take(lookup_indices).fill_null(1)
        )
        weights = term_freqs * (1 + np.log((1 + n_texts) / (1 + doc_freqs)))
        text_ids = offsets_to_segment_ids(offsets)
        shared_indices = np.flatnonzero(doc_freqs > 1)
        shared_offsets = np.searchsorted(shared_indices, offsets)
        columns = [
            block["doc_id"],
            to_list_array(shingles[shared_indices], shared_offsets),
        ]
        for values in (weights, term_freqs.astype(np.int32)):
            total = np.bincount(text_ids, values, len(block))
            shared = np.bincount(
                text_ids[shared_indices], values[shared_indices], len(block)
            )
            columns += [
                to_list_array(values[shared_indices], shared_offsets),
                total,
                shared,
            ]
        total_uses, shared_uses = columns[-2:]
        return pa.table(columns, schema).filter(
            (shared_uses > 0) & (shared_uses >= min_shared_ratio * total_uses)
        )

    return (
        group_round_robin(texts_df, "block")
        .cogroup(group_round_robin(totals_df, "block"))
        .applyInArrow(compute_block_tfidf, VECTORS_SCHEMA)
    )


def _shingle_sets(
    texts: pa.Array | pa.ChunkedArray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingles as 63-bit hashes, their term frequencies, and per-text offsets."""
    parts = [(np.zeros(0, np.int64),) * 3]
    for _, chunk in text_chunks(texts):
        words = Words(chunk, LOWER_ALPHANUMERIC_TABLE)
        # Zero-pad each text so that one shorter than the shingle size yields a single shingle of all its words.
        starts = words.offsets + size * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - size + 1, words.counts > 0)
        shingles = (
            hash_ngrams(padded, size)[concat_ranges(starts[:-1], counts)] >> 1
        ).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        runs = run_offsets(shingles, offsets_to_segment_ids(offsets))
        parts.append(
            (
                shingles[runs[:-1]],
                np.diff(runs),
                np.diff(np.searchsorted(runs, offsets)),
            )
        )
    shingles, term_freqs, counts = map(np.concatenate, zip(*parts))
    return shingles, term_freqs, lengths_to_offsets(counts)


def _count_block_shingles(
    batches: Iterator[pa.RecordBatch], size: int, slices: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        block_ids = np.asarray(batch["block"])
        block_offsets = run_offsets(block_ids)
        for start, end in zip(block_offsets, block_offsets[1:]):
            shingles, counts = np.unique(
                _shingle_sets(batch["text"][start:end], size)[0], return_counts=True
            )
            slice_ids = ((shingles >> 32) * slices >> 31).astype(np.int32)
            offsets = run_offsets(slice_ids)
            yield pa.record_batch(
                {
                    "slice": slice_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block_ids[start]),
                    "shingles": to_list_array(shingles, offsets),
                    "counts": to_list_array(counts, offsets),
                }
            )


def _aggregate_slice_counts(rows: pa.Table) -> pa.Table:
    (shingles, offsets), (counts, _) = from_list_array(
        rows["shingles"]
    ), from_list_array(rows["counts"])
    shingle_ids = np.unique(shingles, return_inverse=True)[1]
    totals = np.bincount(shingle_ids, counts).astype(np.int64)[shingle_ids]
    shared_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(shared_indices, offsets)
    columns = {
        "shingles": to_list_array(shingles[shared_indices], offsets),
        "counts": to_list_array(totals[shared_indices], offsets),
    }
    return pa.table({"block": rows["block"], **columns}).filter(np.diff(offsets) > 0)
