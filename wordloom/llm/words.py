"""Vectorized word tokenization, hashing and span removal on batches of UTF-8 encoded texts."""

import string
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.llm.arrays import (
    merge_intervals,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    to_binary_array,
    to_list_array,
)

CHUNK_BYTES = 1 << 20
SPANS_SCHEMA = "array<struct<start: int, end: int>>"
SPACE_BYTE = ord(" ")

# Translation tables that map word delimiters to a space and every other byte to its normalized form.
WHITESPACE_TABLE = bytes(
    SPACE_BYTE if chr(byte) in string.whitespace else byte for byte in range(256)
)
LOWER_ALPHANUMERIC_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else SPACE_BYTE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def row_ranges(texts: pa.Array | pa.ChunkedArray, limit: int) -> Iterator[slice]:
    """Split a binary column into row slices of about ``limit`` bytes each."""
    starts = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))[:-1]
    boundaries = run_offsets(starts // limit).tolist()
    return map(slice, boundaries, boundaries[1:])


def text_chunks(
    texts: pa.Array | pa.ChunkedArray, limit: int = CHUNK_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield each slice from ``row_ranges`` with its texts. Nulls are treated as empty."""
    for rows in row_ranges(texts, limit):
        yield rows, [text or b"" for text in texts[rows].to_pylist()]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    blocks = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_blocks = (
        blocks[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - offsets, 8)]
    )
    np.add.at(
        hashes,
        span_indices,
        mix64(tail_blocks - offsets.astype(np.uint64) * _HASH_MULTIPLIER),
    )
    return hashes


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a hash of every complete n-gram of ``size`` words, indexed by start position."""
    count = max(len(word_hashes) - size + 1, 0)
    ngram_hashes = np.zeros(count, np.uint64)
    for offset in range(size):
        ngram_hashes *= _HASH_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + count]
    return mix64(ngram_hashes)


class Words:
    """A tokenized batch of texts with batch-wide word indices. Text ``i`` has words ``offsets[i]:offsets[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``source``, which holds the texts joined by newlines.
    """

    def __init__(self, texts: Sequence[bytes], rule: bytes):
        self.source = b"\n".join([b"", *texts, b""])
        self.text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts], np.int64)
        )
        self._compared = self.source.translate(rule)
        in_word = np.frombuffer(self._compared, np.uint8) != SPACE_BYTE
        self._edges = 1 + np.flatnonzero(in_word[1:] != in_word[:-1])
        self.starts, self.ends = self._edges[::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each normalized word."""
        return hash_spans(self._compared, self.starts, self.ends)

    def values(self) -> pa.Array:
        """Return the normalized bytes of each word."""
        gaps_and_words = to_binary_array(self._compared, np.append(0, self._edges))
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that lies within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - size + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def spans_by_text(self, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
        """Merge half-open word intervals and group them by text, relative to each text's first word."""
        text_indices = self.text_of(starts)
        # Leave a one-index gap after each text so that intervals from adjacent texts are not merged.
        starts, ends = merge_intervals(starts + text_indices, ends + text_indices)
        text_bases = self.offsets + np.arange(len(self.offsets))
        offsets = np.searchsorted(starts, text_bases)
        span_bases = np.repeat(text_bases[:-1], np.diff(offsets))
        bounds = [
            (starts - span_bases).astype(np.int32),
            (ends - span_bases).astype(np.int32),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), offsets
        )

    def intervals(self, spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Convert per-text spans to intervals of batch-wide word indices."""
        span_bases = np.repeat(
            self.offsets[:-1], np.asarray(pc.list_value_length(spans).fill_null(0))
        )
        starts, ends = spans.flatten().flatten()
        return span_bases + np.asarray(starts), span_bases + np.asarray(ends)

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the texts with the given sorted, disjoint word intervals and their trailing spaces removed."""
        span_offsets = np.searchsorted(starts, self.offsets).tolist()
        byte_starts = self.starts[starts].tolist()
        byte_ends = self.ends[ends - 1].tolist()
        bounds, texts = self.text_starts.tolist(), []
        for start, end, span_slice in zip(
            bounds, bounds[1:], map(slice, span_offsets, span_offsets[1:])
        ):
            first, *rest = (
                self.source[a:b]
                for a, b in zip(
                    [start, *byte_ends[span_slice]], [*byte_starts[span_slice], end - 1]
                )
            )
            texts.append(b"".join([first, *(segment.lstrip(b" ") for segment in rest)]))
        return texts
