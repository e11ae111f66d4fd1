"""BPE pre-tokenization: splitting texts into words, whose boundaries merges cannot cross."""

import numpy as np
import pyarrow as pa
import regex

from wordloom.llm.arrays import from_binary_array, to_binary_array, to_list_array
from wordloom.llm.words import SPACE_BYTE, CHUNK_BYTES, row_ranges, text_chunks

# Contractions; letters, digits or symbols with an optional leading space; whitespace except the space before a word.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of segment data materialized as Python objects at a time.
SEGMENT_BYTES = 1 << 15

_WHITESPACE_FINAL_BYTES = np.isin(
    range(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def split_words(texts: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct pattern matches in binary texts, and each text as a list of indices into them.

    No match may contain a space directly after a non-whitespace character, which holds for the usual patterns.
    Texts can then be split at those spaces, so the pattern runs only once per distinct segment.
    """
    segment_chunks, text_offsets = zip(
        *(_split_segments(texts[rows]) for rows in row_ranges(texts, CHUNK_BYTES))
    )
    segment_chunks = pa.chunked_array(segment_chunks).dictionary_encode().chunks
    distinct_words, words_by_segment = _find_matches(
        segment_chunks[-1].dictionary, pattern
    )
    word_id_chunks = []
    for chunk, offsets in zip(segment_chunks, text_offsets, strict=True):
        word_ids = words_by_segment.take(chunk.indices)
        word_id_chunks.append(
            to_list_array(word_ids.values, np.asarray(word_ids.offsets)[offsets])
        )
    return distinct_words, pa.concat_arrays(word_id_chunks)


def _split_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all segments in order, followed by an empty sentinel, and each text's offset into them."""
    data, offsets = from_binary_array(texts)
    is_boundary = np.append(data == SPACE_BYTE, True)
    is_boundary[1:] &= ~_WHITESPACE_FINAL_BYTES[data]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, np.append(boundaries, len(data))).cast(
        pa.binary()
    ), np.searchsorted(boundaries, offsets)


def _find_matches(segments: pa.Array, pattern: str) -> tuple[pa.Array, pa.ListArray]:
    """Return the distinct matches, and each segment as a list of indices into them."""
    find_words = regex.compile(pattern).findall
    word_lists = []
    for _, chunk in text_chunks(segments, SEGMENT_BYTES):
        matches = (
            find_words(segment.decode("utf-8", "surrogateescape")) for segment in chunk
        )
        encoded = [
            [word.encode("utf-8", "surrogateescape") for word in words]
            for words in matches
        ]
        word_lists.append(pa.array(encoded, pa.list_(pa.binary())))
    word_lists = pa.concat_arrays(word_lists)
    words = word_lists.values.dictionary_encode()
    return words.dictionary, to_list_array(
        words.indices, np.asarray(word_lists.offsets)
    )
