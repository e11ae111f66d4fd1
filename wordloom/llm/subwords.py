"""Hashed word and character n-gram features, which let a model score out-of-vocabulary words."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordloom.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from wordloom.llm.words import Words, hash_spans

# Contains spaces, so it cannot collide with a real word.
REPEAT_MARKER = b" d i t t o "


class Subwords:
    """Hashed subword features for the vocabulary of a batch of texts.

    ``uses`` maps each word occurrence to its vocabulary index. Feature ``i`` belongs to vocabulary entry
    ``owners[i]`` and hashes to ``buckets[i]``. A word's features are the word wrapped in ``<`` and ``>``, plus
    all character n-grams of that string with the given sizes.

    If ``ditto`` is set, a word equal to the previous word is replaced by ``REPEAT_MARKER``. A bag of features
    is unordered and could not otherwise capture consecutive repeats.
    """

    def __init__(
        self,
        words: Words,
        ngram_sizes: Sequence[int],
        n_buckets: int,
        ditto: bool = False,
    ):
        encoded = words.values().dictionary_encode()
        vocabulary = pa.concat_arrays(
            [encoded.dictionary, pa.array([REPEAT_MARKER], pa.large_binary())]
        )
        self.uses = np.array(encoded.indices, np.int64)
        self.n_distinct = len(vocabulary)
        if ditto:
            bigram_starts = words.windows(2)
            self.uses[
                bigram_starts[self.uses[bigram_starts] == self.uses[bigram_starts + 1]]
                + 1
            ] = (self.n_distinct - 1)
        prefix, suffix, separator = (
            pa.scalar(marker, pa.large_binary()) for marker in (b"<", b">", b"")
        )
        word_bytes, byte_offsets = from_binary_array(
            pc.binary_join_element_wise(prefix, vocabulary, suffix, separator)
        )
        data = word_bytes.tobytes()
        char_starts = np.append(np.flatnonzero(word_bytes >> 6 != 2), len(word_bytes))
        word_char_offsets = np.searchsorted(char_starts, byte_offsets)

        vocab_indices = [np.arange(self.n_distinct)]
        hashes = [hash_spans(data, byte_offsets[:-1], byte_offsets[1:])]
        for size in ngram_sizes:
            counts = np.maximum(np.diff(word_char_offsets) - size + 1, 0)
            starts = concat_ranges(word_char_offsets[:-1], counts)
            vocab_indices.append(offsets_to_segment_ids(lengths_to_offsets(counts)))
            hashes.append(
                hash_spans(data, char_starts[starts], char_starts[starts + size])
            )
        self.owners = np.concatenate(vocab_indices)
        self.buckets = ((np.concatenate(hashes) >> 32) * n_buckets >> 32).view(np.int64)

    def per_word(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum the per-bucket ``weights`` over each word occurrence's features, or count the features if omitted."""
        return np.bincount(
            self.owners,
            None if weights is None else weights[self.buckets],
            self.n_distinct,
        )[self.uses]
