"""Byte-level byte pair encoding (BPE), with merges applied by Spark's higher-order functions.

Documents are packed into blocks within each partition. Blocks are dictionary-encoded: each distinct word
is stored once as a byte array, and documents are lists of word indices. Spark applies the merges to the
distinct words and then reconstructs the documents. This avoids both a shuffle and a corpus-wide word table.

The merge table is stored in every block. As a query literal it would be included in every plan
description, and the application retains those long after the query has finished.
"""

import base64
import math
import os
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from wordloom import folders
from wordloom.cluster import map_batches, share
from wordloom.llm.arrays import from_binary_array, to_list_array
from wordloom.llm.frames import let, nested_literal
from wordloom.llm.pretokenizer import SPLIT_PATTERN, split_words
from wordloom.llm.words import row_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 32 << 20
LONG_WORD_BYTES = 1024
BUCKET_STRIDE = 257
BLOCK_TABLES_SCHEMA = (
    "merges array<array<struct<k: bigint, v: bigint>>>, words array<array<smallint>>"
)
# A token id, its position in the word and a merge rank are packed into one 64-bit integer.
TOKEN_BITS = 19
RANK_SHIFT = 63 - TOKEN_BITS
NO_MERGE = (1 << TOKEN_BITS) - 1
NO_MERGE_THRESHOLD = NO_MERGE << RANK_SHIFT
MAX_WORD_BYTES = 1 << (RANK_SHIFT - TOKEN_BITS)

RankLookup = Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Vocabulary:
    """The bytes of each token in rank order, and the pre-tokenization pattern for ``split_words``.

    The vocabulary must come from BPE training: every byte is a token, and every longer token is the
    result of merging its own bytes in ascending rank order.
    """

    pieces: tuple[bytes, ...]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if len({piece for piece in self.pieces if len(piece) == 1}) != 256:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if len(self.pieces) > NO_MERGE:
            raise ValueError(f"a vocabulary may have at most {NO_MERGE} tokens")


def read_vocabulary(
    spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Read a file of ``<base64 bytes> <rank>`` lines. Defaults to ``RANK_FILE`` in the local ``$TOKENIZER_DIR``."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ[TOKENIZER_DIR_ENV_VAR])}/{RANK_FILE}"
    )
    lines = map(bytes.split, folders.read_bytes(spark, path).strip().splitlines())
    pieces = {int(rank): base64.b64decode(piece) for piece, rank in lines}
    return Vocabulary(
        tuple(pieces.get(rank, b"") for rank in range(max(pieces) + 1)), pattern
    )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace ``text`` with ``token_ids``. Within a word, the lowest-ranked pair merges first, leftmost on ties.

    There are no special tokens. Null and empty texts produce no tokens. Texts are never truncated, words
    may be up to 32 MiB, and invalid UTF-8 bytes are preserved. Rows are encoded independently, including
    duplicates, and empty input produces empty output. Other columns pass through, including nulls, unless
    they are named ``token_ids``.
    """
    passthrough = F.struct("*").withField("text", F.lit(0))
    pattern = vocabulary.pattern
    rows = docs.drop("token_ids").select(
        F.col("text").cast("binary"), passthrough.alias("row")
    )
    doc_schema = (
        StructType()
        .add("row", rows.schema["row"].dataType)
        .add("words", ArrayType(IntegerType()))
    )
    schema = StructType.fromDDL(BLOCK_TABLES_SCHEMA).add("docs", ArrayType(doc_schema))
    merges = share(docs.sparkSession, _build_merge_table(vocabulary))
    blocks = map_batches(
        rows,
        lambda batches: _pack_blocks(batches, merges.value, pattern, block_bytes),
        schema,
    )

    def unpack_docs(encoded_words: Column) -> Column:
        def unpack_doc(doc: Column) -> Column:
            token_ids = F.flatten(
                F.transform(doc["words"], lambda word_idx: encoded_words[word_idx])
            )
            return F.struct(doc["row"].alias("row"), token_ids.alias("token_ids"))

        return F.transform("docs", unpack_doc)

    encoded_docs = blocks.select(
        F.inline(
            let(encode_words(F.col("words"), F.col("merges"), vocabulary), unpack_docs)
        )
    )
    return encoded_docs.select("row.*", "token_ids").drop("text")


def decode(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to their concatenated bytes. A null array returns null; null and unknown ids are skipped."""
    pieces = nested_literal(
        [base64.b64encode(piece).decode() for piece in vocabulary.pieces],
        "array<binary>",
    )
    # Spark has no array_join for binary arrays, but joining strings preserves their bytes.
    pieces = pieces.cast("array<string>")
    return F.array_join(
        F.transform(token_ids, lambda token: F.get(pieces, token)), ""
    ).cast("binary")


def encode_words(words: Column, merges: Column, vocabulary: Vocabulary) -> Column:
    """Encode an array of words, each a byte array, as an array of token id arrays."""
    ranks = {
        piece[0]: rank
        for rank, piece in enumerate(vocabulary.pieces)
        if len(piece) == 1
    }
    byte_ranks = nested_literal([ranks[byte] for byte in range(256)], "array<bigint>")
    num_buckets = len(vocabulary.pieces)
    rank_map = F.transform(merges, lambda bucket: F.map_from_entries(bucket))

    def encode_all(rank_table: Column) -> Column:
        def lookup_rank(left: Column, right: Column) -> Column:
            return F.coalesce(
                rank_table[(left * BUCKET_STRIDE + right) % num_buckets][left],
                F.lit(NO_MERGE),
            )

        def apply_merges(tokens: Column) -> Column:
            is_long = F.size(tokens) > LONG_WORD_BYTES
            by_rank = _merge_rank_by_rank(tokens, lookup_rank)
            by_pair = _merge_pair_by_pair(tokens, lookup_rank)
            return F.transform(
                F.when(is_long, by_rank).otherwise(by_pair),
                lambda x: _unpack_token(x).cast("int"),
            )

        return F.transform(
            words,
            lambda word: let(
                F.transform(word, lambda byte: byte_ranks[byte]), apply_merges
            ),
        )

    return let(rank_map, encode_all)


def _build_merge_table(vocabulary: Vocabulary) -> pa.Array:
    """Build hash buckets holding the left token ``k`` and merge rank ``v`` of each mergeable pair.

    Spark map lookups are linear scans, so the rank map is split into buckets of a few pairs each. There
    are as many buckets as tokens, so the bucket and the left token uniquely determine the right token.
    """
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    num_buckets = len(vocabulary.pieces)
    flat_merges = array("q")
    for piece, rank in ranks.items():
        for split in range(1, len(piece)):
            left = ranks.get(piece[:split])
            right = ranks.get(piece[split:])
            if left is not None and right is not None:
                flat_merges.extend(
                    ((left * BUCKET_STRIDE + right) % num_buckets, left, rank)
                )
    merges = np.array(flat_merges, np.int64).reshape(-1, 3)
    bucket_ids, *entries = merges[merges[:, 0].argsort(kind="stable")].T
    return to_list_array(
        pa.StructArray.from_arrays(entries, ["k", "v"]),
        bucket_ids.searchsorted(np.arange(num_buckets + 1)),
    )


def _pack_token(token: Column, pos: Column, rank: Column) -> Column:
    """Pack a token, its position and its merge rank with the next token into a bigint ordered by (rank, position)."""
    return (
        F.shiftleft(rank, RANK_SHIFT)
        .bitwiseOR(F.shiftleft(pos.cast("bigint"), TOKEN_BITS))
        .bitwiseOR(token)
    )


def _pack_tokens(tokens: Column, lookup_rank: RankLookup) -> Column:
    return F.transform(
        tokens,
        lambda token, pos: _pack_token(
            token, pos, lookup_rank(token, F.get(tokens, pos + 1))
        ),
    )


def _unpack_token(packed_token: Column) -> Column:
    return packed_token.bitwiseAND(F.lit(NO_MERGE).cast("bigint"))


def _merge_best(
    packed: Column, merge_at: Callable[[Column, Column, Column], Column]
) -> Column:
    """Apply ``merge_at(packed, rank, pos)`` to the leftmost lowest-ranked pair, if any pair can merge."""

    def merge(best: Column) -> Column:
        pos = F.shiftright(best, TOKEN_BITS).bitwiseAND(MAX_WORD_BYTES - 1).cast("int")
        merged = let(pos, partial(merge_at, packed, F.shiftright(best, RANK_SHIFT)))
        return F.when(best < NO_MERGE_THRESHOLD, merged).otherwise(packed)

    return let(F.array_min(packed), merge)


def _merge_pair_by_pair(word: Column, lookup_rank: RankLookup) -> Column:
    """Merge one pair per step, recomputing only the ranks on either side of the merged token."""

    def merge_at(packed: Column, token: Column, pos: Column) -> Column:
        def update_entry(next_entry: Column, idx: Column) -> Column:
            prev_token = _unpack_token(packed[idx])
            next_token = _unpack_token(F.get(packed, idx + 2))
            return (
                F.when(idx > pos, next_entry - (1 << TOKEN_BITS))
                .when(
                    idx == pos, _pack_token(token, idx, lookup_rank(token, next_token))
                )
                .when(
                    idx + 1 == pos,
                    _pack_token(prev_token, idx, lookup_rank(prev_token, token)),
                )
                .otherwise(packed[idx])
            )

        return F.transform(F.slice(packed, 2, LONG_WORD_BYTES), update_entry)

    return F.aggregate(
        word, _pack_tokens(word, lookup_rank), lambda acc, _: _merge_best(acc, merge_at)
    )


def _merge_rank_by_rank(word: Column, lookup_rank: RankLookup) -> Column:
    """Merge all pairs of one rank per step.

    Equivalent to ``_merge_pair_by_pair``, but the step count is bounded by vocabulary size, not word length.
    """

    def merge_at(packed: Column, token: Column, pos: Column) -> Column:
        # String replacement merges all non-overlapping occurrences, left to right, in one pass.
        token_strings = F.transform(packed, lambda x: _unpack_token(x).cast("string"))
        tokens_json = F.format_string("[ %s ]", F.array_join(token_strings, " , "))
        pair = F.format_string(
            " %d , %d ", _unpack_token(packed[pos]), _unpack_token(packed[pos + 1])
        )
        merged = F.from_json(
            F.replace(tokens_json, pair, F.format_string(" %d ", token)),
            "array<bigint>",
        )
        return let(merged, lambda tokens: _pack_tokens(tokens, lookup_rank))

    # F.aggregate cannot exit early, but nested folds can skip whole groups of steps once no merges remain.
    def nested_fold(packed: Column, levels: int) -> Column:
        def step(acc: Column, _: Column) -> Column:
            updated = (
                nested_fold(acc, levels - 1)
                if levels > 1
                else _merge_best(acc, merge_at)
            )
            return F.when(F.array_min(acc) < NO_MERGE_THRESHOLD, updated).otherwise(acc)

        return F.aggregate(
            F.array_repeat(F.lit(0), math.ceil(math.cbrt(NO_MERGE))), packed, step
        )

    return nested_fold(_pack_tokens(word, lookup_rank), levels=3)


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], merges: pa.Array, pattern: str, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # Split each batch evenly, since small blocks have the highest proportion of distinct words.
        num_blocks = max(round(batch["text"].nbytes / block_bytes), 1)
        for rows in row_ranges(batch["text"], batch["text"].nbytes // num_blocks + 1):
            distinct_words, word_indices = split_words(batch["text"][rows], pattern)
            data, offsets = from_binary_array(distinct_words)
            if np.diff(offsets).max(initial=0) > MAX_WORD_BYTES:
                raise ValueError(
                    f"a single word of over {MAX_WORD_BYTES} bytes cannot be encoded"
                )
            words = to_list_array(data.astype(np.int16), offsets)
            docs = pa.StructArray.from_arrays(
                [batch["row"][rows], word_indices], ["row", "words"]
            )
            pa.default_memory_pool().release_unused()
            block = {"merges": merges, "words": words, "docs": docs}
            yield pa.record_batch(
                {
                    name: to_list_array(items, [0, len(items)])
                    for name, items in block.items()
                }
            )
