"""Test byte pair encoding against tiktoken, and check that decoding round-trips exactly."""

import os
import random

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import by_hand
from tests.comparing import assert_same_rows
from tests.llm import plain
from wordloom.llm import byte_bpe, jobs
from wordloom.llm.pretokenizer import SPLIT_PATTERN, split_words

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "it's IT'S we'll 'd'd",
    "  two  spaces \n\n\t end  ",
    "a\x1cb \x1c c\x85d \xa0e\u2028 f\u180e g\ufeff \u3000",
    "\x00\x7f <|endoftext|> ½ ²³ ١٢٣ 1234567",
    "naïve cafe\u0301 日本語のテキスト 👩‍👩‍👧 \U0001e290\U00031350",
    *("a" * length for length in (2, 3, 7, 1024, 1025, 300_001)),
    " " * 3000 + "x",
    "=-" * 900 + "=" * 333,
    "".join(random.Random(0).choices("etaoin", k=2000)),
    "many words " * 50_000,
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text("as'1.éà  \n\x1c\x85\xa0\u1680\u2003\u2029\u205f\u3000", max_size=12),
        min_size=2,
    )
)
def test_split_words_matches_regex_on_full_text(texts):
    distinct_words, word_indices = split_words(
        pa.array(texts, pa.string()).cast(pa.binary())[1:], SPLIT_PATTERN
    )
    words = [word.decode() for word in distinct_words.to_pylist()]
    assert len(set(words)) == len(words)
    for text, indices in zip(texts[1:], word_indices.to_pylist(), strict=True):
        assert [words[index] for index in indices] == regex.findall(
            SPLIT_PATTERN, text or ""
        )


def reference_encoder(vocabulary):
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    encoding = tiktoken.Encoding(
        "plain", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize("file", [byte_bpe.RANK_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_matches_tiktoken_on_edge_cases_and_full_vocabulary(spark, file):
    vocabulary = byte_bpe.read_vocabulary(
        spark, os.path.join(os.environ[byte_bpe.TOKENIZER_DIR_ENV_VAR], file)
    )
    vocabulary_text = "\n".join(
        piece.decode(errors="ignore") for piece in vocabulary.pieces
    )
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, vocabulary_text]),
        (None, "no id"),
        (3, EDGE_CASE_TEXTS[3]),
    ]
    input_df = plain.with_conflicting_columns(
        plain.create_df(spark, plain.DOCUMENTS_SCHEMA, rows),
        "token_ids",
        "row",
        "words",
        "docs",
    )
    encoded = byte_bpe.encode(input_df, vocabulary, block_bytes=100_000)
    actual = encoded.select(
        "doc_id",
        "token_ids",
        byte_bpe.decode(F.col("token_ids"), vocabulary).alias("bytes"),
        "row",
    )
    encode = reference_encoder(vocabulary)
    assert_same_rows(
        actual,
        [
            (doc_id, encode(text or ""), (text or "").encode(), "mine")
            for doc_id, text in rows
        ],
    )


@pytest.fixture(scope="module")
def tiny_vocabulary():
    return byte_bpe.Vocabulary(
        (*(bytes([byte]) for byte in range(256)), b"aa", b"ab", b"aaab")
    )


def test_invalid_utf8_round_trips(spark, tiny_vocabulary):
    # The input is deliberately invalid UTF-8.
    encoded = byte_bpe.encode(
        spark.sql("SELECT string(X'61616162FF20C3') AS text"), tiny_vocabulary
    )
    row = encoded.select(
        "token_ids", byte_bpe.decode(F.col("token_ids"), tiny_vocabulary)
    ).first()
    assert tuple(row) == ([258, 255, 32, 195], b"aaab\xff \xc3")


def test_columns_of_any_type_pass_through(spark, tiny_vocabulary):
    extra_columns = "NULL AS nothing, map(1, array(2.5)) AS nested, TIMESTAMP '2025-03-01 12:00:00Z' AS at, X'00' AS raw"
    docs = spark.sql(f"SELECT 'ab' AS text, {extra_columns}")
    assert tuple(byte_bpe.encode(docs, tiny_vocabulary).first()) == (
        *docs.drop("text").first(),
        [257],
    )


def test_decode_skips_unknown_ids(spark, tiny_vocabulary):
    ids = plain.create_df(
        spark, "ids array<int>", [([257, None, -1, 999, 99],), ([],), (None,)]
    )
    decoded = ids.select(byte_bpe.decode(F.col("ids"), tiny_vocabulary)).collect()
    assert {row[0] for row in decoded} == {b"abc", b"", None}


def test_query_plan_does_not_inline_merges(spark, capsys):
    byte_bpe.encode(
        spark.sql("SELECT 'some words' AS text"), byte_bpe.read_vocabulary(spark)
    ).explain()
    assert len(capsys.readouterr().out) < 100_000


def test_empty_input(spark, tiny_vocabulary):
    assert (
        byte_bpe.encode(
            plain.create_df(spark, plain.DOCUMENTS_SCHEMA, []), tiny_vocabulary
        ).collect()
        == []
    )


def test_report_matches_reference(spark, tiny_dir):
    encode = reference_encoder(byte_bpe.read_vocabulary(spark))
    docs = [
        (row["doc_id"], row["text"], encode(row["text"]))
        for row in by_hand.rows(tiny_dir, "documents")
    ]
    expected = [
        (doc_id, len(ids), plain.sha256(" ".join(map(str, ids))), plain.sha256(text))
        for doc_id, text, ids in docs
    ]
    assert_same_rows(jobs.bpe_round_trip(spark, tiny_dir), expected)
