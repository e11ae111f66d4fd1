"""Tests for line splitting, tokenization and windowing, using synthetic text and hand-written expected results."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.made_up_tables import NO_BREAK_SPACE
from wordloom.functions.text import join_lines, split_raw_tokens
from wordloom.operators import corpus, samples
from wordloom.sources.tables import from_records, read_table


def raw_lines(spark, *texts):
    rows = (
        {"doc_id": 1, "line_no": line_no, "line": text}
        for line_no, text in enumerate(texts)
    )
    return from_records(spark, rows, "doc_id bigint, line_no bigint, line string")


def evaluate(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_tokenize_splits_only_on_ascii_whitespace(spark):
    lines = corpus.tokenize(
        raw_lines(
            spark,
            " a  b ",
            "\tx y\x00",
            "a\x0bb",
            f"a{NO_BREAK_SPACE}b",
            "",
            " \t ",
            None,
        )
    )
    expected = [
        (0, ["a", "b"]),
        (1, ["x", "y"]),
        (2, ["a", "b"]),
        (3, [f"a{NO_BREAK_SPACE}b"]),
    ]
    assert_same_rows(lines.select("line_no", "words"), expected)


def test_split_into_lines_handles_all_line_endings_and_preserves_line_numbers(spark):
    texts = from_records(
        spark, [{"doc_id": 1, "text": "a\r\nb\rc\n\nd"}], "doc_id bigint, text string"
    )
    assert_same_rows(
        corpus.split_into_lines(texts, "doc_id"),
        [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (1, 4, "d")],
    )


@pytest.mark.parametrize(
    ("text", "pieces", "one_line"),
    [
        (" a b ", ["", "a", "b"], " a b "),
        ("", [""], ""),
        (" \n", [], " "),
        ("a\r\nb\n\n", ["a", "b"], "a b "),
    ],
)
def test_raw_prompts(spark, text, pieces, one_line):
    assert evaluate(spark, split_raw_tokens(F.lit(text))) == pieces
    assert evaluate(spark, join_lines(F.lit(text))) == one_line


def test_partition_stats(spark):
    df = spark.range(4, numPartitions=2).selectExpr(
        "array('a b', ' ', NULL, NULL)[id] AS line"
    )
    assert_same_rows(
        corpus.compute_partition_stats(df), [(0, 2, 1, 4, 3), (1, 2, 0, 0, 0)]
    )


def test_assert_same_rows_detects_mismatches(spark):
    df = spark.sql("SELECT 1 AS id, array(0.5D) AS vector, double(NULL) AS score")
    assert_same_rows(df, [(1, [0.5], None)])
    for mismatch in (
        [],
        [(2, [0.5], None)],
        [(1, [0.5001], None)],
        [(1, [], None)],
        [(1, [0.5], float("nan"))],
    ):
        with pytest.raises(AssertionError):
            assert_same_rows(df, mismatch)
