"""Corpus preprocessing pipeline: quality filtering, deduplication, benchmark decontamination and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output folder>

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages
but the last preserve their input columns, regardless of column names. Every stage processes texts of any
length without truncation, passes through nulls in other columns, and returns no rows for empty input.
"""

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import resolve_output_dir
from wordloom.llm import byte_bpe, quality
from wordloom.llm.decontamination import decontaminate
from wordloom.llm.jobs import QUALITY_THRESHOLD, read_training_labels
from wordloom.llm.near_dedup import drop_near_duplicates
from wordloom.llm.substring_dedup import remove_repeated_passages
from wordloom.llm.tables import read_table
from wordloom.session import build_session
from wordloom.sources.tables import store

# A block takes many times its size in memory, and these tasks also buffer all its tokens and text for Parquet.
# Smaller blocks recompute more merges but produce the same tokens.
TOKENIZED_BLOCK_BYTES = 8 << 20

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold.

    The classifier is trained on the stored documents and labels. Null and empty texts are not special-cased,
    so the bias term determines their score. Duplicate rows get the same result. With no labels, all rows are kept.
    """
    labels = read_training_labels(spark, sf_dir, "quality")
    model = quality.train_quality_model(read_table(spark, sf_dir, "documents"), labels)
    return (
        quality.score_quality(_pack_rows(docs), model)
        .filter(F.col("score") >= QUALITY_THRESHOLD)
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Among rows with the same id, the smallest text is kept. Rows with a null text or id never count as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that repeat an earlier 20-word sequence, and drop documents that lose all their words.

    Rows with null or empty text or a null id are unchanged. Duplicate rows are not matched against each other.
    """
    return _apply_removals(remove_repeated_passages(_pack_rows(docs)))


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match a benchmark 10-gram or an entire item, and drop documents that lose all their words.

    Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    return _apply_removals(
        decontaminate(_pack_rows(docs), read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, and replace ``text`` with the decoded tokens (null becomes empty)."""
    vocabulary = byte_bpe.read_vocabulary(spark)
    token_ids = F.col("token_ids")
    return byte_bpe.encode(docs, vocabulary, TOKENIZED_BLOCK_BYTES).withColumns(
        {
            "n_tokens": F.size(token_ids).cast("bigint"),
            "text": byte_bpe.decode(token_ids, vocabulary).cast("string"),
        }
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", filter_by_quality),
    ("minhash_dedup", remove_near_duplicates),
    ("substring_dedup", deduplicate_passages),
    ("decontamination", remove_benchmark_passages),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents table. Each stage's output is written as Parquet and read by the next."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs


def _pack_rows(docs: DataFrame) -> DataFrame:
    """Select id and text, and pack the full row into a struct so operator output cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


def _apply_removals(removals: DataFrame) -> DataFrame:
    updated_row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in (row_schema := removals.schema["row"].dataType).names:
        updated_row = updated_row.withField(
            "n_chars", F.length("kept_text").cast(row_schema["n_chars"].dataType)
        )
    is_unchanged = F.col("n_removed") == 0
    retained = removals.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return retained.select(
        F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row")
    ).select("row.*")


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
