"""Text ingestion, cleaning and profiling jobs."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import resolve_output_dir
from wordloom.folders import create_run_dir
from wordloom.functions.randomness import is_held_out
from wordloom.operators import corpus, sketches
from wordloom.operators.corpus import LINE_KEY
from wordloom.operators.uploads import UploadedLinesTable, load_folder, unpack_uploads
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.tables import read_table, store

NUM_UPLOAD_BATCHES = 3
LENGTH_PERCENTILES = (10, 25, 50, 75, 90, 99)


def ingest_text_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpack the uploads to ``<file_id>.txt`` files and load them into the ``lines`` table."""
    output_root = resolve_output_dir(spark, output_dir)
    # Use a fresh directory for each run to avoid re-ingesting files from earlier runs.
    staging_dir = create_run_dir(spark, f"{output_root}/input")
    unpack_uploads(read_table(spark, data_dir, "text_files"), staging_dir)
    return load_folder(spark, staging_dir, f"{output_root}/lines")


def corpus_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the uploads in batches into a table holding the lines of each path's latest upload."""
    table = UploadedLinesTable(spark, resolve_output_dir(spark, output_dir))
    uploads = read_table(spark, data_dir, "text_files")
    min_id, max_id, num_uploads = uploads.selectExpr(
        "min(file_id)", "max(file_id)", "count(*)"
    ).first()
    if num_uploads:
        # Batch by ID range to enable data skipping. Load IDs change when uploads are added.
        bounds = [
            min_id + (max_id - min_id + 1) * i // NUM_UPLOAD_BATCHES
            for i in range(NUM_UPLOAD_BATCHES + 1)
        ]
        for start, end in pairwise(bounds):
            table.merge(
                f"{start}-before-{end}-of-{num_uploads}",
                uploads.filter(F.col("file_id").between(start, end - 1)),
            )
    return table.read()


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim lines, collapse whitespace to single spaces and drop blank lines."""
    return corpus.normalize(read_table(spark, data_dir, "corpus_lines"))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize ``documents`` into one row per word, with its line and position."""
    lines = corpus.split_into_lines(read_table(spark, data_dir, "documents"), "doc_id")
    return corpus.explode_words(corpus.with_words(lines))


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, lines, documents, words, distinct words and samples, per source and overall."""
    return corpus.compute_corpus_stats(read_table(spark, data_dir, "corpus_lines"))


def partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus's input partitions to identify files that cause task skew."""
    return corpus.compute_partition_stats(read_table(spark, data_dir, "corpus_lines"))


def train_validation_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the lines 80/20 by key hash into ``lines/side=train`` and ``lines/side=validation``."""
    lines = corpus.clean_lines(read_table(spark, data_dir, "corpus_lines"))
    splits = lines.select(
        *LINE_KEY,
        "line",
        F.when(is_held_out(), "validation").otherwise("train").alias("side"),
    )
    return store(
        splits, f"{resolve_output_dir(spark, output_dir)}/lines", partition_by=["side"]
    ).drop("line")


def approx_line_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of words per line for each source."""
    lengths = read_tokenized_corpus(spark, data_dir).select(
        "source", F.size("words").alias("words")
    )
    return sketches.estimate_percentiles(
        lengths, ["source"], "words", LENGTH_PERCENTILES, count="lines"
    )
