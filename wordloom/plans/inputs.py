"""Preprocessed inputs shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.operators.corpus import tokenize
from wordloom.sources.tables import read_table


def read_tokenized_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated, non-blank ``corpus_lines``, tokenized into ``words`` and with a ``held_out`` flag."""
    return tokenize(read_table(spark, data_dir, "corpus_lines"))
