"""Jobs that build, update and evaluate count-based n-gram models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.cluster import resolve_output_dir
from wordloom.defaults import ATTENTION_WINDOW, WINDOW
from wordloom.operators import count_model
from wordloom.operators.corpus import split_into_lines, with_words
from wordloom.operators.weekly_counts import WeeklyBigramCounts
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.tables import read_table, store

INTERPOLATION_ITERATIONS = 10


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word follows each one-word and four-word context."""
    return count_model.count_ngrams(
        read_tokenized_corpus(spark, data_dir), [WINDOW, ATTENTION_WINDOW]
    )


def next_word_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write smoothed bigram probabilities to the ``probabilities`` table."""
    model = count_model.compute_bigram_probabilities(
        read_tokenized_corpus(spark, data_dir)
    )
    return store(model, f"{resolve_output_dir(spark, output_dir)}/probabilities")


def next_word_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's most likely successor and the uncertainty of that prediction."""
    return count_model.get_top_successors(
        count_model.pair_counts(read_tokenized_corpus(spark, data_dir))
    )


def pair_counts_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge each week with new rows into the ``pair_counts`` table."""
    table = WeeklyBigramCounts(
        spark, f"{resolve_output_dir(spark, output_dir)}/pair_counts"
    )
    table.merge_weeks(read_table(spark, data_dir, "corpus_lines"))
    return table.read()


def count_model_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the bigram model on held-out data, as a baseline for the network."""
    return count_model.evaluate_holdout(read_tokenized_corpus(spark, data_dir))


def window_size_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the held-out accuracy of count models with context windows of zero to four words."""
    return count_model.compute_backoff_accuracy(
        read_tokenized_corpus(spark, data_dir), ATTENTION_WINDOW
    )


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uniform, unigram and bigram interpolation weights and the held-out loss after each iteration."""
    return count_model.fit_interpolation_weights(
        read_tokenized_corpus(spark, data_dir), INTERPOLATION_ITERATIONS
    )


def benchmark_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ``benchmark`` item's perplexity under a bigram model fitted on ``documents``."""
    items = read_table(spark, data_dir, "benchmark").distinct()
    train_lines = with_words(
        split_into_lines(read_table(spark, data_dir, "documents"), "doc_id")
    )
    losses = count_model.compute_item_losses(
        train_lines, with_words(split_into_lines(items, "item_id")), "item_id"
    )
    item_defaults = items.select("item_id").distinct().withColumn("pairs", F.lit(0))
    return (
        losses.unionByName(item_defaults, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(F.max("pairs").alias("pairs"), F.max("loss").alias("loss"))
        .withColumn("perplexity", F.exp("loss"))
    )
