"""Jobs that evaluate the saved model and analyze logged predictions."""

from pyspark.sql import DataFrame, SparkSession

from wordloom.cluster import resolve_output_dir
from wordloom.operators import predictions, scoring
from wordloom.plans.inputs import read_tokenized_corpus
from wordloom.sources.models import read_model, write_and_reload_model
from wordloom.sources.tables import read_table, store

LOSS_SAMPLE_SIZE = 10_000


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's accuracy, loss and perplexity on held-out lines, per source and overall."""
    return scoring.evaluate(
        read_tokenized_corpus(spark, data_dir).filter("held_out"),
        *read_model(spark, data_dir),
    )


def score_attention_windows(
    spark: SparkSession, data_dir: str, units: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Score every corpus window with a model of any window size, given as (layer, unit, bias, weights) rows.

    Writes the ``model`` alongside its ``predictions``: the most likely token and the target token's probability.
    """
    output_root = resolve_output_dir(spark, output_dir)
    model = write_and_reload_model(
        read_table(spark, data_dir, "saved_vocab"), units, f"{output_root}/model"
    )
    return store(
        scoring.window_predictions(read_tokenized_corpus(spark, data_dir), *model),
        f"{output_root}/predictions",
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's perplexity on each document."""
    return scoring.document_perplexity(
        read_tokenized_corpus(spark, data_dir), *read_model(spark, data_dir)
    )


def approx_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the saved model's loss per source from a deterministic sample of 10,000 bigrams."""
    corpus = read_table(spark, data_dir, "corpus_lines")
    return scoring.sampled_loss(corpus, *read_model(spark, data_dir), LOSS_SAMPLE_SIZE)


def argmax_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-1 accuracy per run and epoch."""
    return predictions.compute_accuracy(read_table(spark, data_dir, "prediction_log"))


def token_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-token precision and recall, to detect models that predict only a few words."""
    return predictions.compute_token_metrics(
        read_table(spark, data_dir, "prediction_log")
    )


def token_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the token confusion matrix for each epoch."""
    return predictions.compute_confusion_matrix(
        read_table(spark, data_dir, "prediction_log")
    )


def fit_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the temperature between 0.25 and 4 that best calibrates each run's predictions."""
    return predictions.fit_temperature(read_table(spark, data_dir, "prediction_log"))
